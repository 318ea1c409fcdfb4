"""Approximate answers stay within their stated error; the sample is fair and repeatable."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from adreach.operators import sketches
from adreach.plans.household import features_by_household
from adreach.settings import DEFAULT_CAMPAIGN
from adreach.sources.tables import INPUT_SCHEMAS, load_inputs

from compare import duckdb_rows
from adreach.operators.typed import TYPED_INPUTS_CTE_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_unique_cookies_within_five_percent(spark, data_dir, scale):
    base = data_dir / scale
    got = {r.date: r.approx_cookies for r in sketches.approx_daily_unique_cookies(
        load_inputs(spark, str(base)).activity).collect()}
    _, exact = duckdb_rows("WITH " + TYPED_INPUTS_CTE_SQL + """
        SELECT date, count(DISTINCT cookie_id) FROM typed_activity WHERE date IS NOT NULL GROUP BY date""", base)
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


def test_heavy_cookies_with_a_cookie_holding_a_third_of_rows(spark):
    # Made-up activity: one cookie has a third of all rows, one 1.2%, one 0.6%, one 0.4%; the rest are tiny.
    t = dt.datetime(2021, 9, 7, tzinfo=dt.timezone.utc)
    rows = [("hot", "2021-09-07", "1", t)] * 3000
    rows += [("warm", "2021-09-07", "0", t)] * 108 + [("mid", "2021-09-07", "0", t)] * 54
    rows += [("cold", "2021-09-07", "0", t)] * 36
    rows += [(f"c{i}", "2021-09-07", "0", t) for i in range(5802)] + [(None, "2021-09-07", "0", t)] * 50
    df = spark.createDataFrame(rows, INPUT_SCHEMAS["activity"]).repartition(7)
    n = 9000
    got = {r.cookie_id: r.approx_rows for r in sketches.approx_heavy_cookies(df).collect()}
    assert {"hot", "warm"} <= set(got)
    assert "cold" not in got
    assert set(got) <= {"hot", "warm", "mid"}
    assert abs(got["hot"] - 3000) <= 0.001 * n
    assert abs(got["warm"] - 108) <= 0.001 * n
    with pytest.raises(ValueError):
        sketches.approx_heavy_cookies(df, tracked=50)


def test_spend_quantiles_rank_error(spark, data_dir):
    base = data_dir / "sf0.01"
    inputs = load_inputs(spark, str(base))
    values = sorted(r[0] for r in features_by_household(inputs, DEFAULT_CAMPAIGN)
                    .select("transaction_amt_during_campaign").collect())
    n = len(values)
    for row in sketches.approx_household_spend_quantiles(inputs, DEFAULT_CAMPAIGN).collect():
        q, v = row.quantile, row.value
        assert v in values
        below = sum(x < v for x in values)
        at_most = sum(x <= v for x in values)
        assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_reached_households_by_state(spark, data_dir):
    base = data_dir / "odd"
    inputs = load_inputs(spark, str(base))
    got = {r.state: (r.households, r.approx_reached)
           for r in sketches.approx_reached_households_by_state(inputs, DEFAULT_CAMPAIGN).collect()}
    feats = features_by_household(inputs, DEFAULT_CAMPAIGN)
    pairs = inputs.demographics.select("hhid", F.upper(F.trim("state")).alias("state")).distinct()
    exact = (pairs.join(feats, "hhid").groupBy("state")
             .agg(F.count("*").alias("h"), F.count_if(F.col("no_of_reaches") > 0).alias("r")).collect())
    assert set(got) == {r.state for r in exact}
    for r in exact:
        households, approx = got[r.state]
        assert households == r.h
        assert (approx == 0) if r.r == 0 else abs(approx - r.r) <= 0.05 * r.r


def test_stratified_sample_is_fair_and_repeatable(spark, data_dir):
    base = data_dir / "sf0.1"
    demo = load_inputs(spark, str(base)).demographics
    sample = sketches.stratified_household_sample(demo, 0.1, seed=3)
    again = sketches.stratified_household_sample(demo.repartition(13), 0.1, seed=3)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    pairs = demo.select("hhid", F.upper(F.trim("state")).alias("state")).distinct()
    sizes = {r.state: r["count"] for r in pairs.groupBy("state").count().collect()}
    drawn = {r.state: r["count"] for r in sample.groupBy("state").count().collect()}
    real = sample.join(pairs, (sample.hhid == pairs.hhid) & sample.state.eqNullSafe(pairs.state), "left_anti")
    assert real.count() == 0
    assert sample.count() == sample.distinct().count()
    for state, n in sizes.items():
        assert abs(drawn.get(state, 0) - 0.1 * n) <= 0.9 * math.sqrt(n) + 1
    other = sketches.stratified_household_sample(demo, 0.1, seed=4)
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, sample.collect()))
