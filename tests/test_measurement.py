"""Campaign measurements over a few made-up households, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from adreach import jobs
from adreach.plans import people
from adreach.session import save
from adreach.settings import DEFAULT_CAMPAIGN
from adreach.sources.tables import INPUT_SCHEMAS
from made_up import PEOPLE, day, made_up_inputs


def test_lift_intervals_equal_a_plain_bootstrap(spark, data_dir):
    base = str(data_dir / "sf0.01")
    found = {r.measure: r for r in jobs.holdout_lift_intervals(spark, base).collect()}
    lift = {r.metric: r for r in jobs.campaign_holdout_lift(spark, base).collect()}
    assert found["relative_spend"].value == pytest.approx(lift["spend"].relative_lift)
    assert found["spend_per_reached"].value == pytest.approx(lift["spend"].lift / lift["reached"].lift)
    from adreach.plans.reports import holdout_outcomes
    from adreach.sources.tables import load_inputs, read_table

    rows = holdout_outcomes(load_inputs(spark, base), read_table(spark, base, "campaign_holdout"), DEFAULT_CAMPAIGN).toPandas()
    rng = np.random.default_rng(1)
    groups = [rows[rows.held == g][["spend", "buyers", "reached"]].astype(float).to_numpy() for g in "NY"]
    t, h = (np.array([g[rng.integers(0, len(g), len(g))].mean(axis=0) for _ in range(4000)]) for g in groups)
    plain = {"relative_spend": (t - h)[:, 0] / h[:, 0], "relative_buyers": (t - h)[:, 1] / h[:, 1], "spend_per_reached": (t - h)[:, 0] / (t - h)[:, 2]}
    for measure, values in plain.items():
        low, high = np.percentile(values, [2.5, 97.5])
        assert abs(found[measure].low - low) < 0.15 * (high - low) and abs(found[measure].high - high) < 0.15 * (high - low)


def test_trust_follows_the_owners_other_activity(spark):
    links = spark.createDataFrame([("s", 1), ("s", 2), ("s", 2), ("own", 1), ("idle", 1), ("idle", 3)], INPUT_SCHEMAS["cookie_ind"])
    at = dt.datetime(2021, 9, 7)
    seen = [("s", day(7), "1", at)] * 4 + [("s", day(20), "1", at)] + [("own", day(7), "0", at)] * 10 + [("S", day(7), "1", at)]
    scores = people.link_trust_scores(spark.createDataFrame(seen, INPUT_SCHEMAS["activity"]), links, DEFAULT_CAMPAIGN).collect()
    found = {(r.cookie_id, r.individual_id): (r.trust, r.credited_exposures) for r in scores}
    trust = {("s", 1): 0.5, ("s", 2): 0.5, ("own", 1): 1.0, ("idle", 1): 0.5, ("idle", 3): 0.5}
    rows = {"s": 5, "own": 10, "idle": 0}
    for _ in range(20):
        weight = {p: sum(t * rows[c] for (c, q), t in trust.items() if q == p) for p in (1, 2, 3)}
        total = {c: sum(weight[p] for d, p in trust if d == c) for c in rows}
        owners = {c: sum(d == c for d, _ in trust) for c in rows}
        trust = {(c, p): 0.15 / owners[c] + 0.85 * weight[p] / total[c] if total[c] else 1 / owners[c] for c, p in trust}
    assert {k: v[0] for k, v in found.items()} == pytest.approx(trust)
    assert sum(v[1] for v in found.values()) == pytest.approx(4) and found["s", 1][1] == pytest.approx(4 * trust["s", 1])


def test_next_holdout_keeps_linked_households_together(spark):
    n = 3000  # pairs of households that share a person, and one household without members
    demographics = spark.createDataFrame([(i, h) for i, h in enumerate([*range(2 * n), 9_999_999])], "_c0 bigint, hhid bigint")
    members = spark.createDataFrame([(h, h // 2) for h in range(2 * n)], "hhid bigint, individual_id bigint")
    cookies = spark.createDataFrame([], INPUT_SCHEMAS["cookie_ind"])
    draw = lambda seed: {r.hhid: (r.cluster_id, r.holdout) for r in people.next_campaign_holdout(demographics, members, cookies, seed=seed).collect()}
    one, two = draw(1), draw(2)
    assert all(one[h] == one[h + 1] and one[h][0] == h for h in range(0, 2 * n, 2)) and one[9_999_999][0] == 9_999_999
    held = sum(one[h][1] == "Y" for h in range(0, 2 * n, 2))
    assert abs(held - n / 10) <= 1 + math.sqrt(n) and one != two and one == draw(1)


def test_erasure_leaves_no_trace_and_can_be_repeated(spark, scratch):
    inputs = made_up_inputs(spark, **PEOPLE, activity=[(" A ", day(7), "1"), ("a", day(7), "1"), ("s", day(7), "1"), (None, day(7), "1"), ("b", day(7), "0")],
                     purchases=[(11, day(7), "1"), (None, day(7), "1"), (15, day(7), "1"), (12, day(7), "1")])
    holdout = spark.createDataFrame([(1, "Y"), (5, "N"), (77, "N")], INPUT_SCHEMAS["campaign_holdout"])
    asked = spark.createDataFrame([(11,), (15,), (15,), (None,)], "individual_id bigint")
    tables = people.PersonalTables(**inputs.__dict__, campaign_holdout=holdout)
    path = str(scratch / "erased")
    want = {"demographics": (8, 1), "hh_ind": (9, 3), "purchases": (4, 2), "cookie_ind": (8, 3), "activity": (5, 2), "campaign_holdout": (3, 1)}
    for _ in range(2):  # the second run stands for one started again
        assert {r[0]: tuple(r)[1:] for r in people.erase_people(tables, asked, path).collect()} == want
    left = people.PersonalTables(**{name: spark.read.parquet(f"{path}/{name}.parquet") for name in want})
    assert {r.erased_rows for r in people.erase_people(left, asked, str(scratch / "again")).collect()} == {0}
