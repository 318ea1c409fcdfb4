"""Hot keys: one cookie or buyer holding a third of all rows gives the exact answer."""

from __future__ import annotations

import datetime as dt

from adreach.operators.identity import (
    MEMBER_PURCHASES_SQL,
    member_purchases,
    resolved_activity,
    resolved_activity_count,
)
from adreach.plans.household import HOUSEHOLD_FEATURES_SQL, household_features
from adreach.settings import DEFAULT_CAMPAIGN
from adreach.sources.tables import INPUT_SCHEMAS, Inputs

from compare import assert_same_rows


def _skewed_inputs(spark, scratch):
    # Made-up tables: a kiosk cookie with a third of the activity, shared by two
    # people, and one buyer with a third of the purchases.
    t = dt.datetime(2021, 9, 8, 12, tzinfo=dt.timezone.utc)
    demo = [(i, 100 + i // 3, "NY", "35-44", "50-75K", 2, "Y") for i in range(30)]
    hh = [(100 + i // 3, 7000 + i) for i in range(30)] + [(999, 7031)]
    ck = [(f"k{i}", 7000 + i) for i in range(30)] + [("kiosk", 7001), ("kiosk", 7002)]
    act = [("kiosk", f"2021-09-{6 + i % 10:02d}", "1" if i % 4 == 0 else "0", t) for i in range(1500)]
    act += [(f"k{i % 30}", f"2021-09-{5 + i % 9:02d}", str(i % 2), t) for i in range(3000)]
    pur = [(7003, f"2021-09-{1 + i % 20:02d}", f"{i % 50}.25") for i in range(900)]
    pur += [(7000 + i % 31, f"2021-08-{1 + i % 28:02d}", "10.00") for i in range(1800)]
    frames = {
        "demographics": (demo, INPUT_SCHEMAS["demographics"]),
        "hh_ind": (hh, INPUT_SCHEMAS["hh_ind"]),
        "purchases": (pur, INPUT_SCHEMAS["purchases"]),
        "cookie_ind": (ck, INPUT_SCHEMAS["cookie_ind"]),
        "activity": (act, INPUT_SCHEMAS["activity"]),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(str(scratch / f"{name}.parquet"))
    return Inputs(**{name: spark.read.parquet(str(scratch / f"{name}.parquet")) for name in frames})


def test_hot_keys_give_exact_results(spark, scratch):
    inputs = _skewed_inputs(spark, scratch)
    assert_same_rows(household_features(inputs, DEFAULT_CAMPAIGN), HOUSEHOLD_FEATURES_SQL, scratch)
    assert resolved_activity_count(inputs.activity, inputs.cookie_ind).first().resolved_rows == 4500 + 1500
    assert resolved_activity(inputs.activity, inputs.cookie_ind).count() == 6000
    assert_same_rows(member_purchases(inputs.demographics, inputs.hh_ind, inputs.purchases),
                     MEMBER_PURCHASES_SQL, scratch)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from adreach.sources.tables import load_inputs

    base = str(data_dir / "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        df = household_features(load_inputs(spark, base), DEFAULT_CAMPAIGN)
        results.append(sorted(tuple(r) for r in df.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_salted_join_spreads_a_hot_key_without_changing_rows(spark):
    from collections import Counter

    from pyspark.sql import functions as F

    from adreach.operators.skew import BUCKETS, hot_keys, salted_join

    # Made-up rows: key 1 holds a third of the large side, with exact repeats.
    large = spark.createDataFrame([(1, i % 7) for i in range(3000)] + [(k, k) for k in range(2, 6002)],
                                  "k bigint, v bigint").repartition(5)
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (7, "d"), (None, "e")], "k bigint, w string")
    hot = hot_keys(large, "k", share=0.05, fraction=0.5, rows_per_bucket=100)
    marks = {r.k: r[BUCKETS] for r in hot.collect()}
    assert set(marks) == {1} and marks[1] > 4
    got = Counter(map(tuple, salted_join(large, small, "k", hot).select("k", "v", "w").collect()))
    want = Counter(map(tuple, large.join(small, "k").select("k", "v", "w").collect()))
    assert got == want
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = salted_join(large, small.where(F.col("k") == 1), "k", hot)
        tasks = joined.groupBy(F.spark_partition_id()).count().count()
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    assert tasks > 1
