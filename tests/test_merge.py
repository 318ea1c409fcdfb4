"""Upserting recomputed household rows into the bucketed feature table."""

from __future__ import annotations

from pyspark.sql import functions as F

from adreach.plans.merge import merge_by_key, read_feature_table, write_feature_table


def _rows(df):
    return sorted(tuple(r) for r in df.select("hhid", "value", "updated_run").collect())


def test_merge_replaces_keyed_rows_and_is_repeatable(spark, scratch):
    path = str(scratch / "features")
    # Made-up keyed rows; household 2 appears twice, as a repeated delivery would.
    target = spark.createDataFrame([(1, 10.0, 1), (2, 20.0, 1), (2, 20.0, 1), (3, 30.0, 1)],
                                   "hhid bigint, value double, updated_run int")
    write_feature_table(target, path, buckets=4)
    batch = spark.createDataFrame([(2, 25.0, 2), (2, 25.0, 2), (4, 40.0, 2)], "hhid bigint, value double, updated_run int")
    merge_by_key(spark, path, batch)
    expected = [(1, 10.0, 1), (2, 25.0, 2), (2, 25.0, 2), (3, 30.0, 1), (4, 40.0, 2)]
    assert _rows(read_feature_table(spark, path)) == expected
    merge_by_key(spark, path, batch)
    assert _rows(read_feature_table(spark, path)) == expected


def test_merge_leaves_untouched_buckets_alone(spark, scratch):
    path = str(scratch / "features")
    target = spark.range(200).select(F.col("id").alias("hhid"), F.lit(1.0).alias("value"),
                                     F.lit(1).alias("updated_run"))
    write_feature_table(target, path, buckets=16)
    before = {p.name: sorted(f.name for f in p.iterdir()) for p in (scratch / "features" / "buckets=16").iterdir() if p.is_dir()}
    batch = spark.createDataFrame([(7, 2.0, 2)], "hhid bigint, value double, updated_run int")
    merge_by_key(spark, path, batch)
    after = {p.name: sorted(f.name for f in p.iterdir()) for p in (scratch / "features" / "buckets=16").iterdir() if p.is_dir()}
    changed = [b for b in before if before[b] != after.get(b)]
    assert len(changed) == 1
    result = read_feature_table(spark, path)
    assert result.count() == 200
    assert result.where("updated_run = 2").select("hhid").first().hhid == 7


def test_only_touched_households_are_recomputed(spark, data_dir):
    from adreach.plans.household import household_features
    from adreach.plans.merge import feature_batch, inputs_of
    from adreach.settings import DEFAULT_CAMPAIGN
    from adreach.sources.tables import load_inputs

    inputs = load_inputs(spark, str(data_dir / "sf0.001"))
    some = inputs.demographics.select("hhid").distinct().orderBy("hhid").limit(5)
    wanted = {r.hhid for r in some.collect()}
    reduced = inputs_of(inputs, some)
    assert {r.hhid for r in reduced.hh_ind.select("hhid").distinct().collect()} <= wanted
    assert reduced.cookie_ind.count() < inputs.cookie_ind.count() / 3
    batch = feature_batch(inputs, DEFAULT_CAMPAIGN, some, 2).drop("updated_run")
    whole = household_features(inputs, DEFAULT_CAMPAIGN).where(F.col("hhid").isin(list(wanted)))
    assert sorted(map(str, batch.collect())) == sorted(map(str, whole.collect()))
