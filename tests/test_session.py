"""Working folders and lineage cutting."""

from __future__ import annotations

from pyspark.sql import functions as F

from adreach.session import checkpoint_root, materialize, work_path


def test_work_paths_are_fresh_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = work_path(spark, "x"), work_path(spark, "x")
    assert first != second
    assert first.startswith(root) and second.startswith(root)


def test_materialize_keeps_rows_and_cuts_lineage(spark, data_dir):
    source = spark.read.parquet(str(data_dir / "sf0.001" / "hh_ind.parquet"))
    derived = source.groupBy("hhid").agg(F.count(F.lit(1)).alias("n"))
    kept = materialize(derived)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, derived.collect()))
    assert "hh_ind.parquet" not in kept._jdf.queryExecution().optimizedPlan().toString()
