"""Incremental refresh of the household feature table.

The table is stored as Parquet partitioned by a hash bucket of ``hhid``; the
number of buckets follows its size and is stored with it.  A refresh
recomputes the features of households touched by newly landed activity and
rewrites only the buckets that hold them, using Spark's dynamic partition
overwrite; every other bucket stays as it was.  Replacing a bucket's rows with
the same batch again yields the same rows, so a retried refresh changes nothing.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.plans.household import household_features
from adreach.session import save
from adreach.settings import Campaign
from adreach.sources.tables import Inputs

ROWS_PER_BUCKET = 100_000


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_feature_table(df: DataFrame, path: str, key: str = "hhid", buckets: int | None = None) -> None:
    """Write a keyed table partitioned by hash bucket, replacing the previous run."""
    rows = save(df, "features")
    buckets = buckets or 1 + rows.count() // ROWS_PER_BUCKET
    (rows.withColumn("buckets", F.lit(buckets)).withColumn("bucket", bucket_of(key, buckets))
     .write.mode("overwrite").partitionBy("buckets", "bucket").parquet(path))


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("buckets", "bucket")


def touched_households(inputs: Inputs, landed_activity: DataFrame) -> DataFrame:
    """Households with a member linked through a cookie to newly landed activity."""
    cookies = landed_activity.where(F.col("cookie_id").isNotNull()).select("cookie_id").distinct()
    people = inputs.cookie_ind.select("cookie_id", "individual_id").join(cookies, "cookie_id", "left_semi")
    return (inputs.hh_ind.select("hhid", "individual_id")
            .join(people.select("individual_id").distinct(), "individual_id", "left_semi")
            .select("hhid").distinct())


def inputs_of(inputs: Inputs, households: DataFrame) -> Inputs:
    """The inputs reduced to some households: their records, links and cookies.

    Purchases and activity stay whole.  They shrink to a row per buyer and per
    cookie before they meet the links, which costs less than to shuffle their
    rows for a filter.
    """
    links = save(inputs.hh_ind.join(households, "hhid", "left_semi"), "features")
    people = links.select("individual_id").distinct()
    return replace(inputs, hh_ind=links, demographics=inputs.demographics.join(households, "hhid", "left_semi"),
                   cookie_ind=inputs.cookie_ind.join(people, "individual_id", "left_semi"))


def feature_batch(inputs: Inputs, campaign: Campaign, touched: DataFrame, run: int) -> DataFrame:
    """Household features over all data, for touched households only, tagged with ``run``."""
    return household_features(inputs_of(inputs, touched), campaign).withColumn("updated_run", F.lit(run).cast("int"))


def merge_by_key(spark: SparkSession, path: str, batch: DataFrame, key: str = "hhid") -> None:
    """Upsert ``batch`` into the bucketed table at ``path``.

    Every target row whose key appears in the batch is replaced by the
    batch's rows for that key.  Only affected buckets are read and
    rewritten; the new bucket contents are first written to the shared
    checkpoint folder, so the overwrite never reads the files it replaces.
    """
    target = spark.read.parquet(path)
    first = target.select("buckets").first()
    if first is None:
        write_feature_table(batch, path, key)
        return
    staged = save(batch.withColumn("buckets", F.lit(first.buckets)).withColumn("bucket", bucket_of(key, first.buckets)), "features")
    affected = staged.select("bucket").distinct()
    kept = (target.join(affected, "bucket", "left_semi")
            .join(staged.select(key).distinct(), key, "left_anti"))
    replacement = save(kept.select(*target.columns).unionByName(staged.select(*target.columns)), "features")
    (replacement.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("buckets", "bucket").parquet(path))


def refresh_household_features(spark: SparkSession, inputs: Inputs, campaign: Campaign, path: str,
                               landed_since: datetime, run: int) -> DataFrame:
    """Recompute households touched by activity landed since ``landed_since`` and upsert them.

    Returns the refreshed table read back from ``path``.
    """
    landed = inputs.activity.where(F.col("received_at") >= F.lit(landed_since))
    touched = save(touched_households(inputs, landed), "features")
    merge_by_key(spark, path, feature_batch(inputs, campaign, touched, run))
    return read_feature_table(spark, path)
