"""Row-level joins that stay parallel when one key holds a large share of rows.

Aggregates never need this: they reduce each key map-side first.  A join
that must keep every row (activity resolved to people, purchases attached to
members) cannot, so hot keys are split explicitly:

1. ``hot_keys`` samples the large side and keeps keys holding at least half
   of ``share`` of the sampled rows.  At most ``2 / share`` keys can qualify,
   so the result has a proven size bound and may be broadcast.  Each hot key
   gets a number of buckets proportional to its estimated row count.
2. ``salted_join`` gives every large-side row of a hot key a random bucket
   (seeded, so a retried task draws the same buckets) and repeats the small
   side's rows of that key once per bucket; the join on (key, bucket) then
   spreads a hot key over many tasks.  Cold keys use bucket 0 and join as
   usual.  No row is dropped or sampled away: sampling only chooses the plan.

A key missed by the sample just joins unsplit; adaptive execution's
skew-join handling still applies to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
BUCKETS = "_buckets"


def hot_keys(df: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01,
             rows_per_bucket: int = 1_000_000, seed: int = 17) -> DataFrame:
    """Keys of ``df`` holding at least ``share / 2`` of sampled non-NULL-key rows, with bucket counts."""
    sampled = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    estimated_rows = F.col("n") / F.lit(fraction)
    buckets = F.greatest(F.ceil(estimated_rows / F.lit(rows_per_bucket)), F.lit(1))
    return counts.where(F.col("n") >= F.lit(share / 2) * total).select(key, buckets.cast("int").alias(BUCKETS))


def salted_join(large: DataFrame, small: DataFrame, key: str, hot: DataFrame, seed: int = 29) -> DataFrame:
    """Inner join of ``large`` and ``small`` on ``key`` with hot keys spread over buckets.

    ``hot`` comes from ``hot_keys`` (bounded size), so it is broadcast to
    both sides without a size check of its own.
    """
    marks = F.broadcast(hot)
    n = F.coalesce(F.col(BUCKETS), F.lit(1))
    large_s = large.join(marks, key, "left").withColumn(SALT, F.floor(F.rand(seed) * n).cast("int")).drop(BUCKETS)
    small_s = (small.join(marks, key, "left")
               .withColumn(SALT, F.explode(F.sequence(F.lit(0), n - 1))).drop(BUCKETS))
    return large_s.join(small_s, [key, SALT], "inner").drop(SALT)
