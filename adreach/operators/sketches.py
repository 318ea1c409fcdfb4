"""Approximate answers in bounded memory, and repeatable sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use
Spark's Greenwald-Khanna summary (``percentile_approx``).  Heavy hitters
use ``approx_top_k``.  All three are partial aggregates of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.functions.parse import normalize_state
from adreach.operators.typed import typed_activity
from adreach.plans.household import features_by_household
from adreach.settings import Campaign
from adreach.sources.tables import Inputs


def approx_daily_unique_cookies(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cookie texts per parsed event date (HyperLogLog++)."""
    return (
        typed_activity(activity).where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("cookie_id", rsd).alias("approx_cookies"))
    )


def approx_household_spend_quantiles(inputs: Inputs, campaign: Campaign,
                                     quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of household campaign spend, one row per quantile.

    Each value is an observed household total; the rank error is at most
    1 / ``accuracy`` of the number of households.
    """
    spend = features_by_household(inputs, campaign).select("transaction_amt_during_campaign")
    values = spend.agg(F.percentile_approx("transaction_amt_during_campaign", list(quantiles), accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        F.col("value").cast("double").alias("value"),
    )


def approx_reached_households_by_state(inputs: Inputs, campaign: Campaign, rsd: float = 0.01) -> DataFrame:
    """Exact households and approximate reached households per normalized state."""
    base = inputs.demographics.select("hhid", normalize_state("state").alias("state")).distinct()
    feats = features_by_household(inputs, campaign).select("hhid", "no_of_reaches")
    rows = base.join(feats, "hhid", "inner")
    return rows.groupBy("state").agg(
        F.count_distinct("hhid").alias("households"),
        F.approx_count_distinct(F.when(F.col("no_of_reaches") > 0, F.col("hhid")), rsd).alias("approx_reached"),
    )


def approx_heavy_cookies(activity: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Cookies carrying at least ``share`` of all activity rows, with estimated counts.

    ``approx_top_k`` keeps at most ``tracked`` counters, so an estimate is off
    by a few ``1 / tracked`` of the rows at most and never too low: every cookie
    at ``share`` is reported, and none far below it.
    """
    most = math.ceil(2 / share)  # no more cookies can hold half of the share each
    if tracked < 10 * most:
        raise ValueError("too few counters: the error must stay far below the share")
    top = activity.where(F.col("cookie_id").isNotNull()).agg(
        F.expr(f"approx_top_k(cookie_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (top.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= F.lit(share) * F.col("n"))
            .select(F.col("t.item").alias("cookie_id"), F.col("t.count").cast("long").alias("approx_rows")))


def stratified_household_sample(demographics: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Each (household, normalized state) pair drawn independently with probability ``fraction``.

    The draw is a hash of the pair and the seed, so it is repeatable across
    runs and independent of partitioning or task retries.
    """
    pairs = demographics.select("hhid", normalize_state("state").alias("state")).distinct()
    u = (F.xxhash64(F.col("hhid"), F.coalesce(F.col("state"), F.lit("\u0000")), F.lit(seed))
         .bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53))
    return pairs.where(u < F.lit(fraction))
