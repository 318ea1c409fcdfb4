"""Accounting for the feature table: where campaign spend goes, and what changes between two runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.functions.parse import UNROUNDED_TYPE, in_range, parse_date, parse_unrounded_amount
from adreach.operators.typed import TYPED_INPUTS_CTE_SQL
from adreach.plans.household import FEATURE_COLUMNS
from adreach.settings import Campaign
from adreach.sources.tables import Inputs


def campaign_spend_reconciliation(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Campaign purchases from the raw table to the household features, in seven steps that add up.

    Purchases are counted once, then their repeats are added, those without a
    household are taken off, and those that the features count again are added:
    for further households of the buyer, for repeated links, and for households
    delivered more than once.
    """
    copies = (
        inputs.purchases.where(in_range(parse_date("date"), campaign.start, campaign.end))
        .groupBy("individual_id", "date", "transaction_amount").agg(F.count(F.lit(1)).alias("n"))
    )
    amount = F.coalesce(parse_unrounded_amount("transaction_amount"), F.lit(0)).cast(UNROUNDED_TYPE)
    buyers = copies.withColumn("amount", amount).groupBy("individual_id").agg(
        F.count(F.lit(1)).alias("once"), F.sum("amount").alias("amount_once"),
        F.sum("n").alias("n"), F.sum(F.col("amount") * F.col("n").cast("decimal(10,0)")).alias("amount"))
    deliveries = inputs.demographics.groupBy("hhid").agg(F.count(F.lit(1)).alias("deliveries"))
    places = inputs.hh_ind.groupBy("individual_id", "hhid").agg(F.count(F.lit(1)).alias("links")).join(deliveries, "hhid")
    placed = places.groupBy("individual_id").agg(
        F.sum("links").alias("l"), F.count(F.lit(1)).alias("h"), F.sum(F.col("links") * F.col("deliveries")).alias("d"))
    zero = F.lit(0)
    rows = buyers.join(placed, "individual_id", "left").select(
        "once", "amount_once", "n", "amount", *(F.coalesce(c, zero).alias(c) for c in "lhd"))
    times = {
        "unplaced": F.when(F.col("l") == 0, -1).otherwise(0),
        "further_households": F.greatest(F.col("h") - 1, zero),
        "repeated_links": F.col("l") - F.col("h"),
        "repeated_households": F.col("d") - F.col("l"),
        "household_features": F.col("d"),
    }
    parts = {"distinct_purchases": (F.col("once"), F.col("amount_once")),
             "repeated_purchases": (F.col("n") - F.col("once"), F.col("amount") - F.col("amount_once"))}
    parts |= {item: (F.col("n") * k, F.col("amount") * k.cast("decimal(10,0)")) for item, k in times.items()}

    def step(item: str, purchases: Column, money: Column) -> list[Column]:
        return [F.coalesce(F.sum(purchases), zero).cast("bigint").alias(f"{item}_n"),
                F.round(F.coalesce(F.sum(money), zero), 2).cast("decimal(38,2)").alias(f"{item}_amount")]

    sums = rows.agg(*(c for item, (n, money) in parts.items() for c in step(item, n, money)))
    return sums.select(F.explode(F.array(*(F.struct(
        F.lit(item).alias("item"), F.col(f"{item}_n").alias("purchases"), F.col(f"{item}_amount").alias("amount"))
        for item in parts))).alias("r")).select("r.*")


def run_diff(new: DataFrame, old: DataFrame, key: str = "hhid", features: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """The features that differ between two runs of a feature table, one row per key and feature.

    A key is compared once, however often a run holds it; NULL equals NULL.
    ``change`` is ``added`` or ``removed`` for keys that only one run has.
    """
    one = lambda run, name: run.groupBy(F.col(key).alias(f"{name}_key")).agg(
        F.max(F.struct(*(F.col(c).cast("double").alias(c) for c in features))).alias(name))
    both = one(new, "new").join(one(old, "old"), F.col("new_key").eqNullSafe(F.col("old_key")), "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    values = F.explode(F.array(*(F.struct(
        F.lit(c).alias("feature"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in features)))
    return (both.select(F.coalesce("new_key", "old_key").alias(key), change.alias("change"), values.alias("v"))
            .where(~F.col("v.old_value").eqNullSafe(F.col("v.new_value")))
            .select(key, "v.feature", "change", "v.old_value", "v.new_value"))


# The same steps counted row by row, in DuckDB's dialect.
CAMPAIGN_SPEND_RECONCILIATION_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """,
raw AS (
  SELECT p.individual_id, p.date, p.transaction_amount, t.unrounded_amount AS amount,
         row_number() OVER (PARTITION BY p.individual_id, p.date, p.transaction_amount) AS copy
  FROM (SELECT *, row_number() OVER () AS r FROM purchases) p
  JOIN (SELECT *, row_number() OVER () AS r FROM typed_purchases) t ON p.r = t.r
  WHERE t.date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13'
),
places AS (
  SELECT h.individual_id,
         (SELECT count(*) FROM hh_ind x WHERE x.individual_id = h.individual_id AND x.hhid IN (SELECT hhid FROM demographics)) AS l,
         count(DISTINCT h.hhid) AS h, count(*) AS d
  FROM hh_ind h JOIN demographics d ON h.hhid = d.hhid GROUP BY h.individual_id
),
rows AS (
  SELECT raw.copy, coalesce(raw.amount, 0) AS amount, coalesce(l, 0) AS l, coalesce(h, 0) AS h, coalesce(d, 0) AS d
  FROM raw LEFT JOIN places ON raw.individual_id = places.individual_id
),
steps AS (
  SELECT 'distinct_purchases' AS item, CASE WHEN copy = 1 THEN 1 ELSE 0 END AS k, amount FROM rows
  UNION ALL SELECT 'repeated_purchases', CASE WHEN copy > 1 THEN 1 ELSE 0 END, amount FROM rows
  UNION ALL SELECT 'unplaced', CASE WHEN l = 0 THEN -1 ELSE 0 END, amount FROM rows
  UNION ALL SELECT 'further_households', CASE WHEN l = 0 THEN 0 ELSE h - 1 END, amount FROM rows
  UNION ALL SELECT 'repeated_links', l - h, amount FROM rows
  UNION ALL SELECT 'repeated_households', d - l, amount FROM rows
  UNION ALL SELECT 'household_features', d, amount FROM rows
)
SELECT item, CAST(sum(k) AS BIGINT) AS purchases, round(sum(k * amount), 2) AS amount FROM steps GROUP BY item
"""
