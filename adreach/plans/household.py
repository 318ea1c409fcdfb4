"""The two whole-job feature tables.

``household_features`` is the household-level table the campaign read-out
needs: one row per household record with demographics, purchase counts,
spend before and during the campaign, exposures and recency.

``feature_detail`` is the detail-row export: one row per household x member x
purchase, each row carrying its household's spend features and its
individual's exposure features, zero-filled.  Summing a feature over it
over-counts; it exists for consumers that expect that layout.

Plan of ``household_features`` (each fact table is scanned once):

1. purchases -> one row per buyer: dated count and the two windowed sums;
2. activity  -> one row per cookie: windowed flag sum and latest reach
   (dates parsed once per row inside the aggregate); cookies with neither
   are dropped, the rest resolved through the cookie links;
3. the two per-person tables are stacked (no join between them), attached to
   membership links and rolled up by household;
4. household records left-join the rollup; counts and spend are zero-filled,
   recency stays NULL for households never reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.functions.parse import days_between, in_range, round_money
from adreach.operators.exposure import individual_exposure_features
from adreach.operators.identity import keep_unmatched_left_join
from adreach.operators.typed import (
    TYPED_INPUTS_CTE_SQL,
    current_demographics,
    demographic_columns,
    summable_purchases,
    typed_activity,
)
from adreach.session import materialize
from adreach.settings import Campaign, DetailWindows
from adreach.sources.tables import Inputs

FEATURE_COLUMNS = (
    "no_of_transactions",
    "transaction_amt_before_campaign",
    "transaction_amt_during_campaign",
    "no_of_reaches",
    "days_since_last_reached",
)


def _buyer_totals(purchases: DataFrame, before, during) -> DataFrame:
    """One row per known buyer: dated purchases and exact windowed spend."""
    typed = summable_purchases(purchases).where(F.col("individual_id").isNotNull())
    amount = F.col("transaction_amount")
    return typed.groupBy("individual_id").agg(
        F.count("date").alias("n_tx"),
        F.sum(F.when(in_range("date", before.lower, before.upper), amount)).alias("spend_before"),
        F.sum(F.when(in_range("date", during.lower, during.upper), amount)).alias("spend_during"),
        F.count_if(in_range("date", during.lower, during.upper)).alias("n_during"),
        F.count_if(in_range("date", before.lower, before.upper)).alias("n_before"),
    )


def household_rollup(inputs: Inputs, campaign: Campaign, with_volume: bool = False) -> DataFrame:
    """Per household id: the five features before zero-filling.

    Includes households referenced only by links; callers attach them to
    household records.  ``with_volume`` adds ``activity_rows``, all activity of
    the household's members, for which cookies without exposures are kept.
    """
    buyers = _buyer_totals(inputs.purchases, campaign.before, campaign.during)

    typed = typed_activity(inputs.activity)
    flag, day = F.col("is_reached"), F.col("date")
    in_campaign = in_range("date", campaign.start, campaign.end)
    reached_by_as_of = (flag == 1) & (day <= F.lit(campaign.as_of))
    # No filter on parsed values before the aggregate: Spark evaluates a
    # filter's expressions separately from the aggregate's, which would parse
    # every date several times, while inside the aggregate common
    # subexpressions are computed once per row.  Cookies with nothing to
    # contribute are dropped after the aggregate instead.
    per_cookie = (
        typed.where(F.col("cookie_id").isNotNull())
        .groupBy("cookie_id")
        .agg(
            F.sum(F.when(in_campaign, flag)).alias("reaches"),
            F.max(F.when(reached_by_as_of, day)).alias("last_reached_date"),
            *([F.count(F.lit(1)).alias("activity_rows")] if with_volume else []),
        )
        .where(F.lit(with_volume) | F.col("reaches").isNotNull() | F.col("last_reached_date").isNotNull())
    )
    exposed = per_cookie.join(inputs.cookie_ind.select("cookie_id", "individual_id"), "cookie_id").drop("cookie_id")

    per_person = buyers.unionByName(exposed, allowMissingColumns=True)
    return (
        inputs.hh_ind.select("hhid", "individual_id")
        .join(per_person, "individual_id", "inner")
        .groupBy("hhid")
        .agg(
            F.sum("n_tx").alias("n_tx"),
            F.sum("spend_before").alias("spend_before"),
            F.sum("spend_during").alias("spend_during"),
            F.sum("n_during").alias("n_during"),
            F.sum("reaches").alias("reaches"),
            F.max("last_reached_date").alias("last_reached_date"),
            *([F.sum("n_before").alias("n_before"), F.sum("activity_rows").alias("activity_rows")] if with_volume else []),
        )
    )


def household_features(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """One row per household record with its campaign features.

    A household delivered twice appears twice with equal features.  Every
    membership link counts, so a repeated link doubles that member's share.
    A flag of 2 adds two exposures but is not a reach.
    """
    attrs = demographic_columns(inputs.demographics)
    rollup = household_rollup(inputs, campaign)
    zero = F.lit(0)
    return inputs.demographics.select(*attrs).join(rollup, "hhid", "left").select(
        *attrs,
        F.coalesce(F.col("n_tx"), zero).cast("long").alias("no_of_transactions"),
        F.coalesce(round_money("spend_before"), F.lit(0.0)).alias("transaction_amt_before_campaign"),
        F.coalesce(round_money("spend_during"), F.lit(0.0)).alias("transaction_amt_during_campaign"),
        F.coalesce(F.col("reaches"), zero).cast("long").alias("no_of_reaches"),
        days_between(campaign.as_of, "last_reached_date").alias("days_since_last_reached"),
    )



def features_by_household(inputs: Inputs, campaign: Campaign, with_volume: bool = False) -> DataFrame:
    """The household features once per distinct household id.

    Same values as ``household_features``, without the household attributes,
    so a household delivered more than once is counted once by read-outs.
    ``buyers_during`` flags a household with any member purchase row dated
    in the campaign.  ``with_volume`` adds the numbers of purchases before it
    and of activity rows.
    """
    ids = inputs.demographics.select("hhid").distinct()
    rollup = household_rollup(inputs, campaign, with_volume)
    zero = F.lit(0)
    return ids.join(rollup, "hhid", "left").select(
        "hhid",
        F.coalesce(F.col("n_tx"), zero).cast("long").alias("no_of_transactions"),
        F.coalesce(round_money("spend_before"), F.lit(0.0)).alias("transaction_amt_before_campaign"),
        F.coalesce(round_money("spend_during"), F.lit(0.0)).alias("transaction_amt_during_campaign"),
        F.coalesce(F.col("reaches"), zero).cast("long").alias("no_of_reaches"),
        days_between(campaign.as_of, "last_reached_date").alias("days_since_last_reached"),
        (F.coalesce(F.col("n_during"), zero) > 0).alias("buyers_during"),
        *([F.col("n_before").alias("purchases_before"), "activity_rows"] if with_volume else []),
    )


def household_table(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """One row per household: the attributes of its latest delivery, and its features."""
    latest = current_demographics(inputs.demographics).drop("deliveries")
    return latest.join(features_by_household(inputs, campaign), "hhid").select(*latest.columns, *FEATURE_COLUMNS)


def fill_numeric_nulls(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Missing feature values become 0; only the named columns are touched."""
    return df.fillna(0, subset=list(columns))


def drop_detail_columns(df: DataFrame) -> DataFrame:
    """Drop the member and purchase-date keys from detail rows, keeping every row."""
    return df.drop("individual_id", "date")


def finalize_features(df: DataFrame, columns: list[str] | tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Prepare detail rows for export: zero-fill features, drop detail keys."""
    return drop_detail_columns(fill_numeric_nulls(df, columns))


def detail_household_features(inputs: Inputs, windows: DetailWindows) -> DataFrame:
    """Household spend features computed over the detail rows.

    Equal to grouping the household x member x purchase rows by household,
    but computed from per-buyer totals times the household's number of
    deliveries, so the detail table is not aggregated a second time.
    """
    buyers = _buyer_totals(inputs.purchases, windows.before, windows.during)
    per_household = (
        inputs.hh_ind.select("hhid", "individual_id")
        .join(buyers, "individual_id", "inner")
        .groupBy("hhid")
        .agg(F.sum("n_tx").alias("n_tx"), F.sum("spend_before").alias("spend_before"),
             F.sum("spend_during").alias("spend_during"))
    )
    deliveries = inputs.demographics.groupBy("hhid").agg(F.count(F.lit(1)).alias("k"))
    k = F.col("k")
    return per_household.join(deliveries, "hhid", "inner").select(
        "hhid",
        (F.col("n_tx") * k).cast("long").alias("no_of_transactions"),
        round_money(F.col("spend_before") * k).alias("transaction_amt_before_campaign"),
        round_money(F.col("spend_during") * k).alias("transaction_amt_during_campaign"),
    )


def _detail_members(inputs: Inputs, campaign: Campaign, with_individual: bool) -> DataFrame:
    """Household records x member links, carrying the features to attach to detail rows.

    The household side (records with spend features) and the link side
    (links with exposure features) are household- and link-sized; each is
    computed once and checkpointed to the shared checkpoint folder.  That
    keeps the fact-table aggregations behind them from being recomputed by
    the joins that follow, and a lost executor re-reads them instead of
    rescanning facts.
    """
    windows = DetailWindows.for_campaign(campaign)
    attrs = demographic_columns(inputs.demographics)
    households = materialize(inputs.demographics.select(*attrs).join(
        detail_household_features(inputs, windows), "hhid", "left"))
    links = inputs.hh_ind.select("hhid", "individual_id")
    if with_individual:
        links = links.join(
            individual_exposure_features(inputs.activity, inputs.cookie_ind, windows.as_of),
            "individual_id", "left")
    return keep_unmatched_left_join(households, materialize(links), "hhid")


def _detail_rows(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Member rows times the member's purchase lines, amounts as delivered."""
    bought = purchases.where(F.col("individual_id").isNotNull()).select("individual_id", "transaction_amount")
    return keep_unmatched_left_join(members, bought, "individual_id")


def _counted() -> Column:
    """The household's number of transactions, 0 where nobody bought anything."""
    return F.coalesce("no_of_transactions", F.lit(0)).cast("bigint").alias("no_of_transactions")


def attach_household_features(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Detail rows with their household's spend features attached, not yet zero-filled.

    Columns: household attributes, ``individual_id``, ``transaction_amount``
    as given, then the number of transactions and the two household spend
    features (0 and NULL for households without purchases).
    """
    attrs = demographic_columns(inputs.demographics)
    detail = _detail_rows(_detail_members(inputs, campaign, with_individual=False), inputs.purchases)
    return detail.select(*attrs, "individual_id", "transaction_amount", _counted(), *FEATURE_COLUMNS[1:3])


def attach_individual_features(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Detail rows with household and individual features attached, before zero-filling."""
    attrs = demographic_columns(inputs.demographics)
    detail = _detail_rows(_detail_members(inputs, campaign, with_individual=True), inputs.purchases)
    return detail.select("individual_id", *attrs, "transaction_amount", _counted(), *FEATURE_COLUMNS[1:])


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Global ascending sort on ``keys``, NULLs first; apply last, only when order matters.

    A range-partitioned sort: Spark samples the keys, splits them into ranges
    and sorts each range in its own task.
    """
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def feature_detail(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Detail rows (household x member x purchase) with attached features.

    Household features use the detail windows (the first campaign day counts
    both before and during, and "during" has no end); individual features are
    the all-dates exposure sum and recency of reached individuals.  Features
    are attached to the small sides before the rows multiply, so the detail
    table is produced by the last join and never shuffled again.
    """
    attrs = demographic_columns(inputs.demographics)
    detail = _detail_rows(_detail_members(inputs, campaign, with_individual=True), inputs.purchases)
    return finalize_features(detail).select(*attrs, "transaction_amount", *FEATURE_COLUMNS)


# The household feature table written as SQL over the raw inputs (DuckDB
# dialect), as an independent statement of the same definition.
HOUSEHOLD_FEATURES_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + r""",
buyers AS (
  SELECT individual_id, count(date) AS n_tx,
         sum(CASE WHEN date < DATE '2021-09-06' THEN unrounded_amount END) AS sb,
         sum(CASE WHEN date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13' THEN unrounded_amount END) AS sd
  FROM typed_purchases WHERE individual_id IS NOT NULL GROUP BY individual_id
),
people AS (
  SELECT individual_id,
         sum(CASE WHEN date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13' THEN is_reached END) AS r,
         max(CASE WHEN is_reached = 1 AND date <= DATE '2021-09-21' THEN date END) AS lr
  FROM resolved GROUP BY individual_id
),
hh_buy AS (
  SELECT h.hhid, sum(b.n_tx) AS n_tx, sum(b.sb) AS sb, sum(b.sd) AS sd
  FROM hh_ind h JOIN buyers b ON h.individual_id = b.individual_id GROUP BY h.hhid
),
hh_exp AS (
  SELECT h.hhid, sum(p.r) AS r, max(p.lr) AS lr
  FROM hh_ind h JOIN people p ON h.individual_id = p.individual_id GROUP BY h.hhid
)
SELECT d.hhid, d.state, d.age_band, d.income_band, d.hh_size, d.homeowner,
       CAST(coalesce(b.n_tx, 0) AS BIGINT) AS no_of_transactions,
       CAST(coalesce(round(b.sb, 2), 0) AS DOUBLE) AS transaction_amt_before_campaign,
       CAST(coalesce(round(b.sd, 2), 0) AS DOUBLE) AS transaction_amt_during_campaign,
       CAST(coalesce(e.r, 0) AS BIGINT) AS no_of_reaches,
       CAST(DATE '2021-09-21' - e.lr AS BIGINT) AS days_since_last_reached
FROM demographics d
LEFT JOIN hh_buy b ON d.hhid = b.hhid
LEFT JOIN hh_exp e ON d.hhid = e.hhid
"""


# The detail-row export written as SQL over the raw inputs (DuckDB dialect):
# detail rows as joined, household features grouped over those rows, and
# individual features of reached individuals, zero-filled.
FEATURE_DETAIL_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + r""",
p AS (
  SELECT individual_id, transaction_amount AS raw_amount,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(substr(trim(date), 1, 10) AS DATE) END AS pdate,
         CASE WHEN regexp_full_match(trim(transaction_amount), '-?[0-9]+(\.[0-9]+)?')
              THEN try_cast(trim(transaction_amount) AS DECIMAL(26, 6)) END AS amt
  FROM purchases
),
detail AS (
  SELECT d.hhid, d.state, d.age_band, d.income_band, d.hh_size, d.homeowner, h.individual_id,
         p.raw_amount, p.pdate, p.amt
  FROM demographics d
  LEFT JOIN hh_ind h ON d.hhid = h.hhid
  LEFT JOIN p ON h.individual_id = p.individual_id
),
hf AS (
  SELECT hhid, count(pdate) AS n,
         round(sum(CASE WHEN pdate <= DATE '2021-09-06' THEN amt END), 2) AS sb,
         round(sum(CASE WHEN pdate >= DATE '2021-09-06' THEN amt END), 2) AS sd
  FROM detail GROUP BY hhid
),
inf AS (
  SELECT individual_id, sum(is_reached) AS r,
         DATE '2021-09-21' - max(CASE WHEN is_reached = 1 THEN date END) AS ds
  FROM resolved GROUP BY individual_id HAVING count_if(is_reached = 1) > 0
)
SELECT detail.hhid, detail.state, detail.age_band, detail.income_band, detail.hh_size, detail.homeowner,
       detail.raw_amount AS transaction_amount,
       CAST(coalesce(hf.n, 0) AS BIGINT) AS no_of_transactions,
       CAST(coalesce(hf.sb, 0) AS DOUBLE) AS transaction_amt_before_campaign,
       CAST(coalesce(hf.sd, 0) AS DOUBLE) AS transaction_amt_during_campaign,
       CAST(coalesce(inf.r, 0) AS BIGINT) AS no_of_reaches,
       CAST(coalesce(inf.ds, 0) AS BIGINT) AS days_since_last_reached
FROM detail
LEFT JOIN hf ON detail.hhid = hf.hhid
LEFT JOIN inf ON detail.individual_id = inf.individual_id
"""


# The detail rows with household spend features attached, before zero-filling.
ATTACH_HOUSEHOLD_FEATURES_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + r""",
p AS (
  SELECT individual_id, transaction_amount AS raw_amount,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(substr(trim(date), 1, 10) AS DATE) END AS pdate,
         CASE WHEN regexp_full_match(trim(transaction_amount), '-?[0-9]+(\.[0-9]+)?')
              THEN try_cast(trim(transaction_amount) AS DECIMAL(26, 6)) END AS amt
  FROM purchases
),
detail AS (
  SELECT d.hhid, d.state, d.age_band, d.income_band, d.hh_size, d.homeowner, h.individual_id,
         p.raw_amount, p.pdate, p.amt
  FROM demographics d LEFT JOIN hh_ind h ON d.hhid = h.hhid LEFT JOIN p ON h.individual_id = p.individual_id
),
hf AS (
  SELECT d.hhid, count(pdate) AS n,
         round(sum(CASE WHEN pdate <= DATE '2021-09-06' THEN amt END), 2) AS sb,
         round(sum(CASE WHEN pdate >= DATE '2021-09-06' THEN amt END), 2) AS sd
  FROM detail d WHERE d.individual_id IN (SELECT individual_id FROM purchases WHERE individual_id IS NOT NULL)
  GROUP BY d.hhid
)
SELECT detail.hhid, detail.state, detail.age_band, detail.income_band, detail.hh_size, detail.homeowner,
       detail.individual_id, detail.raw_amount AS transaction_amount,
       CAST(coalesce(hf.n, 0) AS BIGINT) AS no_of_transactions,
       CAST(hf.sb AS DOUBLE) AS transaction_amt_before_campaign,
       CAST(hf.sd AS DOUBLE) AS transaction_amt_during_campaign
FROM detail LEFT JOIN hf ON detail.hhid = hf.hhid
"""

ATTACH_INDIVIDUAL_FEATURES_SQL = "WITH a AS (" + ATTACH_HOUSEHOLD_FEATURES_SQL + "), " + TYPED_INPUTS_CTE_SQL + """,
inf AS (
  SELECT individual_id, sum(is_reached) AS r,
         DATE '2021-09-21' - max(CASE WHEN is_reached = 1 THEN date END) AS ds
  FROM resolved GROUP BY individual_id HAVING count_if(is_reached = 1) > 0
)
SELECT a.individual_id, a.hhid, a.state, a.age_band, a.income_band, a.hh_size, a.homeowner,
       a.transaction_amount, a.no_of_transactions, a.transaction_amt_before_campaign,
       a.transaction_amt_during_campaign, CAST(inf.r AS BIGINT) AS no_of_reaches,
       CAST(inf.ds AS BIGINT) AS days_since_last_reached
FROM a LEFT JOIN inf ON a.individual_id = inf.individual_id
"""
