"""Exposure features: how often and how recently people saw the campaign ad.

Activity is the largest table and one kiosk cookie can carry a large share of
it.  Every feature here therefore reduces activity to one row per cookie first
(hash aggregate with a map-side partial step), and only then resolves cookies
to people.  Summing per-cookie totals over link rows gives exactly the total
over resolved rows, because each link row repeats every row of its cookie.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.functions.parse import days_between, in_range
from adreach.settings import Campaign, DateRange
from adreach.operators.typed import TYPED_INPUTS_CTE_SQL, typed_activity


def cookie_exposure_summary(activity: DataFrame, reach_window: DateRange | None = None,
                            recency_upper: date | None = None) -> DataFrame:
    """One row per non-NULL cookie text.

    ``rows``: activity rows.  ``flag_sum``: sum of flags over all dates.
    ``reaches``: sum of flags over rows dated in ``reach_window`` (NULL when
    none).  ``reached_rows``: rows with flag exactly 1.  ``last_reached_date``:
    latest date of a flag-1 row, on or before ``recency_upper`` when given.
    """
    typed = typed_activity(activity).where(F.col("cookie_id").isNotNull())
    window = reach_window or DateRange()
    reached = F.col("is_reached") == 1
    recent = reached if recency_upper is None else reached & (F.col("date") <= F.lit(recency_upper))
    return typed.groupBy("cookie_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_reached").alias("flag_sum"),
        F.sum(F.when(in_range("date", window.lower, window.upper), F.col("is_reached"))).alias("reaches"),
        F.count_if(reached).alias("reached_rows"),
        F.max(F.when(recent, F.col("date"))).alias("last_reached_date"),
    )


def individual_exposure_summary(activity: DataFrame, cookie_ind: DataFrame,
                                reach_window: DateRange | None = None,
                                recency_upper: date | None = None) -> DataFrame:
    """``cookie_exposure_summary`` resolved to people and summed per individual."""
    per_cookie = cookie_exposure_summary(activity, reach_window, recency_upper)
    links = cookie_ind.select("cookie_id", "individual_id")
    return (
        per_cookie.join(links, "cookie_id", "inner")
        .groupBy("individual_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("flag_sum").alias("flag_sum"),
            F.sum("reaches").alias("reaches"),
            F.sum("reached_rows").alias("reached_rows"),
            F.max("last_reached_date").alias("last_reached_date"),
        )
    )


def exposure_count(activity: DataFrame, cookie_ind: DataFrame, campaign: Campaign) -> DataFrame:
    """Campaign exposures per resolved individual.

    Every individual with at least one resolved row gets a row; the count sums
    parsed flags over rows dated in the campaign, so a flag of 2 adds two, and
    is 0 when nothing qualifies.
    """
    summary = individual_exposure_summary(activity, cookie_ind, campaign.during)
    return summary.select(
        "individual_id", F.coalesce(F.col("reaches"), F.lit(0)).cast("long").alias("no_of_reaches")
    )


def latest_reach(activity: DataFrame, cookie_ind: DataFrame) -> DataFrame:
    """Each reached individual's most recent exposure date, over all dates.

    Individuals with a flag-1 row get a row; the date is NULL when all their
    flag-1 rows have no parsed date.
    """
    summary = individual_exposure_summary(activity, cookie_ind)
    return summary.where(F.col("reached_rows") > 0).select("individual_id", "last_reached_date")


def days_since_last_reached(activity: DataFrame, cookie_ind: DataFrame, as_of: date) -> DataFrame:
    """Whole calendar days from each individual's latest exposure to ``as_of``.

    Negative when the exposure is later than ``as_of``; NULL without a date.
    """
    return latest_reach(activity, cookie_ind).select(
        "individual_id", days_between(as_of, "last_reached_date").alias("days_since_last_reached")
    )


def individual_exposure_features(activity: DataFrame, cookie_ind: DataFrame, as_of: date) -> DataFrame:
    """Exposure sum over all dates paired with recency, for reached individuals.

    Individuals without a flag-1 row are absent even if their flag sum is
    positive (a flag of 2 counts as exposures but not as a reach).
    """
    summary = individual_exposure_summary(activity, cookie_ind)
    return summary.where(F.col("reached_rows") > 0).select(
        "individual_id",
        F.col("flag_sum").cast("long").alias("no_of_reaches"),
        days_between(as_of, "last_reached_date").alias("days_since_last_reached"),
    )


# Independent SQL statements (DuckDB dialect) of the exposure queries.
EXPOSURE_COUNT_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """
SELECT individual_id,
       CAST(coalesce(sum(CASE WHEN date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13' THEN is_reached END), 0)
            AS BIGINT) AS no_of_reaches
FROM resolved GROUP BY individual_id
"""

LATEST_REACH_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """
SELECT individual_id, max(date) AS last_reached_date FROM resolved WHERE is_reached = 1 GROUP BY individual_id
"""

DAYS_SINCE_LAST_REACHED_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """
SELECT individual_id, CAST(DATE '2021-09-21' - max(date) AS BIGINT) AS days_since_last_reached
FROM resolved WHERE is_reached = 1 GROUP BY individual_id
"""

INDIVIDUAL_EXPOSURE_FEATURES_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """
SELECT individual_id, CAST(sum(is_reached) AS BIGINT) AS no_of_reaches,
       CAST(DATE '2021-09-21' - max(CASE WHEN is_reached = 1 THEN date END) AS BIGINT) AS days_since_last_reached
FROM resolved GROUP BY individual_id HAVING count_if(is_reached = 1) > 0
"""
