"""The identity chain: cookie -> individual -> household.

Both link tables are used as delivered: nothing is deduplicated, so a repeated
link, a person in two households or a cookie shared by two people each
multiplies the rows it touches.  That is the documented crediting rule, and
every feature built on these joins inherits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.operators.skew import hot_keys, salted_join
from adreach.operators.typed import (
    TYPED_INPUTS_CTE_SQL,
    demographic_columns,
    typed_activity,
    typed_purchases,
)
from adreach.session import save


def keep_unmatched_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` that stays parallel when a key of ``right`` is hot.

    Written as an inner join plus the left rows without a match.  The inner
    join splits hot keys of ``right`` over buckets (``salted_join``); the
    unmatched rows are found against the distinct right keys, which a
    map-side partial aggregate shrinks to one row per key before any
    shuffle.  ``left`` is read twice, so callers pass a cheap or
    materialized ``left``.
    """
    right_cols = [c for c in right.columns if c != key]
    right_keyed = right.where(F.col(key).isNotNull())
    matched = salted_join(right_keyed, left, key, hot_keys(right_keyed, key))
    right_keys = right_keyed.select(key).distinct()
    alone = left.where(F.col(key).isNull())  # kept out of the join, where NULLs would meet in one task
    unmatched = left.where(F.col(key).isNotNull()).join(right_keys, key, "left_anti").unionByName(alone).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    )
    cols = [key] + [c for c in left.columns if c != key] + right_cols
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def household_members(demographics: DataFrame, hh_ind: DataFrame) -> DataFrame:
    """Household records expanded to their member links.

    A household without links keeps one row with a NULL ``individual_id``;
    links naming an unknown household drop out.  Repeated household rows and
    repeated links each multiply rows.
    """
    attrs = demographic_columns(demographics)
    links = hh_ind.select("hhid", "individual_id")
    return keep_unmatched_left_join(demographics.select(*attrs), links, "hhid").select(*attrs, "individual_id")


def member_purchases(demographics: DataFrame, hh_ind: DataFrame, purchases: DataFrame) -> DataFrame:
    """Member rows with each member's typed purchases attached.

    Members without purchases (or without a member at all) keep one row with
    NULL date and amount.  Purchases of NULL or unknown buyers drop out.
    The member rows are stored once, since the join reads them several times.
    """
    members = save(household_members(demographics, hh_ind), "members")
    bought = typed_purchases(purchases).where(F.col("individual_id").isNotNull())
    joined = keep_unmatched_left_join(members, bought, "individual_id")
    return joined.select(*members.columns, "date", "transaction_amount")


def resolved_activity(activity: DataFrame, cookie_ind: DataFrame) -> DataFrame:
    """Activity credited to every person linked to its cookie.

    Matching is exact text (case and spaces count, ``NaN`` is ordinary text);
    NULL cookies match nothing and unlinked cookies drop out.  A hot cookie
    (a shared kiosk) is spread over several tasks by a salted join.
    """
    typed = typed_activity(activity).where(F.col("cookie_id").isNotNull())
    links = cookie_ind.select("cookie_id", "individual_id")
    return salted_join(typed, links, "cookie_id", hot_keys(activity, "cookie_id")).select(
        "individual_id", "cookie_id", "date", "is_reached", "received_at"
    )


def activity_rows_per_cookie(activity: DataFrame) -> DataFrame:
    """Activity rows per non-NULL cookie text, pre-aggregated before any join."""
    return (
        activity.where(F.col("cookie_id").isNotNull())
        .groupBy("cookie_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def resolved_activity_count(activity: DataFrame, cookie_ind: DataFrame) -> DataFrame:
    """Number of resolved activity rows, as a one-row table.

    Counted as sum over link rows of the cookie's activity rows, so the
    activity table is reduced to one row per cookie before it meets the links.
    """
    per_cookie = activity_rows_per_cookie(activity)
    return (
        per_cookie.join(cookie_ind.select("cookie_id"), "cookie_id", "inner")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("resolved_rows"))
    )


def reached_activity(activity: DataFrame, cookie_ind: DataFrame) -> DataFrame:
    """Exposure rows: individual and parsed date of resolved rows whose flag is exactly 1."""
    return (
        resolved_activity(activity, cookie_ind)
        .where(F.col("is_reached") == 1)
        .select("individual_id", "date")
    )


# Independent SQL statements (DuckDB dialect) of the identity queries.
HOUSEHOLD_MEMBERS_SQL = """
SELECT d.hhid, d.state, d.age_band, d.income_band, d.hh_size, d.homeowner, h.individual_id
FROM demographics d LEFT JOIN hh_ind h ON d.hhid = h.hhid
"""

MEMBER_PURCHASES_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """,
members AS (
  SELECT d.hhid, d.state, d.age_band, d.income_band, d.hh_size, d.homeowner, h.individual_id
  FROM demographics d LEFT JOIN hh_ind h ON d.hhid = h.hhid
)
SELECT m.*, p.date, p.transaction_amount
FROM members m LEFT JOIN typed_purchases p ON m.individual_id = p.individual_id
"""

RESOLVED_ACTIVITY_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """
SELECT individual_id, cookie_id, date, is_reached, received_at FROM resolved
"""

RESOLVED_ACTIVITY_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS resolved_rows
FROM activity a JOIN cookie_ind c ON a.cookie_id = c.cookie_id
"""

REACHED_ACTIVITY_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """
SELECT individual_id, date FROM resolved WHERE is_reached = 1
"""
