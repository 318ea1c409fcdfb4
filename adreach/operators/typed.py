"""Typing and tidying of the raw input tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.functions.parse import parse_amount, parse_date, parse_flag, parse_unrounded_amount

# Column names Spark gives to blank CSV header cells: _c followed by digits.
UNNAMED_COLUMN = re.compile(r"^_c[0-9]+$")


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns that came from blank header cells (``_c0``, ``_c12``...).

    Only exact ``_c<digits>`` names go; a real column such as ``_country``
    stays.  Rows and the order of the other columns are unchanged.
    """
    return df.select(*[F.col(f"`{c}`") for c in df.columns if not UNNAMED_COLUMN.match(c)])


def _replace_columns(df: DataFrame, parsed: dict) -> DataFrame:
    """Replace the named columns by parsed values, keeping every column's position."""
    return df.select(*[parsed[c].alias(c) if c in parsed else F.col(f"`{c}`") for c in df.columns])


def typed_activity(activity: DataFrame) -> DataFrame:
    """Activity with a DATE event date and an INT reach flag.

    ``cookie_id`` and any other column (such as the arrival time
    ``received_at``) pass through as delivered.
    """
    return _replace_columns(activity, {"date": parse_date("date"), "is_reached": parse_flag("is_reached")})


def typed_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with a DATE purchase date and an exact ``decimal(18,2)`` amount."""
    return _replace_columns(purchases, {"date": parse_date("date"),
                                        "transaction_amount": parse_amount("transaction_amount")})


def summable_purchases(purchases: DataFrame) -> DataFrame:
    """Typed purchases whose amounts are not rounded yet, so that their sums are exact."""
    return _replace_columns(purchases, {"date": parse_date("date"),
                                        "transaction_amount": parse_unrounded_amount("transaction_amount")})


def demographic_columns(demographics: DataFrame) -> list[str]:
    """Household attributes to carry into outputs: all but blank-header columns."""
    return [c for c in demographics.columns if not UNNAMED_COLUMN.match(c)]


def current_demographics(demographics: DataFrame, order_col: str = "_c0") -> DataFrame:
    """One record per household: the last delivered row wins.

    A household delivered more than once keeps the row with the largest
    ``order_col`` (the exporter's row index); ``deliveries`` counts its rows.
    ``max_by`` keeps this a single hash aggregate with a map-side partial
    step, so a household delivered many times never gathers in one task.
    """
    attrs = [c for c in demographic_columns(demographics) if c != "hhid"]
    latest = F.max_by(F.struct(*[F.col(c) for c in attrs]), F.col(order_col))
    return (
        demographics.groupBy("hhid")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("deliveries"))
        .select("hhid", *[F.col(f"_latest.{c}").alias(c) for c in attrs], "deliveries")
    )


# Typed views of the text inputs: ISO dates (time ignored), decimal flags
# truncated toward zero, and exact money with an optional minus sign.
TYPED_INPUTS_CTE_SQL = r"""
typed_purchases AS (
  SELECT individual_id,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(substr(trim(date), 1, 10) AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(transaction_amount), '-?[0-9]+(\.[0-9]+)?')
              THEN try_cast(trim(transaction_amount) AS DECIMAL(18, 2)) END AS transaction_amount,
         CASE WHEN regexp_full_match(trim(transaction_amount), '-?[0-9]+(\.[0-9]+)?')
                   AND try_cast(trim(transaction_amount) AS DECIMAL(18, 2)) IS NOT NULL
              THEN try_cast(trim(transaction_amount) AS DECIMAL(26, 6)) END AS unrounded_amount
  FROM purchases
),
typed_activity AS (
  SELECT cookie_id,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(substr(trim(date), 1, 10) AS DATE) END AS date,
         try_cast(trunc(try_cast(trim(is_reached) AS DECIMAL(38, 6))) AS INTEGER) AS is_reached,
         received_at
  FROM activity
),
resolved AS (
  SELECT c.individual_id, a.cookie_id, a.date, a.is_reached, a.received_at
  FROM typed_activity a JOIN cookie_ind c ON a.cookie_id = c.cookie_id
)"""

# Independent SQL statements (DuckDB dialect) of the typing queries.
TYPED_ACTIVITY_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """
SELECT cookie_id, date, is_reached, received_at FROM typed_activity
"""

TYPED_PURCHASES_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """
SELECT individual_id, date, transaction_amount FROM typed_purchases
"""

DROP_UNNAMED_COLUMNS_SQL = """
SELECT hhid, state, age_band, income_band, hh_size, homeowner FROM demographics
"""

CURRENT_DEMOGRAPHICS_SQL = """
SELECT hhid, state, age_band, income_band, hh_size, homeowner, deliveries
FROM (
  SELECT *, row_number() OVER (PARTITION BY hhid ORDER BY _c0 DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY hhid) AS BIGINT) AS deliveries
  FROM demographics
) WHERE rn = 1
"""
