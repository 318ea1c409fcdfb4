"""SQL over DataFrames.

A statement names its input with a placeholder, ``{df_name}`` by default,
and Spark binds the DataFrame to it; literal values are passed as named
parameters (``:param``).  Nothing is substituted into the text by string
replacement, so a literal or a longer name containing the placeholder's name
is never rewritten, and no session-wide view is created or replaced.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_over_dataframe(spark: SparkSession, df: DataFrame, statement: str,
                       name: str = "df_name", args: dict[str, Any] | None = None) -> DataFrame:
    """Run ``statement`` with ``df`` bound to ``{name}``."""
    return spark.sql(statement, args=args, **{name: df})


# Example statement over the raw activity: rows and exposures per raw flag text.
FLAG_TEXT_PROFILE_SQL = """
SELECT is_reached AS flag_text,
       count(*) AS rows,
       count(DISTINCT cookie_id) AS cookies,
       count_if(received_at >= :since) AS rows_since
FROM {df_name}
GROUP BY is_reached
"""
