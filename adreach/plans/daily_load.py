"""Activity kept as a typed table by day of load and event date.

Each load of a day lies in a folder of its own, divided by event date.  So a
job that needs some event dates leaves the others unread, and loading a day
again replaces what that day stored before and nothing else.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.operators.typed import typed_activity

SCHEMA = "cookie_id string, is_reached int, received_at timestamp, load_date date, date date"


def landed_on(activity: DataFrame, day: date) -> DataFrame:
    """The rows that landed on ``day`` (UTC); files that hold only other days stay unread."""
    begin = datetime.combine(day, time(), timezone.utc)
    return activity.where((F.col("received_at") >= F.lit(begin)) & (F.col("received_at") < F.lit(begin + timedelta(days=1))))


def load_activity_day(activity: DataFrame, path: str, day: date) -> None:
    """Store the rows of ``activity`` that landed on ``day`` (UTC); repeats are kept."""
    rows = typed_activity(landed_on(activity, day))
    (rows.select("cookie_id", "is_reached", "received_at", "date").hint("rebalance", F.col("date"))
     .write.mode("overwrite").partitionBy("date").parquet(f"{path}/load_date={day.isoformat()}"))


def read_loaded_activity(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows; filters on ``date`` and ``load_date`` select folders."""
    return spark.read.schema(SCHEMA).parquet(path).select("cookie_id", "date", "is_reached", "received_at", "load_date")
