"""Reading the five input tables.

The inputs are households (``demographics``), household membership
(``hh_ind``), purchases (``purchases``), cookie-to-person links
(``cookie_ind``) and online activity (``activity``).  They are stored as one
Parquet dataset each under a base folder, ``<base>/<name>.parquet``.

Reads are lazy: nothing is scanned until a query runs, and Catalyst prunes the
columns and pushes the filters each query needs into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adreach.sources.csv import csv_scan, with_types

INPUT_TABLES = ("demographics", "hh_ind", "purchases", "cookie_ind", "activity")

# Declared schemas of the inputs; money, dates and flags stay text as delivered.
INPUT_SCHEMAS = {
    "demographics": "_c0 bigint, hhid bigint, state string, age_band string, "
    "income_band string, hh_size int, homeowner string",
    "hh_ind": "hhid bigint, individual_id bigint",
    "purchases": "individual_id bigint, date string, transaction_amount string",
    "cookie_ind": "cookie_id string, individual_id bigint",
    "activity": "cookie_id string, date string, is_reached string, received_at timestamp",
    "campaign_holdout": "hhid bigint, holdout string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Session setting naming a catalog database that holds the link tables
# bucketed by their join keys (see ``publish_bucketed_links``).
LINKS_DATABASE_CONF = "spark.adreach.linksDatabase"


# Session setting that makes every job read ``<base>/<name>.csv`` exports when it is ``csv``.
INPUT_FORMAT_CONF = "spark.adreach.inputFormat"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<base_dir>/<name>.parquet``.

    With ``spark.adreach.inputFormat`` set to ``csv`` it is read from
    ``<base_dir>/<name>.csv``, with columns bound by the header.

    When the session sets ``spark.adreach.linksDatabase``, the two link
    tables come from that database's bucketed tables instead.
    """
    database = spark.conf.get(LINKS_DATABASE_CONF, None)
    if database and name in LINK_BUCKET_KEYS:
        return spark.table(f"`{database}`.`{name}`")
    if spark.conf.get(INPUT_FORMAT_CONF, "parquet") == "csv":
        return with_types(csv_scan(spark, f"{base_dir.rstrip('/')}/{name}.csv"), INPUT_SCHEMAS[name])
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Inputs:
    """The five raw input tables of one run."""

    demographics: DataFrame
    hh_ind: DataFrame
    purchases: DataFrame
    cookie_ind: DataFrame
    activity: DataFrame


def load_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    """Lazily bind the five input tables under ``base_dir``."""
    return Inputs(*(read_table(spark, base_dir, name) for name in INPUT_TABLES))


# Link tables and the key most joins use on them.
LINK_BUCKET_KEYS = {"hh_ind": "individual_id", "cookie_ind": "cookie_id"}


def publish_bucketed_links(spark: SparkSession, base_dir: str, database: str, buckets: int,
                           location: str | None = None) -> None:
    """Save the two link tables as catalog tables bucketed and sorted by their join keys.

    Later jobs that join per-person or per-cookie aggregates to the links then
    shuffle only the aggregate side, provided ``spark.sql.shuffle.partitions``
    equals ``buckets``: the bucketed table already sits hash-partitioned on
    the key.  Publish each delivery once, into a database of its own, and
    reuse it across jobs; existing tables are never replaced.  ``location``
    places a new database's tables on a chosen (shared) file system path.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name, key in LINK_BUCKET_KEYS.items():
        (spark.read.parquet(table_path(base_dir, name)).write
         .bucketBy(buckets, key).sortBy(key).saveAsTable(f"`{database}`.`{name}`"))


def load_inputs_with_bucketed_links(spark: SparkSession, base_dir: str, database: str) -> Inputs:
    """The five inputs, with the link tables read from their bucketed catalog tables."""
    return Inputs(
        demographics=spark.read.parquet(table_path(base_dir, "demographics")),
        hh_ind=spark.table(f"`{database}`.`hh_ind`"),
        purchases=spark.read.parquet(table_path(base_dir, "purchases")),
        cookie_ind=spark.table(f"`{database}`.`cookie_ind`"),
        activity=spark.read.parquet(table_path(base_dir, "activity")),
    )
