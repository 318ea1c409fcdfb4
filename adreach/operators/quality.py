"""Data-quality checks and audits of the raw inputs.

Each check is one distributed aggregate over the table it audits.  Counts that
look at one key reduce the fact table to one row per key (map-side partial
aggregation) before any join, so a hot key such as a kiosk cookie or a heavy
buyer is collapsed early instead of landing whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adreach.functions.parse import (
    is_missing_cookie,
    is_missing_key,
    parse_amount,
    parse_date,
    parse_flag,
    round_money,
    utc_date,
    utc_midnight_after,
)
from adreach.operators.identity import activity_rows_per_cookie
from adreach.operators.typed import TYPED_INPUTS_CTE_SQL, summable_purchases, typed_activity
from adreach.sources.tables import INPUT_SCHEMAS, INPUT_TABLES, Inputs

# The join keys the feature job relies on: (table, key column).
JOIN_KEYS = (
    ("demographics", "hhid"),
    ("hh_ind", "hhid"),
    ("purchases", "individual_id"),
    ("cookie_ind", "cookie_id"),
    ("activity", "cookie_id"),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def missing_key_count(inputs: Inputs) -> DataFrame:
    """Rows with a missing join key, per checked key, next to the table's row count.

    A key is missing when NULL or when its trimmed text is ``NaN`` in any
    letter case; empty text is not missing.
    """
    frames = []
    for table, key in JOIN_KEYS:
        df = getattr(inputs, table)
        frames.append(df.agg(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.count_if(is_missing_key(key)).cast("long").alias("missing_count"),
            F.count(F.lit(1)).cast("long").alias("total_rows"),
        ))
    return _union_all(frames)


def missing_value_count(tables: dict[str, DataFrame], columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows without a value, for any columns of any tables (default: all), next to the table's row count.

    A value is missing as in ``missing_key_count``.  Each table is read once; an
    unknown column fails the run.
    """
    frames = []
    for table, names in (columns or {name: df.columns for name, df in tables.items()}).items():
        counts = tables[table].agg(F.count(F.lit(1)).alias("total"), F.array(*(
            F.count_if(is_missing_key(F.col(f"`{c}`"))) for c in names)).alias("missing"))
        frames.append(counts.select(F.posexplode("missing").alias("at", "missing_count"), "total").select(
            F.lit(table.lower()).alias("table_name"),
            F.get(F.array(*(F.lit(c.lower()) for c in names)), F.col("at")).alias("column_name"),
            "missing_count", F.col("total").alias("total_rows")))
    return _union_all(frames)


@dataclass(frozen=True)
class KeyCheck:
    """Outcome of the missing-key validation: the report and whether it passed."""

    report: DataFrame
    passed: bool
    failures: tuple[tuple[str, str, int], ...]


def validate_join_keys(inputs: Inputs) -> KeyCheck:
    """Run ``missing_key_count`` and fail validation when any key is missing.

    The report is small (one row per key) and is always returned, also when
    validation fails, so callers can publish it before stopping.
    """
    counted = missing_key_count(inputs)
    rows = counted.collect()
    report = counted.sparkSession.createDataFrame(rows, counted.schema)
    failures = tuple((r.table_name, r.key_column, r.missing_count) for r in rows if r.missing_count > 0)
    return KeyCheck(report=report, passed=not failures, failures=failures)


def repeated_rows_report(inputs: Inputs) -> DataFrame:
    """Per input table: rows, distinct rows (NULL equals NULL) and exact repeats."""
    frames = []
    for table in ("demographics", "hh_ind", "purchases", "cookie_ind", "activity"):
        df = getattr(inputs, table)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(groups.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        ))
    return _union_all(frames).withColumn(
        "repeated_rows", (F.col("total_rows") - F.col("distinct_rows")).cast("long"))


def demographics_conflicts(demographics: DataFrame) -> DataFrame:
    """Households delivered more than once, and whether the deliveries disagree."""
    version = F.struct("state", "age_band", "income_band", "hh_size", "homeowner")
    return (
        demographics.groupBy("hhid")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct(version).alias("versions"))
        .where(F.col("deliveries") >= 2)
        .select("hhid", "deliveries", "versions", (F.col("versions") > 1).alias("conflicting"))
    )


def _count_row(df: DataFrame, table: str, issue: str) -> DataFrame:
    return df.agg(F.lit(table).alias("table_name"), F.lit(issue).alias("issue"),
                  F.count(F.lit(1)).cast("long").alias("count"))


def _repeats_row(df: DataFrame, table: str) -> DataFrame:
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.lit(table).alias("table_name"), F.lit("repeated_link").alias("issue"),
                      F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("count"))


def identity_link_audit(inputs: Inputs) -> DataFrame:
    """Six counts describing how clean the two identity link tables are."""
    hh, ck = inputs.hh_ind.select("hhid", "individual_id"), inputs.cookie_ind.select("cookie_id", "individual_id")
    known_households = inputs.demographics.select("hhid").distinct()
    known_people = hh.select("individual_id").distinct()
    multi = (hh.groupBy("individual_id").agg(F.count_distinct("hhid").alias("n"))
             .where(F.col("n") >= 2))
    shared = (ck.groupBy("cookie_id").agg(F.count_distinct("individual_id").alias("n"))
              .where(F.col("n") >= 2))
    return _union_all([
        _repeats_row(hh, "hh_ind"),
        _count_row(hh.join(known_households, "hhid", "left_anti"), "hh_ind", "unknown_household"),
        _count_row(multi, "hh_ind", "multi_household_individual"),
        _repeats_row(ck, "cookie_ind"),
        _count_row(shared, "cookie_ind", "shared_cookie"),
        _count_row(ck.join(known_people, "individual_id", "left_anti"), "cookie_ind", "unknown_individual"),
    ])


def multi_household_individuals(hh_ind: DataFrame) -> DataFrame:
    """People linked to two or more distinct households, with their link rows."""
    return (
        hh_ind.groupBy("individual_id")
        .agg(F.count_distinct("hhid").alias("households"), F.count(F.lit(1)).alias("link_rows"))
        .where(F.col("households") >= 2)
    )


def shared_cookies(cookie_ind: DataFrame, activity: DataFrame) -> DataFrame:
    """Cookies linked to two or more people, with the activity they carry."""
    shared = (
        cookie_ind.groupBy("cookie_id")
        .agg(F.count_distinct("individual_id").alias("individuals"), F.count(F.lit(1)).alias("link_rows"))
        .where(F.col("individuals") >= 2)
    )
    per_cookie = activity_rows_per_cookie(activity)
    return shared.join(per_cookie, "cookie_id", "left").select(
        "cookie_id", "individuals", "link_rows",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("activity_rows"),
    )


def orphan_members(hh_ind: DataFrame, demographics: DataFrame, purchases: DataFrame) -> DataFrame:
    """Membership links naming a household that has no household record."""
    known = demographics.select("hhid").distinct()
    links = (
        hh_ind.join(known, "hhid", "left_anti")
        .groupBy("hhid", "individual_id")
        .agg(F.count(F.lit(1)).alias("link_rows"))
    )
    bought = (purchases.where(F.col("individual_id").isNotNull())
              .groupBy("individual_id").agg(F.count(F.lit(1)).alias("purchase_rows")))
    return links.join(bought, "individual_id", "left").select(
        "hhid", "individual_id", "link_rows",
        F.coalesce(F.col("purchase_rows"), F.lit(0)).cast("long").alias("purchase_rows"),
    )


def orphan_purchases(purchases: DataFrame, hh_ind: DataFrame) -> DataFrame:
    """Purchases no household can claim: NULL buyers or buyers in no membership link.

    Purchases are first reduced to one row per buyer, then anti-joined with
    the distinct linked people, so a heavy buyer never skews the join.
    """
    per_buyer = summable_purchases(purchases).groupBy("individual_id").agg(
        F.count(F.lit(1)).alias("purchase_rows"), F.sum("transaction_amount").alias("spend"))
    linked = hh_ind.select("individual_id").distinct()
    return per_buyer.join(linked, "individual_id", "left_anti").select(
        "individual_id", "purchase_rows", round_money("spend").alias("spend"))


def unlinked_activity_cookies(activity: DataFrame, cookie_ind: DataFrame) -> DataFrame:
    """Activity whose cookie is NULL or links to no person, per cookie text."""
    per_cookie = typed_activity(activity).groupBy("cookie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_reached") == 1).alias("reached_rows"))
    linked = cookie_ind.select("cookie_id").distinct()
    return per_cookie.join(linked, "cookie_id", "left_anti").select(
        "cookie_id", F.col("rows").cast("long"), F.col("reached_rows").cast("long"))


def top_active_cookies(activity: DataFrame, cookie_ind: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` cookies with the most activity rows, ties by cookie text.

    A distributed top-k: per-cookie counts, then a bounded ``k``-row take
    per partition merged into one list; only those ``k`` rows are ranked.
    """
    top = activity_rows_per_cookie(activity).orderBy(F.desc("rows"), F.asc("cookie_id")).limit(k)
    linked = cookie_ind.select("cookie_id").distinct().withColumn("linked", F.lit(True))
    ranked = top.join(linked, "cookie_id", "left").select(
        "cookie_id", "rows", F.coalesce(F.col("linked"), F.lit(False)).alias("linked"))
    order = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("cookie_id")))
    return ranked.select("cookie_id", "rows", order.cast("int").alias("rank"), "linked")


def late_activity_report(activity: DataFrame) -> DataFrame:
    """Per parsed event date: rows, rows landing after the event day, worst lateness."""
    typed = typed_activity(activity).where(F.col("date").isNotNull())
    late = F.col("received_at") >= utc_midnight_after("date", 1)
    return typed.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.datediff(utc_date("received_at"), F.col("date"))).cast("int").alias("max_lateness_days"),
    )


def activity_quality(activity: DataFrame) -> DataFrame:
    """Activity with its typed values and the first failed check, if any.

    Checks in order: ``missing_cookie`` (NULL, blank or ``NaN`` cookie),
    ``bad_date`` (date does not parse), ``bad_flag`` (flag is not 0 or 1).
    """
    flag, day = parse_flag("is_reached"), parse_date("date")
    reason = (
        F.when(is_missing_cookie("cookie_id"), F.lit("missing_cookie"))
        .when(day.isNull(), F.lit("bad_date"))
        .when(flag.isNull() | ~flag.isin(0, 1), F.lit("bad_flag"))
    )
    return activity.select(
        "cookie_id", "date", "is_reached", "received_at",
        day.alias("typed_date"), flag.alias("typed_flag"), reason.alias("reason"),
    )


def activity_quarantine(activity: DataFrame) -> DataFrame:
    """Activity rows that fail validation, as delivered, with the reason."""
    return activity_quality(activity).where(F.col("reason").isNotNull()).select(
        "cookie_id", "date", "is_reached", "received_at", "reason")


def activity_clean(activity: DataFrame) -> DataFrame:
    """Activity rows that pass validation, typed."""
    return activity_quality(activity).where(F.col("reason").isNull()).select(
        "cookie_id", F.col("typed_date").alias("date"), F.col("typed_flag").alias("is_reached"), "received_at")


def purchases_quality(purchases: DataFrame) -> DataFrame:
    """Purchases with typed values and the first failed check, if any.

    Checks in order: ``missing_buyer``, ``bad_date``, ``bad_amount``.
    """
    day, amount = parse_date("date"), parse_amount("transaction_amount")
    reason = (
        F.when(F.col("individual_id").isNull(), F.lit("missing_buyer"))
        .when(day.isNull(), F.lit("bad_date"))
        .when(amount.isNull(), F.lit("bad_amount"))
    )
    return purchases.select(
        "individual_id", "date", "transaction_amount",
        day.alias("typed_date"), amount.alias("typed_amount"), reason.alias("reason"),
    )


def purchases_quarantine(purchases: DataFrame) -> DataFrame:
    """Purchase rows that fail validation, as delivered, with the reason."""
    return purchases_quality(purchases).where(F.col("reason").isNotNull()).select(
        "individual_id", "date", "transaction_amount", "reason")


def purchases_clean(purchases: DataFrame) -> DataFrame:
    """Purchase rows that pass validation, typed."""
    return purchases_quality(purchases).where(F.col("reason").isNull()).select(
        "individual_id", F.col("typed_date").alias("date"), F.col("typed_amount").alias("transaction_amount"))


def write_validated(checked: DataFrame, path: str, clean_columns: list, quarantine_columns: list
                    ) -> tuple[DataFrame, DataFrame]:
    """Write validated rows once, split into ``outcome=clean`` and ``outcome=quarantine``.

    One pass over the input writes both tables as partitions of one Parquet
    dataset, so every input row lands in exactly one of them.  ``path`` must
    not exist yet; nothing already there is replaced.  Returns the
    clean table (``clean_columns``) and the quarantine table
    (``quarantine_columns``), read back lazily.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    spark = checked.sparkSession
    table = spark.read.parquet(path)
    return (table.where(F.col("outcome") == "clean").select(*clean_columns),
            table.where(F.col("outcome") == "quarantine").select(*quarantine_columns))


def split_activity(activity: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed clean activity and quarantined activity with reasons, written in one pass."""
    return write_validated(
        activity_quality(activity), path,
        ["cookie_id", F.col("typed_date").alias("date"), F.col("typed_flag").alias("is_reached"), "received_at"],
        ["cookie_id", "date", "is_reached", "received_at", "reason"])


def split_purchases(purchases: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed clean purchases and quarantined purchases with reasons, written in one pass."""
    return write_validated(
        purchases_quality(purchases), path,
        ["individual_id", F.col("typed_date").alias("date"), F.col("typed_amount").alias("transaction_amount")],
        ["individual_id", "date", "transaction_amount", "reason"])


# Independent SQL statements (DuckDB dialect) of the quality queries.
MISSING_VALUE_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count(CASE WHEN {column} IS NULL OR lower(trim(CAST({column} AS VARCHAR))) = 'nan' THEN 1 END) AS BIGINT) AS missing_count FROM {table}"
    for table in INPUT_TABLES for column in (c.split(" ")[0] for c in INPUT_SCHEMAS[table].split(", ")))

MISSING_KEY_COUNT_SQL = """
SELECT 'demographics' AS table_name, 'hhid' AS key_column,
       CAST(count_if(hhid IS NULL OR lower(trim(CAST(hhid AS VARCHAR))) = 'nan') AS BIGINT) AS missing_count,
       CAST(count(*) AS BIGINT) AS total_rows FROM demographics
UNION ALL
SELECT 'hh_ind', 'hhid', CAST(count_if(hhid IS NULL OR lower(trim(CAST(hhid AS VARCHAR))) = 'nan') AS BIGINT),
       CAST(count(*) AS BIGINT) FROM hh_ind
UNION ALL
SELECT 'purchases', 'individual_id',
       CAST(count_if(individual_id IS NULL OR lower(trim(CAST(individual_id AS VARCHAR))) = 'nan') AS BIGINT),
       CAST(count(*) AS BIGINT) FROM purchases
UNION ALL
SELECT 'cookie_ind', 'cookie_id', CAST(count_if(cookie_id IS NULL OR lower(trim(cookie_id)) = 'nan') AS BIGINT),
       CAST(count(*) AS BIGINT) FROM cookie_ind
UNION ALL
SELECT 'activity', 'cookie_id', CAST(count_if(cookie_id IS NULL OR lower(trim(cookie_id)) = 'nan') AS BIGINT),
       CAST(count(*) AS BIGINT) FROM activity
"""

REPEATED_ROWS_REPORT_SQL = """
WITH counts AS (
  SELECT 'demographics' AS table_name, (SELECT count(*) FROM demographics) AS total_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM demographics)) AS distinct_rows
  UNION ALL SELECT 'hh_ind', (SELECT count(*) FROM hh_ind), (SELECT count(*) FROM (SELECT DISTINCT * FROM hh_ind))
  UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases),
                   (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases))
  UNION ALL SELECT 'cookie_ind', (SELECT count(*) FROM cookie_ind),
                   (SELECT count(*) FROM (SELECT DISTINCT * FROM cookie_ind))
  UNION ALL SELECT 'activity', (SELECT count(*) FROM activity),
                   (SELECT count(*) FROM (SELECT DISTINCT * FROM activity))
)
SELECT table_name, CAST(total_rows AS BIGINT) AS total_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(total_rows - distinct_rows AS BIGINT) AS repeated_rows
FROM counts
"""

DEMOGRAPHICS_CONFLICTS_SQL = """
WITH d AS (SELECT hhid, count(*) AS deliveries FROM demographics GROUP BY hhid HAVING count(*) >= 2),
v AS (
  SELECT hhid, count(*) AS versions
  FROM (SELECT DISTINCT hhid, state, age_band, income_band, hh_size, homeowner FROM demographics)
  GROUP BY hhid
)
SELECT d.hhid, CAST(d.deliveries AS BIGINT) AS deliveries, CAST(v.versions AS BIGINT) AS versions,
       v.versions > 1 AS conflicting
FROM d JOIN v ON d.hhid = v.hhid
"""

IDENTITY_LINK_AUDIT_SQL = """
SELECT 'hh_ind' AS table_name, 'repeated_link' AS issue,
       CAST((SELECT count(*) FROM hh_ind) - (SELECT count(*) FROM (SELECT DISTINCT hhid, individual_id FROM hh_ind))
            AS BIGINT) AS count
UNION ALL
SELECT 'hh_ind', 'unknown_household',
       CAST((SELECT count(*) FROM hh_ind WHERE hhid NOT IN (SELECT hhid FROM demographics)) AS BIGINT)
UNION ALL
SELECT 'hh_ind', 'multi_household_individual',
       CAST((SELECT count(*) FROM (SELECT individual_id FROM hh_ind GROUP BY individual_id
                                   HAVING count(DISTINCT hhid) >= 2)) AS BIGINT)
UNION ALL
SELECT 'cookie_ind', 'repeated_link',
       CAST((SELECT count(*) FROM cookie_ind)
            - (SELECT count(*) FROM (SELECT DISTINCT cookie_id, individual_id FROM cookie_ind)) AS BIGINT)
UNION ALL
SELECT 'cookie_ind', 'shared_cookie',
       CAST((SELECT count(*) FROM (SELECT cookie_id FROM cookie_ind GROUP BY cookie_id
                                   HAVING count(DISTINCT individual_id) >= 2)) AS BIGINT)
UNION ALL
SELECT 'cookie_ind', 'unknown_individual',
       CAST((SELECT count(*) FROM cookie_ind WHERE individual_id NOT IN (SELECT individual_id FROM hh_ind)) AS BIGINT)
"""

MULTI_HOUSEHOLD_INDIVIDUALS_SQL = """
SELECT individual_id, CAST(count(DISTINCT hhid) AS BIGINT) AS households, CAST(count(*) AS BIGINT) AS link_rows
FROM hh_ind GROUP BY individual_id HAVING count(DISTINCT hhid) >= 2
"""

SHARED_COOKIES_SQL = """
WITH s AS (
  SELECT cookie_id, count(DISTINCT individual_id) AS individuals, count(*) AS link_rows
  FROM cookie_ind GROUP BY cookie_id HAVING count(DISTINCT individual_id) >= 2
),
a AS (SELECT cookie_id, count(*) AS n FROM activity WHERE cookie_id IS NOT NULL GROUP BY cookie_id)
SELECT s.cookie_id, CAST(s.individuals AS BIGINT) AS individuals, CAST(s.link_rows AS BIGINT) AS link_rows,
       CAST(coalesce(a.n, 0) AS BIGINT) AS activity_rows
FROM s LEFT JOIN a ON s.cookie_id = a.cookie_id
"""

ORPHAN_MEMBERS_SQL = """
WITH l AS (
  SELECT hhid, individual_id, count(*) AS link_rows FROM hh_ind
  WHERE hhid NOT IN (SELECT hhid FROM demographics) GROUP BY hhid, individual_id
),
p AS (SELECT individual_id, count(*) AS n FROM purchases WHERE individual_id IS NOT NULL GROUP BY individual_id)
SELECT l.hhid, l.individual_id, CAST(l.link_rows AS BIGINT) AS link_rows, CAST(coalesce(p.n, 0) AS BIGINT) AS purchase_rows
FROM l LEFT JOIN p ON l.individual_id = p.individual_id
"""

ORPHAN_PURCHASES_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """
SELECT individual_id, CAST(count(*) AS BIGINT) AS purchase_rows,
       CAST(round(sum(unrounded_amount), 2) AS DOUBLE) AS spend
FROM typed_purchases
WHERE individual_id IS NULL OR individual_id NOT IN (SELECT individual_id FROM hh_ind)
GROUP BY individual_id
"""

UNLINKED_ACTIVITY_COOKIES_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """
SELECT cookie_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN is_reached = 1 THEN 1 END) AS BIGINT) AS reached_rows
FROM typed_activity
WHERE cookie_id IS NULL OR cookie_id NOT IN (SELECT cookie_id FROM cookie_ind)
GROUP BY cookie_id
"""

TOP_ACTIVE_COOKIES_SQL = """
WITH c AS (SELECT cookie_id, count(*) AS rows FROM activity WHERE cookie_id IS NOT NULL GROUP BY cookie_id),
r AS (SELECT cookie_id, rows, row_number() OVER (ORDER BY rows DESC, cookie_id ASC) AS rank FROM c)
SELECT cookie_id, CAST(rows AS BIGINT) AS rows, CAST(rank AS INTEGER) AS rank,
       cookie_id IN (SELECT cookie_id FROM cookie_ind) AS linked
FROM r WHERE rank <= 100
"""

LATE_ACTIVITY_REPORT_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """
SELECT date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(epoch(received_at) >= ((date - DATE '1970-01-01') + 1) * 86400) AS BIGINT) AS late_rows,
       CAST(max(CAST(floor(epoch(received_at) / 86400) AS BIGINT) - (date - DATE '1970-01-01')) AS INTEGER)
         AS max_lateness_days
FROM typed_activity WHERE date IS NOT NULL GROUP BY date
"""

ACTIVITY_QUARANTINE_SQL = r"""
SELECT * FROM (
  SELECT cookie_id, date, is_reached, received_at,
         CASE WHEN cookie_id IS NULL OR lower(trim(cookie_id)) IN ('', 'nan') THEN 'missing_cookie'
              WHEN NOT coalesce(regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'),
                                false)
                   OR try_cast(substr(trim(date), 1, 10) AS DATE) IS NULL THEN 'bad_date'
              WHEN coalesce(try_cast(trunc(try_cast(trim(is_reached) AS DECIMAL(38, 6))) AS INTEGER), -1)
                   NOT IN (0, 1) THEN 'bad_flag' END AS reason
  FROM activity
) WHERE reason IS NOT NULL
"""

PURCHASES_QUARANTINE_SQL = r"""
SELECT * FROM (
  SELECT individual_id, date, transaction_amount,
         CASE WHEN individual_id IS NULL THEN 'missing_buyer'
              WHEN NOT coalesce(regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'),
                                false)
                   OR try_cast(substr(trim(date), 1, 10) AS DATE) IS NULL THEN 'bad_date'
              WHEN NOT coalesce(regexp_full_match(trim(transaction_amount), '-?[0-9]+(\.[0-9]+)?'), false)
                   OR try_cast(trim(transaction_amount) AS DECIMAL(18, 2)) IS NULL THEN 'bad_amount' END AS reason
  FROM purchases
) WHERE reason IS NOT NULL
"""
