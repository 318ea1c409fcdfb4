"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("demographics", "hh_ind", "purchases", "cookie_ind", "activity", "campaign_holdout")


def duckdb_rows(sql: str, base_dir: Path) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        if not (Path(base_dir) / f"{name}.parquet").exists():
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(df, sql: str, base_dir: Path, digits: int = 2) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows, by column name."""
    cols, expected = duckdb_rows(sql, base_dir)
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    got = [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]
    want = [tuple(_norm(v, digits) for v in row) for row in expected]
    got_c, want_c = Counter(got), Counter(want)
    if got_c != want_c:
        extra = list((got_c - want_c).items())[:5]
        missing = list((want_c - got_c).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )
    return len(got)
