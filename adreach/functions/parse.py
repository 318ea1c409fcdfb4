"""Column expressions that turn exported text into typed values.

Every input arrives the way a CSV export delivers it: dates, flags and amounts
are text, with stray spaces, alternative formats and junk mixed in.  These
helpers are plain Spark expressions (no Python UDFs), so they stay inside
whole-stage code generation and never fail a job on a bad value: anything that
does not parse becomes NULL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text: ISO calendar date, optionally followed by a space and a
# wall-clock time, which is ignored.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Accepted money text: optional minus sign, digits, optional fraction.
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# Amounts are exact decimals with cents; sums keep smaller fractions, to twelve decimals, until the end.
AMOUNT_TYPE = "decimal(18,2)"
UNROUNDED_TYPE = "decimal(28,12)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """ISO date text (``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``) to DATE.

    Surrounding spaces are trimmed.  Other layouts (``MM/dd/yyyy``,
    ``yyyyMMdd``), empty text and impossible dates give NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(DATE_TEXT), F.substring(text, 1, 10).try_cast("date"))


def parse_flag(c: Column | str) -> Column:
    """Reach flag text to INT: a decimal number truncated toward zero.

    ``1``, ``1.0`` and ``1.9`` give 1, ``2`` gives 2; ``x``, ``true``, empty
    text and NULL give NULL.
    """
    text = F.trim(_col(c))
    whole = F.regexp_replace(text, r"(?<=[0-9])\.[0-9]*\z", "")
    return F.when(text.rlike(r"^[-+]?\.[0-9]+\z"), 0).otherwise(whole.try_cast("decimal(38,6)").try_cast("int"))


def parse_amount(c: Column | str) -> Column:
    """Money text to an exact ``decimal(18,2)``.

    Only an optional minus sign, digits and an optional fraction are accepted
    after trimming spaces; ``$12.00``, letters and empty text give NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(AMOUNT_TEXT), text.try_cast(AMOUNT_TYPE))


def parse_unrounded_amount(c: Column | str) -> Column:
    """Money text as in ``parse_amount``, with fractions of a cent kept for exact sums."""
    return F.when(parse_amount(c).isNotNull(), F.trim(_col(c)).try_cast(UNROUNDED_TYPE))


def is_missing_key(c: Column | str) -> Column:
    """True when a key is NULL or its trimmed text is ``NaN`` in any case.

    Empty text is a value, not a missing key.  Works for numeric keys too,
    which are compared through their text.
    """
    col = _col(c)
    return col.isNull() | (F.lower(F.trim(col.cast("string"))) == F.lit("nan"))


def is_missing_cookie(c: Column | str) -> Column:
    """True when a cookie is NULL, blank after trimming, or ``NaN`` in any case."""
    col = _col(c)
    text = F.lower(F.trim(col))
    return col.isNull() | (text == F.lit("")) | (text == F.lit("nan"))


def normalize_state(c: Column | str) -> Column:
    """State code trimmed and upper-cased, so ``' ny'`` and ``'NY '`` group together."""
    return F.upper(F.trim(_col(c)))


def in_range(c: Column | str, lower: date | None = None, upper: date | None = None) -> Column:
    """``lower <= c <= upper`` with either bound optional; NULL dates never match."""
    col = _col(c)
    cond = col.isNotNull()
    if lower is not None:
        cond = cond & (col >= F.lit(lower))
    if upper is not None:
        cond = cond & (col <= F.lit(upper))
    return cond


def days_between(later: date | Column, earlier: Column | str) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` as BIGINT.

    Calendar arithmetic on DATE values, so neither the session time zone nor a
    clock change can shift the result.
    """
    end = F.lit(later) if isinstance(later, date) else later
    return F.datediff(end, _col(earlier)).cast("long")


def round_money(c: Column | str) -> Column:
    """Round an exact decimal total half-up to cents and emit it as DOUBLE."""
    return F.round(_col(c), 2).cast("double")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_midnight_after(d: Column | str, days: int) -> Column:
    """The instant ``days`` days after the start of date ``d``, at 00:00 UTC."""
    return F.timestamp_seconds((F.unix_date(_col(d)).cast("long") + days) * 86400)
