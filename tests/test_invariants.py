"""Properties that must hold whatever the data: windows, time zones, parsing."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from adreach.functions.parse import parse_amount, parse_date, parse_flag
from adreach.operators.quality import late_activity_report
from adreach.operators.sql import sql_over_dataframe
from adreach.plans.household import household_features
from adreach.settings import DEFAULT_CAMPAIGN
from adreach.sources.tables import load_inputs

DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")
AMOUNT_RE = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _python_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DATE_RE.fullmatch(t):
        return None
    try:
        return dt.date.fromisoformat(t[:10])
    except ValueError:
        return None


def _python_amount(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not AMOUNT_RE.fullmatch(t):
        return None
    value = Decimal(t).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    return value if abs(value) < Decimal(10) ** 16 else None


def _python_flag(text):
    if text is None:
        return None
    try:
        value = Decimal(text.strip(" "))
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    truncated = int(value)
    return truncated if -(2 ** 31) <= truncated < 2 ** 31 else None


date_texts = st.one_of(
    st.none(),
    st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.tuples(st.integers(1000, 9999), st.integers(0, 19), st.integers(0, 39), st.booleans()).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}" + (" 12:34:56" if t[3] else "")),
    st.text(alphabet="0123456789-/: T", max_size=20),
)
amount_texts = st.one_of(
    st.none(),
    st.decimals(min_value=-10 ** 6, max_value=10 ** 6, places=3, allow_nan=False).map(str),
    st.text(alphabet="0123456789.-$ ,e", max_size=12),
)
flag_texts = st.one_of(st.none(), st.sampled_from(["1", "0", "1.0", "0.0", "2", "x", "true", "", " 1 ", "-0.5"]),
                       st.text(alphabet="0123456789.- ", max_size=8))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(date_texts, amount_texts, flag_texts), min_size=1, max_size=60))
def test_parsers_match_plain_python(spark, rows):
    df = spark.createDataFrame(rows, "d string, a string, f string")
    got = df.select(parse_date("d").alias("d"), parse_amount("a").alias("a"), parse_flag("f").alias("f")).collect()
    for (d, a, f), row in zip(rows, got):
        assert row.d == _python_date(d), d
        assert row.a == _python_amount(a), a
        assert row.f == _python_flag(f), f


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    inputs = load_inputs(spark, str(data_dir / "odd"))
    results = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            features = sorted(map(tuple, household_features(inputs, DEFAULT_CAMPAIGN).collect()),
                              key=lambda t: tuple(str(v) for v in t))
            late = sorted(map(tuple, late_activity_report(inputs.activity).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        results.append((features, late))
    assert results[0] == results[1] == results[2]


def test_sql_binding_never_rewrites_literals(spark):
    # Made-up rows whose text contains the placeholder's name.
    df = spark.createDataFrame([("df_name",), ("df_name_x",), ("other",)], "v string")
    out = sql_over_dataframe(spark, df, "SELECT v FROM {df_name} WHERE v LIKE 'df_name%' AND v != :skip",
                             args={"skip": "df_name_x"})
    assert [r.v for r in out.collect()] == ["df_name"]
