"""A small hand-made CSV set run through both feature tables.

The rows are made up for the test: every boundary day of the campaign, a
NULL date, amount and key, an unknown household, a shared cookie, a reach
before the campaign, a date-time, the flags ``1.0`` and ``x``, and unmapped,
NULL and ``NaN`` cookies.  Keys stay text as CSV delivers them.
"""

from __future__ import annotations

from adreach.operators.identity import resolved_activity_count
from adreach.operators.quality import missing_key_count
from adreach.plans.household import feature_detail, household_features
from adreach.settings import DEFAULT_CAMPAIGN
from adreach.sources.csv import csv_scan
from adreach.sources.tables import Inputs

FILES = {
    "demographics": ",hhid,state\n0,1,NY\n1,2,CA\n2,3,\n3,4,TX\n",
    "hh_ind": "hhid,individual_id\n1,10\n1,11\n2,20\n3,30\n9,90\n",
    "purchases": (
        "individual_id,date,transaction_amount\n10,2021-09-05,10.10\n10,2021-09-06,20.20\n"
        "11,2021-09-13,30.30\n11,2021-09-14,40.40\n20,,5.00\n20,2021-09-01,\n90,2021-09-07,99.00\n"
        ",2021-09-07,1.00\n"
    ),
    "cookie_ind": "cookie_id,individual_id\na,10\nb,10\nc,11\nc,30\nd,20\n",
    "activity": (
        "cookie_id,date,is_reached\na,2021-09-05,1\na,2021-09-10,1\nb,2021-09-10 08:30:00,1.0\n"
        "b,2021-09-12,0\nc,2021-09-13,1\nd,2021-09-08,0\nd,2021-09-09,x\nz,2021-09-08,1\n,2021-09-08,1\n"
        "NaN,2021-09-08,1\n"
    ),
}


def _inputs(spark, scratch) -> Inputs:
    frames = {}
    for name, text in FILES.items():
        path = scratch / f"{name}.csv"
        path.write_text(text)
        frames[name] = csv_scan(spark, str(path))
    return Inputs(**frames)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple(str(v) for v in t))


def test_household_features_golden(spark, scratch):
    df = household_features(_inputs(spark, scratch), DEFAULT_CAMPAIGN)
    cols = ["hhid", "state", "no_of_transactions", "transaction_amt_before_campaign",
            "transaction_amt_during_campaign", "no_of_reaches", "days_since_last_reached"]
    assert df.columns == ["hhid", "state"] + cols[2:]
    assert _rows(df, cols) == [
        ("1", "NY", 4, 10.10, 50.50, 3, 8),
        ("2", "CA", 1, 0.0, 0.0, 0, None),
        ("3", None, 0, 0.0, 0.0, 1, 8),
        ("4", "TX", 0, 0.0, 0.0, 0, None),
    ]


def test_feature_detail_golden(spark, scratch):
    df = feature_detail(_inputs(spark, scratch), DEFAULT_CAMPAIGN)
    cols = ["hhid", "state", "transaction_amount", "no_of_transactions", "transaction_amt_before_campaign",
            "transaction_amt_during_campaign", "no_of_reaches", "days_since_last_reached"]
    assert df.columns == cols
    assert _rows(df, cols) == sorted([
        ("1", "NY", "10.10", 4, 30.30, 90.90, 3, 11),
        ("1", "NY", "20.20", 4, 30.30, 90.90, 3, 11),
        ("1", "NY", "30.30", 4, 30.30, 90.90, 1, 8),
        ("1", "NY", "40.40", 4, 30.30, 90.90, 1, 8),
        ("2", "CA", "5.00", 1, 0.0, 0.0, 0, 0),
        ("2", "CA", None, 1, 0.0, 0.0, 0, 0),
        ("3", None, None, 0, 0.0, 0.0, 1, 8),
        ("4", "TX", None, 0, 0.0, 0.0, 0, 0),
    ], key=lambda t: tuple(str(v) for v in t))


def test_golden_counts(spark, scratch):
    inputs = _inputs(spark, scratch)
    assert resolved_activity_count(inputs.activity, inputs.cookie_ind).first().resolved_rows == 8
    report = {(r.table_name, r.key_column): r.missing_count for r in missing_key_count(inputs).collect()}
    assert report == {
        ("demographics", "hhid"): 0, ("hh_ind", "hhid"): 0, ("purchases", "individual_id"): 1,
        ("cookie_ind", "cookie_id"): 0, ("activity", "cookie_id"): 2,
    }


def test_sort_by_key_orders_globally_with_nulls_first(spark):
    from adreach.plans.household import sort_by_key

    # Made-up keys, text as CSV delivers them: text order puts "10" before "2".
    df = spark.createDataFrame([("2",), (None,), ("10",), ("1",)], "hhid string").repartition(3)
    assert [r.hhid for r in sort_by_key(df, "hhid").collect()] == [None, "1", "10", "2"]


def test_run_diff_names_each_changed_feature(spark):
    from adreach.plans.audits import run_diff

    schema = "hhid bigint, a int, b int"
    old = spark.createDataFrame([(1, 1, None), (2, 5, 5), (3, 1, None)], schema)
    new = spark.createDataFrame([(1, 1, 2), (1, 1, 2), (2, 5, 5), (4, None, 0)], schema)
    assert sorted(map(tuple, run_diff(new, old, features=("a", "b")).collect())) == [
        (1, "b", "changed", None, 2.0), (3, "a", "removed", 1.0, None), (4, "b", "added", None, 0.0)]


def test_activity_loaded_again_replaces_its_day(spark, scratch):
    import datetime as dt

    from adreach.plans.daily_load import load_activity_day, read_loaded_activity

    at = lambda day: dt.datetime(2021, 9, day, 12, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([("a", "2021-09-07", "1", at(7)), ("a", "2021-09-07", "1", at(7)), ("b", "2021-09-07", "0", at(8)),
                                  ("c", "bad", "x", at(8))], "cookie_id string, date string, is_reached string, received_at timestamp")
    for day in (7, 8, 7):
        load_activity_day(rows, f"{scratch}/loaded", dt.date(2021, 9, day))
    day7, day8 = dt.date(2021, 9, 7), dt.date(2021, 9, 8)
    stored = [(r.cookie_id, r.date, r.is_reached, r.load_date) for r in read_loaded_activity(spark, f"{scratch}/loaded").collect()]
    assert sorted(stored, key=str) == [("a", day7, 1, day7), ("a", day7, 1, day7), ("b", day7, 0, day8), ("c", None, None, day8)]
