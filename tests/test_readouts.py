"""Campaign read-outs over made-up households, with every result worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from adreach.plans import audits, people, reports
from adreach.settings import DEFAULT_CAMPAIGN
from adreach.sources.tables import INPUT_SCHEMAS

from made_up import PEOPLE, day, made_up_inputs


def _sep(d: int) -> dt.date:
    return dt.date(2021, 9, d)


def test_conversions_by_hand(spark):
    inputs = made_up_inputs(spark, **PEOPLE, activity=[
        ("a", day(7), "0"), ("a", day(8), "1"), ("a", day(10), "1"), ("b", day(6), "1"), ("s", day(13), "1"), ("e", day(6), "1.0"),
        ("c", day(14), "1"), ("d", day(9), "2")], purchases=[
        (11, day(7), "1"), (11, day(15), "1"), (12, day(14), "1"), (16, day(13), "x"), (17, None, "1")])
    found = {tuple(r) for r in reports.campaign_conversions(inputs, DEFAULT_CAMPAIGN).collect()}
    # Household 1 buys on the last day that counts, 2 a day too late, 5 on the day it saw the ad; 3 saw it after the campaign and 4 never.
    assert found == {(1, _sep(8), _sep(15), 7, True), (2, _sep(6), None, None, False), (5, _sep(13), _sep(13), 0, True), (6, _sep(6), None, None, False)}


def test_last_touch_by_hand(spark):
    inputs = made_up_inputs(spark, **PEOPLE, activity=[("a", day(20, 8), "1"), ("a", day(8), "1"), ("s", day(10), "1"), ("c", day(6), "0")], purchases=[
        (11, day(7), "5"), (11, day(8), "1.50"), (11, day(14), "9"), (15, day(9), "2"), (16, day(13), "x"), (13, day(6), "3"), (19, day(7), "4"), (None, day(7), "4")])
    found = sorted((tuple(r) for r in reports.last_touch_attribution(inputs, DEFAULT_CAMPAIGN).collect()), key=str)
    # The link of household 1 is delivered twice, and so are its purchases.
    assert found == sorted([
        *[(1, 11, _sep(7), Decimal("5.00"), dt.date(2021, 8, 20), 18)] * 2, *[(1, 11, _sep(8), Decimal("1.50"), _sep(8), 0)] * 2,
        (3, 13, _sep(6), Decimal("3.00"), None, None), (5, 15, _sep(9), Decimal("2.00"), None, None), (5, 16, _sep(13), None, _sep(10), 3)], key=str)


def test_adstock_by_hand(spark):
    inputs = made_up_inputs(spark, **PEOPLE, activity=[("a", day(6), "1"), ("a", day(8), "2"), ("a", day(14), "1"), ("b", day(7), "0"), ("s", day(13), "1")])
    found = {(r.hhid, r.date.day): (r.exposures, r.adstock) for r in reports.household_adstock(inputs, DEFAULT_CAMPAIGN).collect()}
    # Cookie a is linked twice to a person who is linked twice to household 1: four times each flag.  Both members of 5 own cookie s.
    stock = {(1, 6): (4, 4.0), (1, 7): (0, 2.0), (1, 8): (8, 9.0)} | {(1, d): (0, 9.0 / 2 ** (d - 8)) for d in range(9, 22)}
    stock |= {(5, d): (0, 0.0) for d in range(6, 13)} | {(5, 13): (2, 2.0)} | {(5, d): (0, 2.0 / 2 ** (d - 13)) for d in range(14, 22)}
    assert found == stock


def test_spend_reconciliation_by_hand(spark):
    tables = PEOPLE | {"hh_ind": [*PEOPLE["hh_ind"], (2, 15)]}
    inputs = made_up_inputs(spark, **tables, purchases=[
        (11, day(7), "4.005"), (11, day(7), "4.005"), (None, day(8), "1"), (15, day(9), "10"), (19, day(9), "3"), (12, day(10), "x"), (11, day(20), "100")])
    found = {r.item: (r.purchases, str(r.amount)) for r in audits.campaign_spend_reconciliation(inputs, DEFAULT_CAMPAIGN).collect()}
    assert found == {
        "distinct_purchases": (5, "18.01"), "repeated_purchases": (1, "4.01"), "unplaced": (-2, "-4.00"),
        "further_households": (1, "10.00"),  # person 15 also lives in household 2
        "repeated_links": (2, "8.01"),  # person 11 is linked twice
        "repeated_households": (1, "10.00"),  # household 5 is delivered twice
        "household_features": (8, "46.02")}


def test_holdout_lift_by_hand(spark):
    holdout = spark.createDataFrame([(1, "N"), (2, " n"), (3, "Y"), (4, "y "), (5, None), (77, "Y")], INPUT_SCHEMAS["campaign_holdout"])
    inputs = made_up_inputs(spark, **PEOPLE, activity=[("c", day(6), "1")], purchases=[(11, day(7), "2"), (12, day(7), "2"), (13, day(7), "1"), (15, day(7), "50")])
    found = {r.metric: tuple(r)[1:] for r in reports.campaign_holdout_lift(inputs, holdout, DEFAULT_CAMPAIGN).collect()}
    # Spend is 4 (a link delivered twice) and 2 among the targeted, 1 and 0 among the held out.
    assert found["spend"] == pytest.approx((2, 2, 3.0, 0.5, 2.5, 5.0, math.sqrt(2 / 2 + 0.5 / 2)))
    assert found["buyers"] == pytest.approx((2, 2, 1.0, 0.5, 0.5, 1.0, 0.5))
    assert found["reached"] == pytest.approx((2, 2, 0.0, 0.5, -0.5, -1.0, 0.5))


def test_unlinked_cookies_find_their_owners_by_hand(spark):
    inputs = made_up_inputs(spark, **PEOPLE, activity=[
        (" A", day(7), "1"), (" A", day(20), "1"), ("S", day(7), "1"), ("a", day(7), "1"), ("zz", day(7), "1"), ("", day(7), "1"), (None, day(7), "1")])
    found = {tuple(r) for r in people.unlinked_cookie_matches(inputs.activity, inputs.cookie_ind, DEFAULT_CAMPAIGN).collect()}
    assert found == {(" A", "a", 11, 2, 1), ("S", "s", 15, 1, 1), ("S", "s", 16, 1, 1)}
