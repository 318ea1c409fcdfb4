"""A few made-up households and their tables, small enough to work results out by hand."""

from __future__ import annotations

import datetime as dt

from adreach.sources.tables import INPUT_SCHEMAS, INPUT_TABLES, Inputs

day = lambda d, month=9: f"2021-{month:02d}-{d:02d}"


def made_up_inputs(spark, **rows) -> Inputs:
    """Made-up tables; those not named are empty."""
    demographics = [(i, h, state, None, None, None, None) for i, (h, state) in enumerate(rows.get("demographics", []))]
    activity = [(*r, dt.datetime(2021, 9, 7)) for r in rows.get("activity", [])]
    tables = {**rows, "demographics": demographics, "activity": activity}
    return Inputs(*(spark.createDataFrame(tables.get(name, []), INPUT_SCHEMAS[name]) for name in INPUT_TABLES))


# Households 1 to 4 with one member each (11 to 14) and a cookie each (a to d); 5 has two members and the shared cookie s; 6 is delivered under two states.
PEOPLE = {
    "demographics": [(1, "NY"), (2, " ny"), (3, "CA"), (4, None), (5, "CA"), (5, "CA"), (6, "TX"), (6, "CA")],
    "hh_ind": [(1, 11), (2, 12), (3, 13), (4, 14), (5, 15), (5, 16), (6, 17), (9, 19), (1, 11)],
    "cookie_ind": [("a", 11), ("b", 12), ("c", 13), ("d", 14), ("s", 15), ("s", 16), ("e", 17), ("a", 11)],
}
