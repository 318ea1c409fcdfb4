"""Validation splits every input row into exactly one of clean or quarantined."""

from __future__ import annotations

import pytest

from adreach.operators.quality import split_activity, split_purchases
from adreach.sources.tables import load_inputs


@pytest.mark.parametrize("table", ["activity", "purchases"])
def test_every_row_lands_once(spark, data_dir, scratch, table):
    inputs = load_inputs(spark, str(data_dir / "odd"))
    source = getattr(inputs, table)
    split = split_activity if table == "activity" else split_purchases
    clean, quarantined = split(source, str(scratch / table))
    assert clean.count() + quarantined.count() == source.count()
    if table == "activity":
        assert dict(clean.dtypes)["is_reached"] == "int"
        assert clean.where("is_reached NOT IN (0, 1) OR date IS NULL OR cookie_id IS NULL").count() == 0
    else:
        assert dict(clean.dtypes)["transaction_amount"] == "decimal(18,2)"
        assert clean.where("individual_id IS NULL OR date IS NULL OR transaction_amount IS NULL").count() == 0
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"missing_cookie", "bad_date", "bad_flag", "missing_buyer", "bad_amount"}
