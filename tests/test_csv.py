"""Delimited text in and out: header binding, empty fields, money text, overwrite."""

from __future__ import annotations

from decimal import Decimal

from adreach.sources.csv import csv_scan, csv_sink


def test_scan_binds_by_header_and_keeps_text(spark, scratch):
    path = scratch / "in.csv"
    # Made-up rows in a column order different from the usual one.
    path.write_text('transaction_amount,individual_id,date\n" 12.50 ",7,2021-09-06\n,8,\n"1,000.00",9,"a""b"\n')
    df = csv_scan(spark, str(path))
    assert df.columns == ["transaction_amount", "individual_id", "date"]
    assert dict(df.dtypes) == {"transaction_amount": "string", "individual_id": "string", "date": "string"}
    rows = sorted(tuple(r) for r in df.select("individual_id", "date", "transaction_amount").collect())
    assert rows[0] == ("7", "2021-09-06", " 12.50 ")
    assert rows[1] == ("8", None, None)
    assert rows[2] == ("9", 'a"b', "1,000.00")


def test_sink_writes_money_text_and_replaces_old_output(spark, scratch):
    out = scratch / "out"
    spark.range(5).write.option("header", True).csv(str(out))
    df = spark.createDataFrame(
        [(1, "NY", 12345678.9, -3.0, None), (2, None, 0.5, 1e-3, 4)],
        "hhid bigint, state string, spend double, refund double, n bigint")
    csv_sink(df, str(out), single_file=True)
    parts = [p for p in out.iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    lines = parts[0].read_text().splitlines()
    assert lines[0] == "hhid|state|spend|refund|n"
    assert sorted(lines[1:]) == ["1|NY|12345678.90|-3.00|", "2||0.50|0.00|4"]
    back = csv_scan(spark, str(out), sep="|").collect()
    assert sorted((r.hhid, r.spend) for r in back) == [("1", "12345678.90"), ("2", "0.50")]
    assert Decimal(back[0].spend) in {Decimal("12345678.90"), Decimal("0.50")}
