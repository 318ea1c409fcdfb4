"""The command line: exports, exit codes and replaced output."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from adreach import cli

from test_golden import FILES


def test_detail_export_and_key_validation(spark, scratch, capsys):
    for name, text in FILES.items():
        (scratch / f"{name}.csv").write_text(text)
    out = scratch / "detail"
    out.mkdir()
    (out / "old.csv").write_text("stale\n")
    assert cli.main(["feature_detail", "--input", str(scratch), "--input-format", "csv",
                     "--output", str(out)]) == 0
    assert "resolved to people: 8" in capsys.readouterr().out
    parts = [p for p in out.iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1 and not (out / "old.csv").exists()
    lines = parts[0].read_text().splitlines()
    assert lines[0].startswith("hhid|state|transaction_amount|no_of_transactions")
    assert len(lines) == 9
    assert cli.main(["missing_key_count", "--input", str(scratch), "--input-format", "csv",
                     "--output", str(scratch / "keys")]) == 2
    report = spark.read.parquet(str(scratch / "keys"))
    assert report.count() == 5


def test_household_features_written_as_parquet(spark, data_dir, scratch):
    out = scratch / "hf"
    for _ in range(2):
        assert cli.main(["household_features", "--input", str(data_dir / "sf0.001"), "--output", str(out)]) == 0
    table = spark.read.parquet(str(out))
    assert table.count() == spark.read.parquet(str(data_dir / "sf0.001" / "demographics.parquet")).count()
    assert dict(table.dtypes)["transaction_amt_during_campaign"] == "double"


def test_sql_statement_from_the_command_line(spark, data_dir, scratch):
    out = scratch / "sql"
    assert cli.main(["sql_over_dataframe", "--input", str(data_dir / "sf0.001"), "--table", "purchases",
                     "--sql", "SELECT count(*) AS n FROM {df_name}", "--output", str(out)]) == 0
    n = spark.read.parquet(str(out)).first().n
    assert n == spark.read.parquet(str(data_dir / "sf0.001" / "purchases.parquet")).count()


def test_quarantine_split_from_the_command_line(spark, data_dir, scratch):
    out = scratch / "checked"
    assert cli.main(["purchases_quarantine", "--input", str(data_dir / "odd"), "--output", str(out)]) == 0
    table = spark.read.parquet(str(out))
    total = spark.read.parquet(str(data_dir / "odd" / "purchases.parquet")).count()
    by_outcome = {r.outcome: r["count"] for r in table.groupBy("outcome").count().collect()}
    assert set(by_outcome) == {"clean", "quarantine"}
    assert sum(by_outcome.values()) == total


def test_any_job_reads_and_writes_csv_without_deleting_output(spark, scratch):
    for name, text in FILES.items():
        (scratch / f"{name}.csv").write_text(text)
    out = scratch / "spend"
    args = ["daily_spend", "--input", str(scratch), "--input-format", "csv", "--format", "csv", "--output", str(out)]
    assert cli.main(args) == 0
    lines = {x for p in out.glob("part-*") for x in p.read_text().splitlines()}
    assert "2021-09-06|1|1|20.20" in lines
    (out / "other.txt").write_text("someone else's")
    with pytest.raises(AnalysisException):
        cli.main(args)
    assert (out / "other.txt").exists()


def test_household_table_from_csv_keeps_the_latest_delivery(spark, scratch, capsys):
    for name, text in FILES.items():
        (scratch / f"{name}.csv").write_text(text)
    # Made up for the test: a second delivery of household 1, whose row number is larger only as a number.
    (scratch / "demographics.csv").write_text(',hhid,state\n9,1,NY\n10,1,"C|""A"""\n1,2,CA\n')
    out = scratch / "table"
    assert cli.main(["household_table", "--input", str(scratch), "--input-format", "csv", "--output", str(out)]) == 0
    said = capsys.readouterr()
    assert "resolved to people: 8" in said.out and "activity.cookie_id has 2 missing" in said.err
    from adreach.sources.csv import csv_scan

    rows = {r.hhid: tuple(r)[1:] for r in csv_scan(spark, str(out), sep="|").collect()}
    assert rows == {"1": ('C|"A"', "4", "10.10", "50.50", "3", "8"), "2": ("CA", "1", "0.00", "0.00", "0", None)}
