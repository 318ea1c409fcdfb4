"""Command-line runner for the batch jobs.

    python -m adreach household_features --input DIR --output PATH
    python -m adreach feature_detail --input DIR --output PATH
    python -m adreach missing_key_count --input DIR --output PATH
    python -m adreach <job> --input DIR --output PATH [--format parquet|csv]

``household_features`` writes typed Parquet, replacing the previous run.
``household_table`` (one row per household) and ``feature_detail`` (one file of
detail rows) write pipe-separated text with a header, replacing the earlier
export, and print the number of activity rows resolved to people.
Other jobs refuse an existing output folder unless ``--replace`` is given.
``--format`` chooses Parquet or pipe-separated text for any job.
``missing_key_count`` writes its report and exits with status 2 when a join
key is missing.  ``activity_quarantine`` and ``purchases_quarantine`` write
the typed clean rows and the quarantined rows with their reason in one pass,
as ``outcome=clean`` and ``outcome=quarantine`` under the output folder.
``--input-format csv`` reads ``<table>.csv`` exports bound by header, in every job.
``sql_over_dataframe --sql "SELECT ... FROM {df_name}" --table purchases``
runs a statement over one input table.
Stream jobs given ``--checkpoint`` read ``--input`` as a landing folder of
activity files only and keep their totals current under ``--output``, for the
readers in ``adreach.streaming.activity``; rerunning
with the same checkpoint resumes, and ``--continuous`` keeps the query up.  Campaign dates and the as-of date are options.  Any failure
raises, so the process exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from adreach import jobs
from adreach.operators.identity import resolved_activity_count
from adreach.operators.quality import KeyCheck, split_activity, split_purchases, validate_join_keys
from adreach.plans import household
from adreach.session import build_session
from adreach.settings import Campaign
from adreach.sources.csv import csv_sink
from adreach.sources.tables import INPUT_FORMAT_CONF, Inputs, load_inputs, read_table
from adreach.streaming import activity as streams


def _job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def _parse(argv: list[str] | None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="adreach", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    p.add_argument("job", choices=_job_names())
    p.add_argument("--input", required=True, help="folder holding <table>.parquet (or <table>.csv) inputs")
    p.add_argument("--input-format", choices=("parquet", "csv"), default="parquet")
    p.add_argument("--output", required=True, help="output folder")
    p.add_argument("--format", choices=("parquet", "csv"), default=None)
    p.add_argument("--single-file", action="store_true", help="write one part file")
    p.add_argument("--replace", action="store_true",
                   help="replace an existing output folder (the three feature tables always do)")
    p.add_argument("--start", type=dt.date.fromisoformat, default=Campaign.start)
    p.add_argument("--end", type=dt.date.fromisoformat, default=Campaign.end)
    p.add_argument("--as-of", type=dt.date.fromisoformat, default=Campaign.as_of)
    p.add_argument("--sql", default=None, help="statement for sql_over_dataframe; the table is {df_name}")
    p.add_argument("--table", default="activity", help="input table bound as {df_name} (sql_over_dataframe)")
    p.add_argument("--columns", nargs="+", metavar="TABLE.COLUMN", help="columns that missing_value_count checks (default: all)")
    p.add_argument("--checkpoint", default=None,
                   help="stream jobs: checkpoint folder; reusing it resumes where the last run stopped")
    p.add_argument("--continuous", action="store_true", help="stream jobs: keep running instead of stopping when idle")
    p.add_argument("--master", default=None)
    return p.parse_args(argv)


def _write(df: DataFrame, args: argparse.Namespace, fmt: str = "parquet", replaces: bool = False) -> None:
    """Write a result in the asked format; only ``--replace`` and outputs defined to replace do so."""
    mode = "overwrite" if args.replace or replaces else "errorifexists"
    if (args.format or fmt) == "csv":
        csv_sink(df, args.output, sep="|", single_file=args.single_file, mode=mode)
    else:
        (df.repartition(1) if args.single_file else df).write.mode(mode).parquet(args.output)


def _report_keys(inputs: Inputs) -> KeyCheck:
    check = validate_join_keys(inputs)
    for table, key, count in check.failures:
        print(f"validation failed: {table}.{key} has {count} missing values", file=sys.stderr)
    return check


def main(argv: list[str] | None = None) -> int:
    args = _parse(argv)
    spark = build_session(f"adreach-{args.job}", args.master)
    before = spark.conf.get(INPUT_FORMAT_CONF, "parquet")
    spark.conf.set(INPUT_FORMAT_CONF, args.input_format)
    try:
        return _run(spark, args)
    finally:
        spark.conf.set(INPUT_FORMAT_CONF, before)


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    campaign = Campaign(args.start, args.end, args.as_of)
    job = getattr(jobs, args.job)
    kwargs = {"campaign": campaign} if "campaign" in inspect.signature(job).parameters else {}

    if args.job.endswith("_stream") and args.checkpoint:
        return _run_stream(spark, args, campaign)

    if args.job == "missing_key_count":
        check = _report_keys(load_inputs(spark, args.input))
        _write(check.report, args)
        return 0 if check.passed else 2

    if args.job in ("feature_detail", "household_table"):
        tables = load_inputs(spark, args.input)
        if args.job == "household_table":
            _report_keys(tables)
        resolved = resolved_activity_count(tables.activity, tables.cookie_ind).first().resolved_rows
        print(f"activity rows resolved to people: {resolved}")
        args.single_file = args.single_file or args.job == "feature_detail"
        _write(getattr(household, args.job)(tables, campaign), args, "csv", replaces=True)
        return 0

    if args.job in ("activity_quarantine", "purchases_quarantine"):
        tables = load_inputs(spark, args.input)
        split = split_activity if args.job == "activity_quarantine" else split_purchases
        source = tables.activity if args.job == "activity_quarantine" else tables.purchases
        clean, quarantined = split(source, args.output)
        print(f"quarantined rows: {quarantined.count()}", file=sys.stderr)
        return 0

    if args.job == "sql_over_dataframe" and args.sql:
        kwargs = {"statement": args.sql, "args": {}, "table": args.table}
    if args.job == "missing_value_count" and args.columns:
        kwargs = {"columns": {}}
        for table, column in (name.split(".", 1) for name in args.columns):
            kwargs["columns"].setdefault(table, []).append(column)
    _write(job(spark, args.input, **kwargs), args, replaces=args.job == "household_features")
    return 0


def _run_stream(spark: SparkSession, args: argparse.Namespace, campaign: Campaign) -> int:
    """Run one stream job over the landing folder ``--input`` with a lasting checkpoint."""
    run = streams.StreamRun(args.output, args.checkpoint, available_now=not args.continuous)
    start = getattr(streams, args.job)
    kwargs = {"campaign": campaign} if "campaign" in inspect.signature(start).parameters else {}
    query = start(streams.read_activity_stream(spark, args.input, file_format=args.input_format), run=run, **kwargs)
    if args.continuous:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
