"""Delimited-text input and output.

Inputs arrive as CSV exports with a header line.  They are read by header
name (never by position), every column as text, and an empty field as NULL;
typing happens later with the parsers in ``adreach.functions.parse``.

Outputs are written with a header line and a chosen separator, replacing
whatever the folder held.  Money is written as plain decimal text with
exactly two decimals, so reading the export back gives the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from adreach.functions.parse import is_missing_key

MONEY_TEXT_TYPE = "decimal(38,2)"
# How delivered files are read: quotes within quoted text are doubled.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "PERMISSIVE"}


def csv_scan(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited text with a header; columns bound by header name, all text.

    Empty fields read as NULL; spaces inside values are kept.
    """
    return spark.read.options(**CSV_OPTIONS).option("sep", sep).option("inferSchema", False).csv(path)


def export_text(df: DataFrame, money_columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Cast money columns to two-decimal exact text before export.

    Doubles would otherwise be written in Java's shortest form, which drops
    trailing zeros (``1234.5``) and switches to exponent form for large
    totals (``1.2345678E7``).  By default every floating-point column is money.
    """
    if money_columns is None:
        money_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    money = set(money_columns)
    return df.select(*[
        F.col(c).cast(MONEY_TEXT_TYPE).cast("string").alias(c) if c in money else F.col(c)
        for c in df.columns
    ])


def csv_sink(df: DataFrame, path: str, sep: str = "|", single_file: bool = False,
             money_columns: list[str] | tuple[str, ...] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text with a header, replacing earlier output unless ``mode`` says otherwise.

    ``single_file`` gathers the rows into one part file.  That final write
    then runs as one task (the computation before it stays parallel), so use
    it only where a consumer needs exactly one file.
    """
    out = export_text(df, money_columns)
    if single_file:
        out = out.repartition(1)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def with_types(delivered: DataFrame, schema: str) -> DataFrame:
    """Text columns cast to the types that ``schema`` gives them.

    Empty and ``NaN`` values become NULL.  Any other text that doesn't fit its
    type fails the run, so that no key is lost unnoticed.
    """
    types = dict(column.split(" ") for column in schema.split(", "))
    cast = lambda c: F.when(~is_missing_key(c), F.trim(c).cast(types[c])).alias(c)
    return delivered.select(*(cast(c) if types.get(c, "string") != "string" else F.col(f"`{c}`") for c in delivered.columns))
