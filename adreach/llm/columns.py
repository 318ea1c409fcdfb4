"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 256
WORD_GAP = r"[\x20\x09-\x0D]+"


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def words_of(text: Column) -> Column:
    """The words of a text in order, repeats included; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def hash_share(key: Column, parts: int) -> Column:
    """CRC-32 of the key as text, modulo ``parts``: a fixed split of rows into folds."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(rows: Column, first: Column, items: str, add: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Walk over an array with a running value, from ``first`` on.

    ``add(at, row)`` gives the next running value and an array of ``items``.
    The result is a struct of the last value, ``at``, and all the items, ``out``.
    Rows are taken in blocks, so that a list is copied once a block, not once a row.
    """
    none = F.array().cast(f"array<{items}>")
    state = lambda at, out: F.struct(at.alias("at"), out.alias("out"))

    def one(held: Column, row: Column) -> Column:
        at, out = add(held.at, row)
        return state(at, F.concat(held.out, out))

    def block(held: Column, k: Column, all_rows: Column) -> Column:
        return let(F.aggregate(F.slice(all_rows, k * BLOCK + 1, F.lit(BLOCK)), state(held.at, none), one),
                   lambda part: state(part.at, F.concat(held.out, part.out)))

    return let(rows, lambda all_rows: F.aggregate(
        F.sequence(F.lit(0), F.floor(F.size(all_rows) / BLOCK).cast("int")), state(first, none),
        lambda held, k: block(held, k, all_rows)))
