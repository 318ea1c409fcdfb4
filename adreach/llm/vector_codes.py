"""Compression of vectors to short codes by product quantization, learned with a dual-tree Lloyd iteration.

Vectors are scaled to integers and cut into equal parts.  Each part position has
a codebook, and a part is stored as the number of its nearest entry.  A round of
learning assigns every part to its nearest entry and moves each entry to the
mean of its parts.

The assignment compares two trees, one over a batch's parts and one over the
entries.  Distances between the boxes of two nodes bound those of all they hold.
An entry node that is farther than another can be is given up for the whole
part node.  Once a single entry is left, the node's stored sum goes to it at once.
Only the parts of leaves with several entries left are compared one by one, in
integers, so codes and codebooks are exact.

Tasks send one sum for each entry and position; Spark adds them up, and the
codebooks, whose size is that of ``entries`` vectors, pass through the driver.

Defined results: vectors that are NULL or hold NULL, NaN or infinite components
are left out.  Shorter vectors are filled up with zeros to the longest one, and
that to a multiple of the parts.  Components beyond ``LARGEST`` count as that.
An entry without parts stays where it is; of equally near entries the lowest number
is taken.  With fewer vectors than entries, every vector is an entry.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 2.0**18  # keeps squared distances of up to 512 components within 64 bits
LEAF = 16
CODE = "code string, error bigint"


@dataclass(frozen=True)
class CodeSettings:
    """Parts of a vector, entries of each codebook (at most 256) and rounds of learning."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2


@dataclass(frozen=True)
class Level:
    """The nodes of one depth: where each begins, how many points it holds, their box and their sum."""

    starts: np.ndarray
    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


def build_tree(points: np.ndarray, leaf: int) -> tuple[np.ndarray, list[Level]]:
    """The order of the points in a balanced tree with at least ``leaf`` points in a node, and its levels from the root down.

    Every node is halved along its widest side.  Its points stand together in the order.
    """
    n = len(points)
    order, starts, levels = np.arange(n), np.zeros(1, np.int64), []
    depth = max(0, int(math.log2(n / leaf))) if n > leaf else 0
    for level in range(depth + 1):
        own, counts = points[order], np.diff(np.append(starts, n))
        low, high = np.minimum.reduceat(own, starts), np.maximum.reduceat(own, starts)
        levels.append(Level(starts, counts, low, high, np.add.reduceat(own, starts)))
        if level < depth:
            node = np.repeat(np.arange(len(starts)), counts)
            side = own[np.arange(n), (high - low).argmax(axis=1)[node]]
            order = order[np.lexsort((side, node))]
            starts = np.stack([starts, starts + counts // 2], axis=1).ravel()
    return order, levels


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``starts[i]`` to ``starts[i] + counts[i] - 1`` of every range, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def assign_parts(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, and for each entry the sum and, last, the number of its points."""
    order, point_levels = build_tree(points, LEAF)
    entry_order, entry_levels = build_tree(entries, 1)
    chosen, totals = np.zeros(len(points), np.int64), np.zeros((len(entries), points.shape[1] + 1), np.int64)
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)  # pairs of nodes still open, by point node
    for step in range(max(len(point_levels), len(entry_levels))):
        if 0 < step < len(point_levels):
            a, b = (2 * a[:, None] + [0, 1]).ravel(), np.repeat(b, 2)
        if 0 < step < len(entry_levels):
            a, b = np.repeat(a, 2), (2 * b[:, None] + [0, 1]).ravel()
        by_node = np.argsort(a, kind="stable")
        a, b = a[by_node], b[by_node]
        p, e = point_levels[min(step, len(point_levels) - 1)], entry_levels[min(step, len(entry_levels) - 1)]
        gap = np.maximum(0, np.maximum(p.low[a] - e.high[b], e.low[b] - p.high[a]))
        reach = np.maximum(p.high[a] - e.low[b], e.high[b] - p.low[a])
        first = np.flatnonzero(np.diff(a, prepend=-1))
        surely = np.repeat(np.minimum.reduceat((reach**2).sum(axis=1), first), np.diff(np.append(first, len(a))))
        open_ = (gap**2).sum(axis=1) <= surely
        a, b = a[open_], b[open_]
        alone = (np.diff(a, prepend=-1) != 0) & (np.diff(a, append=-1) != 0) & (e.counts[b] == 1)
        entry = entry_order[e.starts[b[alone]]]
        np.add.at(totals, entry, np.column_stack([p.sums, p.counts])[a[alone]])
        chosen[order[_spread(p.starts[a[alone]], p.counts[a[alone]])]] = np.repeat(entry, p.counts[a[alone]])
        a, b = a[~alone], b[~alone]
        if not len(a):
            return chosen, totals
    entries_of = e.counts[b]
    node, entry = np.repeat(a, entries_of), entry_order[_spread(e.starts[b], entries_of)]
    at, entry = _spread(p.starts[node], p.counts[node]), np.repeat(entry, p.counts[node])
    distance = ((points[order[at]] - entries[entry]) ** 2).sum(axis=1)
    best = np.lexsort((entry, distance, at))
    best = best[np.diff(at[best], prepend=-1) != 0]
    at, entry = order[at[best]], entry[best]
    chosen[at] = entry
    np.add.at(totals, entry, np.column_stack([points[at], np.ones(len(at), np.int64)]))
    return chosen, totals


def integer_parts(vectors: pd.Series, parts: int, width: int) -> np.ndarray:
    """Scaled integer components, by vector, part and position within the part."""
    rows = np.zeros((len(vectors), parts * width))
    for length, own in vectors.groupby(vectors.map(len)):
        rows[vectors.index.get_indexer(own.index), :length] = np.stack(own.to_list())
    return np.floor(SCALE * np.clip(rows, -LARGEST, LARGEST)).astype(np.int64).reshape(len(vectors), parts, width)


def finite_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is there and has only finite components."""
    bad = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return rows.where(F.col(vector).isNotNull() & ~F.exists(vector, bad))


def learn_codebooks(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", settings: CodeSettings = CodeSettings()) -> np.ndarray:
    """Integer codebooks by part, entry and position, from all ``finite_vectors`` of ``rows``.

    The vectors with the lowest keys are the first entries.
    """
    kept = finite_vectors(rows, vector)
    seeds = kept.select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(settings.entries).toPandas()
    longest = kept.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-longest // settings.parts))
    books = integer_parts(seeds[vector], settings.parts, width).transpose(1, 0, 2)
    for _ in range(settings.rounds if len(seeds) else 0):
        sums = _entry_sums(kept.select(F.col(vector).alias("vector")), books)
        count = sums[..., -1:]
        books = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)
    return books


def _entry_sums(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """For each part and entry, the sum of its parts and, last, their number."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            if len(batch):
                points = integer_parts(batch["vector"], parts, width)
                for part in range(parts):
                    totals[part] += assign_parts(points[:, part], books[part])[1]
        cell = np.flatnonzero(totals)
        yield pd.DataFrame({"cell": cell, "total": totals.ravel()[cell]})

    found = vectors.mapInPandas(add, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    sums[found["cell"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
    return sums.reshape(parts, entries, width + 1)


def encode_vectors(vector: Column, books: np.ndarray) -> Column:
    """A struct of ``CODE``: two hexadecimal digits for each part, and the squared distance to the entries in all."""
    parts, _, width = books.shape

    @F.pandas_udf(CODE)
    def encode(batch: pd.Series) -> pd.DataFrame:
        if not len(batch):
            return pd.DataFrame({"code": [], "error": []})
        points = integer_parts(batch, parts, width)
        chosen = np.stack([assign_parts(points[:, p], books[p])[0] for p in range(parts)], axis=1)
        error = ((points - books[np.arange(parts), chosen]) ** 2).sum(axis=(1, 2))
        digits = chosen.astype(np.uint8).tobytes().hex()
        return pd.DataFrame({"code": [digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)], "error": error})

    return encode(vector)


def decode_vectors(code: Column, books: np.ndarray) -> Column:
    """The vector that a code stands for, as an array of doubles; components lie in the middle of their integer's range."""
    parts = len(books)

    @F.pandas_udf("array<double>")
    def decode(batch: pd.Series) -> pd.Series:
        chosen = np.frombuffer(bytes.fromhex("".join(batch)), np.uint8).reshape(len(batch), parts)
        return pd.Series(list(((books[np.arange(parts), chosen] + 0.5) / SCALE).reshape(len(batch), -1)))

    return decode(code)


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
