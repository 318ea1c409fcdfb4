"""Near-duplicates by SimHash, found with a hierarchical index in Gray order.

A fingerprint bit is set when it is set in over half the hashes of the text's
word shingles.  Fingerprints within a few bits are linked, and linked
documents form a group.

The index is a tree over the distinct fingerprints.  Its upper nodes are
masked bit patterns that their members share.  Cutting the bits into one part
more than the bits that may differ, any two fingerprints in reach agree on a
whole part, so each is filed under the pattern of every part.  A node with
over ``leaf_size`` members is cut again in the same way by its remaining
bits, so no task ever holds a node that grows with the data.  Within a leaf the
fingerprints are sorted by Gray rank, which puts similar ones side by side;
runs of neighbours again share bits, and the differences between what two
runs share rule out all their pairs at once.

Defined results: a NULL or wordless text has the fingerprint zero, linked
like any other.  A row without an id belongs to a group but never names it.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.llm.columns import free_name
from adreach.operators.graph import star_components
from adreach.session import save

BITS = 64
SEED = 42
LEAF_SIZE = 2048
BLOCK_PAIRS = 4_000_000


def text_fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of one text, as an unsigned integer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII gaps split
    if not words:
        return 0
    runs = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a bigint (the same 64 bits, signed)."""

    @F.pandas_udf("bigint")
    def fingerprint(batch: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle) for t in batch.fillna("")), np.uint64, len(batch))
        return pd.Series(found.view(np.int64))

    return fingerprint.asNondeterministic()(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_in_leaves(codes: np.ndarray, leaf: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(a, b)`` of all pairs of one leaf within ``max_bits`` bits; codes lie by leaf and Gray rank."""
    first = np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1]))
    count = np.diff(np.append(first, len(leaf)))
    low, high, base, size = [codes], [codes], [first], [count]
    while size[-1].max() > 1:  # each level joins runs of two; low has the ones all members share, high those any has
        n = (size[-1] + 1) // 2
        start = np.append(0, np.cumsum(n)[:-1])
        node = np.repeat(np.arange(len(n)), n)
        left = base[-1][node] + 2 * (np.arange(n.sum()) - start[node])
        right = np.minimum(left + 1, base[-1][node] + size[-1][node] - 1)
        low.append(low[-1][left] & low[-1][right])
        high.append(high[-1][left] | high[-1][right])
        base.append(start)
        size.append(n)
    group = np.arange(len(count))
    a, b = np.zeros(len(count), np.int64), np.zeros(len(count), np.int64)
    for level in range(len(size) - 1, -1, -1):
        x, y = base[level][group] + a, base[level][group] + b
        apart = np.bitwise_count((low[level][x] & ~high[level][y]) | (low[level][y] & ~high[level][x]))
        near = apart <= max_bits
        group, a, b = group[near], a[near], b[near]
        if level:
            group, a, b = np.tile(group, 4), np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
            there = (a <= b) & (b < size[level - 1][group])
            group, a, b = group[there], a[there], b[there]
    a, b = base[0][group] + a, base[0][group] + b
    return a[a != b], b[a != b]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position linked with each of ``n`` positions by the pairs ``(a, b)``."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
        if (root == before).all():
            return root


def _leaf_links(max_bits: int):
    @F.pandas_udf("array<bigint>")
    def links(leaves: pd.Series) -> pd.Series:
        """For each leaf's fingerprints, code and root by turns for all that are linked to another."""
        out: list[np.ndarray] = [np.empty(0, np.int64)] * len(leaves)
        size = leaves.map(len).to_numpy()
        block = np.cumsum(size.astype(np.int64) ** 2) // BLOCK_PAIRS
        for at in np.split(np.arange(len(leaves)), np.flatnonzero(np.diff(block)) + 1) if len(leaves) else []:
            codes = np.concatenate([np.asarray(leaves.iloc[i], np.int64) for i in at]).view(np.uint64)
            leaf = np.repeat(np.arange(len(at)), size[at])
            order = np.lexsort((gray_rank(codes), leaf))
            codes = codes[order]
            root = _roots(len(codes), *linked_in_leaves(codes, leaf, max_bits))
            hung = np.flatnonzero(root != np.arange(len(root)))
            pairs = np.stack([codes[hung], codes[root[hung]]], axis=1).view(np.int64)
            for i, own in zip(at, np.split(pairs, np.searchsorted(leaf[hung], np.arange(1, len(at))))):
                out[i] = own.reshape(-1)
        return pd.Series(out)

    return links.asNondeterministic()


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _cut(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` equal parts of the remaining bits added, for each part."""
    rest = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in rest[k * len(rest) // parts:(k + 1) * len(rest) // parts]) for k in range(parts)]


def fingerprint_links(codes: DataFrame, max_bits: int = 2, leaf_size: int = LEAF_SIZE) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints of ``codes (fingerprint)``.

    They join exactly those that chains of at most ``max_bits`` differing
    bits join, with at most one link for each fingerprint and leaf.
    """
    parts, masks = max_bits + 1, [0]
    filed = codes.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    found = []
    while True:
        branches = {m: _cut(m, parts) for m in masks if bin(m).count("1") <= BITS - parts}
        if not branches:
            break
        choice = F.array(*(F.lit(_signed(c)) for c in branches[masks[0]]))
        for m in masks[1:]:
            choice = F.when(F.col("mask") == _signed(m), F.array(*(F.lit(_signed(c)) for c in branches[m]))).otherwise(choice)
        masks = list(dict.fromkeys(c for m in masks for c in branches[m]))
        filed = save(filed.select("fingerprint", F.explode(choice).alias("mask"))
                     .withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask"))), "simhash")
        size = save(filed.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "simhash")
        sized = filed.join(size, ["mask", "shared"])
        leaves = (sized.where(F.col("members") <= leaf_size).groupBy("mask", "shared")
                  .agg(F.collect_list("fingerprint").alias("leaf")))
        found.append(leaves.select(_leaf_links(max_bits)("leaf").alias("links")))
        if size.where(F.col("members") > leaf_size).isEmpty():
            break
        filed = sized.where(F.col("members") > leaf_size).select("fingerprint", "mask")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    at = F.explode(F.sequence(F.lit(0), F.size("links") - 2, F.lit(2)))
    return (links.where(F.size("links") > 0).select("links", at.alias("at"))
            .select(F.get("links", F.col("at")).alias("a"), F.get("links", F.col("at") + 1).alias("b")))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", fingerprint: str = "fingerprint", max_bits: int = 2,
                          leaf_size: int = LEAF_SIZE, into: str = "component_id") -> DataFrame:
    """``docs`` with the smallest id among all rows that chains of links reach from each row.

    ``docs`` is read several times and should be a saved table.  An existing column ``into`` is replaced.
    """
    least = save(docs.groupBy(F.col(fingerprint).alias("fingerprint")).agg(F.min(doc_id).alias("own")), "simhash")
    part = star_components(fingerprint_links(least.select("fingerprint"), max_bits, leaf_size))
    joined = save(least.join(part, least.fingerprint == part.node, "left")
                  .select("fingerprint", "own", F.coalesce("component", "fingerprint").alias("component")), "simhash")
    low = joined.groupBy("component").agg(F.min("own").alias("least"))
    key, group = free_name(docs, "_code"), free_name(docs, "_group")
    named = save(joined.join(low, "component").select(F.col("fingerprint").alias(key), F.col("least").alias(group)), "simhash")
    return (docs.join(named, F.col(fingerprint) == F.col(key), "left").drop(key, *({into} & {*docs.columns}))
            .withColumnRenamed(group, into))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                           max_bits: int = 2) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest id, with unchanged columns."""
    code, row, group = (free_name(docs, c) for c in ("_fingerprint", "_row", "_component"))
    coded = save(docs.withColumn(code, simhash(F.col(text), shingle)).withColumn(row, F.monotonically_increasing_id()), "simhash")
    grouped = near_duplicate_groups(coded.select(F.col(doc_id).alias("id"), code, row), "id", code, max_bits, into=group)
    kept = (grouped.groupBy(group).agg(F.min(F.struct(F.col("id").isNull(), "id", row)).alias("first"))
            .select(F.col(f"first.{row}").alias(row)))
    return coded.join(kept, row, "left_semi").select(*docs.columns)
