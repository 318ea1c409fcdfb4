"""Packing documents into training sequences of a fixed room, by patterns fitted to the histogram of lengths.

A pattern is a few lengths that fill a sequence exactly.  All patterns of up to
three lengths are enumerated, and non-negative least squares finds how often to
use each so that together they need the lengths that there are.  The counts are
rounded down to what is there; what remains is packed best-fit, longest first, into
the smallest gap that holds it.  All this needs only the number of pieces of each
length, at most ``room`` numbers, so its cost doesn't grow with the documents.

Pieces then take their places by their rank among the pieces of their length.
Ranks are counted within bounded chunks and added up over the chunks, so a
length that a third of all pieces have is spread over many tasks.

Defined results: a NULL text is an empty one; it and empty texts hold only the
end mark.  Repeated rows are packed each time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreach.llm.columns import free_name
from adreach.session import save

ROOM = 1024
END_ID = 2
CHUNK_BITS = 13  # rows of a chunk: 8192
PIECES = "array<struct<start:bigint,length:int,ids:binary>>"
# How byte-level vocabularies of this kind divide a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the others from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def load_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``tokenizers`` file; special tokens in a text are ordinary text.

    The ids are those of the file, and merges go in their order.
    """
    with open(path, encoding="utf-8") as f:
        described = json.load(f)
    special = {t["content"] for t in described["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in piece): n for piece, n in described["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(text: Column, path: str, room: int = ROOM, end_id: int = END_ID) -> Column:
    """An array of ``PIECES``: a text's ids and ``end_id``, cut into pieces of at most ``room`` if they are more.

    Only the first piece may be shorter.  ``ids`` are unsigned 32-bit numbers, lowest byte first.
    """

    @F.pandas_udf(PIECES)
    def cut(batch: pd.Series) -> pd.Series:
        encode = load_encoder(path).encode_ordinary
        rows = []
        for one in batch:
            ids = np.array([*encode(one or ""), end_id], "<u4")
            ends = range((len(ids) - 1) % room + 1, len(ids) + 1, room)
            rows.append([{"start": max(0, end - room) if end > room else 0, "length": min(end, room), "ids": ids[max(0, end - room):end].tobytes()} for end in ends])
        return pd.Series(rows)

    return cut(text)


def document_pieces(docs: DataFrame, path: str, text: str = "text", room: int = ROOM, end_id: int = END_ID) -> DataFrame:
    """A row for every piece of every document: the other columns of ``docs``, then ``piece``, ``start``, ``length`` and ``ids``.

    ``piece`` counts from 0, and ``start`` is how many of the document's ids come before it.
    """
    own = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]
    return docs.select(*own, F.posexplode(token_pieces(F.col(text), path, room, end_id)).alias("piece", "p")).select(*own, "piece", "p.*")


def fitting_patterns(room: int, lengths: np.ndarray) -> np.ndarray:
    """All ways to fill ``room`` with one, two or three of ``lengths``, longest first; 0 stands for none."""
    there = np.zeros(room + 1, bool)
    there[lengths] = True
    there[0] = True
    a, b = np.meshgrid(np.flatnonzero(there), np.flatnonzero(there), indexing="ij")
    c = room - a - b
    fits = (a >= b) & (b >= c) & (c >= 0) & there[np.maximum(c, 0)]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def fitted_counts(patterns: np.ndarray, held: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to use each pattern: the non-negative numbers whose need of each length comes nearest to ``held``, by squares.

    Accelerated projected gradient steps; a length's difference weighs less where many pieces have it.
    """
    weight = 1 / np.maximum(held, 1.0)
    weight[0] = 0
    need = lambda x: np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(held))
    pull = lambda r: (weight * r)[patterns].sum(axis=1)
    longest = np.ones(len(patterns))
    for _ in range(20):  # the largest stretch of the fit, which bounds the step
        longest = pull(need(longest))
        stretch = np.linalg.norm(longest)
        longest /= stretch
    x = ahead = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(rounds):
        moved = np.maximum(0, ahead - pull(need(ahead) - held) / (1.05 * stretch))
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, x, speed = moved + (speed - 1) / faster * (moved - x), moved, faster
    return x


def pack_lengths(held: np.ndarray, room: int = ROOM) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as ``(lengths, times)`` that hold ``held[n]`` pieces of every length ``n`` once each."""
    left, packed = held.astype(np.int64).copy(), []
    packed.append(((room,), int(left[room])))
    left[room] = 0
    patterns = fitting_patterns(room, np.flatnonzero(left))
    if len(patterns):
        counts = fitted_counts(patterns, left.astype(float)).astype(np.int64)
        for k in np.argsort(-counts, kind="stable"):
            if not counts[k]:
                break
            own = [int(n) for n in patterns[k] if n]
            times = min(int(counts[k]), *(int(left[n]) // own.count(n) for n in own))
            packed.append((tuple(own), times))
            for n in own:
                left[n] -= times
    return [(own, times) for own, times in packed + best_fit(left, room) if times]


def best_fit(held: np.ndarray, room: int = ROOM) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit packing, longest pieces first, of equal sequences together."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    open_[0] = []
    for n in np.flatnonzero(held)[::-1]:
        n, left = int(n), int(held[n])
        while left:
            gap = min((g for g, own in open_.items() if g >= n and own), default=None)
            if gap is not None:
                own, times = open_[gap].pop()
                used = min(times, left)
                if times > used:
                    open_[gap].append((own, times - used))
                open_[gap - n].append(((*own, n), used))
                left -= used
            else:
                each = min(room // n, left)
                open_[room - each * n].append(((n,) * each, left // each))
                left %= each
    return [group for own in open_.values() for group in own]


def pack_pieces(pieces: DataFrame, length: str = "length", room: int = ROOM) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence of each piece and its place there, without gaps from 0."""
    row, chunk, rank, before = (free_name(pieces, c) for c in ("_row", "_chunk", "_rank", "_before"))
    plain = pieces.drop("sequence_id", "offset")
    own = save(plain.withColumn(row, F.monotonically_increasing_id()), "packing").withColumn(chunk, F.shiftright(row, CHUNK_BITS))
    counts = save(own.groupBy(length, chunk).agg(F.count(F.lit(1)).alias(before)), "packing")
    held = np.zeros(room + 1, np.int64)
    for n, many in counts.groupBy(length).agg(F.sum(before)).collect():
        held[n] = many
    earlier = Window.partitionBy(length).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    reached = counts.select(length, chunk, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    ranked = own.withColumn(rank, F.row_number().over(Window.partitionBy(length, chunk).orderBy(row)) - 1).join(reached, [length, chunk])
    place = sequence_places(F.col(length), F.col(rank) + F.col(before), pack_lengths(held, room))
    return ranked.withColumn(rank, place).select(*plain.columns, F.col(f"{rank}.sequence_id"), F.col(f"{rank}.offset"))


def sequence_places(length: Column, rank: Column, packed: list[tuple[tuple[int, ...], int]]) -> Column:
    """``sequence_id`` and ``offset`` of the piece with a rank among those of its length."""
    slots, first = defaultdict(list), 0
    for own, times in packed:
        at = 0
        for n in own:
            slots[n].append((times, first, at))
            at += n
        first += times
    rows = [(n, reached, sequence, at) for n, listed in sorted(slots.items())
            for reached, (_, sequence, at) in zip(np.cumsum([0] + [s[0] for s in listed]).tolist(), listed)]
    table = np.array(rows, np.int64).reshape(-1, 4)
    keys = table[:, 0] << 48 | table[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        found = np.searchsorted(keys, lengths.to_numpy(np.int64) << 48 | ranks.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": table[found, 2] + ranks.to_numpy(np.int64) - table[found, 1], "offset": table[found, 3]})

    return place(length, rank)
