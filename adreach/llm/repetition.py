"""Quality rules on text that repeats itself.

The words of a text are its symbols.  A suffix array, built by prefix
doubling, sorts all suffixes; neighbours with a common prefix of at least
``min_words`` words are occurrences of a repeated passage, and the longest
common prefix on either side says how far the passage goes.  The union of all
such spans is the repeated part of the text.  A text is rejected when that
part holds too large a share of its word characters, or when a single repeat
is too long.  Texts are sorted together in blocks, but a suffix is compared
only with suffixes of its own text.

Defined results: NULL is treated as an empty text, which has no words and
fails the base rule on length; repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.llm.columns import free_name

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
BLOCK_WORDS = 400_000

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "covered_fraction double, longest_repeat bigint")


@dataclass(frozen=True)
class RepetitionLimits:
    """Bounds of an acceptable text.

    The base rule wants ``base_words`` words and at most half of them in
    repeated windows of ``window`` words.  Repeats of ``min_words`` words or
    more may cover ``max_covered`` of the word characters, and the longest may
    have ``max_longest`` of the text's words.
    """

    base_words: int = 50
    window: int = 3
    base_repeat_percent: int = 50
    min_words: int = 8
    max_covered: float = 0.4
    max_longest: float = 0.25


def suffix_order(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of the texts' word codes, and each entry's common prefix with the one before it.

    ``text`` numbers the text of each word, ascending; suffixes end with their text.
    """
    n = len(codes)
    order = np.lexsort((codes, text))
    start = np.ones(n, bool)
    start[1:] = (codes[order][1:] != codes[order][:-1]) | (text[order][1:] != text[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(start, np.arange(n), 0))
    levels, step = [rank], 1
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]) + 1, n)[np.cumsum(np.append(0, text[1:] != text[:-1]))]
    while True:
        alone = start & np.append(start[1:], True)
        open_at = np.flatnonzero(~alone)
        if not len(open_at):
            break
        at = order[open_at]
        after = np.where(at + step < ends[at], rank[np.minimum(at + step, n - 1)] + 1, 0)
        again = np.lexsort((after, rank[at]))
        at, after = at[again], after[again]
        order[open_at] = at
        fresh = np.ones(len(at), bool)
        fresh[1:] = (after[1:] != after[:-1]) | (rank[at][1:] != rank[at][:-1])
        start[open_at] = fresh
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(fresh, open_at, 0))
        levels.append(rank)
        step *= 2
    common = np.zeros(n, np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for k in range(len(levels) - 1, -1, -1):
        inside = (left < ends[order[:-1]]) & (right < ends[order[1:]])
        same = inside & (levels[k][np.minimum(left, n - 1)] == levels[k][np.minimum(right, n - 1)])
        common[1:] += same.astype(np.int64) << k
        left += same.astype(np.int64) << k
        right += same.astype(np.int64) << k
    return order, common


def longest_matches(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage starting there that its text holds elsewhere too."""
    order, common = suffix_order(codes, text)
    longest = np.empty(len(codes), np.int64)
    longest[order] = np.maximum(common, np.append(common[1:], 0))
    return longest


def covered(longest: np.ndarray, at_least: int) -> np.ndarray:
    """Which words lie in a repeated passage of ``at_least`` words or more: the union of the passages' spans."""
    at = np.arange(len(longest))
    return np.maximum.accumulate(np.where(longest >= at_least, at + longest, 0)) > at


def _block(texts: list[str], split: list[list[bytes]], limits: RepetitionLimits) -> pd.DataFrame:
    counts = np.array([len(w) for w in split])
    words = [w for one in split for w in one]
    owner = np.repeat(np.arange(len(texts)), counts)
    total = lambda values: np.bincount(owner, weights=values, minlength=len(texts)).astype(np.int64)
    longest = np.zeros(len(texts), np.int64)
    if words:
        codes = pd.factorize(np.array(words, dtype=object))[0]
        found = longest_matches(codes, owner)
        np.maximum.at(longest, owner, found)
        chars = np.fromiter(map(len, words), np.int64, len(words))
        repeated = total(covered(found, limits.window))
        share = total(covered(found, limits.min_words) * chars) / np.maximum(total(chars), 1)
    else:
        repeated, share = longest, longest.astype(float)
    lines = [[x for x in t.split("\n") if x.strip(SPACES)] for t in texts]
    return pd.DataFrame({
        "n_words": counts,
        "word_chars": [len(t) - sum(map(t.count, SPACES)) for t in texts],
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": repeated,
        "covered_fraction": share,
        "longest_repeat": longest,
    })


def repetition_measures(text: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """A struct of ``MEASURES`` for every text."""

    @F.pandas_udf(MEASURES)
    def measure(batch: pd.Series) -> pd.DataFrame:
        out, texts, split, size = [], [], [], 0
        for one in batch.fillna(""):
            texts.append(one)
            split.append(one.encode("utf-8", "surrogatepass").split())
            size += len(split[-1])
            if size >= BLOCK_WORDS:
                out.append(_block(texts, split, limits))
                texts, split, size = [], [], 0
        return pd.concat([*out, _block(texts, split, limits)], ignore_index=True)

    return measure.asNondeterministic()(text)


def judge_repetition(docs: DataFrame, text: str = "text", limits: RepetitionLimits = RepetitionLimits(),
                     into: str = "repetition") -> DataFrame:
    """``docs`` with a struct column ``into``: the measures, ``base_failed`` and ``kept``.

    A column that already has the name ``into`` is replaced.
    """
    m = lambda name: F.col(f"{into}.{name}")
    base_failed = (m("n_words") < limits.base_words) | (
        100 * m("n_repeat_words") > limits.base_repeat_percent * m("n_words"))
    within = (m("covered_fraction") <= limits.max_covered) & (
        m("longest_repeat") <= limits.max_longest * m("n_words"))
    return (docs.withColumn(into, repetition_measures(F.col(text), limits))
            .withColumn(into, F.col(into).withField("base_failed", base_failed)
                        .withField("kept", ~base_failed & within)))


def drop_repetitive(docs: DataFrame, text: str = "text", limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The rows whose text the rules keep, with unchanged columns."""
    into = free_name(docs, "repetition")
    return judge_repetition(docs, text, limits, into).where(F.col(f"{into}.kept")).drop(into)
