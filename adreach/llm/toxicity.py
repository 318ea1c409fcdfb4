"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the terms that tell something about the label.
Topic words are left out like stop words: a term counts only if it goes with one label
too clearly for chance, by a likelihood ratio test that allows for the number of terms.
The labelled examples are kept in an inverted index: per term the weights of the
examples that hold it, in blocks of like examples, with the largest weight of each
block.  For a text, the largest weights bound the cosine with any example of a block,
and a block is read only if its bound can reach the nearest examples found so far.  The
result equals that of comparing with every example.

The nearest examples vote with their squared cosine as weight.  A logistic curve, fitted
on the examples with each left out of its own vote, turns votes into scores.

Examples are a sample of at most ``examples`` distinct texts, drawn by a hash of the
text and labelled with the toxic share of the text's copies.  Ids and hashes are all
that is shuffled to draw them, and only the counts of telling terms reach the driver.

Defined results: a text without a telling term, such as an empty or NULL one, has
no neighbours and gets the toxic share of the examples like it.  Without any
label every score is 0.5.  Equally near examples go by their order in the index.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.session import save

TERM = re.compile(r"[^\W\d_]+")
SCORES = "score double, evidence array<struct<example:bigint,toxic:int,cosine:double>>"
SCALE = 1 << 20
BATCH = 256  # texts compared at once
HASHES = 1 << 31


@dataclass(frozen=True)
class NearestSettings:
    """Examples in the index, examples in a block, and how many neighbours vote and are given as evidence."""

    examples: int = 8192
    block: int = 64
    neighbours: int = 15
    evidence: int = 3


@dataclass
class ToxicityIndex:
    """The weight of each telling term in each example, and the curve from votes to scores."""

    terms: dict[str, int]
    rarity: np.ndarray
    weights: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    settings: NearestSettings
    curve: tuple[float, float] = (0.0, 0.0)
    alone: float = 0.5
    blocks: list = field(default_factory=list)

    def __post_init__(self) -> None:
        size = self.settings.block
        for at in range(0, len(self.weights), size):
            part = self.weights[at:at + size]
            held = np.flatnonzero(part.any(axis=0))
            self.blocks.append((at, held, np.ascontiguousarray(part[:, held].T)))
        self.most = np.array([self.weights[at:at + size].max(axis=0) for at, _, _ in self.blocks]).reshape(len(self.blocks), self.weights.shape[1]).T

    def nearest_texts(self, texts: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``nearest`` for texts."""
        counts = np.zeros((len(texts), len(self.terms)), np.float32)
        for i, text in enumerate(texts):
            for term, n in Counter(filter(self.terms.__contains__, TERM.findall(text.lower()))).items():
                counts[i, self.terms[term]] = n
        return self.nearest(unit_weights(counts, self.rarity), k)

    def nearest(self, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples of each row of weights; position -1 where there are fewer."""
        n = len(self.weights)
        best = np.full((len(rows), k), -1, np.int64)  # cosine and position in one number, the larger the nearer
        bound = rows @ self.most + 1e-5
        for b in np.argsort(-bound.sum(axis=0), kind="stable"):
            at, held, weights = self.blocks[b]
            open_ = np.flatnonzero((bound[:, b] > 2e-5) & ((bound[:, b] * SCALE).astype(np.int64) + 1 >= best[:, 0] // n))
            if len(open_):
                cosine = np.rint(rows[np.ix_(open_, held)] @ weights * SCALE).astype(np.int64)
                code = np.where(cosine > 0, cosine * n + (n - 1 - np.arange(at, at + weights.shape[1])), -1)
                best[open_] = np.sort(np.partition(np.hstack([best[open_], code]), -k, axis=1)[:, -k:], axis=1)
        best = best[:, ::-1]
        return np.where(best < 0, -1, n - 1 - best % max(n, 1)), np.where(best < 0, 0, best // max(n, 1)) / SCALE

    def votes(self, near: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """The share of toxic examples among the nearest, by squared cosine; NaN without any."""
        weight = cosine**2
        total = weight.sum(axis=1)
        labels = np.append(self.labels, 0)[near]
        return np.where(total > 0, (weight * labels).sum(axis=1) / np.where(total > 0, total, 1), np.nan)

    def scores(self, votes: np.ndarray) -> np.ndarray:
        slope, shift = self.curve
        return np.where(np.isnan(votes), self.alone, 1 / (1 + np.exp(-(slope * np.nan_to_num(votes) + shift))))


def unit_weights(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF weights of rows of term counts, each row of length one or zero."""
    weight = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * rarity
    length = np.sqrt((weight**2).sum(axis=1, keepdims=True))
    return (weight / np.where(length > 0, length, 1)).astype(np.float32)


def _logistic(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the likeliest logistic curve, with a weak pull towards zero."""
    x, w = np.stack([votes, np.ones(len(votes))], axis=1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(2), x.T @ (p - labels) + 0.01 * w)
    return float(w[0]), float(w[1])


def draw_examples(docs: DataFrame, labels: DataFrame, examples: int) -> DataFrame:
    """``(example, text, toxic)``: at most ``examples`` distinct texts of ``docs (doc_id, text)``, drawn by a hash.

    ``example`` is the smallest id of the text's labelled copies and ``toxic`` the share that is labelled toxic.
    """
    hashed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash"))
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = save(hashed.join(known, "doc_id").groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("toxic")), "toxicity")
    order = F.pmod(F.xxhash64("hash"), F.lit(HASHES))
    n = texts.count()
    below = HASHES if n <= examples else int(HASHES * (examples + 6 * examples**0.5) / n)  # a few more than asked for, cut below
    drawn = texts.where(order < below).orderBy(order, "hash").limit(examples)
    return docs.join(drawn, "doc_id").where(F.xxhash64("text") == F.col("hash")).select(F.col("doc_id").alias("example"), "text", "toxic").dropDuplicates(["example"])


def example_terms(drawn: DataFrame) -> DataFrame:
    """``(example, toxic, term, n)``: how often each example holds each term, and a row without a term for each example."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for example, text, toxic in batch.itertuples(index=False):
                held = Counter(TERM.findall(text.lower()))
                yield pd.DataFrame({"example": example, "toxic": toxic, "term": [None, *held], "n": [0, *held.values()]})

    return drawn.select("example", "text", "toxic").mapInPandas(count, "example bigint, toxic double, term string, n int")


def telling_terms(counted: DataFrame, n: int, toxic: float, by_chance: float = 0.05) -> DataFrame:
    """``(term, df)`` of the terms that go with one label, from ``example_terms`` of ``n`` examples.

    The bound on the likelihood ratio is the lowest at which no more than a share ``by_chance`` of the terms
    above it would be expected there if no term had to do with the label.
    """
    terms = counted.where("term is not null").groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("toxic").alias("hits"))
    part = lambda x: F.when(x > 1e-9, x * F.log(x)).otherwise(0.0)
    df, hits, rest = F.col("df"), F.col("hits"), F.lit(float(n))
    ratio = 2 * (part(hits) + part(df - hits) + part(toxic - hits) + part(rest - df - toxic + hits)
                 - part(df) - part(rest - df) - part(F.lit(toxic)) - part(rest - toxic) + part(rest))
    tenth = F.floor(10 * F.least(ratio, F.lit(200.0))).cast("int")
    rated = save(terms.select("term", "df", tenth.alias("tenth")), "toxicity")
    found = sorted(rated.groupBy("tenth").count().collect(), reverse=True)
    total, above, least = sum(r["count"] for r in found), 0, None
    for r in found:
        above += r["count"]
        if r.tenth > 0 and math.erfc(math.sqrt(r.tenth / 20)) * total <= by_chance * above:
            least = r.tenth
    return rated.where(F.lit(False) if least is None else F.col("tenth") >= least).select("term", "df")


def learn_toxicity(docs: DataFrame, labels: DataFrame, settings: NearestSettings = NearestSettings()) -> ToxicityIndex:
    """An index of examples from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``; rows without a label or text are left out."""
    counted = save(example_terms(draw_examples(docs, labels, settings.examples)), "toxicity")
    drawn = counted.where("term is null").select("example", "toxic").toPandas().sort_values("example")
    telling = telling_terms(counted, len(drawn), float(drawn["toxic"].sum()))
    held = counted.join(telling, "term").select("example", "term", "n", "df").toPandas()
    frequency = held.groupby("term")["df"].first().sort_values(ascending=False, kind="stable")
    terms = {term: i for i, term in enumerate(frequency.index)}
    rarity = 1 + np.log(len(drawn) / frequency.to_numpy(float))
    counts = np.zeros((len(drawn), len(terms)), np.float32)
    counts[np.searchsorted(drawn["example"], held["example"]), held["term"].map(terms).to_numpy(np.int64)] = held["n"]

    weights = unit_weights(counts, rarity)
    order = np.argsort(weights.argmax(axis=1), kind="stable") if len(terms) else np.arange(len(drawn))  # like examples share blocks
    weights, labels_, ids = weights[order], drawn["toxic"].to_numpy(float)[order], drawn["example"].to_numpy(np.int64)[order]
    index = ToxicityIndex(terms, rarity, weights, ids, labels_, settings)
    if len(drawn):
        none = ~weights.any(axis=1)
        index.alone = float((labels_[none].sum() + labels_.mean()) / (none.sum() + 1))
    if len(terms):
        parts = [index.nearest(weights[at:at + BATCH], settings.neighbours + 1) for at in range(0, len(weights), BATCH)]
        near, cosine = (np.concatenate(p) for p in zip(*parts))
        votes = index.votes(near, np.where(near == np.arange(len(weights))[:, None], 0, cosine))
        index.curve = _logistic(votes[~np.isnan(votes)], labels_[~np.isnan(votes)])
    return index


def score_toxicity(text: Column, index: ToxicityIndex) -> Column:
    """A struct of ``SCORES`` for every text."""

    @F.pandas_udf(SCORES)
    def score(batch: pd.Series) -> pd.DataFrame:
        parts = []
        for at in range(0, len(batch), BATCH):
            near, cosine = index.nearest_texts(batch.iloc[at:at + BATCH].fillna("").tolist(), index.settings.neighbours)
            evidence = [[(int(index.ids[i]), int(index.labels[i] >= 0.5), float(c)) for i, c in zip(a[:index.settings.evidence], b) if i >= 0] for a, b in zip(near, cosine)]
            parts.append(pd.DataFrame({"score": index.scores(index.votes(near, cosine)), "evidence": evidence}))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"score": [], "evidence": []})

    return score.asNondeterministic()(text)
