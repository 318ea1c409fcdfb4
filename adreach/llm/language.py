"""Language identification by compression.

A text compresses best with a dictionary of its own language.  For every
language a raw-content dictionary is filled with text of learned documents;
each text is compressed with every dictionary and the smallest result names
the language.  Long texts are compressed in pieces, so that the dictionary
counts to their end.  When the runner-up is almost as small, the answer is
kept but marked as rejected.

Defined results: a text that is NULL or has no letter is ``und`` with score 0.
If no document can be learned from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
PREDICTION = "lang_pred string, score double, margin double, rejected boolean"


@dataclass(frozen=True)
class DictionaryLimits:
    """The learned sample: at most ``docs`` documents a language, and of each ``pieces`` pieces of ``chars`` characters."""

    docs: int = 200
    pieces: int = 5
    chars: int = 100


def _bytes(text: str) -> bytes:
    """The text in lower case, so that headings and shouting count as their language."""
    return text.lower().encode("utf-8", "surrogatepass")


def sampled_pieces(text: Column, pieces: int, chars: int) -> Column:
    """Pieces from hashed places throughout a text, one from each of ``pieces`` equal stretches; a short text is taken whole."""
    size = F.char_length(text)

    def piece(k: int) -> Column:
        begin, end = F.floor(size * k / pieces), F.floor(size * (k + 1) / pieces)
        return F.substring(text, (begin + F.pmod(F.xxhash64(text, F.lit(k)), end - begin - chars + 1) + 1).cast("int"), F.lit(chars))

    return F.when(size <= pieces * (chars + 1), text).otherwise(F.concat_ws("\n", *map(piece, range(pieces))))


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       limits: DictionaryLimits = DictionaryLimits()) -> dict[str, bytes]:
    """A dictionary for every language of ``labelled``, from a fixed pseudo-random sample of its documents.

    All pieces of the sample are in it.  Languages with more documents come first; they win ties.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("known"))
    one_in = F.greatest(F.lit(1), F.floor(F.col("known") / (4 * limits.docs)))  # about four for each slot, so that few stay empty
    order = F.xxhash64("text")
    drawn = (known.join(F.broadcast(counts), "lang").where(F.pmod(order, one_in) == 0)
             .select("known", "lang", order.alias("order"), sampled_pieces(F.col("text"), limits.pieces, limits.chars).alias("text"))
             .groupBy("known", "lang", F.pmod(F.shiftright("order", 32), F.lit(limits.docs)).alias("slot")).agg(F.min_by("text", "order").alias("text")))
    parts: dict[str, list[bytes]] = {}
    for row in sorted(drawn.collect(), key=lambda r: (-r.known, r.lang, r.slot)):
        parts.setdefault(row.lang, []).append(_bytes(row.text))
    return {name: b"\n".join(own) for name, own in parts.items()}


def predict_language(text: Column, dictionaries: dict[str, bytes], level: int = 6, piece: int = 4096,
                     narrow: float = 0.01) -> Column:
    """A struct of ``PREDICTION`` for every text.

    ``margin`` is how much smaller the best result is than the next, as a
    share of it; below ``narrow`` the prediction is marked as rejected.
    ``score`` is 0.5 without a margin and nears 1 as the margin grows.
    """
    names = list(dictionaries)

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            coders.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False).compress)
        for batch in batches:
            yield pd.DataFrame([answer(t, coders) for t in batch], columns=["lang_pred", "score", "margin", "rejected"])

    def answer(one: str | None, coders) -> tuple:
        if not one or not coders or not any(map(str.isalpha, one)):
            return UNDETERMINED, 0.0, 0.0, True
        data = _bytes(one)
        parts = [data[k:k + piece] for k in range(0, len(data), piece)]
        sizes = np.array([sum(len(code(p)) for p in parts) for code in coders], float)
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        margin = 1 - sizes[best] / others.min() if len(others) else 1.0
        return names[best], float(1 / (1 + np.exp(-40 * margin))), float(margin), bool(margin < narrow)

    return predict.asNondeterministic()(text)
