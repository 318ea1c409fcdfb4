"""Groups of spelling variants: words that differ by one letter, led by the most frequent spelling.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  One edit leaves either the first or the last half of a word as it
is, so near words meet in a group of words that share a half.  What is left of
a group's words is sorted and scanned.  Neighbours in the sorted list begin
alike, so the rows of the edit matrix for that beginning are used again, and
only the three cells a row that one edit can reach are kept.  Where a beginning already
needs two edits, the scan jumps over all words that share it.

Groups are small, since their words share half of their letters, and the jumps keep
the scan of a large one close to linear.

Defined results: NULL texts have no words.  A NULL id counts as an empty text.
Repeated rows count each time.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.session import save

LETTERS = "A-Za-zÀ-ÿ"
SMALL = {code: code + 32 for code in range(65, 91)}
HELD_WORDS = 200_000


def count_words(docs: DataFrame, text: str = "text", key: str = "doc_id", shortest: int = 6, least: int = 5, slip_one_in: int = 199) -> DataFrame:
    """``(word, n)``: runs of letters, lower-cased from A to Z, with at least ``shortest`` letters and ``least`` occurrences.

    Some runs lose a letter, as typing slips do: the run's CRC-32 together with
    its document's key says which, so a run slips alike throughout a document.
    With ``slip_one_in`` 0 none does.
    """
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lowered: dict[str, tuple[str, bytes]] = {}
        words: Counter = Counter()
        for batch in batches:
            for doc, one in zip(batch["key"], batch["text"]):
                start = zlib.crc32(f"{doc}:".encode())
                for found, n in Counter(run.findall(one)).items():
                    known = lowered.get(found)
                    if known is None:
                        word = found.translate(SMALL)
                        known = lowered[found] = word, word.encode()
                    word, data = known
                    if slip_one_in:
                        mark = zlib.crc32(data, start)
                        if not mark % slip_one_in:
                            at = mark % len(word)
                            word = word[:at] + word[at + 1:]
                    words[word] += n
                if len(lowered) > HELD_WORDS:
                    lowered.clear()
                if len(words) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(words), "n": list(words.values())})
                    words.clear()
        if words:
            yield pd.DataFrame({"word": list(words), "n": list(words.values())})

    texts = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), F.col(text).alias("text"))
    counted = texts.mapInPandas(count, "word string, n bigint").where(F.char_length("word") >= shortest)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def shared_beginnings(words: list[str]) -> tuple[list[int], list[int]]:
    """For each word of a sorted list, how many letters it shares with the word before, and where the next word shares fewer."""
    shared = [0] * len(words)
    for i in range(1, len(words)):
        n, a, b = 0, words[i - 1], words[i]
        while n < len(a) and n < len(b) and a[n] == b[n]:
            n += 1
        shared[i] = n
    fewer, open_ = [len(words)] * len(words), []
    for i, n in enumerate(shared):
        while open_ and shared[open_[-1]] > n:
            fewer[open_.pop()] = i
        open_.append(i)
    return shared, fewer


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions of the words of a sorted list without repeats that are one edit apart, each pair once."""
    shared, fewer = shared_beginnings(words)
    for i, word in enumerate(words):
        size = len(word)
        rows = [(2, 0, 1)] + [(1, 0, 1)] * size  # edits from each beginning to one letter less of the word, as many and one more
        j = i + 1
        while j < len(words):
            other = words[j]
            del rows[shared[j] + 1:]
            less, same, more = rows[-1]
            for depth in range(len(rows) - 1, len(other)):
                letter = other[depth]
                less = min(less + (not 0 < depth <= size or letter != word[depth - 1]), same + 1)
                same = min(same + (depth >= size or letter != word[depth]), less + 1, more + 1)
                more = min(more + (depth + 1 >= size or letter != word[depth + 1]), same + 1)
                if less > 1 and same > 1 and more > 1:
                    break
                rows.append((less, same, more))
            else:
                if abs(size - len(other)) < 2 and (less, same, more)[size - len(other) + 1] == 1:
                    yield i, j
                j += 1
                continue
            j += 1
            while j < len(words) and shared[j] > depth:
                j = fewer[j]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: every near word of each of ``words (word, n)``, which holds no word twice."""
    size = F.char_length("word")

    def halves(length: Column) -> list[Column]:
        """The groups of a word among words of ``length`` and one letter more: by its first half and by its last."""
        half = F.floor(length / 2).cast("int")
        first = F.struct(length.alias("length"), F.lit(False).alias("back"), F.left("word", half).alias("half"),
                         F.substring(F.col("word"), half + 1, size).alias("rest"))
        last = F.struct(length.alias("length"), F.lit(True).alias("back"), F.right("word", length - half).alias("half"),
                        F.reverse(F.left("word", size - length + half)).alias("rest"))
        return [first, last]

    keyed = words.select("word", "n", F.explode(F.array(*halves(size), *halves(size - 1))).alias("g")).select("g.*", "word", "n")
    group, names = ["length", "back", "half"], ["word", "near", "near_n"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, own = None, []
        for batch in batches:
            pairs = []
            for length, back, half, rest, word, n in batch.itertuples(index=False):
                if held != (length, back, half):
                    pairs += pairs_of(held, own)
                    held, own = (length, back, half), []
                own.append((rest, word, n))
            if pairs:
                yield pd.DataFrame(pairs, columns=names)
        if pairs := pairs_of(held, own):
            yield pd.DataFrame(pairs, columns=names)

    def pairs_of(key: tuple | None, own: list[tuple[str, str, int]]) -> list[tuple[str, str, int]]:
        if len(own) < 2:
            return []
        own.sort()  # by code point, as the scan compares letters
        length, back, _ = key
        half, pairs = length // 2, []
        for i, j in near_pairs([rest for rest, _, _ in own]):
            (_, a, n), (_, b, m) = own[i], own[j]
            if min(len(a), len(b)) == length and not (back and a[:half] == b[:half]):  # else another group has the pair
                pairs += [(a, b, m), (b, a, n)]
        return pairs

    return keyed.repartition(*group).sortWithinPartitions(*group).mapInPandas(scan, "word string, near string, near_n bigint")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: where a word's forms, followed one after another, end.  Each round doubles the steps."""
    roots = save(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = save(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` of every word of ``words (word, n)``.

    ``form`` is the most frequent near word (of equals the first by code point), if it is at
    least ``times`` as frequent as the word; ``root`` is the last form that following forms leads to, or the word itself.
    """
    words = save(words, "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    led = -F.col("best.less") >= times * F.col("n")
    found = save(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(led, F.col("best.near")).alias("form"), F.when(led, -F.col("best.less")).alias("form_n")), "spelling")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
