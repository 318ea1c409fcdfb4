"""I-Match fingerprints: the terms of middling document frequency, hashed by random parts of the lexicon.

Terms that most documents hold say little, and terms of one or two documents
are often slips; what lies between is the lexicon.  A text keeps its terms in
the lexicon, once each and sorted.  A hash of all of them would change with
any one term, so random subsets of the lexicon, of several sizes, each give
a hash of their own: an edited text keeps the hashes of the subsets that the
edit left alone.

Shares are of distinct documents: those with the same set of terms count as one,
so that the words of a much copied text stay in the lexicon.  The lexicon holds
terms with a document share of at least ``LEAST_SHARE``.  A document adds one to each of its distinct terms, so there are at most (mean
distinct terms) / ``LEAST_SHARE`` of them, whatever the number of documents.
That bounds the broadcast.

Defined results: equal texts have equal fingerprints; NULL is an empty text.
A text without terms of the lexicon is known by all its terms together, so it
is like its equals only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreach.llm.columns import let
from adreach.session import save

LEAST_SHARE = 0.001
MOST_SHARE = 0.2
# One subset for each entry: a term is in it with this chance, one in so many.
SUBSETS = (8, 16, 32, 64, 128, 256) * 8
BUCKET_ROWS = 2000
MOST_BUCKETS = 1024  # their bounds pass through the driver; larger buckets are sorted on disk where they must


def terms(text: Column) -> Column:
    """Hashes of the distinct runs of letters and digits, in lower case, sorted."""
    runs = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.sort_array(F.array_distinct(F.transform(runs, lambda w: F.xxhash64(w))))


def build_lexicon(texts: DataFrame, text: str = "text") -> DataFrame:
    """``(known, subset)``: the terms within the band, counted once for each distinct set of terms, in each random subset that has them."""
    own = texts.select(terms(F.col(text)).alias("terms")).withColumn("whole", F.xxhash64("terms"))
    copies = save(own.groupBy("whole").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "imatch")  # hashes move, texts don't
    share = 1.0 / F.coalesce("copies", F.lit(1))
    each = F.array(F.lit(None).cast("bigint"))  # one row without a term for every document, which counts them
    found = save(own.join(copies, "whole", "left").select(share.alias("share"), F.explode(F.concat("terms", each)).alias("known"))
                 .groupBy("known").agg(F.round(F.sum("share")).cast("bigint").alias("df")), "imatch")
    n = found.where("known is null").agg(F.coalesce(F.max("df"), F.lit(0))).first()[0]
    within = found.where("known is not null").where(F.col("df").between(max(2, math.ceil(LEAST_SHARE * n)), max(2, MOST_SHARE * n)))
    subsets = F.array(*(F.struct(F.lit(k).alias("k"), F.lit(one_in).alias("n")) for k, one_in in enumerate(SUBSETS)))
    own = F.filter(subsets, lambda s: F.pmod(F.xxhash64("known", s.k), s.n) == 0)
    return save(within.select("known", F.explode(own).alias("s")).select("known", F.col("s.k").alias("subset")), "imatch")


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among the subsets that either text has terms of."""
    parts = lambda x: F.regexp_extract_all(x, F.lit("[^ ]+"), F.lit(0))
    subset = lambda x: F.transform(x, lambda p: F.left(p, F.lit(2)))
    share = let(parts(a), lambda x: let(parts(b), lambda y: F.size(F.array_intersect(x, y)) / F.greatest(
        F.size(F.array_union(subset(x), subset(y))), F.lit(1))))
    return F.when(a == b, 1.0).otherwise(share)


def fingerprints(texts: DataFrame, lexicon: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The ``keys``, and the fingerprint of each text column under the column's name.

    A fingerprint lists, for each subset the text has terms of, its number and
    the hash of the terms, as six hexadecimal digits.  ``keys`` name a row; rows
    that are already dealt out by one of them are not moved.
    """
    digits = lambda number, n: F.right(F.lpad(F.lower(F.hex(number)), 16, "0"), F.lit(n))
    end = F.array(F.lit(None).cast("bigint"))  # one row without a term, so that every text stays
    found = lambda i, c: let(terms(F.col(c)), lambda t: F.struct(
        F.lit(i).alias("which"), F.xxhash64(t).alias("whole"), F.concat(t, end).alias("terms")))
    held = texts.select(*keys, F.explode_outer(F.array(*(found(i, c) for i, c in enumerate(columns)))).alias("x"))
    spread = (held.select(*keys, "x.which", "x.whole", "x.terms")  # the terms end here: no row carries the whole list
              .select(*keys, "which", "whole", F.explode_outer("terms").alias("term")))
    marked = spread.join(F.broadcast(lexicon), F.col("term") == F.col("known"), "left").where("known is not null or term is null")
    hashed = marked.groupBy(*keys, "which", "subset").agg(F.max("whole").alias("whole"), F.sort_array(F.collect_list("known")).alias("own"))
    part = F.when(F.col("subset").isNotNull(), F.struct("which", F.concat(digits(F.col("subset"), 2), digits(F.xxhash64("own"), 4)).alias("part")))
    joined = hashed.groupBy(*keys).agg(F.sort_array(F.collect_list(part)).alias("parts"), *(
        F.max(F.when(F.col("which") == i, F.col("whole"))).alias(f"whole_{i}") for i in range(len(columns))))

    def listed(i: int) -> Column:
        own = F.array_join(F.transform(F.filter("parts", lambda p: p.which == i), lambda p: p.part), " ")
        return let(own, lambda x: F.when(x != "", x).otherwise(F.concat(F.lit("="), digits(F.col(f"whole_{i}"), 16))))

    return joined.select(*keys, *(listed(i).alias(c) for i, c in enumerate(columns)))


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(bucket, place, last, key, text, next_text)`` of every row and the one after it, by descending key; the first follows the last.

    Rows are dealt into key ranges of about equal size, each a partition of its
    own, so that what callers make of the texts adds up for one range at a time.
    The first row of each range also stands, marked ``last``, behind the end of
    the range before it.
    """
    n = docs.count()
    parts = min(MOST_BUCKETS, max(1, n // BUCKET_ROWS))
    cuts = sorted({*(docs.agg(F.percentile_approx(key, [k / parts for k in range(1, parts)], 10_000)).first()[0] or [])}) if parts > 1 else []
    coarse = max(1, math.isqrt(len(cuts)))
    groups = [cuts[k:k + coarse] for k in range(0, len(cuts), coarse)]
    below = lambda bounds: F.size(F.filter(bounds, lambda b: b < F.col(key)))
    numbers = lambda values: F.array(*map(F.lit, values)).cast("array<bigint>")
    if groups:
        group = below(numbers([g[-1] for g in groups]))
        bucket = group * coarse + let(group, lambda g: below(F.coalesce(F.get(F.array(*map(numbers, groups)), g), numbers([]))))
    else:
        bucket = F.lit(0)
    dealt = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(bucket, F.lit(-1)).alias("bucket"))
    heads = dealt.groupBy("bucket").agg(F.max("key").alias("head")).collect()
    order = sorted((r.bucket for r in heads), reverse=True)
    before = {b: order[i - 1] for i, b in enumerate(order)}
    ahead = docs.sparkSession.createDataFrame([(r.bucket, r.head, before[r.bucket]) for r in heads], "b int, head bigint, earlier int")
    marks = dealt.join(F.broadcast(ahead), (F.col("bucket") == F.col("b")) & F.col("key").eqNullSafe(F.col("head")), "left")
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("last"))
    copy = F.struct(F.col("earlier").alias("bucket"), F.lit(True).alias("last"))
    rows = marks.select("key", "text", F.explode_outer(F.when(F.col("earlier").isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("at"))
    line = Window.partitionBy("bucket").orderBy("last", F.desc_nulls_last("key"), "text")
    tasks = len(groups) * coarse + 2  # the last is for rows without a key, whose bucket is -1
    return (rows.select("at.bucket", "at.last", "key", "text").repartitionById(tasks, "bucket")
            .withColumn("place", F.row_number().over(line))
            .withColumn("next_text", F.lead("text").over(line)))
