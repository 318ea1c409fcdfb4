"""Mixing sources to target weights by a low-discrepancy schedule.

The points of the van der Corput sequence, mapped through the cumulative
weights of the sources, give each slot of the mixture a source: any stretch
of slots holds every source close to its weight.  Slots are ranked within
their source.  Each source's documents are shuffled, laid end to end and cut
into blocks of equal numbers of words; the slot of rank r takes block r, and
after the last block the source starts again.

Ranks and positions are running totals in two steps: within bounded buckets,
and over the buckets' sums.  So a source with most of the rows is spread over
many tasks.  The sources themselves are a list of configuration size.

Defined results: NULL texts have no words, and documents without words are
never taken.  NULL is a source like any other and comes last.  Equal rows may
swap their places in the shuffle, which changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreach.llm.columns import free_name, words_of
from adreach.session import save

BLOCK_WORDS = 1024
LEAST_BLOCKS = 1000
BUCKET_ROWS = 1024
SLOT_BUCKET = 1 << 14


def source_targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Words to take from each source: shares of the whole by weight, none above ``most`` times its size."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), {i for i, s in enumerate(sizes) if s}
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if each * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else each * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _before(rows: DataFrame, group: str, bucket: str, amount: Column) -> DataFrame:
    """For each group and bucket, the amount in the group's earlier buckets."""
    sums = rows.groupBy(group, bucket).agg(F.sum(amount).alias("amount"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(group, bucket, F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("before"))


def slot_schedule(sources: DataFrame) -> DataFrame:
    """``(slot, number, pass, block)``: what each slot of the mixture takes.

    ``sources (number, slots, blocks, most)`` is numbered from zero; ``slots``
    is how many slots a source should get, at most ``most`` for each block.
    """
    rows = sorted(sources.collect())
    total = max(1, round(sum(r.slots for r in rows)))
    bits = max(1, (total - 1).bit_length())
    reached, bounds = 0.0, []
    for r in rows:
        reached += r.slots
        bounds.append(reached / max(1e-9, sum(x.slots for x in rows)))
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("double") / 2.0**bits
    number = F.least(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= point)), F.lit(len(rows) - 1))
    slots = sources.sparkSession.range(total).withColumnRenamed("id", "slot").select("slot", number.alias("number"), F.floor(F.col("slot") / SLOT_BUCKET).alias("bucket"))
    ranked = slots.withColumn("rank", F.row_number().over(Window.partitionBy("number", "bucket").orderBy("slot")) - 1)
    return (ranked.join(_before(slots, "number", "bucket", F.lit(1)), ["number", "bucket"])
            .withColumn("rank", F.col("rank") + F.col("before")).join(F.broadcast(sources), "number")
            .where(F.col("rank") < F.col("blocks") * F.col("most"))
            .select("slot", "number", F.floor(F.col("rank") / F.col("blocks")).alias("pass"), (F.col("rank") % F.col("blocks")).alias("block")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0, source: str = "source",
                size: str = "size", key: str = "doc_id", seed: int = 11) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (both of the row's source) and ``taken``, the words the mixture takes of each row.

    Sources go by name, NULL last, and ``weights`` are repeated along them.
    ``docs`` is read several times and should be a saved table; existing columns of the three names are replaced.
    """
    spark = docs.sparkSession
    sums = docs.groupBy(F.col(source).alias("s")).agg(F.sum(size).alias("words"), F.count(F.lit(1)).alias("rows")).collect()
    sums.sort(key=lambda r: (r.s is None, r.s or ""))
    targets = source_targets([r.words for r in sums], [weights[i % len(weights)] for i in range(len(sums))], most)
    plan = []
    for i, (r, target) in enumerate(zip(sums, targets)):
        width = max(1, -(-r.words // max(LEAST_BLOCKS, -(-r.words // BLOCK_WORDS))))
        plan.append((i, r.s, r.words, target, width, -(-r.words // width), target / width))
    sources = F.broadcast(spark.createDataFrame(plan, "number int, s string, source_size bigint, target double, width bigint, blocks bigint, slots double"))
    times = save(slot_schedule(sources.select("number", "slots", "blocks", F.lit(most).alias("most")))
                 .groupBy("number", "block").agg(F.count(F.lit(1)).alias("times")), "mixing") if plan else None

    buckets = max(1, sum(r.rows for r in sums) // BUCKET_ROWS)
    plain = docs.drop(*({"source_size", "target", "taken"} & {*docs.columns}))
    held = plain.select(F.struct(*plain.columns).alias("doc"), F.col(source).alias("source"), F.col(size).alias("n"),
                        F.xxhash64(F.lit(seed), key, size).alias("order"), F.monotonically_increasing_id().alias("row"))
    own = save(held.join(sources, F.col("source").eqNullSafe(F.col("s"))).withColumn("bucket", F.pmod("order", F.lit(buckets))), "mixing")
    columns = [F.col(f"doc.`{c}`").alias(c) for c in plain.columns] + [F.col("source_size"), F.col("target")]
    if times is None:
        return own.select(*columns, F.col("width").alias("taken"))
    line = Window.partitionBy("number", "bucket").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    laid = (own.where("n > 0").select("row", "number", "bucket", "width", "n", F.coalesce(F.sum("n").over(line), F.lit(0)).alias("start"))
            .join(_before(own, "number", "bucket", F.col("n")), ["number", "bucket"])
            .withColumn("a", F.col("start") + F.col("before")).withColumn("b", F.col("a") + F.col("n")))
    parts = laid.withColumn("block", F.explode(F.sequence(F.floor(F.col("a") / F.col("width")), F.floor((F.col("b") - 1) / F.col("width")))))
    inside = F.least("b", (F.col("block") + 1) * F.col("width")) - F.greatest("a", F.col("block") * F.col("width"))
    taken = parts.join(times, ["number", "block"]).groupBy("row").agg(F.sum(inside * F.col("times")).alias("taken"))
    return own.join(taken, "row", "left").select(*columns, F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", weights: tuple[float, ...] = (1.0, 2.0, 3.0),
                    most: float = 3.0, key: str = "doc_id") -> DataFrame:
    """The documents the mixture takes, once for each time, with unchanged columns.

    Of the document that the last pass over a source ends in, the nearer whole number of copies is taken.
    """
    row = free_name(docs, "_row_id")
    held = save(docs.withColumn(row, F.monotonically_increasing_id()), "mixing")
    sized = save(held.select(F.col(row).alias("id"), F.col(source).alias("source"), F.col(key).alias("key"),
                             F.size(words_of(F.col(text))).cast("bigint").alias("size")), "mixing")
    copies = (mix_sources(sized, weights, most, key="key").where("size > 0")
              .select(F.col("id").alias(row), F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")).where("copies > 0"))
    again = free_name(docs, "_copy")
    return (held.join(copies, row).withColumn(again, F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns))
