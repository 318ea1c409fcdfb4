"""Each text operator applied to its whole table, with the settings used in production.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreach.llm import (
    identifiers, imatch, language, mixing, packing, pieces, repetition, simhash, snapshots, spelling, toxicity, vector_codes, warc,
)
from adreach.llm.columns import hash_share, words_of
from adreach.session import save, work_path
from adreach.sources.tables import table_path


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def repetition_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's repetition measures and verdict."""
    judged = repetition.judge_repetition(_documents(spark, base_dir).select("doc_id", "text"))
    return judged.select("doc_id", "repetition.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "covered_fraction", "longest_repeat")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is linked with."""
    coded = save(_documents(spark, base_dir).select("doc_id", simhash.simhash(F.col("text")).alias("fingerprint")), "simhash")
    return simhash.near_duplicate_groups(coded).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the documents."""
    docs = _documents(spark, base_dir)
    held_out = F.coalesce(hash_share(F.col("doc_id"), 4) == 2, F.lit(False))
    learned = language.learn_dictionaries(docs.where(~held_out).select("text", "lang"))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language.predict_language(F.col("text"), learned).alias("p")).select("doc_id", "held_out", "p.*"))


def document_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's personal identifiers: counts and a digest of the fixed forms, and all spans."""
    found = identifiers.find_identifiers(_documents(spark, base_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, identifiers.KINDS), F.sha2(identifiers.listed(F.col("base")), 256).alias("base_sha256"),
                        identifiers.listed(F.col("spans")).alias("spans"))


def maximal_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conversations that are no snapshot of a longer one, rendered with role marks."""
    return snapshots.render_conversations(spark.read.parquet(table_path(base_dir, "conversations")))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mixture with source weights 1, 2, 3, repeating, takes."""
    sized = save(_documents(spark, base_dir).select("doc_id", "source", F.size(words_of(F.col("text"))).cast("bigint").alias("size")), "mixing")
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source")


def edited_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's I-Match fingerprint, that of an edited text, and how like they and the next document's are.

    The edit puts the beginning of the next document, by descending id, in the place of the second half.
    """
    docs = _documents(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = imatch.build_lexicon(docs)
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left(F.coalesce("next_text", F.lit("")), half))
    rows = imatch.with_next(docs).withColumn("edited", edited)
    plain = rows.where("not last").select("bucket", "place", F.col("key").alias("doc_id"), F.char_length("text").cast("bigint").alias("n_chars"),
                                          F.sha2("edited", 256).alias("edited_sha256"))
    line = Window.partitionBy("bucket").orderBy("place")
    prints = (imatch.fingerprints(rows, lexicon, ["bucket", "place"], ["text", "edited"])
              .withColumn("next", F.lead("text").over(line)))
    return plain.join(prints, ["bucket", "place"]).select(
        "doc_id", "n_chars", "edited_sha256", F.col("text").alias("fingerprint"), F.col("edited").alias("edited_fingerprint"),
        imatch.likeness(F.col("text"), F.col("edited")).alias("near_edited"), imatch.likeness(F.col("text"), F.col("next")).alias("near_next"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of four fifths of the documents."""
    docs = _documents(spark, base_dir)
    held_out = F.coalesce(hash_share(F.col("doc_id"), 5) == 0, F.lit(False))
    labels = spark.read.parquet(table_path(base_dir, "labels")).select("doc_id", "toxic")
    index = toxicity.learn_toxicity(docs.where(~held_out).select("doc_id", "text"), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score_toxicity(F.col("text"), index).alias("s"))
    return scored.select("doc_id", "held_out", "s.score", (F.col("s.score") >= 0.5).cast("int").alias("predicted"), "s.evidence")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's record, as read back from WARC archives, in the order of the merged index.

    The pages carry no time of capture; their ids, which ascend, stand for the seconds.
    """
    pages = spark.read.parquet(table_path(base_dir, "pages")).select("page_id", "url", "html", F.timestamp_seconds("page_id").alias("captured_at"))
    path = work_path(spark, "warc")
    warc.write_archives(pages, path)
    index = warc.merge_index(save(warc.read_runs(spark, path), "warc"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text."""
    coded = pieces.round_trip(F.col("text"), pieces.load_model(default_model()))
    return (_documents(spark, base_dir).select("doc_id", coded.alias("c"))
            .select("doc_id", "c.pieces", F.size("c.pieces").alias("n_pieces"), "c.exact"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's 16-part code with its squared error, and the errors summed over equal labels."""
    rows = spark.read.parquet(table_path(base_dir, "embeddings"))
    books = vector_codes.learn_codebooks(rows)
    coded = save(vector_codes.finite_vectors(rows).select("vec_id", "label", vector_codes.encode_vectors(F.col("embedding"), books).alias("c"))
                 .select("vec_id", "label", "c.*"), "codes")
    by_label = save(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "codes")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sequence and place of every document's pieces, packed into sequences of 1024 tokens, with a checksum of their ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cut = packing.document_pieces(_documents(spark, base_dir).select("doc_id", "text"), path)
    placed = packing.pack_pieces(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return placed.withColumn("length", F.col("length").cast("bigint"))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every common word's near words, and the more frequent spelling that it goes back to."""
    found = spelling.spelling_groups(spelling.count_words(_documents(spark, base_dir)))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
