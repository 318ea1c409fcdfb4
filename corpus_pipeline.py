"""From raw documents to token ids, in five stages.

``STAGES`` lists them in order.  Each stage is a function of the session, the
documents that the stage before it kept, and the folder of the input tables.  Its
result is written as Parquet and read again as the next stage's documents.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm import identifiers, mixing, pieces, repetition, simhash
from adreach.llm.queries import default_model
from adreach.session import save
from adreach.sources.tables import table_path


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text where the documents have that column."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return repetition.drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: 3-word shingles, at most 2 differing bits."""
    return simhash.keep_one_of_each_group(docs, shingle=3, max_bits=2)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each personal identifier in its place."""
    return _with_length(identifiers.mask_identifiers(docs))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources meet their weights, some more than once."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    coded = pieces.round_trip(F.col("text"), pieces.load_model(default_model()))
    return (docs.select("doc_id", "source", coded.alias("c"))
            .select("doc_id", "source", "c.pieces", F.size("c.pieces").alias("n_pieces"), "c.exact"))


STAGES = [
    ("quality rules", quality),
    ("SimHash near-dedup", near_duplicates),
    ("PII", personal_data),
    ("mixing sources to target weights", mixture),
    ("SentencePiece encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), "pipeline")
    return docs
