"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwire.llm import mixing, near_duplicates, packing, quality_classifier, repeated_lines
from shopwire.llm.common import stored
from shopwire.llm.queries import default_tokenizer
from shopwire.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def beside_other_columns(stage):
    """``stage`` with all columns but those of documents set aside, so that it can't take them for its own."""

    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, tables_dir)
        packed = docs.select(*[c for c in docs.columns if c in COLUMNS], F.struct(*others).alias("_others"))
        done = stage(spark, packed, tables_dir)
        return done.select(*[F.col("_others")[c].alias(c) if c in others else F.col(c) for c in docs.columns])

    return apart


@beside_other_columns
def fit_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds unfit: low quality or toxic."""
    found = quality_classifier.classify(docs, read_table(spark, tables_dir, "labels"))
    return found.filter("kept").select(*docs.columns)


@beside_other_columns
def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that earlier lines match; every document stays."""
    cleaned = repeated_lines.without_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


@beside_other_columns
def different_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


@beside_other_columns
def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", fit_documents),
    ("line dedup", new_lines),
    ("near-duplicates", different_documents),
    ("source mixing", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``, each result stored for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
