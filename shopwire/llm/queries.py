"""Training-data queries over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwire.llm import fingerprints, mixing, near_duplicates, packing, personal_data, quality_classifier, quality_rules, repeated_lines, repeated_passages, sharding, vector_codes
from shopwire.sources.tables import read_table


def default_tokenizer() -> str:
    """The packing tokenizer's file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to their target weights takes."""
    return mixing.source_mix_report(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being unfit for training, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source", "lang"])
    found = quality_classifier.classify(docs, read_table(spark, tables_dir, "labels"))
    return found.select("doc_id", "source", "lang", "evidence", "unfit", "kept")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without lines that earlier lines match, and the removed lines' numbers."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return repeated_lines.without_repeated_lines(docs).select("doc_id", "text", "removed", F.size("removed").alias("n_removed"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens in sequences of 4096: one row per piece with its place."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())


def documents_passing_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's statistics and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    trees = quality_rules.fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.apply_rules(docs, trees)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    found = sharding.shard_documents(read_table(spark, tables_dir, "documents"), shards=8)
    law, none = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", law, "shard", "slot", none)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when all repeated strings of 200 bytes are removed."""
    return repeated_passages.passage_report(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they find the texts."""
    return fingerprints.fingerprint_report(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding as 16 codes, with its error and that of its label."""
    return vector_codes.compression_report(read_table(spark, tables_dir, "embeddings", ["vec_id", "label", "embedding"]))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and all places."""
    return personal_data.personal_data_report(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
