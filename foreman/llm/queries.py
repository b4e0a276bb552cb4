"""The corpus operators with their production settings, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreman.llm import (byte_pairs, fingerprints, jaccard, language, line_dedup, mixing, personal_data, phrase_index,
                         quality, shards, top_k)
from foreman.llm.tables import read_corpus

QUERY_EVERY = 50


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k.top_k(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half corpora takes."""
    return mixing.mix_sources(read_corpus(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, as its text shows it."""
    return language.identify_languages(read_corpus(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near they are to an edited copy and to another document."""
    return fingerprints.compare_with_edits(read_corpus(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 24 shards of nearly equal size."""
    return shards.shard_documents(read_corpus(spark, data_dir, "documents"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents' encodings; the tokenizer is the one in TOKENIZER_DIR."""
    return byte_pairs.encoding_digests(read_corpus(spark, data_dir, "documents"), byte_pairs.read_ranks())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, learned from ``labels``."""
    return quality.score_quality(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a word-shingle similarity of at least 0.8."""
    return jaccard.link_similar(read_corpus(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts, places and scores."""
    return personal_data.personal_data_report(read_corpus(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the corpus's repeated lines kept once."""
    return line_dedup.drop_repeated_lines(read_corpus(spark, data_dir, "documents"))


def documents_with_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of ``benchmark``, how much of them, and of which items."""
    return phrase_index.contamination_report(read_corpus(spark, data_dir, "documents"),
                                             read_corpus(spark, data_dir, "benchmark"))
