"""From raw documents to token ids: language filter, line and document deduplication, mixing, encoding.

``run`` applies STAGES in order; each stage reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreman.llm.byte_pairs import encode_documents, read_ranks
from foreman.llm.jaccard import link_similar
from foreman.llm.language import UNKNOWN, language_of, learn_languages
from foreman.llm.line_dedup import drop_repeated_lines
from foreman.llm.mixing import mix_sources, mixed_texts
from foreman.llm.tables import read_corpus
from foreman.session import run_dir

# Prose scores above 0.9 and texts that are half symbols 0.4; below this, no language is recognisable.
LEAST_LANGUAGE_SCORE = 0.25


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that no language of the corpus explains."""
    found = language_of(learn_languages(docs))
    return (docs.select(F.struct("*").alias("document"), found.alias("found"))
            .where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
            .select("document.*"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that repeat across the corpus once; every document stays."""
    return drop_repeated_lines(docs).select(docs.columns)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, rows that repeat an id among them."""
    # The rows' own numbers tell apart what an id may not.
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct("*").alias("document"))
    copies = link_similar(rows.select("doc_id", "text")).where("doc_id <> component_id").select("doc_id")
    return rows.join(copies, "doc_id", "left_anti").select("document.*")


def to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut texts so that the sources' words meet the mix's weights."""
    return mixed_texts(docs, mix_sources(docs))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, token_ids, decoded``: the training data, and the text that the ids give back."""
    return encode_documents(docs, read_ranks())


STAGES = [
    ("language", in_known_language),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_per_group),
    ("mixing", to_target_weights),
    ("encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs, folder = read_corpus(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
