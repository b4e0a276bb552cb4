"""Reading the corpus tables, and giving documents a new text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreman.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def with_text(changed: DataFrame, documents: DataFrame, **added: Column) -> DataFrame:
    """The columns of ``documents`` from the struct ``document``, with the column ``text`` as their text.

    ``n_chars``, where there is one, follows the text.  ``added`` columns come
    last and replace columns of the same name.
    """
    new = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.length("text").cast(documents.schema["n_chars"].dataType)
    kept = [new.get(c, F.col("document").getField(c)).alias(c) for c in documents.columns if c not in added]
    return changed.select(*kept, *[column.alias(name) for name, column in added.items()])
