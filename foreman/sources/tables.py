"""Batch and stream readers and table writers.

A data location holds one Parquet path per table, ``<location>/<table>.parquet``,
which may be a single file or a folder of part files.  Readers apply the
declared schema: a missing column or a column of another type fails before
any data is read, and the result carries exactly the declared columns.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foreman.session import local_path
from foreman.sources.schemas import SOURCE_TABLES, STATUS_SAMPLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and project it to the declared columns."""
    actual = {field.name: field.dataType for field in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_source(spark: SparkSession, table: str, location: str, format: str = "parquet",
                schema: StructType | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Scan one named table and conform it to its declared schema.

    ``format`` is any batch source Spark knows (``parquet``, ``orc``, ``jdbc``
    with ``options``...).  For file formats the path is ``location/table.<format>``.
    """
    declared = schema or SOURCE_TABLES[table]
    reader = spark.read.options(**(options or {}))
    if format == "jdbc":
        df = reader.format("jdbc").option("url", location).option("dbtable", table).load()
    elif format == "parquet":
        df = reader.parquet(table_path(location, table))
    else:
        df = reader.format(format).load(f"{location.rstrip('/')}/{table}.{format}")
    return conform(df, declared, table)


def write_table(df: DataFrame, target: str, format: str = "parquet", mode: str = "overwrite",
                partition_by: Iterable[str] | None = None, options: dict[str, str] | None = None) -> None:
    """Persist a result table; ``overwrite`` replaces earlier content.

    ``target`` is a path, a table name for ``format="table"`` (a catalog
    table), or a database table for ``format="jdbc"``, whose ``options`` then
    hold the ``url`` and the login.
    """
    writer = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if format == "table":
        writer.saveAsTable(target)
    elif format == "jdbc":
        writer.format(format).option("dbtable", target).save()
    else:
        writer.format(format).save(target)


def read_status_stream(spark: SparkSession, location: str, format: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Status samples as an append-only stream of landed files.

    ``location`` is the folder that receives sample files.  A single local
    file is also accepted: its folder is then watched for that file name only.
    """
    reader = spark.readStream.schema(STATUS_SAMPLES).format(format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = location.rstrip("/")
    local = local_path(path)
    if local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
