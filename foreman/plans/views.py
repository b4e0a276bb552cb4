"""The feeds as named SQL views and as stored catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreman.session import run_dir
from foreman.sources.tables import write_table

VIEW_NAMES = ("equipment_names", "order_info", "mes_run_rates", "period_details", "tool_details")


def register_views(spark: SparkSession, feeds: dict[str, DataFrame]) -> None:
    """Register each feed as a temporary view under its name."""
    for name, df in feeds.items():
        df.createOrReplaceTempView(name)


def view_row_counts(spark: SparkSession, names=VIEW_NAMES) -> DataFrame:
    """Rows per registered view, queried by name through SQL."""
    parts = [f"SELECT '{n}' AS ViewName, COUNT(*) AS ViewRows FROM {n}" for n in names]
    return spark.sql(" UNION ALL ".join(parts))


def publish_tables(spark: SparkSession, feeds: dict[str, DataFrame], schema: str) -> DataFrame:
    """Store each feed as the catalog table ``schema.<name>``: ``TableName, Rows``, counted by name.

    Every run writes new files and then points the table at them, so readers
    never see a mix of old and new rows.
    """
    folder = run_dir(spark, "feed_tables")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{folder}'")
    for name, df in feeds.items():
        write_table(df, f"`{schema}`.`{name}`", "table", options={"path": f"{folder}/{name}"})
    parts = [f"SELECT '{name}' AS TableName, COUNT(*) AS Rows FROM `{schema}`.`{name}`" for name in feeds]
    return spark.sql(" UNION ALL ".join(parts))
