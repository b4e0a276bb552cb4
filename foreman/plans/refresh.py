"""The nightly scheduler refresh: all nine imports in their required order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreman.plans import imports, jobs
from foreman.session import run_dir
from foreman.sources import schemas
from foreman.sources.tables import read_source, write_table


def nightly_refresh(spark: SparkSession, data_dir: str, inputs: dict[str, DataFrame],
                    offset_hours: float | None, as_of: str, base: str | None = None) -> DataFrame:
    """Run the imports, writing every new scheduler table; return rows per table.

    ``inputs`` holds the scheduler-side tables the extract lacks:
    ``entry_codes`` and ``order_codes`` (``id, Description``), ``calendar``
    and ``calendar_states``.  Order: resources, statuses, groups, links,
    orders, rates, actuals, downtime.  Each table is written before a later
    step reads it, so every step reads committed data.
    """
    base = base or run_dir(spark, "nightly_refresh")
    written: dict[str, DataFrame] = {}

    def commit(name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{base}/{name}")
        written[name] = spark.read.parquet(f"{base}/{name}")
        return written[name]

    names = jobs.planning_equipment(spark, data_dir)
    resources = commit("resources", imports.import_resources(read_source(spark, "primary_resources", data_dir), names))
    commit("entry_statuses", imports.import_status_list(None, inputs["entry_codes"]))
    commit("order_statuses", imports.import_status_list(None, inputs["order_codes"]))
    groups = commit("resource_groups", imports.import_resource_groups(
        spark.createDataFrame([], schemas.RESOURCE_GROUPS), names))
    commit("equipment_links", imports.import_equipment_links(
        spark.createDataFrame([], schemas.EQUIPMENT_LINKS), groups, names))
    orders = commit("schedule_orders", imports.import_orders(
        spark.createDataFrame([], schemas.SCHEDULE_ORDERS), jobs.order_info_feed(spark, data_dir)))
    commit("order_resources", imports.import_order_resources(None, orders, jobs.run_rates(spark, data_dir)))
    commit("schedule_orders_actuals", imports.update_completed_operations(
        orders, jobs.completed_operations(spark, data_dir)))
    _, calendar, periods = imports.update_downtime_exceptions(
        resources, inputs["calendar"], read_source(spark, "periods", data_dir), inputs["calendar_states"],
        offset_hours, as_of)
    commit("calendar", calendar)
    commit("periods", periods)
    counts = [df.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(step).alias("Step"), F.lit(name).alias("TableName"), "Rows")
              for step, (name, df) in enumerate(written.items(), 1)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
