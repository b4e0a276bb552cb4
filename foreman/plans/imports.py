"""The scheduler's nine import jobs, as merges of feeds into scheduler tables.

Each job maps feed columns to the target's fields (``map_fields``) and
applies one merge mode from ``operators.sync``.  They return the new target
tables; ``nightly_refresh`` runs them in their required order (groups before
links, orders before rates and actuals).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreman.operators import orders, periods, sync

# Field types of the import-job format.
STRING, NUMBER, DATE = "String", "Number", "Date"

ORDER_KEYS = ["MesOrderPk", "OrderNo", "OperationName", "OpNo"]
ORDER_VALUES = ["DueDate", "MidBatchQuantity", "OrderStatus", "MesOperationPk", "OperationProgress",
                "ProcessTimeType"]
# Orders import: feed column -> (target field, type).
ORDER_FIELDS = [
    ("OrderPrimaryKey", "MesOrderPk", NUMBER), ("OrderId", "OrderNo", STRING),
    ("EntryId", "OperationName", STRING), ("Sequence", "OpNo", NUMBER),
    ("DueDate", "DueDate", DATE), ("ProducedQuantity", "MidBatchQuantity", NUMBER),
    ("OrderStatus", "OrderStatus", STRING), ("EntryPrimaryKey", "MesOperationPk", NUMBER),
    ("EntryStatusId", "OperationProgress", STRING), ("ProcTimeType", "ProcessTimeType", STRING),
]
ACTUAL_KEYS = ["OrderNo", "OpNo"]
# Actuals update: completed-operation column -> (target field, type).
ACTUAL_FIELDS = [
    ("OrderId", "OrderNo", STRING), ("Opno", "OpNo", NUMBER),
    ("ActualStart", "SetupStart", DATE), ("ActualStart", "StartTime", DATE),
    ("ActualEndTime", "EndTime", DATE), ("ActualEndTime", "MidBatchTime", DATE),
    ("ProducedQuantity", "MidBatchQuantity", NUMBER), ("EntryStatusId", "OperationProgress", STRING),
    ("UseActualTimes", "UseActualTimes", NUMBER),
]
ACTUAL_VALUES = ["SetupStart", "StartTime", "EndTime", "MidBatchTime", "MidBatchQuantity",
                 "OperationProgress", "UseActualTimes"]
RATE_KEYS = ["OrderNo", "OpNo", "Resource"]


def map_fields(df: DataFrame, fields: Sequence[tuple[str, str, str]],
               types: Mapping[str, str] | None = None) -> DataFrame:
    """Rename and type feed columns as import fields; one source may feed several fields.

    A Number keeps the column's numeric type; a Date keeps timestamps as
    they are (time of day included) and reads text as ``MM/dd/yyyy``; a
    String is text.
    """
    schema = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out: list[Column] = []
    for source, target, kind in fields:
        c = F.col(source)
        if kind == DATE:
            if schema[source] == "string":
                c = F.to_timestamp_ntz(c, F.lit("MM/dd/yyyy"))
            else:
                c = c.cast("timestamp_ntz")
        elif kind == STRING:
            c = c.cast("string")
        elif kind == NUMBER and schema[source] == "string":
            c = c.cast("double")
        if types and target in types:
            c = c.cast(types[target])
        out.append(c.alias(target))
    return df.select(*out)


def order_fields(feed: DataFrame) -> DataFrame:
    return map_fields(feed, ORDER_FIELDS)


def import_resources(resources: DataFrame, planning_equipment: DataFrame) -> DataFrame:
    """Mirror planning equipment names into the resource list (append, update, delete)."""
    source = planning_equipment.select(F.col("EquipmentName").alias("Name")).distinct()
    return sync.sync_table(resources, source, ["Name"], append=True, update=True, delete=True)


def append_new_resources(resources: DataFrame, planning_equipment: DataFrame) -> DataFrame:
    source = planning_equipment.select(F.col("EquipmentName").alias("Name")).distinct()
    return sync.append_new(resources, source, ["Name"])


def delete_old_resources(resources: DataFrame, planning_equipment: DataFrame) -> DataFrame:
    source = planning_equipment.select(F.col("EquipmentName").alias("Name")).distinct()
    return sync.delete_old(resources, source, ["Name"])


def import_status_list(target: DataFrame | None, codes: DataFrame) -> DataFrame:
    """Reload a status list: clear it, then load one row per code."""
    return sync.replace_all(target, orders.status_codes(codes), ["Name"])


def import_resource_groups(groups: DataFrame, planning_equipment: DataFrame) -> DataFrame:
    """Mirror planning equipment names into resource groups; only the name is mapped."""
    source = planning_equipment.select(F.col("EquipmentName").alias("Name"))
    return sync.sync_table(groups, source, ["Name"], append=True, update=True, delete=True)


def import_equipment_links(links: DataFrame, groups: DataFrame, planning_equipment: DataFrame) -> DataFrame:
    """Append (group, resource) links: group = the machine, resource = its superior.

    Only groups that exist are linked; pairs with a NULL side are skipped.
    """
    source = planning_equipment.select(F.col("EquipmentName").alias("GroupName"),
                                       F.col("EquipmentSuperior").alias("ResourceName"))
    parents = groups.select(F.col("Name").alias("GroupName"))
    return sync.sync_matrix(links, source, parents, ["GroupName"], ["ResourceName"], clear=False)


def import_orders(schedule_orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the order feed on (header key, order id, operation id, sequence); never delete."""
    source = order_fields(feed)
    return sync.sync_table(schedule_orders, source, ORDER_KEYS, append=True, update=True, delete=False,
                           order_by=ORDER_VALUES)


def import_order_resources(links: DataFrame | None, schedule_orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Rebuild every scheduled operation's resource rates: clear all links, then load."""
    source = order_resource_rates(schedule_orders, rates)
    parents = schedule_orders.select("OrderNo", "OpNo")
    return sync.sync_matrix(links, source, parents, ["OrderNo", "OpNo"], ["Resource"], clear=True,
                            order_by=["AutomaticSequencing", "ResourceRatePerHour"])


def order_resource_rates(schedule_orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Each scheduled operation with the run rates of its operation name."""
    ops = schedule_orders.select("OrderNo", "OpNo", F.col("OperationName").alias("__op"))
    return ops.join(rates, ops["__op"] == rates["OperationName"]).select(
        "OrderNo", "OpNo", F.col("Equipment").alias("Resource"), F.lit(1).alias("AutomaticSequencing"),
        F.col("UnitsPerHour").alias("ResourceRatePerHour"))


def with_actual_columns(schedule_orders: DataFrame) -> DataFrame:
    """The order table with the actuals fields, NULL until an update sets them."""
    out = schedule_orders
    for name, kind in [("SetupStart", "timestamp_ntz"), ("StartTime", "timestamp_ntz"),
                       ("EndTime", "timestamp_ntz"), ("MidBatchTime", "timestamp_ntz"), ("UseActualTimes", "int")]:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(kind))
    return out


def update_completed_operations(schedule_orders: DataFrame, completed: DataFrame) -> DataFrame:
    """Write actual times, quantity and progress into existing orders (update only)."""
    source = map_fields(completed, ACTUAL_FIELDS, {"UseActualTimes": "int", "OpNo": "int"})
    return sync.update_current(with_actual_columns(schedule_orders), source, ACTUAL_KEYS,
                               order_by=ACTUAL_VALUES)


def update_downtime_exceptions(resources: DataFrame, calendar: DataFrame, stored_periods: DataFrame,
                               calendar_states: DataFrame, offset_hours: float | None, as_of: str):
    """Publish downtime; the job's own import maps resource names onto themselves."""
    new_calendar, new_periods = periods.publish_downtime(calendar, stored_periods, calendar_states,
                                                         offset_hours, as_of)
    return resources, new_calendar, new_periods
