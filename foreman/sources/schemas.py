"""Declared schemas of the tables the jobs read and write.

Each input table has a fixed schema owned by the system that exports it.
Readers check these declarations before any work starts, so a renamed or
retyped column fails the job up front instead of turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

S, L, I, D, T = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EQUIPMENT_CLASS = _schema(("equip_class_pk", L), ("equip_class_name", S))

EQUIPMENT = _schema(("equip_pk", L), ("equip_id", S), ("equip_name", S), ("equip_superior", S),
                    ("equip_class_pk", L), ("equip_in_plant", I))

MES_ORDERS = _schema(
    ("pom_order_pk", L), ("pom_order_id", S), ("matl_def_id", S), ("ppr_name", S), ("ppr_version", S),
    ("actual_start_time", T), ("actual_end_time", T), ("release_date", T), ("due_date", T),
    ("LatestStartTime", T), ("estimated_start_time", T), ("estimated_end_time", T),
    ("pom_matl_qty", D), ("initial_qty", D), ("produced_qty", D), ("scrapped_qty", D),
    ("pom_order_status_id", S), ("pom_order_family_id", S), ("pom_order_type_id", S), ("ERP_ID", S))

ENTRIES = _schema(
    ("pom_entry_pk", L), ("pom_entry_id", S), ("pom_order_pk", L), ("prnt_pom_entry_pk", L),
    ("pom_entry_status_id", S), ("fixed_duration", D), ("fixed_duration_uom_id", S),
    ("variable_duration", D), ("variable_duration_uom_id", S), ("setup_duration", D),
    ("setup_duration_uom_id", S), ("estimated_start_time", T), ("estimated_end_time", T),
    ("actual_start_time", T), ("actual_end_time", T), ("earliest_start_time", T),
    ("latest_end_time", T), ("imposed_start_time", T), ("imposed_end_time", T),
    ("exec_time", D), ("initial_qty", D), ("produced_qty", D), ("scrapped_qty", D),
    ("matl_def_id", S), ("bom_id", S), ("pom_matl_qty", D), ("sequence", I),
    ("ps_name", S), ("ps_ver", S), ("ppr_name", S), ("ppr_version", S), ("ERP_WRKCNTR", S))

EQUIPMENT_SPEC = _schema(("pom_entry_pk", L), ("name", S))

SEGMENT_PROPERTIES = _schema(("PS", S), ("PS_VER", S), ("PPR", S), ("PPR_VER", S), ("name", S), ("VAL", S))

TOOL_SPEC = _schema(("ps", S), ("NUM", L))
TOOL_ITEM = _schema(("SPEC_NUM", L), ("id", S))
TOOL_VERSION = _schema(("TOOL_DEF_ID", S), ("TOOL_DEF_NAME", S))

STATUS_SAMPLES = _schema(("sample_id", L), ("equipment_id", L), ("observed_at", T), ("landed_at", T),
                         ("time_category", S), ("level1", S), ("level2", S), ("level3", S), ("level4", S))

PRIMARY_RESOURCES = _schema(("Id", L), ("Name", S))

PERIODS = _schema(("Id", L), ("ResourceId", L), ("TemplateId", L), ("IsException", I), ("FromDate", T),
                  ("ToDate", T), ("TimeCategory", S), ("Level1", S), ("Level2", S), ("Level3", S),
                  ("Level4", S), ("Consumed", I))

MONITOR_SESSIONS = _schema(("session_id", L), ("started_at", T), ("stopped_at", T))

# Scheduler-side tables that the jobs write and read back.
CALENDAR = _schema(("ResourceId", L), ("TemplateId", L), ("StateId", L), ("IsException", I),
                   ("FromDate", T), ("ToDate", T), ("ReferenceDate", T), ("ReferenceDateType", I),
                   ("Efficiency", D), ("CostFactor", D), ("DatasetId", I))
RESOURCE_CALENDAR = StructType([StructField("Id", L, True), *CALENDAR.fields])
CALENDAR_STATES = _schema(("Id", L), ("Name", S))
CODE_LISTS = _schema(("Id", L), ("List", S), ("Name", S), ("Description", S))
SETTINGS = _schema(("Id", L), ("DowntimeOffsetHours", D))

STATUS_CODES = _schema(("id", S), ("Description", S))
STATUS_LIST = _schema(("Name", S), ("Description", S))
RESOURCE_GROUPS = _schema(("Name", S))
EQUIPMENT_LINKS = _schema(("GroupName", S), ("ResourceName", S))
ORDER_RESOURCES = _schema(("OrderNo", S), ("OpNo", I), ("Resource", S), ("AutomaticSequencing", I),
                          ("ResourceRatePerHour", D))
SCHEDULE_ORDERS = _schema(("MesOrderPk", L), ("OrderNo", S), ("OperationName", S), ("OpNo", I),
                          ("DueDate", T), ("MidBatchQuantity", D), ("OrderStatus", S),
                          ("MesOperationPk", L), ("OperationProgress", S), ("ProcessTimeType", S))

# Input tables by name.
SOURCE_TABLES: dict[str, StructType] = {
    "equipment_class": EQUIPMENT_CLASS,
    "equipment": EQUIPMENT,
    "mes_orders": MES_ORDERS,
    "entries": ENTRIES,
    "equipment_spec": EQUIPMENT_SPEC,
    "segment_properties": SEGMENT_PROPERTIES,
    "tool_spec": TOOL_SPEC,
    "tool_item": TOOL_ITEM,
    "tool_version": TOOL_VERSION,
    "status_samples": STATUS_SAMPLES,
    "primary_resources": PRIMARY_RESOURCES,
    "periods": PERIODS,
    "monitor_sessions": MONITOR_SESSIONS,
    "calendar": RESOURCE_CALENDAR,
    "code_lists": CODE_LISTS,
    "settings": SETTINGS,
}

# The tables that the nightly extract brings; the others arrive or change during the day.
_OTHERS = ("status_samples", "monitor_sessions", "calendar", "code_lists", "settings")
EXTRACT_TABLES = [name for name in SOURCE_TABLES if name not in _OTHERS]
