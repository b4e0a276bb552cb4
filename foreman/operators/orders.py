"""Order, operation, run-rate and tool feeds for the scheduler.

Header orders own work orders (``work.ERP_ID = header.pom_order_id``); the
work orders' root operations (``entries`` rows without a parent entry) are
planned on the machines of their equipment specifications.  All joins are
inner equi-joins with exact binary equality, and nothing is deduplicated:
repeated specs, names or versions multiply rows, as the scheduler's views do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreman.functions.columns import (days_from_duration, fill_defaults, impute_end,
                                       sentinel)

PROC_TIME_TYPE = "Res. Specific Rate Per Hour"
RATE_PROPERTY = "TheoreticalRate"
COMPLETE = "Complete"

# Header-order columns of the order feed, in output order: (source, output).
ORDER_COLUMNS = [
    ("pom_order_pk", "OrderPrimaryKey"), ("pom_order_id", "OrderId"),
    ("matl_def_id", "MaterialDefinitionId"), ("ppr_name", "Recipe"), ("ppr_version", "RecipeVersion"),
    ("actual_start_time", "ActualStart"), ("actual_end_time", "ActualEndTime"),
    ("release_date", "ReleaseDate"), ("due_date", "DueDate"), ("LatestStartTime", "LatestStartTime"),
    ("estimated_start_time", "EstimatedStart"), ("estimated_end_time", "EstimatedEnd"),
    ("pom_matl_qty", "MaterialQuantity"), ("initial_qty", "InitialQuantity"),
    ("produced_qty", "ProducedQuantity"), ("scrapped_qty", "ScrapQuantity"),
    ("pom_order_status_id", "OrderStatus"), ("pom_order_family_id", "OrderFamily"),
    ("pom_order_type_id", "OrderType"), ("ERP_ID", "ErpOrder"),
]

# Operation columns of the order feed, in output order: (source, output).
ENTRY_COLUMNS = [
    ("pom_entry_id", "EntryId"), ("pom_entry_pk", "EntryPrimaryKey"),
    ("fixed_duration", "FixedDuration"), ("fixed_duration_uom_id", "FixedDurationUoM"),
    ("variable_duration", "VariableDuration"), ("variable_duration_uom_id", "VariableDurationUoM"),
    ("setup_duration", "SetupDuration"), ("setup_duration_uom_id", "SetupDurationUoM"),
    ("estimated_start_time", "EntryEstimatedStartTime"), ("estimated_end_time", "EntryEstimatedEndTime"),
    ("actual_start_time", "EntryActualStartTime"), ("actual_end_time", "EntryActualEndTime"),
    ("earliest_start_time", "EarliestStartTime"), ("latest_end_time", "LatestEndTime"),
    ("imposed_start_time", "ImposedStartTime"), ("imposed_end_time", "ImposedEndTime"),
    ("exec_time", "EntryExecutionTime"), ("initial_qty", "EntryInitialQuantity"),
    ("produced_qty", "EntryProducedQuantity"), ("scrapped_qty", "EntryScrappedQuantity"),
    ("pom_entry_status_id", "EntryStatusId"), ("matl_def_id", "EntryMaterialDefinitionId"),
    ("bom_id", "EntryBillOfMaterialId"), ("pom_matl_qty", "EntryMaterialDefinitionQuantity"),
    ("sequence", "Sequence"), ("ps_name", "ProductSegmentName"),
]

# Feed columns that keep their NULLs: the keys.
FEED_KEYS = ("OrderPrimaryKey", "OrderId", "EntryId", "EntryPrimaryKey")


def order_chain(mes_orders: DataFrame, entries: DataFrame, equipment_spec: DataFrame,
                planning_equipment: DataFrame) -> DataFrame:
    """Header order x work order x root operation x spec x planning equipment.

    Columns are prefixed: ``h_`` header, ``w_`` work order, ``e_`` entry,
    ``s_name`` the specified machine and ``q_EquipmentId`` its MES id.  The
    selective, small joins run first; the header join last, where a blanket
    header with many work orders is a skewed key that adaptive execution splits.
    """
    roots = entries.where(F.col("prnt_pom_entry_pk").isNull()).select(
        *[F.col(c).alias(f"e_{c}") for c in entries.columns])
    spec = equipment_spec.where(F.col("name").isNotNull()).select(
        F.col("pom_entry_pk").alias("s_entry"), F.col("name").alias("s_name"))
    names = planning_equipment.select(
        F.col("EquipmentName").alias("q_name"), F.col("EquipmentId").alias("q_EquipmentId"))
    work = mes_orders.where(F.col("ERP_ID").isNotNull()).select(
        F.col("pom_order_pk").alias("w_pom_order_pk"), F.col("ERP_ID").alias("w_ERP_ID"))
    headers = mes_orders.select(*[F.col(c).alias(f"h_{c}") for c in mes_orders.columns])

    planned = (spec.join(names, F.col("s_name") == F.col("q_name"))
               .join(roots, F.col("s_entry") == F.col("e_pom_entry_pk")))
    with_work = planned.join(work, F.col("e_pom_order_pk") == F.col("w_pom_order_pk"))
    return with_work.join(headers, F.col("w_ERP_ID") == F.col("h_pom_order_id"))


def order_operations(chain: DataFrame) -> DataFrame:
    """The shared join of the order and tool feeds, one row per combination."""
    return chain.select(
        F.col("h_pom_order_pk").alias("OrderPrimaryKey"), F.col("h_pom_order_id").alias("OrderId"),
        F.col("w_pom_order_pk").alias("WorkOrderPrimaryKey"),
        F.col("e_pom_entry_pk").alias("EntryPrimaryKey"), F.col("s_name").alias("Workcenter"),
        F.col("q_EquipmentId").alias("EquipmentId"))


def order_info(chain: DataFrame) -> DataFrame:
    """The 49-column order and operation feed.

    Header columns come from the header order, operation columns from the
    root operation of its work order.  ``FixedDuration`` is converted to days
    by its unit (the unit column keeps its text).  Every NULL except in the
    four keys becomes '', 0 or 1900-01-01 by type.
    """
    cols: list[Column] = [F.col(f"h_{src}").alias(out) for src, out in ORDER_COLUMNS]
    for src, out in ENTRY_COLUMNS:
        if src == "fixed_duration":
            cols.append(days_from_duration("e_fixed_duration", "e_fixed_duration_uom_id").alias(out))
        else:
            cols.append(F.col(f"e_{src}").alias(out))
    cols += [F.col("s_name").alias("Workcenter"), F.col("s_name").alias("WorkcenterUnit"),
             F.lit(PROC_TIME_TYPE).alias("ProcTimeType")]
    return fill_defaults(chain.select(*cols), keep=FEED_KEYS)


def ordered_order_feed(feed: DataFrame) -> DataFrame:
    """The order feed sorted by ``OrderId`` (binary order), then ``Sequence``."""
    return feed.orderBy("OrderId", "Sequence")


def run_rates(entries: DataFrame, segment_properties: DataFrame, name: str = RATE_PROPERTY) -> DataFrame:
    """Each operation's run rate: ``OperationName, Equipment, UnitsPerHour``.

    Looked up by product segment, segment version, recipe and recipe version
    (all four exact); every operation takes part, root or nested.  The rate
    is the property text read as a decimal number, NULL when it is not one.
    """
    props = segment_properties.where(F.col("name") == F.lit(name)).select("PS", "PS_VER", "PPR", "PPR_VER", "VAL")
    ops = entries.select("pom_entry_id", "ERP_WRKCNTR", "ps_name", "ps_ver", "ppr_name", "ppr_version")
    cond = ((ops["ps_name"] == props["PS"]) & (ops["ps_ver"] == props["PS_VER"])
            & (ops["ppr_name"] == props["PPR"]) & (ops["ppr_version"] == props["PPR_VER"]))
    from foreman.functions.columns import decimal_number
    return ops.join(props, cond).select(
        F.col("pom_entry_id").alias("OperationName"), F.col("ERP_WRKCNTR").alias("Equipment"),
        decimal_number("VAL").alias("UnitsPerHour"))


def tool_chain(tool_spec: DataFrame, tool_item: DataFrame, tool_version: DataFrame) -> DataFrame:
    """Product segment to tool definition versions: ``ps, ToolDefinitionId, ToolName``."""
    return (tool_spec.join(tool_item, tool_spec["NUM"] == tool_item["SPEC_NUM"])
            .join(tool_version, tool_item["id"] == tool_version["TOOL_DEF_ID"])
            .select("ps", F.col("TOOL_DEF_ID").alias("ToolDefinitionId"),
                    F.col("TOOL_DEF_NAME").alias("ToolName")))


def order_tools(chain: DataFrame, tools: DataFrame) -> DataFrame:
    """Header-order operations expanded to the tools their product segments need.

    Every version row of a definition and every repeated item gives a row.
    """
    ops = chain.select(F.col("h_pom_order_pk").alias("OrderPrimaryKey"),
                       F.col("h_pom_order_id").alias("OrderId"),
                       F.col("e_pom_entry_pk").alias("EntryPrimaryKey"),
                       F.col("e_sequence").alias("Sequence"), F.col("e_ps_name").alias("__ps"))
    return ops.join(tools, ops["__ps"] == tools["ps"]).select(
        "OrderPrimaryKey", "OrderId", "EntryPrimaryKey", "Sequence", "ToolDefinitionId", "ToolName")


def group_count(df: DataFrame, keys: list[str], column: str, output: str) -> DataFrame:
    """Attach to every row its group's count of non-NULL ``column`` values.

    The same total as ``count(column) OVER (PARTITION BY keys)``, computed as
    a partially aggregated count joined back (NULL keys match NULL keys), so
    a hot group is pre-aggregated before the shuffle instead of landing in
    one window task.
    """
    counts = df.groupBy(*keys).agg(F.count(column).alias(output))
    renamed = counts.select(*[F.col(k).alias(f"__g_{k}") for k in keys], output)
    cond = F.lit(True)
    for k in keys:
        cond = cond & df[k].eqNullSafe(renamed[f"__g_{k}"])
    return df.join(renamed, cond, "left").drop(*[f"__g_{k}" for k in keys])


def tool_row_counts(tools: DataFrame) -> DataFrame:
    """Order tool rows with ``ToolCount``: rows naming that tool in that order."""
    return group_count(tools, ["OrderId", "ToolName"], "ToolName", "ToolCount")


def tool_details(tools: DataFrame) -> DataFrame:
    """One row per (order, tool name): how many tool rows, and one sequence.

    ``ToolCount`` counts rows with a non-NULL name (a NULL-name group has 0).
    ``Sequence`` and ``OrderPrimaryKey`` come from the row with the lowest
    (``Sequence``, ``OrderPrimaryKey``), NULL sequences counting as 0.
    """
    first = F.min(F.struct(F.coalesce(F.col("Sequence"), F.lit(0)).alias("seq"),
                           F.col("OrderPrimaryKey").alias("pk")))
    return (tools.groupBy("OrderId", "ToolName")
            .agg(F.count("ToolName").alias("ToolCount"), first.alias("__first"))
            .select(F.col("__first.pk").alias("OrderPrimaryKey"), "OrderId",
                    F.col("__first.seq").alias("Sequence"), "ToolName", "ToolCount",
                    F.lit(1).alias("RowNum")))


def completed_operations(feed: DataFrame, hours: float = 6.0, status: str = COMPLETE) -> DataFrame:
    """Actual times of complete operations, for the scheduler's actuals update.

    Filters on the operation's status but reports the header order's times
    and quantity, as the feed carries them.  An end left at 1900-01-01 by
    default filling becomes start + ``hours``.
    """
    return feed.where(F.col("EntryStatusId") == F.lit(status)).select(
        "OrderId", F.col("Sequence").alias("Opno"), "ActualStart",
        impute_end("ActualStart", "ActualEndTime", hours, missing="sentinel").alias("ActualEndTime"),
        "ProducedQuantity", "WorkcenterUnit", "EntryStatusId", F.lit(1).alias("UseActualTimes"))


def order_defaults(mes_orders: DataFrame) -> DataFrame:
    """MES orders with NULLs replaced by typed defaults, keys untouched."""
    return fill_defaults(mes_orders, keep=("pom_order_pk", "pom_order_id"))


def normalized_durations(entries: DataFrame) -> DataFrame:
    """Each operation's fixed duration in days; a NULL duration gives 0."""
    days = days_from_duration("fixed_duration", "fixed_duration_uom_id", split_divisors=True)
    return entries.select("pom_entry_pk", "fixed_duration", "fixed_duration_uom_id",
                          F.coalesce(days, F.lit(0.0)).alias("FixedDurationDays"))


def imputed_ends(entries: DataFrame, hours: float) -> DataFrame:
    """Each operation's end, or its start plus ``hours`` when the end is missing."""
    return entries.select(
        "pom_entry_pk", "actual_start_time", "actual_end_time",
        impute_end("actual_start_time", "actual_end_time", hours).alias("EndTime"),
        (F.col("actual_end_time").isNull() & F.col("actual_start_time").isNotNull()).alias("Imputed"))


def status_codes(codes: DataFrame, code_column: str = "id") -> DataFrame:
    """A status code list for the scheduler: ``Name``, ``Description`` ('' for NULL)."""
    return codes.select(F.col(code_column).alias("Name"),
                        F.coalesce(F.col("Description"), F.lit("")).alias("Description"))
