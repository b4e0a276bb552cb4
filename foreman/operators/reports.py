"""Operational reports over the feeds and the status history.

Each report is a plain aggregation or join over the outputs of the other
operators, so Catalyst prunes and pushes down through them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreman.functions.columns import hours_between, minutes_between, ntz, sentinel, strip_space
from foreman.operators.ordered import carry, time_slice
from foreman.operators.orders import COMPLETE

RUN = "Run"
DOWN = "Down"


def _clipped_end(as_of: str):
    """End of a period for time accounting: open periods end at ``as_of``."""
    return F.coalesce(F.col("ToDate"), ntz(as_of))


def state_minutes_by_day(history: DataFrame, as_of: str) -> DataFrame:
    """Minutes per machine, calendar day and time category.

    Periods are split at midnights; an open period ends at ``as_of`` (or
    contributes nothing if it starts later).  Each period explodes into the
    days it touches, so the work is proportional to period-days.
    """
    p = history.select("EquipmentId", "TimeCategory", "FromDate", _clipped_end(as_of).alias("__end"))
    p = p.where(F.col("__end") > F.col("FromDate"))
    days = F.sequence(F.to_date("FromDate"), F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("__end"))))
    d = p.withColumn("Day", F.explode(days))
    day_start = F.make_timestamp_ntz(F.year("Day"), F.month("Day"), F.dayofmonth("Day"),
                                     F.lit(0), F.lit(0), F.lit(0))
    day_end = F.timestamp_add("DAY", F.lit(1), day_start)
    lo = F.greatest(F.col("FromDate"), day_start)
    hi = F.least(F.col("__end"), day_end)
    d = d.withColumn("__m", minutes_between(lo, hi))
    return (d.groupBy("EquipmentId", "Day", "TimeCategory").agg(F.sum("__m").alias("Minutes"))
            .where(F.col("Minutes") > 0))


def downtime_by_reason(history: DataFrame) -> DataFrame:
    """Closed ``Down`` periods by first and second reason level."""
    down = history.where(F.col("ToDate").isNotNull() & (F.col("TimeCategory") == DOWN))
    return down.groupBy("Level1", "Level2").agg(
        F.count(F.lit(1)).alias("Periods"), F.countDistinct("EquipmentId").alias("Machines"),
        F.sum(hours_between("FromDate", "ToDate")).alias("Hours"))


def machine_availability(history: DataFrame, as_of: str) -> DataFrame:
    """Share of each machine's tracked time spent in ``Run``; time after ``as_of`` is not counted."""
    end = F.least(_clipped_end(as_of), ntz(as_of))
    length = F.greatest(hours_between("FromDate", end), F.lit(0.0))
    agg = history.groupBy("EquipmentId").agg(
        F.sum(length).alias("TrackedHours"),
        F.sum(F.when(F.col("TimeCategory") == RUN, length).otherwise(F.lit(0.0))).alias("RunHours"))
    return agg.withColumn("Availability", F.when(F.col("TrackedHours") != 0,
                                                 F.col("RunHours") / F.col("TrackedHours")))


def flapping_machines(changes: DataFrame, k: int = 10) -> DataFrame:
    """Machines with the most status changes (first status not counted)."""
    counts = changes.groupBy("equipment_id").agg((F.count(F.lit(1)) - 1).alias("Changes"))
    top = counts.orderBy(F.desc("Changes"), F.asc("equipment_id")).limit(k)
    packed = F.struct((-F.col("Changes")).alias("neg"), F.col("equipment_id").alias("id"),
                      F.col("Changes").alias("changes"))
    return (top.agg(F.sort_array(F.collect_list(packed)).alias("__rows"))
            .select(F.posexplode("__rows").alias("__pos", "__row"))
            .select(F.col("__row.id").alias("equipment_id"), F.col("__row.changes").alias("Changes"),
                    (F.col("__pos") + 1).cast("int").alias("Rank")))


def mtbf_mttr(history: DataFrame) -> DataFrame:
    """Per machine: number of ``Down`` periods, mean repair minutes, mean hours between starts.

    The mean gap between consecutive starts telescopes to
    ``(last start - first start) / (n - 1)``, so no ordered scan is needed.
    """
    down = history.where(F.col("TimeCategory") == DOWN)
    closed_minutes = F.when(F.col("ToDate").isNotNull(), minutes_between("FromDate", "ToDate"))
    agg = down.groupBy("EquipmentId").agg(
        F.count(F.lit(1)).alias("Failures"), F.avg(closed_minutes).alias("MttrMinutes"),
        F.min("FromDate").alias("__first"), F.max("FromDate").alias("__last"))
    return agg.select("EquipmentId", "Failures", "MttrMinutes",
                      F.when(F.col("Failures") >= 2,
                             hours_between("__first", "__last") / (F.col("Failures") - 1)).alias("MtbfHours"))


def stoppages(history: DataFrame, slice_seconds: int = 86400) -> DataFrame:
    """Maximal runs of consecutive non-``Run`` periods per machine.

    A stoppage starts at a non-running period whose predecessor is running
    (or absent); each period finds its stoppage by an ordered scan (the
    latest start at or before it), then stoppages aggregate.
    """
    order = ["FromDate", "Id"]
    slice_ = time_slice("FromDate", slice_seconds)
    d = carry(history, ["EquipmentId"], order, F.col("TimeCategory"), slice_, "__prev_cat")
    stopped = F.col("TimeCategory") != RUN
    starts = stopped & (F.col("__prev_cat").isNull() | (F.col("__prev_cat") == RUN))
    d = carry(d, ["EquipmentId"], order, F.when(starts, F.struct(*[F.col(c) for c in order])),
              slice_, "__stop", inclusive=True)
    d = d.where(stopped)
    last = F.max(F.struct(F.col("FromDate"), F.col("Id"), F.col("ToDate").alias("to")))
    return (d.groupBy("EquipmentId", "__stop")
            .agg(last.alias("__last"), F.count(F.lit(1)).alias("Periods"),
                 F.sort_array(F.collect_set("TimeCategory")).alias("Categories"))
            .select("EquipmentId", F.col("__stop.FromDate").alias("StoppageStart"),
                    F.col("__last.to").alias("StoppageEnd"), "Periods", "Categories"))


def downtime_by_line(history: DataFrame, equipment: DataFrame) -> DataFrame:
    """Closed ``Down`` hours per line (the machine's superior equipment)."""
    lines = equipment.select(F.col("equip_pk").alias("__pk"),
                                               F.col("equip_superior").alias("Line"))
    down = history.where(F.col("ToDate").isNotNull() & (F.col("TimeCategory") == DOWN))
    return (down.join(lines, down["EquipmentId"] == F.col("__pk"), "left")
            .groupBy("Line").agg(F.countDistinct("EquipmentId").alias("Machines"),
                                 F.sum(hours_between("FromDate", "ToDate")).alias("DownHours")))


def order_progress(feed: DataFrame) -> DataFrame:
    """Per header order: operations, completed operations, and their ratio."""
    done = F.when(F.col("EntryStatusId") == COMPLETE, F.col("EntryPrimaryKey"))
    return (feed.groupBy("OrderId")
            .agg(F.countDistinct("EntryPrimaryKey").alias("Operations"), F.countDistinct(done).alias("Completed"))
            .withColumn("Progress", F.col("Completed") / F.col("Operations")))


def workcenter_load(feed: DataFrame) -> DataFrame:
    """Open planned work per workcenter and due week, in days of fixed duration."""
    open_ops = (feed.where(F.col("EntryStatusId") != COMPLETE)
                .select("Workcenter", "EntryPrimaryKey", "DueDate", "FixedDuration").distinct())
    week = F.date_sub(F.to_date("DueDate"), F.pmod(F.dayofweek("DueDate") + 5, F.lit(7)))
    return (open_ops.withColumn("DueWeek", week).groupBy("Workcenter", "DueWeek")
            .agg(F.count(F.lit(1)).alias("Operations"), F.sum("FixedDuration").alias("LoadDays")))


def late_orders(feed: DataFrame) -> DataFrame:
    """Header orders whose operations finished after the order's due date."""
    end = F.when(F.col("EntryActualEndTime") != sentinel(), F.col("EntryActualEndTime"))
    agg = feed.groupBy("OrderPrimaryKey").agg(
        F.first("OrderId").alias("OrderId"), F.first("DueDate").alias("DueDate"), F.max(end).alias("LastEnd"))
    return (agg.where(F.col("LastEnd").isNotNull() & (F.col("DueDate") != sentinel())
                      & (F.col("LastEnd") > F.col("DueDate")))
            .withColumn("LateHours", hours_between("DueDate", "LastEnd")))


def scrap_rate_by_segment(entries: DataFrame) -> DataFrame:
    """Scrap of completed operations per product segment."""
    done = entries.where((F.col("pom_entry_status_id") == COMPLETE) & F.col("ps_name").isNotNull())
    agg = done.groupBy("ps_name").agg(
        F.count(F.lit(1)).alias("Operations"),
        F.coalesce(F.sum("initial_qty"), F.lit(0.0)).alias("InitialQty"),
        F.coalesce(F.sum("scrapped_qty"), F.lit(0.0)).alias("ScrappedQty"))
    return agg.withColumn("ScrapRate", F.when(F.col("InitialQty") != 0, F.col("ScrappedQty") / F.col("InitialQty")))


def duplicate_keys(feed: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Keys given by two or more rows, with the number of distinct value tuples.

    Two aggregations: first by key and values (NULLs compare equal), then by
    key; both aggregate partially, so a key with many rows stays cheap.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    tuples = feed.where(cond).groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("__n"))
    return (tuples.groupBy(*keys).agg(F.sum("__n").alias("Rows"), F.count(F.lit(1)).alias("DistinctValues"))
            .where(F.col("Rows") >= 2))


def fold_name(c) -> F.Column:
    return F.lower(F.rtrim(c))


def resource_name_mismatches(primary_resources: DataFrame, planning_equipment: DataFrame) -> DataFrame:
    """Resources whose names match planning equipment only after case folding and trimming."""
    names = planning_equipment.select(F.col("EquipmentName").alias("EquipmentName")).distinct()
    folded = names.select("EquipmentName", fold_name(F.col("EquipmentName")).alias("__f"))
    res = primary_resources.where(F.col("Name").isNotNull())
    res = res.join(names, res["Name"] == names["EquipmentName"], "left_anti")
    pairs = res.join(folded, fold_name(res["Name"]) == folded["__f"])
    return pairs.where(F.col("Name") != F.col("EquipmentName")).select("Id", "Name", "EquipmentName")


def unknown_spec_equipment(equipment_spec: DataFrame, planning_equipment: DataFrame) -> DataFrame:
    """Specified machine names that are not planning equipment, with their operation counts."""
    names = planning_equipment.select(F.col("EquipmentName").alias("name")).distinct()
    spec = equipment_spec.where(F.col("name").isNotNull())
    return (spec.join(names, "name", "left_anti").groupBy(F.col("name").alias("Name"))
            .agg(F.countDistinct("pom_entry_pk").alias("Operations")))


def missing_rates(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Feed operations without a usable run rate."""
    usable = rates.where(F.col("UnitsPerHour").isNotNull()).select(F.col("OperationName").alias("EntryId")).distinct()
    ops = feed.select("OrderId", "EntryPrimaryKey", "EntryId", "ProductSegmentName")
    return (ops.join(usable, "EntryId", "left_anti")
            .dropDuplicates(["OrderId", "EntryPrimaryKey"])
            .select("OrderId", "EntryPrimaryKey", "EntryId", "ProductSegmentName"))


def late_sample_report(late: DataFrame) -> DataFrame:
    """Per machine: number of late samples and the largest lag in seconds."""
    return late.groupBy("equipment_id").agg(F.count(F.lit(1)).alias("LateSamples"),
                                            F.max("LagSeconds").alias("MaxLagSeconds"))


def orphan_work_orders(mes_orders: DataFrame) -> DataFrame:
    """Work orders whose header reference matches no order id exactly."""
    ids = mes_orders.select(F.col("pom_order_id").alias("__id")).distinct()
    work = mes_orders.where(F.col("ERP_ID").isNotNull()).select("pom_order_pk", "pom_order_id", "ERP_ID")
    orphans = work.join(ids, work["ERP_ID"] == ids["__id"], "left_anti")
    folded = ids.select(F.lower(strip_space("__id")).alias("__f")).distinct().withColumn("__near", F.lit(True))
    return (orphans.join(folded, F.lower(strip_space("ERP_ID")) == folded["__f"], "left")
            .select("pom_order_pk", "pom_order_id", "ERP_ID",
                    F.coalesce(F.col("__near"), F.lit(False)).alias("NearMatch")))


def tool_version_conflicts(tool_version: DataFrame) -> DataFrame:
    """Tool definitions with several version rows and whether their names disagree."""
    return (tool_version.groupBy("TOOL_DEF_ID")
            .agg(F.count(F.lit(1)).alias("Rows"), F.countDistinct("TOOL_DEF_NAME").alias("Names"),
                 F.max(F.col("TOOL_DEF_NAME").isNull()).alias("HasNullName"))
            .where(F.col("Rows") >= 2))


def tool_demand(details: DataFrame) -> DataFrame:
    """Tools ranked by how many header orders need them."""
    return (details.where(F.col("ToolName").isNotNull()).groupBy("ToolName")
            .agg(F.countDistinct("OrderId").alias("Orders"), F.sum("ToolCount").alias("ToolRows")))
