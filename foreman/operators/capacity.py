"""What resources can do: working hours from the calendar, load against them, and achieved run rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foreman.functions.columns import MICROS_PER_HOUR, decimal_number, epoch_micros, hours_between
from foreman.operators.orders import COMPLETE, RATE_PROPERTY

MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def resource_capacity_by_day(calendar: DataFrame) -> DataFrame:
    """Hours per resource and day in which it can work: ``ResourceId, Day, Hours``.

    A resource works while a calendar row with some efficiency covers the
    moment and no exception with none does.  Rows are cut at midnights, and
    each day is swept on its own: every start and end of a row is a step, and
    equal steps are added up before the shuffle.
    """
    works = F.coalesce("Efficiency", F.lit(0.0)) > 0
    stops = ~works & (F.col("IsException") == 1)
    rows = (calendar.where(F.col("ResourceId").isNotNull() & (F.col("ToDate") > F.col("FromDate")) & (works | stops))
            .select("ResourceId", epoch_micros("FromDate").alias("from"), epoch_micros("ToDate").alias("to"),
                    works.cast("int").alias("works"), stops.cast("int").alias("stops")))
    day = F.floor(F.col("from") / MICROS_PER_DAY), F.floor((F.col("to") - 1) / MICROS_PER_DAY)
    days = rows.withColumn("day", F.explode(F.sequence(*day)))
    midnight = F.col("day") * MICROS_PER_DAY
    edges = F.array(F.struct(F.greatest("from", midnight).alias("at"), F.lit(1).alias("step")),
                    F.struct(F.least("to", midnight + MICROS_PER_DAY).alias("at"), F.lit(-1).alias("step")))
    steps = (days.withColumn("edge", F.explode(edges)).groupBy("ResourceId", "day", F.col("edge.at").alias("at"))
             .agg(F.sum(F.col("works") * F.col("edge.step")).alias("works"),
                  F.sum(F.col("stops") * F.col("edge.step")).alias("stops")))
    sweep = Window.partitionBy("ResourceId", "day").orderBy("at")
    swept = steps.select("ResourceId", "day", (F.lead("at").over(sweep) - F.col("at")).alias("micros"),
                         F.sum("works").over(sweep).alias("works"), F.sum("stops").over(sweep).alias("stops"))
    return (swept.where("works > 0 AND stops = 0 AND micros > 0").groupBy("ResourceId", "day")
            .agg((F.sum("micros") / MICROS_PER_HOUR).alias("Hours"))
            .select("ResourceId", F.date_from_unix_date(F.col("day").cast("int")).alias("Day"), "Hours"))


def capacity_vs_load(load: DataFrame, capacity: DataFrame, primary_resources: DataFrame) -> DataFrame:
    """Open work per workcenter and due week beside the hours that the resources of its name can work."""
    monday = F.date_sub("Day", F.weekday("Day"))
    weekly = (capacity.join(primary_resources, F.col("ResourceId") == F.col("Id"))
              .groupBy(F.col("Name").alias("Workcenter"), monday.alias("DueWeek"))
              .agg(F.sum("Hours").alias("CapacityHours")))
    both = load.join(weekly, ["Workcenter", "DueWeek"], "left").select(
        "Workcenter", "DueWeek", (F.col("LoadDays") * 24).alias("LoadHours"),
        F.coalesce("CapacityHours", F.lit(0.0)).alias("CapacityHours"))
    return both.withColumn("Utilisation", F.when(F.col("CapacityHours") > 0,
                                                 F.col("LoadHours") / F.col("CapacityHours")))


def run_rate_calibration(entries: DataFrame, segment_properties: DataFrame) -> DataFrame:
    """Theoretical run rate per product segment, recipe and machine beside the rate that was achieved.

    Only completed operations with output and both actual times count.  Of
    several theoretical rates the highest positive one is compared.
    """
    recipe = ["ps_name", "ps_ver", "ppr_name", "ppr_version"]
    done = (entries.where((F.col("pom_entry_status_id") == COMPLETE) & (F.col("produced_qty") > 0)
                          & (F.col("actual_end_time") > F.col("actual_start_time")))
            .dropna(subset=recipe))
    achieved = done.groupBy(*recipe, "ERP_WRKCNTR").agg(
        F.count("*").alias("Operations"),
        (F.sum("produced_qty") / F.sum(hours_between("actual_start_time", "actual_end_time"))).alias("AchievedPerHour"))
    rate = decimal_number("VAL")
    theory = (segment_properties.where((F.col("name") == RATE_PROPERTY) & (rate > 0))
              .groupBy(*[F.col(c).alias(k) for c, k in zip(["PS", "PS_VER", "PPR", "PPR_VER"], recipe)])
              .agg(F.max(rate).alias("TheoreticalPerHour")))
    return achieved.join(theory, recipe, "left").select(
        *recipe, "ERP_WRKCNTR", "Operations", "AchievedPerHour", "TheoreticalPerHour",
        (F.col("AchievedPerHour") / F.col("TheoreticalPerHour")).alias("Ratio"))
