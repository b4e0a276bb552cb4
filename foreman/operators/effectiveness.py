"""Machine status beside the operations that ran: effectiveness, interruptions and long downtimes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreman.functions.columns import MICROS_PER_HOUR, add_hours, epoch_micros, hours_between, impute_end, ntz
from foreman.operators.ordered import carry, time_slice
from foreman.operators.orders import COMPLETE
from foreman.operators.reports import DOWN, machine_availability
from foreman.operators.status import machine_names

# Operations and downtimes meet in slices of about an operation's length.
MEETING_SECONDS = 6 * 3600
HELD_UP = ("Blocked", "Starved")


def oee_by_machine(history: DataFrame, equipment: DataFrame, entries: DataFrame, rates: DataFrame, as_of: str,
                   end_hours: float) -> DataFrame:
    """Overall equipment effectiveness per machine: availability x performance x quality.

    A machine's operations are the completed ones planned on its name that
    ended while it was tracked, from its first status until ``as_of``.
    """
    machines = (machine_availability(history, as_of)
                .join(history.groupBy("EquipmentId").agg(F.min("FromDate").alias("__since")), "EquipmentId")
                .join(machine_names(equipment), "EquipmentId"))
    best = (rates.where("UnitsPerHour > 0").groupBy(F.col("OperationName").alias("pom_entry_id"))
            .agg(F.max("UnitsPerHour").alias("__rate")))
    good, scrap = (F.coalesce(c, F.lit(0.0)) for c in ("produced_qty", "scrapped_qty"))
    done = (entries.where(F.col("pom_entry_status_id") == COMPLETE)
            .select("pom_entry_id", F.col("ERP_WRKCNTR").alias("ResourceName"), good.alias("__good"),
                    scrap.alias("__scrap"), impute_end("actual_start_time", "actual_end_time", end_hours).alias("__end"))
            .join(best, "pom_entry_id", "left"))
    tracked = (F.col("__end") >= F.col("__since")) & (F.col("__end") < ntz(as_of))
    totals = (done.join(machines.select("EquipmentId", "ResourceName", "__since"), "ResourceName").where(tracked)
              .groupBy("EquipmentId")
              .agg(F.count("*").alias("Operations"), F.sum("__good").alias("__good"), F.sum("__scrap").alias("__scrap"),
                   F.sum((F.col("__good") + F.col("__scrap")) / F.col("__rate")).alias("__ideal")))
    units = F.col("__good") + F.col("__scrap")
    return (machines.join(totals, "EquipmentId", "left")
            .select("EquipmentId", F.coalesce("Operations", F.lit(0)).alias("Operations"), "Availability",
                    F.when(F.col("RunHours") != 0, F.coalesce("__ideal", F.lit(0.0)) / F.col("RunHours"))
                    .alias("Performance"),
                    F.when(units != 0, F.col("__good") / units).alias("Quality"))
            .withColumn("Oee", F.col("Availability") * F.col("Performance") * F.col("Quality")))


def line_bottlenecks(history: DataFrame, equipment: DataFrame, as_of: str) -> DataFrame:
    """Per machine that was down: its line, its hours down, and how long it held up the others on its line meanwhile.

    A machine is held up while it is blocked or starved.  Downtimes and held-up
    periods of a line meet in slices of an hour, each with its part of that hour.
    """
    end = F.least(F.coalesce("ToDate", ntz(as_of)), ntz(as_of))
    lines = equipment.groupBy(F.col("equip_pk").alias("EquipmentId")).agg(F.min("equip_superior").alias("Line"))
    spans = (history.where(F.col("TimeCategory").isin(DOWN, *HELD_UP)).select(
        "EquipmentId", "TimeCategory", epoch_micros("FromDate").alias("from"), epoch_micros(end).alias("to"))
        .where(F.col("to") > F.col("from")).join(lines, "EquipmentId", "left"))
    is_down = F.col("TimeCategory") == DOWN
    down = spans.where(is_down).groupBy("EquipmentId", "Line").agg((F.sum(F.col("to") - F.col("from")) / MICROS_PER_HOUR)
                                                                   .alias("DownHours"))
    hours = F.sequence(F.floor(F.col("from") / MICROS_PER_HOUR), F.floor((F.col("to") - 1) / MICROS_PER_HOUR))
    start = F.col("hour") * MICROS_PER_HOUR
    parts = (spans.where("Line IS NOT NULL").withColumn("hour", F.explode(hours))
             .withColumn("from", F.greatest("from", start)).withColumn("to", F.least("to", start + MICROS_PER_HOUR)))
    held = parts.where(~is_down).select("Line", "hour", F.col("EquipmentId").alias("Held"), F.col("from").alias("since"),
                                        F.col("to").alias("until"))
    shared = F.least("to", "until") - F.greatest("from", "since")
    pairs = (parts.where(is_down).join(held, ["Line", "hour"]).where((F.col("EquipmentId") != F.col("Held")) & (shared > 0))
             .groupBy("EquipmentId", "Held").agg(F.sum(shared).alias("micros")))
    most = F.max(F.struct("micros", (-F.col("Held")).alias("held")))
    totals = pairs.groupBy("EquipmentId").agg((F.sum("micros") / MICROS_PER_HOUR).alias("HeldUpHours"),
                                              (-most["held"]).alias("MostHeldUp"))
    return down.join(totals, "EquipmentId", "left").select(
        "EquipmentId", "Line", "DownHours", F.coalesce("HeldUpHours", F.lit(0.0)).alias("HeldUpHours"), "MostHeldUp")


def operation_downtime(history: DataFrame, equipment: DataFrame, entries: DataFrame, as_of: str,
                       end_hours: float) -> DataFrame:
    """Operations that downtime of their machine interrupted: for how long, how often and mainly why.

    Operations and downtimes are listed under every slice of time they touch
    and meet there; a pair counts in the slice in which its overlap starts.
    """
    def sliced(df: DataFrame, start: str, end: str) -> DataFrame:
        last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col(end))
        return df.where(F.col(end) > F.col(start)).withColumn(
            "__slice", F.explode(F.sequence(time_slice(start, MEETING_SECONDS), time_slice(last, MEETING_SECONDS))))

    machines = history.select("EquipmentId").distinct().join(machine_names(equipment), "EquipmentId")
    operations = (entries.select("pom_entry_pk", F.col("ERP_WRKCNTR").alias("ResourceName"),
                                 F.col("actual_start_time").alias("__start"),
                                 impute_end("actual_start_time", "actual_end_time", end_hours).alias("__end"))
                  .join(machines, "ResourceName"))
    down = history.where(F.col("TimeCategory") == DOWN).select(
        "EquipmentId", "Level1", F.col("FromDate").alias("__from"), F.coalesce("ToDate", ntz(as_of)).alias("__to"))
    begins = F.greatest("__start", "__from")
    micros = epoch_micros(F.least("__end", "__to")) - epoch_micros(begins)
    met = (sliced(operations, "__start", "__end").join(sliced(down, "__from", "__to"), ["EquipmentId", "__slice"])
           .where((micros > 0) & (time_slice(begins, MEETING_SECONDS) == F.col("__slice"))))
    by_reason = (met.groupBy("pom_entry_pk", "EquipmentId", "__start", "__end", "Level1")
                 .agg(F.sum(micros).alias("__down"), F.count("*").alias("__stops")))
    main = F.min(F.struct((-F.col("__down")).alias("least"), "Level1"))
    return (by_reason.groupBy("pom_entry_pk", "EquipmentId", "__start", "__end")
            .agg((F.sum("__down") / MICROS_PER_HOUR).alias("DownHours"), F.sum("__stops").alias("Stops"),
                 main["Level1"].alias("MainReason"))
            .select("pom_entry_pk", "EquipmentId", hours_between("__start", "__end").alias("OperationHours"),
                    "DownHours", "Stops", "MainReason"))


def long_downtimes(periods: DataFrame, latest: DataFrame, hours: float = 1.0) -> DataFrame:
    """Downtimes of at least ``hours``, each once: ``EquipmentId, DownSince, AlertAt, Reason, EndedAt``.

    Consecutive ``Down`` periods of a machine are one downtime, whatever their
    reasons.  One that is still open lasts until the newest ``observed_at`` of
    ``latest``, the last samples of all machines, so a machine that went silent
    is reported too.  The reason is the one in force when the alert was due.
    """
    keys, order, day = ["EquipmentId"], ["FromDate", "Id"], time_slice("FromDate", 86_400)
    is_down = F.col("TimeCategory") == DOWN
    runs = carry(periods, keys, order, F.col("TimeCategory"), day, "__previous")
    starts = is_down & ~F.coalesce(F.col("__previous") == DOWN, F.lit(False))
    runs = carry(runs, keys, order, F.when(starts, F.struct("FromDate", "Id")), day, "__first", inclusive=True)
    due = add_hours("__first.FromDate", hours)
    downtimes = (runs.where(is_down).groupBy("EquipmentId", "__first")
                 .agg(F.max(F.struct("FromDate", "Id", "ToDate"))["ToDate"].alias("EndedAt"),
                      F.max(F.when(F.col("FromDate") < due, F.struct("FromDate", "Id", "Level1")))["Level1"]
                      .alias("Reason")))
    now = latest.agg(F.max("observed_at")).scalar()
    return downtimes.where(F.coalesce("EndedAt", now) >= due).select(
        "EquipmentId", F.col("__first.FromDate").alias("DownSince"), due.alias("AlertAt"), "Reason", "EndedAt")
