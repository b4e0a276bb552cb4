"""Correcting a status history that was tracked while some samples were still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foreman.functions.columns import MICROS_PER_HOUR, epoch_micros, ntz

MICROS_PER_DAY = 24 * MICROS_PER_HOUR
DOWN = "Down"


def corrected_history(tracked: DataFrame, rebuilt: DataFrame, late: DataFrame) -> DataFrame:
    """The tracked periods, with those of machines that have ``late`` samples taken from the rebuilt history."""
    machines = late.select(F.col("equipment_id").alias("EquipmentId")).distinct()
    return (tracked.join(machines, "EquipmentId", "left_anti").select(tracked.columns)
            .unionByName(rebuilt.join(machines, "EquipmentId", "left_semi").select(tracked.columns)))


def _edges(history: DataFrame, name: str, as_of: str) -> DataFrame:
    """Starts and ends of periods, cut at midnights: ``EquipmentId, day, at`` and the status from then on as ``name``."""
    end = F.least(F.coalesce("ToDate", ntz(as_of)), ntz(as_of))
    spans = history.select("EquipmentId", "TimeCategory", epoch_micros("FromDate").alias("from"), epoch_micros(end).alias("to"))
    days = spans.where("`to` > `from`").withColumn(
        "day", F.explode(F.sequence(F.floor(F.col("from") / MICROS_PER_DAY), F.floor((F.col("to") - 1) / MICROS_PER_DAY))))
    midnight = F.col("day") * MICROS_PER_DAY

    def edge(at, known: bool, category):
        return F.struct(at.alias("at"), F.struct(F.lit(known).alias("known"), category.alias("category")).alias(name))

    edges = F.array(edge(F.greatest("from", midnight), True, F.col("TimeCategory")),
                    edge(F.least("to", midnight + MICROS_PER_DAY), False, F.lit(None).cast("string")))
    return days.select("EquipmentId", "day", F.inline(edges))


def changed_hours(before: DataFrame, after: DataFrame, as_of: str) -> DataFrame:
    """Per machine and day, the hours whose category differs between two histories, and the hours down in each.

    Periods of one machine must not overlap within a history; open ones end at
    ``as_of``.  Time that only one history covers has changed too.  Each
    machine's day is swept once over the starts and ends of both, so the work
    grows with the number of periods, not with their pairs.
    """
    both = _edges(before, "before", as_of).unionByName(_edges(after, "after", as_of), allowMissingColumns=True)
    # Where one period ends and the next starts, the start (known) is the greater one.
    steps = both.groupBy("EquipmentId", "day", "at").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    sweep = Window.partitionBy("EquipmentId", "day").orderBy("at")
    none = F.struct(F.lit(False).alias("known"), F.lit(None).cast("string").alias("category"))
    spans = steps.select("EquipmentId", "day", (F.lead("at").over(sweep) - F.col("at")).alias("micros"),
                         *[F.coalesce(F.last(name, ignorenulls=True).over(sweep), none).alias(name)
                           for name in ("before", "after")])

    def hours(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("micros"))), F.lit(0)) / MICROS_PER_HOUR

    return (spans.groupBy("EquipmentId", F.date_from_unix_date(F.col("day").cast("int")).alias("Day"))
            .agg(hours(~F.col("before").eqNullSafe(F.col("after"))).alias("HoursChanged"),
                 hours(F.col("before.category") == DOWN).alias("DownHoursBefore"),
                 hours(F.col("after.category") == DOWN).alias("DownHoursAfter"))
            .where("HoursChanged > 0"))
