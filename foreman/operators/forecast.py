"""Learned estimates: operation run times and machine down risk.

Models are trained with Spark MLlib, so fitting and scoring are distributed
over the same partitions as the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreman.functions.columns import hours_between
from foreman.operators.orders import COMPLETE

# Features: planned spans and execution time of the operation, each with an
# indicator of whether it was given.  Actual times, status and produced or
# scrapped quantities are never features.
_SPANS = {
    "est_hours": ("estimated_start_time", "estimated_end_time"),
    "imposed_hours": ("imposed_start_time", "imposed_end_time"),
    "window_hours": ("earliest_start_time", "latest_end_time"),
}
_NUMBERS = ["exec_time", "fixed_duration", "variable_duration", "setup_duration", "initial_qty", "pom_matl_qty"]


def operation_features(entries: DataFrame) -> DataFrame:
    cols = [F.col("pom_entry_pk")]
    names = []
    for name, (start, end) in _SPANS.items():
        value = hours_between(start, end)
        cols += [F.coalesce(value, F.lit(0.0)).alias(name), value.isNull().cast("double").alias(f"{name}_missing")]
        names += [name, f"{name}_missing"]
    for c in _NUMBERS:
        cols += [F.coalesce(F.col(c), F.lit(0.0)).alias(c), F.col(c).isNull().cast("double").alias(f"{c}_missing")]
        names += [c, f"{c}_missing"]
    return entries.select(*cols, "actual_start_time", "actual_end_time", "pom_entry_status_id"), names


def _is_held_out(folds: int = 5):
    return F.pmod(F.col("pom_entry_pk"), F.lit(folds)) == 0


def training_rows(entries: DataFrame) -> DataFrame:
    """Completed operations with both actual times; label = actual hours."""
    feats, _ = operation_features(entries)
    return (feats.where((F.col("pom_entry_status_id") == COMPLETE) & F.col("actual_start_time").isNotNull()
                        & F.col("actual_end_time").isNotNull())
            .withColumn("label", hours_between("actual_start_time", "actual_end_time")))


def fit_operation_hours(entries: DataFrame, seed: int = 7):
    """Fit a gradient-boosted tree model of actual hours on the training fifths."""
    _, names = operation_features(entries)
    train = training_rows(entries).where(~_is_held_out())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=40,
                     maxDepth=5, stepSize=0.2, seed=seed),
    ]).fit(train)
    return model


def predict_operation_hours(entries: DataFrame, model=None) -> DataFrame:
    """Predicted run hours of every operation without an actual end."""
    model = model or fit_operation_hours(entries)
    feats, _ = operation_features(entries)
    todo = feats.where(F.col("actual_end_time").isNull())
    return model.transform(todo).select(
        "pom_entry_pk", F.greatest(F.col("prediction"), F.lit(0.0)).alias("PredictedHours"))


def operation_hours_quality(entries: DataFrame, model=None) -> DataFrame:
    """Held-out mean absolute error of the model beside the training-median baseline."""
    model = model or fit_operation_hours(entries)
    rows = training_rows(entries)
    median = rows.where(~_is_held_out()).agg(F.percentile_approx("label", 0.5)).first()[0]
    held = model.transform(rows.where(_is_held_out())).withColumn("__median", F.lit(median))
    return held.agg(
        F.count(F.lit(1)).alias("HeldOutRows"),
        F.avg(F.abs(F.greatest(F.col("prediction"), F.lit(0.0)) - F.col("label"))).alias("ModelMAE"),
        F.avg(F.abs(F.col("__median") - F.col("label"))).alias("MedianMAE"))


DOWN = "Down"
_HOUR = 3_600_000_000


def _hour_index(ts) -> F.Column:
    from foreman.functions.columns import epoch_micros
    micros = epoch_micros(ts)
    return ((micros - F.pmod(micros, F.lit(_HOUR))) / F.lit(_HOUR)).cast("long")


def machine_hours(history: DataFrame, as_of: str) -> DataFrame:
    """One row per machine and whole hour it was tracked before ``as_of``.

    Each hour takes the time category in force at its start, read from the
    period that covers it (periods of a machine are contiguous); open
    periods run to ``as_of``.  Adds the machine's ``Down`` starts in the
    previous 24 hours and whether a ``Down`` period starts within the hour.
    """
    from pyspark.sql import Window
    from foreman.functions.columns import ntz
    end_hour = _hour_index(ntz(as_of))
    p = history.select("EquipmentId", "TimeCategory", _hour_index("FromDate").alias("__from_h"),
                       F.col("FromDate"), F.coalesce("ToDate", ntz(as_of)).alias("__end"))
    first_tick = F.when(F.col("FromDate") == F.timestamp_add("HOUR", F.col("__from_h"),
                                                              ntz("1970-01-01 00:00:00")),
                        F.col("__from_h")).otherwise(F.col("__from_h") + 1)
    last_tick = F.least(_hour_index(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("__end"))), end_hour)
    ticks = (p.where(F.col("__end") > F.col("FromDate"))
             .withColumn("__first", first_tick).withColumn("__last", last_tick)
             .where(F.col("__first") <= F.col("__last"))
             .select("EquipmentId", "TimeCategory",
                     F.explode(F.sequence("__first", "__last")).alias("Hour")))
    starts = (history.where(F.col("TimeCategory") == DOWN)
              .groupBy("EquipmentId", _hour_index("FromDate").alias("Hour"))
              .agg(F.count(F.lit(1)).alias("__downs")))
    grid = ticks.join(starts, ["EquipmentId", "Hour"], "left").fillna(0, ["__downs"])
    recent = Window.partitionBy("EquipmentId").orderBy("Hour").rangeBetween(-24, -1)
    return grid.select(
        "EquipmentId", "Hour", "TimeCategory",
        F.coalesce(F.sum("__downs").over(recent), F.lit(0)).alias("DownStarts24h"),
        (F.col("__downs") > 0).cast("int").alias("DownNextHour"))


def _band(c: F.Column) -> F.Column:
    return F.when(c == 0, "0").when(c == 1, "1").when(c == 2, "2").when(c <= 5, "3-5").otherwise("6+")


def _ended_hours(history: DataFrame, as_of: str) -> DataFrame:
    """The machine-hours whose outcome is known at ``as_of``, with their band of recent ``Down`` starts."""
    from foreman.functions.columns import ntz
    hours = machine_hours(history, as_of).where(F.col("Hour") < _hour_index(ntz(as_of)))
    return hours.withColumn("Band", _band(F.col("DownStarts24h")))


def down_risk_quality(history: DataFrame, learn_until: str, as_of: str, prior_weight: float = 2.0) -> DataFrame:
    """The risk table's mean squared error on the hours after it was learned, beside that of a constant risk."""
    from foreman.functions.columns import ntz
    past = _ended_hours(history, learn_until)
    base = past.agg(F.avg("DownNextHour")).first()[0] or 0.0
    table = past.groupBy("TimeCategory", "Band").agg(
        ((F.sum("DownNextHour") + prior_weight * base) / (F.count("*") + prior_weight)).alias("Risk"))
    later = _ended_hours(history, as_of).where(F.col("Hour") >= _hour_index(ntz(learn_until)))
    scored = later.join(table, ["TimeCategory", "Band"], "left").fillna(base, ["Risk"])
    error = lambda risk: F.avg((F.col("DownNextHour") - risk) * (F.col("DownNextHour") - risk))
    return scored.agg(F.count("*").alias("HeldOutHours"), error(F.col("Risk")).alias("ModelError"),
                      error(F.lit(base)).alias("ConstantError"))


def machine_down_risk(history: DataFrame, as_of: str, prior_weight: float = 2.0) -> DataFrame:
    """Each machine's estimated chance that a ``Down`` period starts in the hour after ``as_of``.

    Learned from the machine-hours that ended by ``as_of``: the share of hours in which a
    ``Down`` period started, per (category in force, band of ``Down`` starts
    in the previous 24 hours), shrunk toward the overall share with
    ``prior_weight`` pseudo-hours.  Scored on each machine's ``as_of`` hour.
    """
    from foreman.functions.columns import ntz
    past = _ended_hours(history, as_of)
    base = past.agg(F.avg("DownNextHour").alias("__base")).first()["__base"] or 0.0
    table = past.groupBy("TimeCategory", "Band").agg(F.count(F.lit(1)).alias("__n"),
                                                     F.sum("DownNextHour").alias("__k"))
    at = ntz(as_of)
    covering = history.where((F.col("FromDate") <= at) & (F.col("ToDate").isNull() | (F.col("ToDate") > at)))
    recent = (history.where((F.col("TimeCategory") == DOWN) & (F.col("FromDate") < at)
                            & (F.col("FromDate") >= F.timestamp_add("HOUR", F.lit(-24), at)))
              .groupBy(F.col("EquipmentId").alias("__eq")).agg(F.count(F.lit(1)).alias("__recent")))
    current = (covering.join(recent, covering["EquipmentId"] == F.col("__eq"), "left")
               .select("EquipmentId", "TimeCategory",
                       F.coalesce(F.col("__recent"), F.lit(0)).alias("DownStarts24h"))
               .withColumn("Band", _band(F.col("DownStarts24h"))))
    scored = current.join(table, ["TimeCategory", "Band"], "left").fillna(0, ["__n", "__k"])
    risk = (F.col("__k") + F.lit(prior_weight * base)) / (F.col("__n") + F.lit(prior_weight))
    return scored.select("EquipmentId", F.lit(as_of).cast("timestamp_ntz").alias("AsOf"),
                         F.col("TimeCategory").alias("CurrentCategory"), "DownStarts24h",
                         F.col("__n").alias("SimilarHours"), risk.alias("DownRisk"))
