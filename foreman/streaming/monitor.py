"""Continuous status tracking, one micro-batch at a time.

Samples land as files and are read as a stream.  Samples of unknown machines
go to a quarantine table.  Per machine a stored state holds the newest accepted
position (``observed_at``, ``sample_id``) and the status of the open period.
A micro-batch starts from that state, finds its status changes with the same
sliced scans as the batch history, and writes the periods it opens and closes
and the next state.  The sinks write each micro-batch to its own folder, named
by batch id, so a replayed batch rewrites the same rows and the table read back
is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foreman.operators.ordered import carry, time_slice
from foreman.operators.status import (LANDING_SLICE, ORDER, SAMPLE_COLUMNS, SLICE_SECONDS, first_of_repeats, known_machines,
                                      landing_slice, period_table, status_changes)
from foreman.session import checkpointed
from foreman.sources.schemas import STATUS_SAMPLES

# The period log starts a new age after so many micro-batches: a day of one every 30 seconds.
AGE_BATCHES = 2_880


def accepted_samples(stream: DataFrame, equipment: DataFrame) -> DataFrame:
    """Samples of known machines (a stream-static semi join)."""
    return stream.join(known_machines(equipment), "equipment_id", "left_semi")


def accepted_statuses(samples: DataFrame, newest: DataFrame, width: int = LANDING_SLICE) -> DataFrame:
    """The samples that are not late, without most of those that repeat the status before them.

    newest: per machine, the newest position accepted so far.  Each machine's
    newest sample stays.  A first, narrow pass finds up to when the machine was
    observed before each slice of landing order.  That time heads the slice as a
    row without ``sample_id``, so whole samples are sent and sorted only once.
    """
    part = ["equipment_id", "__landing"]
    samples = samples.withColumn("__landing", landing_slice(width))
    across = Window.partitionBy("equipment_id").orderBy("__landing").rowsBetween(Window.unboundedPreceding, -1)
    heads = (samples.groupBy(*part).agg(F.max("observed_at").alias("seen"))
             .withColumn("before", F.max("seen").over(across)).join(newest, "equipment_id", "left")
             .select(*part, F.greatest("before", "newest.observed_at").alias("observed_at"), "newest")
             .where("observed_at IS NOT NULL"))
    # Along sample_id, a sample observed at the same time as an earlier one is after it.
    inside = Window.partitionBy(*part).orderBy("sample_id")
    passed = inside.rowsBetween(Window.unboundedPreceding, -1)
    accepted = (samples.unionByName(heads, allowMissingColumns=True).repartition(*part)
                .select("*", F.max("observed_at").over(passed).alias("__earlier"), F.first("newest").over(passed).alias("__newest"))
                .where("sample_id IS NOT NULL AND (__earlier IS NULL OR observed_at >= __earlier)")
                .where(F.col("__newest").isNull() | (F.struct(*ORDER) > F.col("__newest"))))
    return (accepted.withColumn("__first", first_of_repeats(inside)).withColumn("__next", F.lead("sample_id").over(inside))
            .where("__first OR __next IS NULL").select(*SAMPLE_COLUMNS))


def track_status(samples: DataFrame, state: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The status periods that new samples open and close, and the state after them.

    samples: those of known machines, in any order; they count in the order of
    ``sample_id``.  A sample observed before an earlier one is late and ignored.
    state: what the call before returned, NULL at first; one row per machine with
    the sample that opened its period and ``newest``, its newest accepted position.
    The first result has the columns of a sample and ``ToDate``, NULL while open.
    """
    position = F.struct(*ORDER)
    samples = samples.select(*SAMPLE_COLUMNS)
    if state is None:
        state = samples.sparkSession.createDataFrame([], STATUS_SAMPLES).withColumn("newest", position)
    kept = checkpointed(accepted_statuses(samples, state.select("equipment_id", "newest")))
    # A machine's open status comes before all of its new samples.
    changes = checkpointed(status_changes(state.select(*SAMPLE_COLUMNS).unionByName(kept)))
    periods = carry(changes, ["equipment_id"], ORDER, F.col("observed_at"), time_slice("observed_at", SLICE_SECONDS),
                    "ToDate", reverse=True)
    known = state.select("sample_id", F.lit(True).alias("__known"))
    events = periods.join(known, "sample_id", "left").where("__known IS NULL OR ToDate IS NOT NULL").drop("__known")
    newest = (kept.select("equipment_id", position.alias("newest")).unionByName(state.select("equipment_id", "newest"))
              .groupBy("equipment_id").agg(F.max("newest").alias("newest")))
    rest = [c for c in SAMPLE_COLUMNS if c not in ("equipment_id", *ORDER)]
    opened = changes.groupBy("equipment_id").agg(F.max(F.struct(*ORDER, *rest)).alias("open"))
    return events, opened.join(newest, "equipment_id").select(
        *[F.col(c if c == "equipment_id" else f"open.{c}").alias(c) for c in SAMPLE_COLUMNS], "newest")


def write_period_stream(stream: DataFrame, target: str, checkpoint: str, equipment: DataFrame,
                        primary_resources: DataFrame, trigger: dict | None = None, age_batches: int = AGE_BATCHES):
    """Write each micro-batch's opens and closes to ``target/changes/age=<n>/batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch harmless.  When
    an age ends, the period table as it then stands is written to
    ``target/folded``, so ``read_period_table`` never needs the log of earlier ages.
    The machines' states take turns in two folders, so the one before a replayed batch is still there.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        states = [f"{target}/state/turn={turn % 2}" for turn in (batch_id - 1, batch_id)]
        age, place = divmod(batch_id, age_batches)
        if age and place == 0:
            folded = _latest_periods(_period_log(batch.sparkSession, target, age - 1))
            folded.write.mode("overwrite").parquet(f"{target}/folded/age={age - 1}")
        events, state = track_status(accepted_samples(batch, equipment),
                                     batch.sparkSession.read.parquet(states[0]) if batch_id else None)
        state.write.mode("overwrite").parquet(states[1])
        rows = period_table(events, equipment, primary_resources)
        rows.write.mode("overwrite").parquet(f"{target}/changes/age={age}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()


def _period_log(spark: SparkSession, target: str, age: int) -> DataFrame:
    """An age's opens and closes, and the periods known before it."""
    log = spark.read.parquet(f"{target}/changes/age={age}")
    return log.unionByName(spark.read.parquet(f"{target}/folded/age={age - 1}")) if age else log


def _latest_periods(log: DataFrame) -> DataFrame:
    """One row per period id, its closed version when there is one."""
    cols = [c for c in log.columns if c != "Id"]
    latest = F.max(F.struct(F.col("ToDate").isNotNull().alias("closed"), F.col("batch"),
                            *[F.col(c) for c in cols if c != "batch"]))
    return log.groupBy("Id").agg(latest.alias("__r")).select("Id", *[F.col(f"__r.{c}").alias(c) for c in cols])


def read_period_table(spark: SparkSession, target: str) -> DataFrame:
    """The period table as of the last micro-batch."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/changes")
    ages = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    newest = max(int(age.getPath().getName().removeprefix("age=")) for age in ages)
    return _latest_periods(_period_log(spark, target, newest)).drop("batch")


def latest_status_updates(stream: DataFrame, equipment: DataFrame) -> DataFrame:
    """Each machine's latest sample, as a streaming aggregation (update mode)."""
    samples = accepted_samples(stream, equipment)
    ranked = F.struct(F.col("observed_at"), F.col("sample_id"),
                      *[F.col(c) for c in SAMPLE_COLUMNS if c not in ("observed_at", "sample_id")])
    return (samples.groupBy("equipment_id").agg(F.max(ranked).alias("__s"))
            .select(*[F.col(f"__s.{c}").alias(c) for c in SAMPLE_COLUMNS]))


def write_update_log(updates: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Write each micro-batch's updated rows to ``target/batch=<id>`` (idempotent per batch)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def read_update_log(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The current table behind an update log: each key's row from its latest batch."""
    log = spark.read.parquet(target)
    cols = [c for c in log.columns if c != "batch"]
    latest = F.max(F.struct(F.col("batch"), *[F.col(c) for c in cols if c not in keys]))
    return log.groupBy(*keys).agg(latest.alias("__r")).select(
        *[F.col(c) if c in keys else F.col(f"__r.{c}").alias(c) for c in cols])


def _unseen(batch: DataFrame, batch_id: int, landed: str) -> DataFrame:
    """The batch's samples, once each, that no earlier batch has landed.

    Copies of a sample are exact, so they share its landing time, and only the
    stored samples of the batch's own landing days can hold one.  A replayed
    batch leaves out what it stored itself the first time.
    """
    spark = batch.sparkSession
    batch = batch.dropDuplicates(["sample_id"]).withColumn("landed_on", F.to_date("landed_at"))
    if batch_id == 0:
        return batch
    days = [row[0] for row in batch.select("landed_on").distinct().collect()]
    stored = (spark.read.schema("sample_id long, batch long, landed_on date").parquet(landed)
              .where((F.col("batch") < batch_id) & F.col("landed_on").isin(days)))
    return batch.join(stored.select("sample_id"), "sample_id", "left_anti")


def _store_unseen(batch: DataFrame, batch_id: int, landed: str) -> None:
    rows = _unseen(batch, batch_id, landed)
    rows.write.mode("overwrite").partitionBy("landed_on").parquet(f"{landed}/batch={batch_id}")


def quarantine_samples(stream: DataFrame, target: str, checkpoint: str, equipment: DataFrame,
                       trigger: dict | None = None):
    """Store the samples of unknown machines in ``target``, once each."""
    unknown = stream.join(known_machines(equipment), "equipment_id", "left_anti")
    writer = (unknown.writeStream.foreachBatch(lambda batch, batch_id: _store_unseen(batch, batch_id, target))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def land_samples(stream: DataFrame, target: str, checkpoint: str, equipment: DataFrame,
                 trigger: dict | None = None):
    """Store every sample once, however late it or its copies arrive.

    Per micro-batch, samples of known machines go to ``target/samples``, the
    others to ``target/quarantine``, and how many samples each machine, hour
    and category gained goes to ``target/hourly``.  Each batch has folders of
    its own, so a replayed batch rewrites them and nothing is counted twice.
    """
    known = known_machines(equipment)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, how in (("samples", "left_semi"), ("quarantine", "left_anti")):
            _store_unseen(batch.join(known, "equipment_id", how), batch_id, f"{target}/{name}")
        new = (batch.sparkSession.read.schema(batch.schema).parquet(f"{target}/samples/batch={batch_id}"))
        hour = F.date_trunc("hour", F.col("observed_at")).cast("timestamp_ntz")
        (new.groupBy("equipment_id", hour.alias("HourStart"), "time_category").agg(F.count("*").alias("Samples"))
         .write.mode("overwrite").parquet(f"{target}/hourly/batch={batch_id}"))
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def read_landed_samples(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(STATUS_SAMPLES).parquet(f"{target}/samples").select(*STATUS_SAMPLES.names)


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    """Samples per machine, hour and category: the sum of what the batches added."""
    keys = ["equipment_id", "HourStart", "time_category"]
    return spark.read.parquet(f"{target}/hourly").groupBy(*keys).agg(F.sum("Samples").alias("Samples"))
