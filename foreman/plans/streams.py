"""Streaming jobs run to completion over the samples that have landed.

Each job starts its stream with an ``availableNow`` trigger over the sample
files of a data location, waits for it to drain, and returns the table its
sink maintains.  Checkpoints and sink tables live in ``base``; a later run
with the same ``base`` resumes where the last one stopped.  Without one, a
fresh folder under the session's shared checkpoint dir is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreman.operators import repair, status
from foreman.operators.effectiveness import long_downtimes
from foreman.plans import jobs
from foreman.session import run_dir
from foreman.sources.tables import read_source, read_status_stream, table_path, write_table
from foreman.streaming import monitor


# A backlog is worked off in micro-batches of so many files.
MAX_FILES = 64
DRAIN = {"availableNow": True}


def _stream(spark: SparkSession, data_dir: str, max_files: int = MAX_FILES) -> DataFrame:
    return read_status_stream(spark, table_path(data_dir, "status_samples"), max_files_per_trigger=max_files)


def status_monitor_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                          max_files: int = MAX_FILES) -> DataFrame:
    """Status periods tracked by the streaming monitor over all landed samples.

    Samples of unknown machines go to ``base/quarantine``.
    """
    base = base or run_dir(spark, "status_monitor")
    equipment = read_source(spark, "equipment", data_dir)
    resources = read_source(spark, "primary_resources", data_dir)
    queries = [monitor.write_period_stream(_stream(spark, data_dir, max_files), f"{base}/periods", f"{base}/checkpoint",
                                           equipment, resources, DRAIN),
               monitor.quarantine_samples(_stream(spark, data_dir, max_files), f"{base}/quarantine",
                                          f"{base}/quarantine_checkpoint", equipment, DRAIN)]
    for query in queries:
        query.awaitTermination()
    return monitor.read_period_table(spark, f"{base}/periods")


def live_machine_status_stream(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The live status board: each machine's latest status, maintained by a stream."""
    base = base or run_dir(spark, "live_status")
    equipment = read_source(spark, "equipment", data_dir)
    updates = monitor.latest_status_updates(_stream(spark, data_dir), equipment)
    monitor.write_update_log(updates, f"{base}/table", f"{base}/checkpoint", DRAIN).awaitTermination()
    return monitor.read_update_log(spark, f"{base}/table", ["equipment_id"])


def long_downtime_alerts_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                                max_files: int = MAX_FILES) -> DataFrame:
    """Machines that stay down for an hour or more, kept up to date by the status board and the monitor.

    The board's newest sample is the clock.  The board reads first, so the
    monitor has seen every recovery up to that time.
    """
    base = base or run_dir(spark, "downtime_alerts")
    board = live_machine_status_stream(spark, data_dir, f"{base}/board")
    return long_downtimes(status_monitor_stream(spark, data_dir, f"{base}/monitor", max_files), board)


def repair_streamed_history(spark: SparkSession, data_dir: str, base: str | None = None,
                            tracked: DataFrame | None = None) -> DataFrame:
    """Put late samples into the monitor's history and report the time per machine and day that this changes.

    The corrected period table is written to ``base/corrected``.  ``tracked``
    is the history to repair; without one, the monitor tracks it first.
    """
    base = base or run_dir(spark, "history_repair")
    if tracked is None:
        tracked = status_monitor_stream(spark, data_dir, f"{base}/monitor")
    # A copy is late only if its sample is, so copies need not be removed.
    late = status.late_samples(jobs.known_samples(spark, data_dir))
    write_table(repair.corrected_history(tracked, jobs.status_history_backfill(spark, data_dir), late), f"{base}/corrected")
    return repair.changed_hours(tracked, spark.read.parquet(f"{base}/corrected"), jobs.AS_OF)


def _land(spark: SparkSession, data_dir: str, base: str, max_files: int) -> str:
    monitor.land_samples(_stream(spark, data_dir, max_files), f"{base}/landed", f"{base}/checkpoint",
                         read_source(spark, "equipment", data_dir), DRAIN).awaitTermination()
    return f"{base}/landed"


def status_sample_counts_hourly_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                                       max_files: int = MAX_FILES) -> DataFrame:
    """Samples per machine, hour and category, maintained by a stream."""
    return monitor.read_hourly_counts(
        spark, _land(spark, data_dir, base or run_dir(spark, "hourly_counts"), max_files))


def ingest_status_samples(spark: SparkSession, data_dir: str, base: str | None = None,
                          max_files: int = MAX_FILES) -> DataFrame:
    """Land samples from the stream: valid ones in one table, those of unknown machines in quarantine."""
    return monitor.read_landed_samples(
        spark, _land(spark, data_dir, base or run_dir(spark, "ingest_samples"), max_files))
