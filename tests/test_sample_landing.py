"""Samples are landed and counted once whatever order their files arrive in, over restarts and replays."""

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pandas as pd

from foreman.plans import streams
from foreman.streaming import monitor
from tests.compare import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _sample(number: int, hour: int, machine: int = 1) -> dict:
    """A made-up sample, observed and landed at the given hour of one day."""
    at = dt.datetime(2026, 6, 1, hour, number % 60)
    return {"sample_id": number, "equipment_id": machine, "observed_at": at, "landed_at": at, "time_category": "Run",
            "level1": None, "level2": None, "level3": None, "level4": None}


def _store(spark, folder: str, table: str, rows: list[dict], schema, mode: str = "append") -> None:
    frame = spark.createDataFrame([tuple(r[n] for n in schema.names) for r in rows], schema)
    frame.coalesce(1).write.mode(mode).parquet(f"{folder}/{table}.parquet")


def test_late_files_and_copies(spark):
    from foreman.sources.schemas import SOURCE_TABLES, STATUS_SAMPLES
    folder, base = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="landed-")
    equipment = SOURCE_TABLES["equipment"]
    machine = {n: None for n in equipment.names} | {"equip_pk": 1, "equip_id": "M1", "equip_name": "M1"}
    _store(spark, folder, "equipment", [machine], equipment)
    files = [[_sample(7, 20)], [_sample(8, 23), _sample(7, 20)], [_sample(1, 2)], [_sample(1, 2), _sample(9, 23, 5)],
             [_sample(2, 9)], [_sample(3, 2), _sample(8, 23)]]
    for rows in files[:3]:
        _store(spark, folder, "status_samples", rows, STATUS_SAMPLES)
    streams.ingest_status_samples(spark, folder, base, max_files=1)
    for rows in files[3:]:
        _store(spark, folder, "status_samples", rows, STATUS_SAMPLES)
    landed = streams.ingest_status_samples(spark, folder, base, max_files=1)
    assert sorted(r.sample_id for r in landed.collect()) == [1, 2, 3, 7, 8]
    counts = {r.HourStart.hour: r.Samples for r in monitor.read_hourly_counts(spark, f"{base}/landed").collect()}
    assert counts == {2: 2, 9: 1, 20: 1, 23: 1}
    quarantine = spark.read.parquet(f"{base}/landed/quarantine")
    assert [r.sample_id for r in quarantine.collect()] == [9]


def test_replayed_batch_stores_the_same(spark):
    from foreman.sources.schemas import STATUS_SAMPLES
    batch = spark.createDataFrame([tuple(_sample(4, 5).values())], STATUS_SAMPLES)
    landed = tempfile.mkdtemp(prefix="replay-")
    monitor._unseen(batch, 0, landed).write.partitionBy("landed_on").parquet(f"{landed}/batch=0")
    assert monitor._unseen(batch, 1, landed).count() == 0
    monitor._unseen(batch, 0, landed).write.mode("overwrite").partitionBy("landed_on").parquet(f"{landed}/batch=0")
    assert pd.Series([r.sample_id for r in spark.read.parquet(landed).collect()]).tolist() == [4]


def test_jobs_run_without_a_configured_shared_folder():
    code = ("from foreman.session import build_session\n"
            "from foreman.plans import jobs, streams\n"
            "spark = build_session('local[4]', shuffle_partitions=4)\n"
            f"folder = {data_dir('sf0.001')!r}\n"
            "assert jobs.status_history_backfill(spark, folder).count() > 0\n"
            "assert streams.status_monitor_stream(spark, folder).count() > 0\n")
    subprocess.run([sys.executable, "-c", code], check=True, cwd=ROOT, timeout=600)
