"""Status change detection and history against sequential models."""

import pandas as pd
import pytest

from foreman.plans import jobs, streams
from tests import models
from tests.compare import assert_same, data_dir

SAMPLE_COLS = ["sample_id", "equipment_id", "observed_at", "landed_at", "time_category",
               "level1", "level2", "level3", "level4"]


def _inputs(folder):
    return (pd.read_parquet(f"{folder}/status_samples.parquet"), pd.read_parquet(f"{folder}/equipment.parquet"),
            pd.read_parquet(f"{folder}/primary_resources.parquet"))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_status_changes_wildcard(spark, scale):
    samples, equipment, _ = _inputs(data_dir(scale))
    expected = models.status_changes(models.valid_samples(samples, equipment))
    assert_same(jobs.status_changes(spark, data_dir(scale)), expected[SAMPLE_COLS])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_status_changes_strict(spark, scale):
    samples, equipment, _ = _inputs(data_dir(scale))
    expected = models.status_changes(models.valid_samples(samples, equipment), wildcard=False)
    assert_same(jobs.status_changes_strict(spark, data_dir(scale)), expected[SAMPLE_COLS])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_status_history_backfill(spark, scale):
    samples, equipment, resources = _inputs(data_dir(scale))
    changes = models.status_changes(models.valid_samples(samples, equipment))
    expected = models.history(changes, equipment, resources)
    got = jobs.status_history_backfill(spark, data_dir(scale))
    assert_same(got, expected[got.columns])


def test_history_laws(spark):
    h = jobs.status_history_backfill(spark, data_dir("sf0.01")).toPandas()
    for _, g in h.groupby("EquipmentId"):
        g = g.sort_values(["FromDate", "Id"])
        assert g["ToDate"].isna().sum() == 1
        assert (g["ToDate"].iloc[:-1].values == g["FromDate"].iloc[1:].values).all()


def test_status_monitor_stream_matches_model(spark):
    folder = data_dir("sf0.01")
    samples, equipment, resources = _inputs(folder)
    expected = models.monitor(samples, equipment, resources)
    got = streams.status_monitor_stream(spark, folder)
    assert_same(got, expected[got.columns])


def test_live_status_equals_current_status(spark):
    folder = data_dir("sf0.01")
    live = streams.live_machine_status_stream(spark, folder)
    assert_same(live, jobs.current_machine_status(spark, folder).toPandas())


def test_hourly_counts_stream_equals_batch(spark):
    folder = data_dir("sf0.01")
    samples, equipment, _ = _inputs(folder)
    v = models.valid_samples(samples, equipment)
    v["HourStart"] = v["observed_at"].dt.floor("h")
    expected = v.groupby(["equipment_id", "HourStart", "time_category"]).size().rename("Samples").reset_index()
    assert_same(streams.status_sample_counts_hourly_stream(spark, folder), expected)


def test_ingest_stream_equals_batch(spark):
    folder = data_dir("sf0.01")
    streamed = streams.ingest_status_samples(spark, folder)
    assert_same(streamed.select(*SAMPLE_COLS), jobs.ingest_status_samples(spark, folder).toPandas())
