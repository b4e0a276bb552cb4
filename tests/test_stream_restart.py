"""The streaming monitor over many landed files, stopped and resumed from its checkpoint."""

import os
import tempfile
import time

import pandas as pd

from foreman.plans import streams
from foreman.sources.tables import read_source
from foreman.streaming import monitor
from tests import models
from tests.compare import assert_same, data_dir


def _land(samples: pd.DataFrame, folder: str, parts: int, chosen: range) -> None:
    """Write the chosen parts of the samples, in landing order, as separate files."""
    ordered = samples.sort_values("sample_id", kind="stable").reset_index(drop=True)
    size = -(-len(ordered) // parts)
    for i in chosen:
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        ordered.iloc[i * size:(i + 1) * size].to_parquet(path, index=False)
        stamp = time.time() - 10_000 + i
        os.utime(path, (stamp, stamp))


def test_monitor_resumes_without_duplicates(spark):
    folder = data_dir("sf0.001")
    samples = pd.read_parquet(f"{folder}/status_samples.parquet")
    equipment = pd.read_parquet(f"{folder}/equipment.parquet")
    resources = pd.read_parquet(f"{folder}/primary_resources.parquet")
    expected = models.monitor(samples, equipment, resources)

    work = tempfile.mkdtemp(prefix="monitor-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(samples, landing, 6, range(0, 3))
    eq_df = read_source(spark, "equipment", folder)
    res_df = read_source(spark, "primary_resources", folder)
    base = os.path.join(work, "run")

    def run_once(max_files):
        from foreman.sources.tables import read_status_stream
        stream = read_status_stream(spark, landing, max_files_per_trigger=max_files)
        q = monitor.write_period_stream(stream, f"{base}/periods", f"{base}/checkpoint", eq_df, res_df,
                                        {"availableNow": True}, age_batches=2)
        q.awaitTermination()

    # the first session sees three files, one micro-batch each; then three more land
    run_once(1)
    assert monitor.read_period_table(spark, f"{base}/periods").count() > 0
    _land(samples, landing, 6, range(3, 6))
    run_once(1)
    got = monitor.read_period_table(spark, f"{base}/periods")
    assert_same(got, expected[got.columns])
    # a third start with nothing new changes nothing
    run_once(2)
    assert_same(monitor.read_period_table(spark, f"{base}/periods"), expected[got.columns])
    # the log of earlier ages is no longer read
    folders = {os.path.relpath(f.removeprefix("file:"), f"{base}/periods").split("/batch")[0].split("/part")[0]
               for f in monitor.read_period_table(spark, f"{base}/periods").inputFiles()}
    assert folders == {"folded/age=1", "changes/age=2"}


def test_monitor_quarantines_unknown_machines(spark, tmp_path):
    folder = data_dir("sf0.001")
    streams.status_monitor_stream(spark, folder, str(tmp_path))
    samples = pd.read_parquet(f"{folder}/status_samples.parquet")
    machines = pd.read_parquet(f"{folder}/equipment.parquet")["equip_pk"]
    unknown = sorted(set(samples.loc[~samples["equipment_id"].isin(machines), "sample_id"]))
    stored = spark.read.parquet(f"{tmp_path}/quarantine")
    assert unknown and sorted(r.sample_id for r in stored.collect()) == unknown
