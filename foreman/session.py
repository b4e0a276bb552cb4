"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time; timestamps are wall-clock values, so the
# session time zone is pinned to UTC for the few functions that go through a
# zoned timestamp.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "foreman",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the package's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` or from the folder the session already
    checkpoints to.  Only a local run that names neither gets a private
    folder; on a cluster that would be one machine's disk, so the job stops.
    """
    context = spark.sparkContext
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or context.getConf().get("spark.checkpoint.dir", None))
    current = context.getCheckpointDir()
    if configured:
        if not current:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", context.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="foreman-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared dir for one run of one job."""
    return f"{shared_dir(spark)}/foreman/{purpose}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is one, else None."""
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path if os.path.isabs(path) else None


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` does.

    Jobs that run Python inside tasks call this once per session; clusters
    that install the package on every executor lose nothing by it.
    """
    import importlib.util
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="foreman-pkg-"), "foreman.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    if importlib.util.find_spec("foreman") is not None:
        spark.sparkContext.addPyFile(archive)
    _shipped.add(app)
