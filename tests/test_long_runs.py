"""A machine that stays in one time category: its samples are compared slice by slice."""

import random

import pandas as pd

from foreman.operators.status import status_changes
from foreman.sources.schemas import STATUS_SAMPLES
from tests import models


def _one_category(seed, count=400):
    """Made-up samples of two machines whose levels change, vanish and return while the category stays."""
    rng = random.Random(seed)
    start = pd.Timestamp("2026-06-01")
    rows = []
    for i in range(count):
        at = (start + pd.Timedelta(minutes=rng.choice([7, 7, 7, 90]) * i)).to_pydatetime()
        levels = [rng.choice([None, None, "a", "b"]) for _ in range(2)]
        rows.append((i, 1 + i % 2, at, at, "Down", *levels, None, None))
    return rows


def test_slices_of_a_long_run_give_the_sequential_result(spark):
    for seed in range(3):
        rows = _one_category(seed)
        samples = pd.DataFrame(rows, columns=STATUS_SAMPLES.names)
        valid = samples.sort_values(["equipment_id", "observed_at", "sample_id"])
        expected = sorted(models.status_changes(valid).sample_id)
        found = status_changes(spark.createDataFrame(rows, STATUS_SAMPLES), slice_seconds=3600)
        assert sorted(r.sample_id for r in found.collect()) == expected
        assert 2 < len(expected) < len(rows)
