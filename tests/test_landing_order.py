"""Scans in landing order: late and redelivered samples, and how much they pass on with many machines."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from foreman.operators.status import landing_slice
from foreman.sources.schemas import STATUS_SAMPLES
from foreman.streaming.monitor import accepted_statuses

START = datetime(2026, 6, 1)
NEWEST = "equipment_id long, newest struct<observed_at: timestamp_ntz, sample_id: long>"


def _sample(sample_id, machine, minute, category):
    at = START + timedelta(minutes=minute)
    return sample_id, machine, at, at, category, None, None, None, None


def test_late_and_redelivered_samples_are_left_out(spark):
    """Made-up samples of three machines, of which a third comes late or twice, in slices of seven ids."""
    draw = random.Random(3)
    rows = [_sample(i, i % 3, i // 3 + draw.choice([0, 0, -4, 1]), draw.choice(["Run", "Down"])) for i in range(200)]
    rows += draw.sample(rows, 40)
    newest = {0: (START + timedelta(minutes=20), 60), 1: (START + timedelta(minutes=5), 10_000)}
    found = accepted_statuses(spark.createDataFrame(rows, STATUS_SAMPLES), spark.createDataFrame([*newest.items()], NEWEST), 7)
    passed, expected, last = dict(newest), set(), {}
    for row in sorted(set(rows), key=lambda r: r[0]):
        machine, position = row[1], (row[2], row[0])
        if machine not in passed or position > passed[machine]:
            passed[machine] = position
            if last.get(machine) != row[4]:
                expected.add(row[0])
            last[machine] = row[4]
    kept = {r.sample_id: r for r in found.collect()}
    assert expected <= kept.keys() and len(kept) < 200
    # What stays besides repeats the status before it.
    before = {}
    for row in sorted(kept.values(), key=lambda r: r.sample_id):
        assert row.sample_id in expected or before[row.equipment_id] == row.time_category
        before[row.equipment_id] = row.time_category


def test_repeats_go_no_further_when_many_machines_share_the_ids(spark):
    rows = [_sample(300 * i, i % 50, i, "Run") for i in range(5000)]
    found = accepted_statuses(spark.createDataFrame(rows, STATUS_SAMPLES), spark.createDataFrame([], NEWEST))
    assert found.count() == 2 * 50


def test_a_slice_of_landing_order_holds_many_samples_of_a_machine(spark):
    samples = spark.range(0, 1_500_000, 300).select(F.col("id").alias("sample_id"), (F.col("id") / 300 % 50).alias("machine"))
    assert samples.select("machine", landing_slice()).distinct().count() == 50
