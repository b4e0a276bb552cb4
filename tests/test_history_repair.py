"""Repair of the streamed history, against a minute-by-minute model and by running it twice."""

import random
from collections import Counter
from datetime import datetime, timedelta

from foreman.operators.repair import changed_hours
from foreman.plans import jobs, streams
from foreman.session import run_dir
from tests.compare import data_dir

START, MINUTES = datetime(2026, 6, 26, 20), 60 * 60
COLUMNS = "EquipmentId long, FromDate timestamp_ntz, ToDate timestamp_ntz, TimeCategory string"


def _history(draw: random.Random, machine: int) -> tuple[list[tuple], list]:
    """Random periods with gaps, one of no length and the last one open, and the category of every minute."""
    cuts = sorted(draw.sample(range(MINUTES), 12))
    rows, minutes = [], [None] * MINUTES
    for start, end in zip(cuts, cuts[1:] + [None]):
        category = draw.choice(["Run", "Down", "down", None])
        if category is not None:
            rows.append((machine, START + timedelta(minutes=start), end and START + timedelta(minutes=end), category))
            minutes[start:end] = [category] * ((MINUTES if end is None else end) - start)
    rows.append((machine, START + timedelta(minutes=cuts[3]), START + timedelta(minutes=cuts[3]), "Down"))
    return rows, minutes


def test_changed_hours_equal_a_count_of_minutes(spark):
    draw, rows, expected = random.Random(5), ([], []), {}
    for machine in range(12):
        (before, old), (after, new) = _history(draw, machine), _history(draw, machine)
        if machine == 11:
            after, new = [], [None] * MINUTES
        rows[0].extend(before), rows[1].extend(after)
        changed, down = Counter(), (Counter(), Counter())
        for k, pair in enumerate(zip(old, new)):
            day = (START + timedelta(minutes=k)).date()
            changed[day] += pair[0] != pair[1]
            for count, category in zip(down, pair):
                count[day] += category == "Down"
        expected |= {(machine, d): (n, down[0][d], down[1][d]) for d, n in changed.items() if n}
    as_of = str(START + timedelta(minutes=MINUTES))
    found = changed_hours(*[spark.createDataFrame(r, COLUMNS) for r in rows], as_of).collect()
    assert {(r.EquipmentId, r.Day): tuple(round(60 * h, 6) for h in r[2:]) for r in found} == expected


def test_second_repair_reports_nothing(spark):
    base, folder = run_dir(spark, "repair_test"), data_dir("sf0.001")
    first = streams.repair_streamed_history(spark, folder, base).collect()
    assert first and all(0 < r.HoursChanged <= 24 for r in first)
    corrected = spark.read.parquet(f"{base}/corrected")
    rebuilt = jobs.status_history_backfill(spark, folder)
    assert corrected.count() == rebuilt.count() and corrected.exceptAll(rebuilt).isEmpty()
    assert streams.repair_streamed_history(spark, folder, tracked=corrected).collect() == []
