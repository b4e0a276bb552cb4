"""Closing periods that share ids, time shared by periods, and a risk model that must not look ahead."""

import datetime as dt

import pandas as pd

from foreman.operators import forecast, periods
from foreman.plans import jobs
from foreman.sources.schemas import PERIODS
from tests.compare import data_dir


def _at(hour: float) -> dt.datetime:
    return dt.datetime(2026, 6, 1) + dt.timedelta(hours=hour)


def _period(number: int, start: float, end: float | None, category: str = "Run", resource: int = 1) -> tuple:
    values = {"Id": number, "ResourceId": resource, "IsException": 0, "FromDate": _at(start),
              "ToDate": None if end is None else _at(end), "TimeCategory": category,
              "Level1": "", "Level2": "", "Level3": "", "Level4": "", "Consumed": 1}
    return tuple(values.get(name) for name in PERIODS.names)


def test_closing_does_not_rely_on_ids(spark):
    stored = spark.createDataFrame([_period(1, 0, 2), _period(1, 3, None), _period(1, 3, None), _period(2, 5, None)],
                                   PERIODS)
    closes = spark.createDataFrame([(1, "Run", "", "", "", "", _at(4)), (None, "Run", "", "", "", "", _at(4))],
                                   "ResourceId long, TimeCategory string, Level1 string, Level2 string, "
                                   "Level3 string, Level4 string, CloseAt timestamp_ntz")
    rows = periods.close_periods(stored, closes).select("Id", "ToDate", "Consumed").collect()
    found = sorted((r.Id, r.ToDate or dt.datetime.max, r.Consumed) for r in rows)
    assert found == [(1, _at(2), 1), (1, _at(4), 0), (1, _at(4), 0), (2, dt.datetime.max, 1)]


def test_overlap_summary_counts_each_moment_once(spark):
    rows = [_period(1, 0, 5), _period(2, 1, 3), _period(3, 1, 3), _period(4, 2, 6), _period(5, 30, None),
            _period(6, 40, None), _period(7, 0, 1, resource=2), _period(8, 1, 2, resource=2)]
    got = periods.period_overlap_summary(spark.createDataFrame(rows, PERIODS), "2026-06-03 00:00:00").collect()
    # 01:00-05:00, and from hour 40 to the end of the second day.
    assert [(r.ResourceId, r.Pairs, r.OverlapMinutes) for r in got] == [(1, 7, (4 + 8) * 60.0)]


def test_down_risk_learns_from_the_past_alone_and_beats_a_constant(spark):
    folder, as_of = data_dir("sf0.01"), "2026-06-20 00:00:00"
    history = jobs.status_history_backfill(spark, folder)
    cut = history.where(f"FromDate <= TIMESTAMP_NTZ'{as_of}'")
    full, known = (forecast.machine_down_risk(h, as_of).toPandas().sort_values("EquipmentId", ignore_index=True)
                   for h in (history, cut))
    pd.testing.assert_series_equal(full["DownRisk"], known["DownRisk"])
    quality = forecast.down_risk_quality(history, as_of, jobs.AS_OF).first()
    assert quality.HeldOutHours > 0 and quality.ModelError < quality.ConstantError
