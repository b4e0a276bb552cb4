"""Hand-built inputs for the rules that are easy to get wrong."""

import datetime as dt

import pytest

from foreman.functions.columns import ntz
from foreman.operators import orders, periods, status, sync
from foreman.sources.schemas import PERIODS, STATUS_SAMPLES


def _samples(spark, rows):
    base = dt.datetime(2026, 6, 1, 10, 0, 0)
    data = [(i + 1, m, base + dt.timedelta(seconds=sec), base + dt.timedelta(seconds=sec), cat, l1, None, None, None)
            for i, (m, sec, cat, l1) in enumerate(rows)]
    return spark.createDataFrame(data, STATUS_SAMPLES)


def _kept(df):
    return sorted(r.sample_id for r in df.collect())


@pytest.mark.parametrize("levels, wildcard, strict", [
    (["A", None, "B"], [1, 3], [1, 2, 3]),
    ([None, "A", "B"], [1], [1, 2, 3]),
    (["A", ""], [1, 2], [1, 2]),
])
def test_null_levels(spark, levels, wildcard, strict):
    df = _samples(spark, [(1, i * 10, "Run", lv) for i, lv in enumerate(levels)])
    assert _kept(status.status_changes(df)) == wildcard
    assert _kept(status.status_changes_strict(df)) == strict


def test_category_case_counts(spark):
    df = _samples(spark, [(1, 0, "Idle", None), (1, 10, "idle", None)])
    assert _kept(status.status_changes(df)) == [1, 2]


def test_change_detection_across_slices(spark):
    # one sample per 40 minutes, slices of 10 minutes: every comparison crosses a slice
    rows = [(7, i * 2400, "Run", lv) for i, lv in enumerate(["A", None, "B", "B", None, "A", "A"])]
    rows += [(7, 7 * 2400, "Down", None), (7, 8 * 2400, "Down", "X"), (7, 9 * 2400, "Run", "A")]
    df = _samples(spark, rows)
    assert _kept(status.status_changes(df, slice_seconds=600)) == _kept(status.status_changes(df, 10 ** 9))
    assert _kept(status.status_changes(df, slice_seconds=600)) == [1, 3, 6, 8, 10]


def test_minutes_crossed(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 10, 0, 59), dt.datetime(2026, 1, 1, 10, 1, 0)),
                                (dt.datetime(2026, 1, 1, 10, 0, 0), dt.datetime(2026, 1, 1, 10, 0, 59))],
                               "a timestamp_ntz, b timestamp_ntz")
    from foreman.functions.columns import minutes_crossed
    assert [r[0] for r in df.select(minutes_crossed("a", "b")).collect()] == [1, 0]


def _periods(spark, rows):
    full = [(i, rid, None, 0, f, t, "Run", "", "", "", "", c) for i, (rid, f, t, c) in enumerate(rows, 1)]
    return spark.createDataFrame(full, PERIODS)


def test_purge_boundary(spark):
    cutoff = dt.datetime(2026, 6, 24)
    p = _periods(spark, [(1, cutoff - dt.timedelta(days=1), cutoff, 1),
                         (1, cutoff - dt.timedelta(days=1), cutoff - dt.timedelta(microseconds=1), 1),
                         (1, cutoff, None, 1)])
    kept = sorted(r.Id for r in periods.purge_periods(p, "2026-06-29 00:00:00").collect())
    assert kept == [1, 3]


def test_identical_open_periods_close_together(spark):
    start = dt.datetime(2026, 6, 1, 8)
    p = _periods(spark, [(5, start, None, 1), (5, start, None, 1)])
    closes = spark.createDataFrame([(5, "Run", "", "", "", "", start + dt.timedelta(hours=1))],
                                   "ResourceId long, TimeCategory string, Level1 string, Level2 string, "
                                   "Level3 string, Level4 string, CloseAt timestamp_ntz")
    out = periods.close_periods(p, closes).collect()
    assert all(r.ToDate == start + dt.timedelta(hours=1) and r.Consumed == 0 for r in out)


def test_calendar_offset_and_scope(spark):
    start = dt.datetime(2026, 6, 1, 10)
    p = _periods(spark, [(1, start, None, 0)])
    states = periods.states_frame(spark, {"Run": 1, "Down": 2})
    row = periods.calendar_exceptions(p, states, 1.5).first()
    assert row.ToDate == dt.datetime(2026, 6, 1, 11, 30) and row.StateId == 1
    assert periods.calendar_exceptions(p, states, None).first().ToDate is None


def test_replace_where_keeps_null_scope(spark):
    cal = spark.createDataFrame([(1, 1.0, 15), (1, None, 15)], "IsException int, CostFactor double, DatasetId int")
    out = sync.replace_where(cal, cal.limit(0), periods.published_scope()).collect()
    assert len(out) == 1 and out[0].CostFactor is None


@pytest.mark.parametrize("append, update, delete, expected", [
    (True, True, True, {("b", None), ("c", 3)}),
    (True, True, False, {("a", 1), ("b", None), ("c", 3)}),
    (False, True, False, {("a", 1), ("b", None)}),
    (True, False, False, {("a", 1), ("b", 2), ("c", 3)}),
])
def test_sync_modes(spark, append, update, delete, expected):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    out = sync.sync_table(target, source, ["k"], append, update, delete)
    assert {tuple(r) for r in out.collect()} == expected
    again = sync.sync_table(out, source, ["k"], append, update, delete)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_sync_picks_lowest_and_skips_null_keys(spark):
    target = spark.createDataFrame([], "k string, v int")
    source = spark.createDataFrame([("b", 5), ("b", 4), (None, 1)], "k string, v int")
    assert {tuple(r) for r in sync.sync_table(target, source, ["k"]).collect()} == {("b", 4)}


def test_duration_units(spark):
    df = spark.createDataFrame([(1, 43200.0, "s"), (2, 720.0, "min"), (3, 12.0, "hour"), (4, 0.5, "day"),
                                (5, 12.0, "shift"), (6, 12.0, None), (7, None, "s")],
                               "pom_entry_pk long, fixed_duration double, fixed_duration_uom_id string")
    got = {r.pom_entry_pk: r.FixedDurationDays for r in orders.normalized_durations(df).collect()}
    assert got == {1: 0.5, 2: 0.5, 3: 0.5, 4: 0.5, 5: 0.5, 6: 0.5, 7: 0.0}


def test_completed_end_imputed_from_sentinel(spark):
    feed = spark.createDataFrame(
        [("O1", 10, dt.datetime(2026, 1, 1, 8), dt.datetime(1900, 1, 1), 100.0, "M", "Complete"),
         ("O2", 20, dt.datetime(1900, 1, 1), dt.datetime(1900, 1, 1), 0.0, "M", "Complete"),
         ("O3", 30, dt.datetime(1900, 1, 1), dt.datetime(1900, 1, 1), 0.0, "M", "complete")],
        "OrderId string, Sequence int, ActualStart timestamp_ntz, ActualEndTime timestamp_ntz, "
        "ProducedQuantity double, WorkcenterUnit string, EntryStatusId string")
    out = {r.OrderId: r.ActualEndTime for r in orders.completed_operations(feed).collect()}
    assert out == {"O1": dt.datetime(2026, 1, 1, 14), "O2": dt.datetime(1900, 1, 1, 6)}
