"""Sessions, effectiveness, interruptions and long downtimes, against models written row by row."""

import pandas as pd
import pytest

from foreman.operators.effectiveness import long_downtimes
from foreman.operators.periods import finalize_periods
from foreman.plans import jobs, streams
from foreman.sources.tables import write_table
from tests import models
from tests.compare import assert_same, data_dir

AS_OF = pd.Timestamp("2026-06-29 00:00:00")
HOUR = pd.Timedelta(hours=1)


def _table(name, scale="sf0.01"):
    return pd.read_parquet(f"{data_dir(scale)}/{name}.parquet")


@pytest.fixture(scope="module")
def valid():
    return models.valid_samples(_table("status_samples"), _table("equipment"))


@pytest.fixture(scope="module")
def history(valid):
    return models.history(models.status_changes(valid), _table("equipment"), _table("primary_resources"))


def _end(row):
    if pd.isna(row.actual_end_time):
        return row.actual_start_time + 6 * HOUR
    return row.actual_end_time


def test_session_history(spark, valid):
    sessions = _table("monitor_sessions").sort_values(["started_at", "session_id"])
    starts = [*sessions.started_at[1:], pd.NaT]
    parts = []
    for session, following in zip(sessions.itertuples(index=False), starts):
        ends = [t for t in (session.stopped_at, following) if not pd.isna(t)]
        end = min(ends) if ends else pd.NaT
        inside = valid[(valid.observed_at >= session.started_at) & (pd.isna(end) | (valid.observed_at < end))]
        if len(inside):
            part = models.history(models.status_changes(inside), _table("equipment"), _table("primary_resources"))
            part["ToDate"] = pd.to_datetime(part.ToDate).fillna(end)
            part.insert(0, "SessionId", session.session_id)
            parts.append(part)
    assert len(parts) > 1
    assert_same(jobs.monitor_session_history(spark, data_dir("sf0.01")), pd.concat(parts, ignore_index=True))


def test_operation_downtime(spark, history):
    names = models.machine_names(_table("equipment"))
    down = history[history.TimeCategory == "Down"].assign(ToDate=lambda d: pd.to_datetime(d.ToDate).fillna(AS_OF))
    rows = []
    entries = _table("entries")
    entries = entries[entries.actual_start_time.notna()]
    for machine, stops in down.groupby("EquipmentId"):
        for op in entries[entries.ERP_WRKCNTR == names[machine]].itertuples(index=False):
            end = _end(op)
            shared = (stops.ToDate.clip(upper=end) - stops.FromDate.clip(lower=op.actual_start_time)) / HOUR
            shared = shared[shared > 0]
            if len(shared):
                by_reason = shared.groupby(stops.Level1).sum().sort_index()
                rows.append((op.pom_entry_pk, machine, (end - op.actual_start_time) / HOUR, shared.sum(), len(shared),
                             by_reason.idxmax()))
    expected = pd.DataFrame(rows, columns=["pom_entry_pk", "EquipmentId", "OperationHours", "DownHours", "Stops",
                                           "MainReason"])
    assert len(expected) > 0
    assert_same(jobs.operation_downtime(spark, data_dir("sf0.01")), expected)


def test_oee_by_machine(spark, history):
    folder = data_dir("sf0.01")
    names, entries = models.machine_names(_table("equipment")), _table("entries")
    entries = entries[(entries.pom_entry_status_id == "Complete")].copy()
    entries["end"] = [_end(r) for r in entries.itertuples(index=False)]
    rates = jobs.run_rates(spark, folder).toPandas()
    rates = rates[rates.UnitsPerHour > 0].groupby("OperationName").UnitsPerHour.max()
    rows = []
    for machine, periods in history.groupby("EquipmentId"):
        until = pd.to_datetime(periods.ToDate).fillna(AS_OF).clip(upper=AS_OF)
        hours = ((until - periods.FromDate) / HOUR).clip(lower=0)
        run = hours[periods.TimeCategory == "Run"].sum()
        ops = entries[(entries.ERP_WRKCNTR == names[machine]) & (entries.end >= periods.FromDate.min())
                      & (entries.end < AS_OF)]
        good, scrap = ops.produced_qty.fillna(0), ops.scrapped_qty.fillna(0)
        ideal = ((good + scrap) / ops.pom_entry_id.map(rates)).sum()
        factors = [run / hours.sum() if hours.sum() else None, ideal / run if run else None,
                   good.sum() / (good + scrap).sum() if (good + scrap).sum() else None]
        oee = None if None in factors else factors[0] * factors[1] * factors[2]
        rows.append((machine, len(ops), *factors, oee))
    expected = pd.DataFrame(rows, columns=["EquipmentId", "Operations", "Availability", "Performance", "Quality", "Oee"])
    assert expected.Oee.notna().any()
    assert_same(jobs.oee_by_machine(spark, folder), expected)


def _alerts(periods, now):
    rows = []
    for machine, g in periods.sort_values(["FromDate", "Id"]).groupby("EquipmentId"):
        run = []
        for p in [*g.itertuples(index=False), None]:
            if p is not None and p.TimeCategory == "Down":
                run.append(p)
                continue
            if run:
                due, ended = run[0].FromDate + HOUR, run[-1].ToDate
                if (now if pd.isna(ended) else ended) >= due:
                    reason = [r.Level1 for r in run if r.FromDate < due][-1]
                    rows.append((machine, run[0].FromDate, due, reason, ended))
            run = []
    return pd.DataFrame(rows, columns=["EquipmentId", "DownSince", "AlertAt", "Reason", "EndedAt"])


def test_long_downtime_alerts(spark, valid):
    periods = models.monitor(_table("status_samples"), _table("equipment"), _table("primary_resources"))
    expected = _alerts(periods, valid.observed_at.max())
    assert len(expected) > 0
    assert_same(streams.long_downtime_alerts_stream(spark, data_dir("sf0.01")), expected)


def test_silent_machine_is_reported_once_an_hour_has_passed(spark):
    periods = spark.sql("""
        SELECT * FROM VALUES
          (1L, 1L, TIMESTAMP_NTZ '2026-06-01 08:00:00', TIMESTAMP_NTZ '2026-06-01 08:30:00', 'Down', 'Jam'),
          (2L, 1L, TIMESTAMP_NTZ '2026-06-01 08:30:00', NULL, 'Down', 'Motor'),
          (3L, 2L, TIMESTAMP_NTZ '2026-06-01 08:30:00', NULL, 'Down', 'Jam')
        AS t(Id, EquipmentId, FromDate, ToDate, TimeCategory, Level1)""")
    latest = spark.sql("SELECT TIMESTAMP_NTZ '2026-06-01 09:00:00' AS observed_at")
    found = long_downtimes(periods, latest).collect()
    assert [(r.EquipmentId, r.Reason, r.EndedAt) for r in found] == [(1, "Motor", None)]


def test_published_tables_are_replaced(spark):
    first = jobs.publish_feed_tables(spark, data_dir("sf0.001"), "feeds_under_test").collect()
    again = jobs.publish_feed_tables(spark, data_dir("sf0.001"), "feeds_under_test").collect()
    assert sorted(first) == sorted(again)
    stored = spark.table("feeds_under_test.tool_details")
    assert_same(stored, jobs.tool_details(spark, data_dir("sf0.001")).toPandas())


def test_closing_the_monitors_table_keeps_its_columns(spark):
    table = streams.status_monitor_stream(spark, data_dir("sf0.001"))
    closed = finalize_periods(table, str(AS_OF))
    assert closed.columns == table.columns and closed.where("ToDate IS NULL").count() == 0


def test_write_options_reach_the_writer(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "out"), "csv", options={"header": "true"})
    assert spark.read.option("header", "true").csv(str(tmp_path / "out")).columns == ["id"]
