"""Reports over the rebuilt history and the feeds, against pandas."""

import pandas as pd
import pytest

from foreman.plans import jobs
from tests import models
from tests.compare import assert_same, data_dir

AS_OF = pd.Timestamp("2026-06-29 00:00:00")


@pytest.fixture(scope="module")
def history():
    folder = data_dir("sf0.01")
    samples = pd.read_parquet(f"{folder}/status_samples.parquet")
    equipment = pd.read_parquet(f"{folder}/equipment.parquet")
    resources = pd.read_parquet(f"{folder}/primary_resources.parquet")
    changes = models.status_changes(models.valid_samples(samples, equipment))
    return models.history(changes, equipment, resources)


def _hours(a, b):
    return (b - a).dt.total_seconds() / 3600


def test_downtime_by_reason(spark, history):
    d = history[history.ToDate.notna() & (history.TimeCategory == "Down")].copy()
    d["h"] = _hours(d.FromDate, d.ToDate)
    expected = d.groupby(["Level1", "Level2"]).agg(Periods=("Id", "size"), Machines=("EquipmentId", "nunique"),
                                                   Hours=("h", "sum")).reset_index()
    assert_same(jobs.downtime_by_reason(spark, data_dir("sf0.01")), expected)


def test_machine_availability(spark, history):
    h = history.copy()
    end = h.ToDate.fillna(AS_OF).clip(upper=AS_OF)
    h["len"] = _hours(h.FromDate, end).clip(lower=0)
    h["run"] = h["len"].where(h.TimeCategory == "Run", 0.0)
    e = h.groupby("EquipmentId").agg(TrackedHours=("len", "sum"), RunHours=("run", "sum")).reset_index()
    e["Availability"] = (e.RunHours / e.TrackedHours).where(e.TrackedHours != 0)
    assert_same(jobs.machine_availability(spark, data_dir("sf0.01")), e)


def test_mtbf_mttr(spark, history):
    rows = []
    for eq, g in history[history.TimeCategory == "Down"].groupby("EquipmentId"):
        g = g.sort_values(["FromDate", "Id"])
        closed = g[g.ToDate.notna()]
        mttr = ((closed.ToDate - closed.FromDate).dt.total_seconds() / 60).mean() if len(closed) else None
        gaps = g.FromDate.diff().dt.total_seconds().dropna() / 3600
        rows.append((eq, len(g), mttr, gaps.mean() if len(g) >= 2 else None))
    expected = pd.DataFrame(rows, columns=["EquipmentId", "Failures", "MttrMinutes", "MtbfHours"])
    assert_same(jobs.mtbf_mttr(spark, data_dir("sf0.01")), expected)


def test_stoppages(spark, history):
    rows = []
    for eq, g in history.groupby("EquipmentId"):
        g = g.sort_values(["FromDate", "Id"])
        cur = None
        for r in g.itertuples(index=False):
            if r.TimeCategory != "Run":
                if cur is None:
                    cur = {"EquipmentId": eq, "StoppageStart": r.FromDate, "cats": set(), "Periods": 0}
                cur["cats"].add(r.TimeCategory)
                cur["Periods"] += 1
                cur["StoppageEnd"] = r.ToDate
            elif cur is not None:
                rows.append(cur)
                cur = None
        if cur is not None:
            rows.append(cur)
    expected = pd.DataFrame([(r["EquipmentId"], r["StoppageStart"], r["StoppageEnd"], r["Periods"],
                              sorted(r["cats"])) for r in rows],
                            columns=["EquipmentId", "StoppageStart", "StoppageEnd", "Periods", "Categories"])
    got = jobs.stoppages(spark, data_dir("sf0.01")).toPandas()
    got["Categories"] = got["Categories"].apply(list)
    key = ["EquipmentId", "StoppageStart"]
    merged = got.merge(expected, on=key, suffixes=("", "_e"))
    assert len(merged) == len(got) == len(expected)
    assert (merged.Periods == merged.Periods_e).all()
    assert (merged.Categories.apply(tuple) == merged.Categories_e.apply(tuple)).all()
    assert ((merged.StoppageEnd == merged.StoppageEnd_e) | (merged.StoppageEnd.isna() & merged.StoppageEnd_e.isna())).all()


def test_state_minutes_by_day(spark, history):
    rows = []
    for r in history.itertuples(index=False):
        end = r.ToDate if not pd.isna(r.ToDate) else AS_OF
        t = r.FromDate
        while t < end:
            day_end = t.normalize() + pd.Timedelta(days=1)
            stop = min(end, day_end)
            rows.append((r.EquipmentId, t.normalize().date(), r.TimeCategory, (stop - t).total_seconds() / 60))
            t = stop
    e = pd.DataFrame(rows, columns=["EquipmentId", "Day", "TimeCategory", "Minutes"])
    e = e.groupby(["EquipmentId", "Day", "TimeCategory"]).Minutes.sum().reset_index()
    e = e[e.Minutes > 0]
    got = jobs.state_minutes_by_day(spark, data_dir("sf0.01"))
    assert_same(got, e)
    per_day = got.toPandas().groupby(["EquipmentId", "Day"]).Minutes.sum()
    assert (per_day <= 1440 + 1e-6).all()


def test_flapping_machines(spark):
    folder = data_dir("sf0.01")
    changes = jobs.status_changes(spark, folder).toPandas()
    c = (changes.groupby("equipment_id").size() - 1).rename("Changes").reset_index()
    c = c.sort_values(["Changes", "equipment_id"], ascending=[False, True]).head(10)
    c["Rank"] = range(1, len(c) + 1)
    got = jobs.flapping_machines_topk(spark, folder).toPandas()
    assert got.sort_values("Rank")[["equipment_id", "Changes", "Rank"]].values.tolist() == c.values.tolist()


def test_downtime_by_line(spark, history):
    folder = data_dir("sf0.01")
    equipment = pd.read_parquet(f"{folder}/equipment.parquet")
    d = history[history.ToDate.notna() & (history.TimeCategory == "Down")].copy()
    d = d.merge(equipment[["equip_pk", "equip_superior"]], left_on="EquipmentId", right_on="equip_pk", how="left")
    d["h"] = _hours(d.FromDate, d.ToDate)
    e = d.groupby("equip_superior", dropna=False).agg(Machines=("EquipmentId", "nunique"), DownHours=("h", "sum"))
    e = e.reset_index().rename(columns={"equip_superior": "Line"})
    assert_same(jobs.downtime_by_line(spark, folder), e)
