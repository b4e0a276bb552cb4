"""Closing and recording stored periods against a row-by-row model."""

import pandas as pd
import pytest

from foreman.plans import jobs
from tests import models
from tests.compare import assert_same, data_dir

STATUS_KEY = ["ResourceId", "TimeCategory", "Level1", "Level2", "Level3", "Level4"]


def _opens(folder):
    samples = pd.read_parquet(f"{folder}/status_samples.parquet")
    equipment = pd.read_parquet(f"{folder}/equipment.parquet")
    resources = pd.read_parquet(f"{folder}/primary_resources.parquet")
    changes = models.status_changes(models.valid_samples(samples, equipment))
    return models.history(changes, equipment, resources)


def _closes(opens):
    out = []
    for _, g in opens.groupby("EquipmentId"):
        g = g.sort_values(["FromDate", "Id"])
        prev = None
        for r in g.itertuples(index=False):
            if prev is not None:
                out.append({**{k: getattr(prev, k) for k in STATUS_KEY}, "At": r.FromDate})
            prev = r
    return pd.DataFrame(out)


def _apply_closes(periods, closes, strictly_after):
    closes = closes.dropna(subset=["ResourceId"])
    index = {}
    for r in closes.itertuples(index=False):
        index.setdefault(tuple(getattr(r, k) for k in STATUS_KEY), []).append(r.At)
    out = periods.copy()
    for i, r in out.iterrows():
        if pd.isna(r["ToDate"]) and not pd.isna(r["ResourceId"]):
            ats = index.get(tuple(r[k] for k in STATUS_KEY), [])
            ok = [a for a in ats if (a > r["FromDate"] if strictly_after else a >= r["FromDate"])]
            if ok:
                out.at[i, "ToDate"] = min(ok)
                out.at[i, "Consumed"] = 0
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_close_periods(spark, scale):
    folder = data_dir(scale)
    stored = pd.read_parquet(f"{folder}/periods.parquet")
    expected = _apply_closes(stored, _closes(_opens(folder)), strictly_after=False)
    got = jobs.close_periods(spark, folder)
    assert_same(got, expected[got.columns])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_record_status_periods(spark, scale):
    folder = data_dir(scale)
    stored = pd.read_parquet(f"{folder}/periods.parquet")
    opens = _opens(folder)
    new = opens.assign(ToDate=pd.NaT)[stored.columns]
    combined = pd.concat([stored, new], ignore_index=True)
    expected = _apply_closes(combined, _closes(opens), strictly_after=True)
    got = jobs.record_status_periods(spark, folder)
    assert_same(got, expected[got.columns])


def test_open_periods_appends_one_row_per_change(spark):
    folder = data_dir("sf0.01")
    stored = pd.read_parquet(f"{folder}/periods.parquet")
    opens = _opens(folder)
    got = jobs.open_periods(spark, folder)
    assert got.count() == len(stored) + len(opens)
    assert got.where("ToDate IS NULL").count() == stored["ToDate"].isna().sum() + len(opens)
