"""Tool views, equipment roll-up, sketches and the run-hours model."""

import pandas as pd
import pytest

from foreman.plans import jobs
from tests import models
from tests.compare import assert_same, data_dir


def test_tool_details_and_partition_count(spark):
    folder = data_dir("sf0.01")
    tools = jobs.order_tools(spark, folder).toPandas()
    g = tools.assign(seq=tools.Sequence.fillna(0).astype(int)).groupby(["OrderId", "ToolName"], dropna=False)
    rows = []
    for (order, name), grp in g:
        first = grp.sort_values(["seq", "OrderPrimaryKey"]).iloc[0]
        rows.append((first.OrderPrimaryKey, order, first.seq, None if pd.isna(name) else name,
                     int(grp.ToolName.notna().sum()), 1))
    expected = pd.DataFrame(rows, columns=["OrderPrimaryKey", "OrderId", "Sequence", "ToolName", "ToolCount", "RowNum"])
    assert_same(jobs.tool_details(spark, folder), expected)
    counts = g.ToolName.transform(lambda s: s.notna().sum())
    expected_pc = tools.assign(ToolCount=counts.values)
    assert_same(jobs.partition_count(spark, folder), expected_pc)


def test_equipment_rollup(spark):
    folder = data_dir("sf0.01")
    e = pd.read_parquet(f"{folder}/equipment.parquet")
    parent = e.groupby("equip_name").equip_pk.min().to_dict()
    by_pk = e.set_index("equip_pk")
    rows = []
    for r in e.itertuples(index=False):
        seen, cur, depth = {r.equip_pk}, r.equip_pk, 0
        root = None
        while True:
            sup = by_pk.loc[cur, "equip_superior"]
            nxt = parent.get(sup) if isinstance(sup, str) else None
            if nxt is None:
                root = by_pk.loc[cur, "equip_name"]
                break
            if nxt in seen:
                depth, root = None, None
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
        rows.append((r.equip_pk, r.equip_name, root, depth))
    expected = pd.DataFrame(rows, columns=["equip_pk", "equip_name", "Root", "Depth"])
    assert_same(jobs.equipment_rollup(spark, folder), expected)


def _valid(folder):
    return models.valid_samples(pd.read_parquet(f"{folder}/status_samples.parquet"),
                                pd.read_parquet(f"{folder}/equipment.parquet"))


def test_approx_distinct_within_bounds(spark):
    folder = data_dir("sf0.01")
    v = _valid(folder)
    exact = v.fillna({c: "\0null" for c in models.LEVELS}).groupby("time_category")[models.LEVELS] \
        .apply(lambda g: len(g.drop_duplicates())).to_dict()
    for r in jobs.approx_distinct_reason_combos(spark, folder).collect():
        assert abs(r.Combos - exact[r.time_category]) <= 0.05 * exact[r.time_category]
    exact_m = v.dropna(subset=["level1"]).groupby("level1").equipment_id.nunique().to_dict()
    got = jobs.approx_machines_per_reason(spark, folder).collect()
    assert {r.level1 for r in got} == set(exact_m)
    for r in got:
        assert abs(r.Machines - exact_m[r.level1]) <= 0.02 * exact_m[r.level1]


def test_approx_top_reasons_within_bounds(spark):
    folder = data_dir("sf0.01")
    v = _valid(folder)
    n = len(v)
    exact = v.groupby(["time_category", "level1"], dropna=False).size()
    exact = {(c, None if pd.isna(l) else l): int(x) for (c, l), x in exact.items()}
    kth = sorted(exact.values(), reverse=True)[19]
    got = jobs.approx_top_reasons(spark, folder).collect()
    assert len(got) == 20 and [r.Rank for r in got] == list(range(1, 21)) or sorted(r.Rank for r in got) == list(range(1, 21))
    keys = {(r.time_category, r.level1) for r in got}
    for key, count in exact.items():
        if count > kth + 0.001 * n:
            assert key in keys
    for r in got:
        true = exact[(r.time_category, r.level1)]
        assert true >= kth - 0.001 * n
        assert abs(r.Samples - true) <= 0.001 * n


def test_quantiles_are_observed_lengths(spark):
    folder = data_dir("sf0.01")
    h = jobs.status_history_backfill(spark, folder).toPandas()
    h = h[h.ToDate.notna()]
    h["len"] = (h.ToDate - h.FromDate).dt.total_seconds() / 60
    for r in jobs.approx_period_length_quantiles(spark, folder).collect():
        lens = sorted(h[h.TimeCategory == r.TimeCategory]["len"])
        assert r.Periods == len(lens)
        for q, value in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            ranks = [i + 1 for i, x in enumerate(lens) if abs(x - value) < 1e-6]
            assert ranks, value
            assert min(abs(k - q * len(lens)) for k in ranks) <= 0.01 * len(lens) + 1


def test_operation_hours_model_beats_median(spark):
    folder = data_dir("sf0.1")
    q = jobs.operation_hours_model_quality(spark, folder).first()
    assert q.HeldOutRows > 0
    assert q.ModelMAE <= 0.8 * q.MedianMAE
    preds = jobs.predict_operation_hours(spark, folder)
    entries = pd.read_parquet(f"{folder}/entries.parquet")
    assert preds.count() == entries.actual_end_time.isna().sum()
    assert preds.where("PredictedHours < 0").count() == 0


def test_machine_down_risk_is_a_probability_per_machine(spark):
    folder = data_dir("sf0.01")
    risk = jobs.machine_down_risk(spark, folder).toPandas()
    assert len(risk) > 0 and risk.EquipmentId.is_unique
    assert risk.DownRisk.between(0, 1).all()
    history = jobs.status_history_backfill(spark, folder).toPandas()
    assert set(risk.EquipmentId) <= set(history.EquipmentId)


def test_ordered_order_feed_row_order(spark):
    folder = data_dir("sf0.01")
    rows = [(r.OrderId, r.Sequence) for r in jobs.ordered_order_feed(spark, folder).select("OrderId", "Sequence").collect()]
    assert rows == sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1]))
    assert len(rows) == jobs.order_info_feed(spark, folder).count()
