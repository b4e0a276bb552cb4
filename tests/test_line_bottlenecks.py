"""Machines that hold up their line, against sums over all pairs of periods."""

from foreman.operators.effectiveness import line_bottlenecks
from foreman.plans import jobs
from tests.compare import data_dir

ALL_PAIRS = """
WITH spans AS (
  SELECT EquipmentId, TimeCategory, FromDate, LEAST(COALESCE(ToDate, TIMESTAMP '2026-06-29'), TIMESTAMP '2026-06-29') AS ToDate,
    (SELECT equip_superior FROM equipment WHERE equip_pk = EquipmentId) AS Line
  FROM history),
s AS (SELECT * FROM spans WHERE ToDate > FromDate),
pairs AS (
  SELECT d.EquipmentId, h.EquipmentId AS Held,
    SUM(date_diff('microsecond', GREATEST(d.FromDate, h.FromDate), LEAST(d.ToDate, h.ToDate))) / 3.6e9 AS Hours
  FROM s d JOIN s h ON d.Line = h.Line AND d.EquipmentId <> h.EquipmentId AND d.FromDate < h.ToDate AND h.FromDate < d.ToDate
  WHERE d.TimeCategory = 'Down' AND h.TimeCategory IN ('Blocked', 'Starved') GROUP BY ALL)
SELECT EquipmentId, Line, SUM(date_diff('microsecond', FromDate, ToDate)) / 3.6e9 AS DownHours,
  COALESCE((SELECT SUM(Hours) FROM pairs p WHERE p.EquipmentId = s.EquipmentId), 0) AS HeldUpHours,
  (SELECT Held FROM pairs p WHERE p.EquipmentId = s.EquipmentId ORDER BY Hours DESC, Held LIMIT 1) AS MostHeldUp
FROM s WHERE TimeCategory = 'Down' GROUP BY EquipmentId, Line
"""


def test_bottlenecks_equal_all_pairs(spark):
    import duckdb

    from tests.compare import assert_same
    folder = data_dir("sf0.001")
    history = jobs.status_history_backfill(spark, folder)
    con = duckdb.connect()
    con.register("history", history.toPandas())
    con.execute(f"CREATE VIEW equipment AS SELECT * FROM '{folder}/equipment.parquet'")
    expected = con.execute(ALL_PAIRS).fetch_df()
    assert expected["HeldUpHours"].sum() > 0
    equipment = spark.read.parquet(f"{folder}/equipment.parquet")
    assert_same(line_bottlenecks(history, equipment, jobs.AS_OF), expected)
