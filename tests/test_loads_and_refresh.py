"""Loading the extract, the SQL views and the nightly refresh, against DuckDB over the same tables."""

import pytest

from foreman.operators import periods
from foreman.plans import jobs, refresh
from foreman.plans.reference_sql import reference_sql
from foreman.sources.schemas import EXTRACT_TABLES
from foreman.sources.tables import SchemaMismatch, read_source
from tests.compare import assert_same, data_dir, duckdb_result

FOLDER = data_dir("sf0.001")
SQL = reference_sql()


def _count(sql: str) -> int:
    return int(duckdb_result(f"SELECT COUNT(*) AS n FROM ({sql.strip().rstrip(';')})", FOLDER)["n"][0])


def test_loaded_tables_are_whole_and_replaced(spark, tmp_path):
    for _ in range(2):
        loaded = {r.TableName: (r.RowsRead, r.RowsWritten)
                  for r in jobs.load_mes_extract(spark, FOLDER, str(tmp_path)).collect()}
    counts = {name: _count(f"SELECT * FROM {name}") for name in EXTRACT_TABLES}
    assert loaded == {name: (n, n) for name, n in counts.items()}
    assert_same(spark.read.parquet(f"{tmp_path}/equipment"), duckdb_result("SELECT * FROM equipment", FOLDER))


def test_load_fails_before_writing_when_a_column_is_missing(spark, tmp_path):
    for name in EXTRACT_TABLES:
        table = read_source(spark, name, FOLDER)
        (table.drop("Consumed") if name == "periods" else table).write.parquet(f"{tmp_path}/in/{name}.parquet")
    with pytest.raises(SchemaMismatch, match="Consumed"):
        jobs.load_mes_extract(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_views_answer_by_name(spark):
    rows = {r.ViewName: r.ViewRows for r in jobs.sql_views(spark, FOLDER).collect()}
    by_sql = {"equipment_names": "equipment_names", "order_info": "order_info_feed", "mes_run_rates": "run_rates",
              "period_details": "period_details"}
    assert {view: rows[view] for view in by_sql} == {view: _count(SQL[name]) for view, name in by_sql.items()}
    assert spark.sql("SELECT * FROM tool_details").count() == rows["tool_details"] > 0
