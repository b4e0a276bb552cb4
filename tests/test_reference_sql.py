"""Each query that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from foreman.plans import jobs
from foreman.plans.reference_sql import reference_sql
from tests.compare import assert_same, data_dir, duckdb_result

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = duckdb_result(SQL[name], folder)
    job = getattr(jobs, name)
    assert_same(job(spark, folder), expected)
