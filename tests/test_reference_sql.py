"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_dir
from tillroll import jobs
from tillroll.oracle import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, name, scale):
    tables = data_dir(scale)
    expected = duckdb_rows(SQL[name], tables)
    actual = spark_rows(getattr(jobs, name)(spark, tables))
    assert diff(actual, expected) == ""
