"""The stored sales table's schema check, and tables with one current copy."""

from __future__ import annotations

import pytest

from tests.test_hand_worked import ROWS, _table
from tillroll.plans import export
from tillroll.sources import sales, versioned


def test_scan_gives_the_fixed_columns(spark, scratch_dir):
    raw = _table(spark, ROWS)
    raw.select(*reversed(raw.columns)).write.parquet(f"{scratch_dir}/t")
    found = sales.scan_sales(spark, f"{scratch_dir}/t")
    assert found.schema.names == sales.SALES_SCHEMA.names
    assert sorted(map(repr, found.collect())) == sorted(map(repr, raw.collect()))


def test_scan_rejects_a_column_renamed_in_one_file(spark, scratch_dir):
    raw = _table(spark, ROWS)
    raw.write.parquet(f"{scratch_dir}/t")
    raw.withColumnRenamed("total_sale", "amount").write.mode("append").parquet(f"{scratch_dir}/t")
    with pytest.raises(sales.SchemaMismatch, match="amount"):
        sales.scan_sales(spark, f"{scratch_dir}/t")


def test_a_table_has_one_current_copy(spark, scratch_dir):
    root = f"{scratch_dir}/t"
    assert versioned.read_current(spark, root) is None
    for rows in (5, 3):
        versioned.write_version(spark.range(rows), root)
        versioned.stage_batch(spark.range(9), root)
        assert spark.read.parquet(f"{root}/current").count() == versioned.read_current(spark, root).count() == rows


def test_a_failed_write_leaves_the_current_copy(spark, scratch_dir):
    root = f"{scratch_dir}/t"
    versioned.write_version(spark.range(5), root)
    with pytest.raises(Exception, match="broken on purpose"):
        versioned.write_version(spark.range(3).selectExpr("raise_error('broken on purpose') AS id"), root)
    assert spark.read.parquet(f"{root}/current").count() == 5


def test_exported_reports_read_as_one_snapshot(spark, scratch_dir):
    for rows in (ROWS, ROWS[:2]):
        written = {r["report"]: r["rows"] for r in export.export_reports(_table(spark, rows), scratch_dir).collect()}
    for report in ("clean_sales", "monthly_sales", "rfm_segments"):
        assert spark.read.parquet(f"{scratch_dir}/{report}/current").count() == written[report]
