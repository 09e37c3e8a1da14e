"""Merging sales into a table stored by month leaves the files of other months alone."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import cleaning, ingest, reports
from tillroll.plans import export
from tillroll.schema import CSV_LINES_SCHEMA, SALES_COLUMNS
from tillroll.sources import monthly


def _files(root):
    """Data files below a folder with the time they were written."""
    paths = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names]
    return {path: os.stat(path).st_mtime_ns for path in paths if path.endswith(".parquet")}


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_only_touched_months_are_rewritten(spark, scratch_dir):
    table, report = f"{scratch_dir}/sales", f"{scratch_dir}/report"
    sales = jobs.raw_sales(spark, data_dir("sf0.001")).where("transactions_id IS NOT NULL")
    moved = sales.where("sale_date < DATE'2022-03-01' AND total_sale > 0").orderBy("transactions_id").first()
    # Made-up export file: one stored sale corrected to another month, and one new sale without a date.
    lines = [
        ",".join(SALES_COLUMNS),
        f"{moved['transactions_id']},2023-05-02,10:00:00,7,Female,30,Beauty,1,10.00,5.00,10.00",
        "999999999,,10:00:00,8,Male,31,Beauty,1,20.00,5.00,20.00",
    ]
    arrived = dt.datetime(2024, 1, 2)
    lines = spark.createDataFrame([("made-up.csv", i, arrived, line) for i, line in enumerate(lines, 1)], CSV_LINES_SCHEMA)
    none = lines.limit(0)

    export.incremental_monthly_sales(spark, sales, none, report, table)
    before, months = _files(scratch_dir), monthly.stored_months(spark, table)
    got = export.incremental_monthly_sales(spark, sales, lines, report, table)

    old = sales.where(F.col("transactions_id") == moved["transactions_id"])
    touched = {*monthly.months_of(old), "2023-05", "none"}
    now = monthly.stored_months(spark, table)
    assert {m for m in now.keys() | months.keys() if now.get(m) != months.get(m)} == touched
    assert before.items() <= _files(scratch_dir).items()

    merged = ingest.merge_sales_corrections(sales, ingest.accepted_with_arrival(lines))
    assert _rows(monthly.read_months(spark, table)) == _rows(merged)
    assert _rows(got) == _rows(reports.monthly_sales(cleaning.clean_without_ages(merged)))
