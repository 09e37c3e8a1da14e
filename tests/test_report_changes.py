"""Applying the delivered changes to the old reports gives the new ones."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import cleaning, customers, ingest, reports
from tillroll.plans import changes
from tillroll.schema import SALES_SCHEMA


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_turn_old_reports_into_new_ones(spark, scratch_dir, scale):
    tables = data_dir(scale)
    stored, lines = jobs.raw_sales(spark, tables), jobs.csv_lines(spark, tables)
    counts = {r["report"]: r for r in changes.report_changes_after_merge(stored, lines, scratch_dir).collect()}
    assert len(counts) == 16
    merged = ingest.merge_sales_corrections(stored, ingest.accepted_with_arrival(lines))
    old, new = cleaning.clean_sales(stored), cleaning.clean_sales(merged)

    result = rows(old)
    for change, copies, *row in spark.read.parquet(f"{scratch_dir}/clean_sales/current").collect():
        result[tuple(row)] += copies if change == "added" else -copies
    assert +result == rows(new) and min(result.values()) >= 0

    for name, report in (
        ("monthly_sales", reports.monthly_sales),
        ("gender_analysis", reports.gender_analysis),
        ("executive_kpis", reports.executive_kpis),
        ("customer_summary", customers.customer_summary),
    ):
        before, after, key = report(old), report(new), changes.REPORT_KEYS[name]
        place = [before.columns.index(c) for c in key]
        state = {tuple(r[i] for i in place): tuple(r) for r in before.collect()}
        found = Counter()
        for change, _, *row in spark.read.parquet(f"{scratch_dir}/{name}/current").collect():
            row_key = tuple(row[i] for i in place)
            assert (row_key in state) == (change != "added")
            found[change] += 1
            if change == "removed":
                del state[row_key]
            else:
                state[row_key] = tuple(row)
        assert Counter(state.values()) == rows(after)
        assert [counts[name][c] for c in ("added", "changed", "removed")] == [found[c] for c in ("added", "changed", "removed")]


def test_unchanged_sales_change_no_report(spark, scratch_dir):
    tables = data_dir("odd")
    none = jobs.csv_lines(spark, tables).limit(0)
    found = changes.report_changes_after_merge(jobs.raw_sales(spark, tables), none, scratch_dir).collect()
    assert all((r["added"], r["changed"], r["removed"]) == (0, 0, 0) for r in found)


def test_only_sales_that_a_merge_can_change_are_compared(spark):
    # Made-up sales: number 1 is replaced, 4 is new, and the mean age of women moves from 30 to 40.
    sale = lambda i, gender, age: (i, None, None, i, gender, age, "Beauty", 1, None, None, Decimal(5))
    table = lambda *rows: spark.createDataFrame(rows, SALES_SCHEMA)
    kept = table(sale(2, "Female", None), sale(3, "Male", 50), sale(5, "Male", None))
    stored, latest = kept.unionByName(table(sale(1, "Female", 30))), table(sale(1, "Female", 40), sale(4, "Male", 50))
    numbers = spark.createDataFrame([(1,)], "_id bigint")
    means = [cleaning.means_for_join(sales) for sales in (stored, kept.unionByName(latest))]
    sides = changes.clean_sides(stored, kept, latest, numbers, *means)
    ages = [{r["transactions_id"]: r["age"] for r in side.collect()} for side in sides]
    assert ages == [{1: 30, 2: 30}, {1: 40, 2: 40, 4: 50}]
