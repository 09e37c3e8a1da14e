"""SQL views, stored clean table, report exports, approximations and text folding."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import approx, cleaning, customers, reports
from tillroll.operators.text import category_spelling_variants, fold_text
from tillroll.plans import catalog, export
from tillroll.sources.versioned import read_current


def test_views_answer_like_queries(spark):
    tables = data_dir("sf0.001")
    counts = {r["view_name"]: r["rows"] for r in jobs.register_views(spark, tables).collect()}
    assert len(counts) == 16
    assert counts["vw_clean_sales"] == jobs.clean_sales(spark, tables).count()
    assert counts["vw_monthly_sales"] == jobs.monthly_sales(spark, tables).count()
    assert counts["vw_rfm_segments"] == jobs.rfm_segments(spark, tables).count()
    readback = catalog.kpi_readback(spark).collect()
    assert readback == jobs.executive_kpis(spark, tables).collect()


def test_store_clean_sales_round_trip(spark, scratch_dir):
    raw = jobs.raw_sales(spark, data_dir("odd"))
    summary = export.store_clean_sales(raw, f"{scratch_dir}/clean")
    clean = cleaning.clean_sales(raw)
    assert summary.agg(F.sum("rows")).first()[0] == clean.count()
    stored = read_current(spark, f"{scratch_dir}/clean").select(*clean.columns)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, clean.collect()))


def test_stored_clean_sales_have_one_small_file_per_month(spark, scratch_dir):
    raw = jobs.raw_sales(spark, data_dir("odd")).repartition(4)
    months = export.store_clean_sales(raw, f"{scratch_dir}/clean").count()
    assert len(read_current(spark, f"{scratch_dir}/clean").inputFiles()) == months


def test_export_counts_match_queries(spark, scratch_dir):
    tables = data_dir("sf0.001")
    raw = jobs.raw_sales(spark, tables)
    written = {r["report"]: r["rows"] for r in export.export_reports(raw, f"{scratch_dir}/out").collect()}
    assert len(written) == 16
    assert written["clean_sales"] == jobs.clean_sales(spark, tables).count()
    assert written["customer_summary"] == jobs.customer_summary(spark, tables).count()
    again = {r["report"]: r["rows"] for r in export.export_reports(raw, f"{scratch_dir}/out").collect()}
    assert again == written


def test_approx_customers_within_five_percent(spark):
    clean = cleaning.clean_without_ages(jobs.raw_sales(spark, data_dir("sf0.01")))
    exact = {(r["year"], r["month_num"]): r["unique_customers"] for r in reports.monthly_sales(clean).collect()}
    for r in approx.approx_unique_customers_monthly(clean).collect():
        e = exact[(r["year"], r["month_num"])]
        assert abs(r["approx_customers"] - e) <= 0.05 * e


def test_approx_quantiles_are_actual_values_within_rank_error(spark):
    clean = cleaning.clean_without_ages(jobs.raw_sales(spark, data_dir("odd")))
    values = {}
    for r in clean.select("category", "total_sale").collect():
        values.setdefault(r["category"], []).append(r["total_sale"])
    for r in approx.approx_order_value_quantiles(clean).collect():
        vs = sorted(values[r["category"]])
        n = len(vs)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = next(i for i in range(1, n + 1) if i >= p * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_fold_text():
    # Made-up spellings for the test, including a no-break space and an accent.
    assert fold_text(" Beauty ") == fold_text("BEAUTY") == fold_text("Beauty ") == "beauty"
    assert fold_text("Beauté") == "beaute"
    for s in ["Élan ", " x ", "ÅÄÖ"]:
        assert fold_text(fold_text(s)) == fold_text(s)


def test_spelling_variants(spark):
    out = category_spelling_variants(jobs.raw_sales(spark, data_dir("odd"))).collect()
    by_fold = {}
    for r in out:
        by_fold.setdefault(r["folded"], set()).add(r["category"])
    for r in out:
        assert r["variants"] == len(by_fold[r["folded"]])


def test_reports_neither_sort_rows_nor_shuffle_sums_per_customer(spark):
    clean = jobs.clean(spark, data_dir("sf0.001"))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan(customers.rfm_raw(clean))
    for report in (reports.monthly_sales, reports.executive_kpis):
        per_customer = re.findall(r"keys=\[[^\]]*customer_id[^\]]*\], functions=\[(.*?)\]", plan(report(clean)))
        assert per_customer and not any(per_customer)
