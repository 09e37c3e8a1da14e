"""Runnable jobs: each takes a session and the folder holding the Parquet tables
(`retail_sales.parquet`, `sales_csv_lines.parquet`, `dashboard_slices.parquet`) and returns the
job's result DataFrame. Jobs that write use the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    approx, baskets, cleaning, customers, demand, growth, history, ingest, pages, periods, reports, repurchase, segments, sharing,
    slices,
)
from tillroll.plans import catalog, changes, erasure, export, load
from tillroll.schema import CSV_LINES_SCHEMA, SLICES_SCHEMA
from tillroll.session import job_folder
from tillroll.sources.sales import scan_sales as _scan


QUARTER_STARTS = [dt.date(2022 + i // 4, i % 4 * 3 + 1, 1) for i in range(1, 9)]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scan(spark, table_path(tables_dir, "retail_sales"))


def dashboard_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, "dashboard_slices"))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SLICES_SCHEMA.fields])


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_sales(raw_sales(spark, tables_dir))


def clean_no_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows for reports that never read the imputed age (skips the imputation pass)."""
    return cleaning.clean_without_ages(raw_sales(spark, tables_dir))


# --- scans, profiles and cleaning --------------------------------------------------------------


def scan_sales(spark, tables_dir):
    return raw_sales(spark, tables_dir)


def clean_sales(spark, tables_dir):
    return clean(spark, tables_dir)


def sales_bands(spark, tables_dir):
    return cleaning.sales_bands(raw_sales(spark, tables_dir))


def standardized_sales(spark, tables_dir):
    return sharing.standardized_sales(raw_sales(spark, tables_dir))


def anonymized_sales(spark, tables_dir, secret=None):
    """Sales for outsiders. Without a `secret`, tokens can't be matched with those of any other run."""
    return sharing.anonymized_sales(raw_sales(spark, tables_dir), secret or secrets.token_hex(32))


def category_basket_pairs(spark, tables_dir):
    return baskets.category_basket_pairs(clean_no_age(spark, tables_dir))


def null_profile(spark, tables_dir):
    return cleaning.null_profile(raw_sales(spark, tables_dir))


def gender_age_means(spark, tables_dir):
    return cleaning.gender_age_means(raw_sales(spark, tables_dir))


def domain_violation_profile(spark, tables_dir):
    return cleaning.domain_violation_profile(raw_sales(spark, tables_dir))


def duplicate_sales_profile(spark, tables_dir):
    return cleaning.duplicate_sales_profile(raw_sales(spark, tables_dir))


def price_consistency_check(spark, tables_dir):
    return cleaning.price_consistency_check(raw_sales(spark, tables_dir))


def loss_making_sales(spark, tables_dir):
    return cleaning.loss_making_sales(clean_no_age(spark, tables_dir))


def revenue_total(spark, tables_dir):
    return cleaning.revenue_total(clean_no_age(spark, tables_dir))


def category_counts(spark, tables_dir):
    return cleaning.category_counts(clean_no_age(spark, tables_dir))


def customer_gender_conflicts(spark, tables_dir):
    return cleaning.customer_gender_conflicts(clean_no_age(spark, tables_dir))


def category_spelling_variants(spark, tables_dir):
    from tillroll.operators.text import category_spelling_variants as variants

    return variants(raw_sales(spark, tables_dir))


# --- reports -----------------------------------------------------------------------------------


def monthly_sales(spark, tables_dir):
    return reports.monthly_sales(clean_no_age(spark, tables_dir))


def yoy_comparison(spark, tables_dir):
    return reports.yoy_comparison(clean_no_age(spark, tables_dir))


def category_yoy_comparison(spark, tables_dir):
    return reports.category_yoy_comparison(clean_no_age(spark, tables_dir))


def category_performance(spark, tables_dir):
    return reports.category_performance(clean_no_age(spark, tables_dir))


def category_monthly_trend(spark, tables_dir):
    return reports.category_monthly_trend(clean_no_age(spark, tables_dir))


def gender_analysis(spark, tables_dir):
    return reports.gender_analysis(clean_no_age(spark, tables_dir))


def age_analysis(spark, tables_dir):
    return reports.age_analysis(clean_no_age(spark, tables_dir))


def age_gender_matrix(spark, tables_dir):
    return reports.age_gender_matrix(clean_no_age(spark, tables_dir))


def time_of_day_analysis(spark, tables_dir):
    return reports.time_of_day_analysis(clean_no_age(spark, tables_dir))


def quarterly_performance(spark, tables_dir):
    return reports.quarterly_performance(clean_no_age(spark, tables_dir))


def profitability_heatmap(spark, tables_dir):
    return reports.profitability_heatmap(clean_no_age(spark, tables_dir))


def transaction_distribution(spark, tables_dir):
    return reports.transaction_distribution(clean_no_age(spark, tables_dir))


def executive_kpis(spark, tables_dir):
    return reports.executive_kpis(clean_no_age(spark, tables_dir))


def monthly_category_share(spark, tables_dir):
    return reports.monthly_category_share(clean_no_age(spark, tables_dir))


def tier_share_by_month(spark, tables_dir):
    return reports.tier_share_by_month(clean_no_age(spark, tables_dir))


# --- customers and segments --------------------------------------------------------------------


def customer_summary(spark, tables_dir):
    return customers.customer_summary(clean(spark, tables_dir))


def rfm_raw(spark, tables_dir):
    return customers.rfm_raw(clean(spark, tables_dir))


def rfm_scores(spark, tables_dir):
    return customers.rfm_scores(customers.rfm_raw(clean(spark, tables_dir)))


def rfm_segments(spark, tables_dir):
    return customers.segments_from_clean(clean(spark, tables_dir))


def rfm_segments_recent_high(spark, tables_dir):
    return customers.segments_from_clean(clean(spark, tables_dir), recency="recent_high")


def _segments_no_age(spark, tables_dir, recency="as_written"):
    return customers.segments_from_clean(clean_no_age(spark, tables_dir), recency=recency)


def rfm_cell_counts(spark, tables_dir):
    return segments.rfm_cell_counts(_segments_no_age(spark, tables_dir))


def segment_counts(spark, tables_dir):
    return segments.segment_counts(_segments_no_age(spark, tables_dir))


def segment_transitions(spark, tables_dir, as_of_dates=QUARTER_STARTS):
    return segments.segment_transitions(clean_no_age(spark, tables_dir), as_of_dates)


def segment_revenue_share(spark, tables_dir):
    return segments.segment_revenue_share(_segments_no_age(spark, tables_dir))


def rfm_segment_profile(spark, tables_dir):
    return segments.rfm_segment_profile(_segments_no_age(spark, tables_dir))


def segment_category_mix(spark, tables_dir):
    c = clean_no_age(spark, tables_dir)
    return segments.segment_category_mix(c, customers.segments_from_clean(c))


def segment_monthly_revenue(spark, tables_dir):
    c = clean_no_age(spark, tables_dir)
    return segments.segment_monthly_revenue(c, customers.segments_from_clean(c))


def customer_360(spark, tables_dir):
    c = clean_no_age(spark, tables_dir)
    return segments.customer_360(customers.customer_summary(c), customers.segments_from_clean(c))


def top_customers_by_revenue(spark, tables_dir):
    return customers.top_customers_by_revenue(customers.customer_summary(clean_no_age(spark, tables_dir)))


def cohort_retention(spark, tables_dir):
    return customers.cohort_retention(clean_no_age(spark, tables_dir))


def repurchase_prediction(spark, tables_dir):
    return repurchase.repurchase_prediction(clean_no_age(spark, tables_dir))


def approx_rfm_scores(spark, tables_dir):
    return customers.approx_rfm_scores(customers.rfm_raw(clean(spark, tables_dir)))


# --- calendar analyses -------------------------------------------------------------------------


def calendar_table(spark, tables_dir):
    return periods.calendar_table(clean_no_age(spark, tables_dir))


def daily_revenue_calendar(spark, tables_dir):
    return periods.daily_revenue_calendar(clean_no_age(spark, tables_dir))


def period_comparison_month(spark, tables_dir):
    return periods.period_comparison(clean_no_age(spark, tables_dir), "month")


def period_comparison_quarter(spark, tables_dir):
    return periods.period_comparison(clean_no_age(spark, tables_dir), "quarter")


def period_comparison_year(spark, tables_dir):
    return periods.period_comparison(clean_no_age(spark, tables_dir), "year")


def peak_window_share(spark, tables_dir):
    return periods.peak_window_share(clean_no_age(spark, tables_dir))


def seasonality_index(spark, tables_dir):
    return periods.seasonality_index(clean_no_age(spark, tables_dir))


def monthly_revenue_forecast(spark, tables_dir):
    return periods.monthly_revenue_forecast(clean_no_age(spark, tables_dir))


def weekly_demand_forecast(spark, tables_dir):
    return demand.weekly_demand_forecast(clean_no_age(spark, tables_dir))


def growth_drivers(spark, tables_dir):
    return growth.growth_drivers(clean_no_age(spark, tables_dir))


# --- dashboard slices --------------------------------------------------------------------------


def slice_usage_summary(spark, tables_dir):
    return slices.slice_usage_summary(dashboard_slices(spark, tables_dir))


def sliced_monthly_sales(spark, tables_dir):
    return slices.sliced_monthly_sales(clean_no_age(spark, tables_dir), dashboard_slices(spark, tables_dir))


def sliced_executive_kpis(spark, tables_dir):
    return slices.sliced_executive_kpis(clean_no_age(spark, tables_dir), dashboard_slices(spark, tables_dir))


def sliced_dashboard_pages(spark, tables_dir):
    return pages.sliced_dashboard_pages(clean_no_age(spark, tables_dir), dashboard_slices(spark, tables_dir))


def sliced_category_performance(spark, tables_dir):
    return slices.sliced_category_performance(
        clean_no_age(spark, tables_dir), dashboard_slices(spark, tables_dir)
    )


# --- register CSV exports ------------------------------------------------------------------------


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered export lines with their fixed schema."""
    df = spark.read.parquet(table_path(tables_dir, "sales_csv_lines"))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in CSV_LINES_SCHEMA.fields])


def ingest_sales_csv(spark, tables_dir):
    """Load the export lines into a fresh load folder; return the accepted typed rows written."""
    target = job_folder(spark, "ingest_sales_csv", fresh=True)
    load.load_sales_csv(csv_lines(spark, tables_dir), target)
    return load.loaded_sales(spark, target).drop("arrived_at")


def quarantine_bad_csv_lines(spark, tables_dir):
    """Load the export lines into a fresh load folder; return the quarantined lines written."""
    target = job_folder(spark, "quarantine_bad_csv_lines", fresh=True)
    load.load_sales_csv(csv_lines(spark, tables_dir), target)
    return load.quarantined_lines(spark, target)


def csv_load_audit(spark, tables_dir):
    return ingest.csv_load_audit(csv_lines(spark, tables_dir))


def register_daily_health(spark, tables_dir):
    return ingest.register_daily_health(csv_load_audit(spark, tables_dir))


def csv_reject_reasons(spark, tables_dir):
    return ingest.csv_reject_reasons(csv_lines(spark, tables_dir))


def late_arrival_profile(spark, tables_dir):
    return ingest.late_arrival_profile(csv_lines(spark, tables_dir))


def merge_sales_corrections(spark, tables_dir):
    """Merge the export lines into a versioned copy of the sales table; return the merged rows."""
    table = job_folder(spark, "merge_sales_corrections", fresh=True)
    return load.merge_into_table(spark, table, csv_lines(spark, tables_dir), initial=raw_sales(spark, tables_dir))


def incremental_monthly_sales(spark, tables_dir):
    root = job_folder(spark, "incremental_monthly_sales", fresh=True)
    return export.incremental_monthly_sales(
        spark, raw_sales(spark, tables_dir), csv_lines(spark, tables_dir), f"{root}/monthly_sales", f"{root}/sales"
    )


def refresh_reports_after_merge(spark, tables_dir):
    root = job_folder(spark, "refresh_reports_after_merge", fresh=True)
    return export.refresh_reports_after_merge(
        raw_sales(spark, tables_dir), csv_lines(spark, tables_dir), f"{root}/sales", f"{root}/reports"
    )


def report_changes_after_merge(spark, tables_dir):
    root = job_folder(spark, "report_changes_after_merge", fresh=True)
    return changes.report_changes_after_merge(raw_sales(spark, tables_dir), csv_lines(spark, tables_dir), root)


def sales_history(spark, tables_dir):
    """Store every version of every sale; return the stored rows."""
    root = job_folder(spark, "sales_history", fresh=True)
    return changes.store_sales_history(raw_sales(spark, tables_dir), csv_lines(spark, tables_dir), root)


def erase_customer_data(spark, tables_dir, customer_ids=None):
    """Write all tables without the personal data of some customers, the long inactive by default; return the sales."""
    root = job_folder(spark, "erase_customer_data", fresh=True)
    sales, lines = raw_sales(spark, tables_dir), csv_lines(spark, tables_dir)
    return erasure.erase_customer_data(sales, lines, root, customer_ids)


def revenue_restatements(spark, tables_dir):
    root = job_folder(spark, "revenue_restatements", fresh=True)
    versions = changes.sale_versions(raw_sales(spark, tables_dir), csv_lines(spark, tables_dir), root)
    return history.revenue_restatements(versions)


# --- SQL views, stored tables and exports ----------------------------------------------------------


def register_views(spark, tables_dir):
    return catalog.register_views(raw_sales(spark, tables_dir))


def kpi_readback(spark, tables_dir):
    catalog.create_views(raw_sales(spark, tables_dir))
    return catalog.kpi_readback(spark)


def store_clean_sales(spark, tables_dir):
    root = job_folder(spark, "store_clean_sales")
    return export.store_clean_sales(raw_sales(spark, tables_dir), f"{root}/clean_sales")


def export_reports(spark, tables_dir):
    root = job_folder(spark, "export_reports")
    return export.export_reports(raw_sales(spark, tables_dir), f"{root}/reports")


# --- approximate answers ---------------------------------------------------------------------------


def approx_unique_customers_monthly(spark, tables_dir):
    return approx.approx_unique_customers_monthly(clean_no_age(spark, tables_dir))


def approx_order_value_quantiles(spark, tables_dir):
    return approx.approx_order_value_quantiles(clean_no_age(spark, tables_dir))
