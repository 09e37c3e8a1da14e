"""Snapshots for reporting tools and stored report refreshes.

The clean table is written once and every report is computed from those files, so the cleaning
(and its imputation pass) runs once per export rather than once per report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import measures as M
from tillroll.llm import storage
from tillroll.operators import cleaning, customers, reports
from tillroll.operators.customers import DEFAULT_AS_OF
from tillroll.operators.ingest import counted_lines, merge_sales_corrections, parse_lines
from tillroll.schema import SALES_COLUMNS
from tillroll.plans import load
from tillroll.sources import monthly, versioned

REPORT_NAMES = [
    "clean_sales", "monthly_sales", "yoy_comparison", "category_performance", "category_monthly_trend",
    "customer_summary", "gender_analysis", "age_analysis", "time_of_day_analysis",
    "quarterly_performance", "profitability_heatmap", "rfm_raw", "rfm_scores", "rfm_segments",
    "transaction_distribution", "executive_kpis",
]


def store_clean_sales(raw: DataFrame, table_root: str) -> DataFrame:
    """Replace the stored clean rows, partitioned by year_month; return rows and revenue per month,
    read back from the written files."""
    spark = raw.sparkSession
    # Rebalancing gives each month few files and bounds what a task has to sort, however large the input's splits are.
    clean = cleaning.clean_sales(raw).hint("rebalance", "year_month")
    path = versioned.write_version(clean, table_root, partition_by=["year_month"])
    written = spark.read.parquet(path)
    return written.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_sale").cast(M.TOTAL).alias("revenue")
    )


def report_frames(clean: DataFrame, as_of) -> dict[str, DataFrame]:
    """Every report but the clean table itself, by name, over the clean rows."""
    # Three reports read these rows, so they are computed once.
    rfm = storage.stored(customers.rfm_raw(clean, as_of), "rfm")
    scores = customers.rfm_scores(rfm)
    return {
        "monthly_sales": reports.monthly_sales(clean),
        "yoy_comparison": reports.yoy_comparison(clean),
        "category_performance": reports.category_performance(clean),
        "category_monthly_trend": reports.category_monthly_trend(clean),
        "customer_summary": customers.customer_summary(clean, as_of),
        "gender_analysis": reports.gender_analysis(clean),
        "age_analysis": reports.age_analysis(clean),
        "time_of_day_analysis": reports.time_of_day_analysis(clean),
        "quarterly_performance": reports.quarterly_performance(clean),
        "profitability_heatmap": reports.profitability_heatmap(clean),
        "rfm_raw": rfm,
        "rfm_scores": scores,
        "rfm_segments": customers.rfm_segments(scores),
        "transaction_distribution": reports.transaction_distribution(clean),
        "executive_kpis": reports.executive_kpis(clean),
    }


def export_reports(raw: DataFrame, out_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Write each of the 16 reports to its own folder under `out_dir` and return the rows written.

    A report's snapshot is in `<report>/current`; the next run takes its place when its own is complete.
    """
    spark = raw.sparkSession
    out = out_dir.rstrip("/")
    clean_path = versioned.write_version(cleaning.clean_sales(raw), f"{out}/clean_sales")
    clean = spark.read.parquet(clean_path)
    paths = {"clean_sales": clean_path}
    for name, df in report_frames(clean, as_of).items():
        paths[name] = versioned.write_version(df, f"{out}/{name}")
    counts = [(name, spark.read.parquet(paths[name]).count()) for name in REPORT_NAMES]
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def refresh_reports_after_merge(
    stored: DataFrame, lines: DataFrame, table_root: str, out_dir: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Nightly job: merge the delivered CSV sales into the stored sales table, then export every
    report from the merged rows. Rejected lines replace those in the table's `_quarantine` neighbour.

    The merge always starts from `stored` (the table before tonight's deliveries), so running the
    job twice on the same input writes the same table and the same reports.
    """
    spark = stored.sparkSession
    parsed = versioned.stage_batch(parse_lines(counted_lines(lines)), table_root)
    rejected = parsed.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")
    versioned.write_version(rejected, f"{table_root}_quarantine")
    incoming = parsed.where(F.col("status") == "accepted").select("file_name", "line_no", "arrived_at", *SALES_COLUMNS)
    merged = merge_sales_corrections(stored.select(*SALES_COLUMNS), incoming)
    path = versioned.write_version(merged, table_root)
    return export_reports(spark.read.parquet(path), out_dir, as_of)


def incremental_monthly_sales(
    spark: SparkSession, stored: DataFrame, lines: DataFrame, report_root: str, table_root: str
) -> DataFrame:
    """Merge CSV sales into the sales table and refresh the monthly report, rewriting only the touched months.

    Table and report are stored by month; where they don't exist yet, they start from `stored`. The report rows of
    the touched months are computed from all their merged sales, so distinct counts and means are exact. The files of
    other months are left as they are, and a failure leaves table and report as they were.
    """
    report_month = F.coalesce("year_month", F.lit(monthly.NO_MONTH))
    if monthly.read_months(spark, table_root) is None:
        monthly.write_months(stored.select(*SALES_COLUMNS), table_root, monthly.month_of("sale_date"))
    if monthly.read_months(spark, report_root) is None:
        whole = cleaning.clean_without_ages(monthly.read_months(spark, table_root))
        monthly.write_months(reports.monthly_sales(whole), report_root, report_month)
    touched = load.merge_into_months(spark, table_root, lines)
    if touched:
        fresh = cleaning.clean_without_ages(monthly.read_months(spark, table_root, touched))
        monthly.write_months(reports.monthly_sales(fresh), report_root, report_month, touched)
    return monthly.read_months(spark, report_root)
