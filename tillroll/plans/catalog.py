"""SQL access: the clean table and every report as named temporary views, layered on each other.

The report views read the clean view by name, and the scoring views read the view below them,
so a SQL user sees the same layering as the DataFrame functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import cleaning, customers, reports
from tillroll.operators.customers import DEFAULT_AS_OF

# Reports built directly on the clean view, in registration order.
CLEAN_REPORTS = [
    ("vw_monthly_sales", reports.monthly_sales),
    ("vw_yoy_comparison", reports.yoy_comparison),
    ("vw_category_performance", reports.category_performance),
    ("vw_category_monthly_trend", reports.category_monthly_trend),
    ("vw_gender_analysis", reports.gender_analysis),
    ("vw_age_analysis", reports.age_analysis),
    ("vw_time_of_day_analysis", reports.time_of_day_analysis),
    ("vw_quarterly_performance", reports.quarterly_performance),
    ("vw_profitability_heatmap", reports.profitability_heatmap),
    ("vw_transaction_distribution", reports.transaction_distribution),
    ("vw_executive_kpis", reports.executive_kpis),
]

VIEW_NAMES = [
    "vw_clean_sales", "vw_monthly_sales", "vw_yoy_comparison", "vw_category_performance",
    "vw_category_monthly_trend", "vw_customer_summary", "vw_gender_analysis", "vw_age_analysis",
    "vw_time_of_day_analysis", "vw_quarterly_performance", "vw_profitability_heatmap", "vw_rfm_raw",
    "vw_rfm_scores", "vw_rfm_segments", "vw_transaction_distribution", "vw_executive_kpis",
]


def create_views(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> list[str]:
    """Create or replace the 16 views over a raw sales DataFrame; return their names."""
    spark = raw.sparkSession
    cleaning.clean_sales(raw).createOrReplaceTempView("vw_clean_sales")
    clean = spark.table("vw_clean_sales")
    for name, report in CLEAN_REPORTS:
        report(clean).createOrReplaceTempView(name)
    customers.customer_summary(clean, as_of).createOrReplaceTempView("vw_customer_summary")
    customers.rfm_raw(clean, as_of).createOrReplaceTempView("vw_rfm_raw")
    customers.rfm_scores(spark.table("vw_rfm_raw")).createOrReplaceTempView("vw_rfm_scores")
    customers.rfm_segments(spark.table("vw_rfm_scores")).createOrReplaceTempView("vw_rfm_segments")
    return list(VIEW_NAMES)


def register_views(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Create the views and return one row per view with the rows a query of it returns."""
    spark = raw.sparkSession
    names = create_views(raw, as_of)
    counts = [(name, spark.sql(f"SELECT count(*) FROM {name}").first()[0]) for name in names]
    schema = T.StructType([T.StructField("view_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def kpi_readback(spark: SparkSession) -> DataFrame:
    """The headline figures read back through their registered view name."""
    return spark.sql("SELECT * FROM vw_executive_kpis").select(
        *[F.col(c) for c in spark.table("vw_executive_kpis").columns]
    )
