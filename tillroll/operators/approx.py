"""Approximate answers for dashboards over very large tables.

Both use mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile summary) that
Spark combines map-side, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import calendar
from tillroll.functions import measures as M


def approx_unique_customers_monthly(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month (relative error target `rsd`), exact transactions."""
    return (
        clean.groupBy("year", "month_num")
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
            M.txn().alias("transactions"),
        )
        .orderBy(F.col("year").asc_nulls_last(), F.col("month_num").asc_nulls_last())
    )


def approx_order_value_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile sale amount per category.

    With accuracy A the rank error is at most n / A; each value is an actual sale amount.
    """
    q = F.percentile_approx("total_sale", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "category",
            "rows",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
        )
        .orderBy(F.col("category").asc_nulls_last())
    )
