"""Reports over RFM segments: counts, revenue shares, score cells, profiles and mixes.

Joins between sales and segments pre-aggregate the sales to the customer grain first, so the
join moves at most one row per (customer, gender, group) rather than every sale.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.operators.cleaning import with_clean
from tillroll.operators.customers import _AS_OF_SQL, CUSTOMER_KEY, _segments_cte, segments_from_clean
from tillroll.operators.reports import REV_SQL, TXN_SQL


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customer rows per segment, largest first."""
    return (
        segments.groupBy("customer_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), "customer_segment")
    )


def segment_revenue_share(segments: DataFrame) -> DataFrame:
    """Members, revenue and share of all revenue per segment."""
    grouped = segments.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("members"), F.sum("monetary").cast(M.TOTAL).alias("revenue")
    )
    whole = F.sum("revenue").over(Window.partitionBy())
    return grouped.select(
        "*", M.percent(F.col("revenue"), whole).alias("revenue_share_pct")
    ).orderBy(F.col("revenue").desc_nulls_last())


def segment_transitions(clean: DataFrame, as_of_dates: list[dt.date], recency: str = "as_written") -> DataFrame:
    """Customers per move from one segment to another between neighbouring dates.

    Segments of a date are computed over the sales up to it. Customers without a sale by the earlier date
    come from segment NULL.
    """
    dates = sorted(set(as_of_dates))
    if len(dates) < 2:
        raise ValueError("at least two dates are needed")

    def at(day: dt.date) -> DataFrame:
        found = segments_from_clean(clean.where(F.col("sale_date") <= F.lit(day)), day, recency)
        return found.select(*CUSTOMER_KEY, "customer_segment")

    moves, before = [], at(dates[0])
    for first, second in zip(dates, dates[1:]):
        after = at(second)
        both = after.join(before, _null_safe_on(after, before, CUSTOMER_KEY), "left")
        pair = [before["customer_segment"].alias("from_segment"), after["customer_segment"].alias("to_segment")]
        counted = both.select(*pair).groupBy("from_segment", "to_segment").agg(F.count("*").alias("customers"))
        moves.append(counted.select(F.lit(first).alias("from_as_of"), F.lit(second).alias("to_as_of"), "*"))
        before = after
    return reduce(DataFrame.unionByName, moves)


def rfm_cell_counts(segments: DataFrame) -> DataFrame:
    """Customer rows and revenue per (r, f, m) score cell, with its code and segment."""
    return (
        segments.groupBy("r_score", "f_score", "m_score")
        .agg(
            F.first("rfm_code").alias("rfm_code"),
            F.first("customer_segment").alias("customer_segment"),
            F.count(F.lit(1)).alias("customers"),
            F.sum("monetary").cast(M.TOTAL).alias("revenue"),
        )
        .orderBy("r_score", "f_score", "m_score")
    )


def rfm_segment_profile(segments: DataFrame) -> DataFrame:
    """Mean recency, frequency, spending and total score of each segment."""
    return (
        segments.groupBy("customer_segment")
        .agg(
            F.first("action_priority").alias("action_priority"),
            F.count(F.lit(1)).alias("members"),
            M.mean_of(F.sum("recency_days"), F.count("recency_days")).alias("avg_recency_days"),
            M.mean_of(F.sum("frequency"), F.count("frequency")).alias("avg_frequency"),
            M.mean_of(F.sum("monetary").cast("decimal(28,2)"), F.count("monetary")).alias("avg_monetary"),
            M.mean_of(F.sum("rfm_total_score"), F.count("rfm_total_score")).alias("avg_total_score"),
        )
        .orderBy("action_priority", "customer_segment")
    )


def _sales_by_segment(clean: DataFrame, segments: DataFrame, group: str) -> DataFrame:
    """Clean rows tagged with their segment, pre-aggregated to (customer, gender, group)."""
    per_customer = clean.groupBy(*CUSTOMER_KEY, group).agg(
        F.sum("total_sale").alias("_rev"), F.count("transactions_id").alias("_txn")
    )
    seg = segments.select(*CUSTOMER_KEY, "customer_segment")
    joined = per_customer.join(seg, _null_safe_on(per_customer, seg, CUSTOMER_KEY), "inner")
    return joined.select(per_customer["customer_id"], group, "customer_segment", "_rev", "_txn")


def _segment_mix(clean: DataFrame, segments: DataFrame, group: str) -> DataFrame:
    return (
        _sales_by_segment(clean, segments, group)
        .groupBy("customer_segment", group)
        .agg(
            F.sum("_rev").cast(M.TOTAL).alias("revenue"),
            F.sum("_txn").cast("bigint").alias("transactions"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .orderBy("customer_segment", F.col(group).asc_nulls_last())
    )


def segment_category_mix(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Revenue, transactions and customers per segment and category."""
    return _segment_mix(clean, segments, "category")


def segment_monthly_revenue(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Revenue, transactions and customers per segment and month."""
    return _segment_mix(clean, segments, "year_month")


def customer_360(summary: DataFrame, segments: DataFrame) -> DataFrame:
    """Customer profile joined with its segment, for campaign lists."""
    s = summary.select(
        *CUSTOMER_KEY, "total_transactions", "total_revenue", "preferred_category", "days_since_last_purchase"
    )
    g = segments.select(*CUSTOMER_KEY, "rfm_code", "customer_segment", "action_priority")
    return s.join(g, _null_safe_on(s, g, CUSTOMER_KEY), "inner").select(
        s["customer_id"],
        s["gender"],
        "total_transactions",
        "total_revenue",
        "preferred_category",
        "days_since_last_purchase",
        "rfm_code",
        "customer_segment",
        "action_priority",
    )


# --- reference SQL (DuckDB, over a view named retail_sales; as_of 2024-01-01) ----------------

CUSTOMER_360_SQL = with_clean(_segments_cte() + f"""
, s AS (SELECT customer_id, gender, {TXN_SQL} AS total_transactions, {REV_SQL} AS total_revenue,
        CAST({_AS_OF_SQL} - max(sale_date) AS INTEGER) AS days_since_last_purchase
        FROM clean GROUP BY customer_id, gender),
fav AS (SELECT customer_id, gender, first(category ORDER BY n DESC, category ASC) AS preferred_category
        FROM (SELECT customer_id, gender, category, count(*) AS n FROM clean
              WHERE category IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT s.customer_id, s.gender, total_transactions, total_revenue, f.preferred_category,
  days_since_last_purchase, g.rfm_code, g.customer_segment, g.action_priority
FROM s JOIN segments g ON s.customer_id IS NOT DISTINCT FROM g.customer_id AND s.gender IS NOT DISTINCT FROM g.gender
LEFT JOIN fav f ON s.customer_id IS NOT DISTINCT FROM f.customer_id AND s.gender IS NOT DISTINCT FROM f.gender""")
