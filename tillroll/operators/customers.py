"""Customer-level views: profiles, RFM scores and segments, cohorts and top customers.

A customer row is keyed by (customer_id, gender): a customer recorded under two genders has two
rows, and NULLs form their own groups. Every per-customer aggregate is built from additive
partials so the shared walk-in account, which can hold a large share of all rows, collapses
map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import bands
from tillroll.functions import measures as M
from tillroll.functions.sqltext import hundredths, mean2, money, pct_count, pct_money, rdiv
from tillroll.operators.cleaning import with_clean
from tillroll.operators.reports import AOV_SQL, MARGIN_SQL, PROFIT_SQL, REV_SQL, TXN_SQL, UNITS_SQL
from tillroll.operators.ranking import add_tiles, approx_tile

DEFAULT_AS_OF = dt.date(2024, 1, 1)
CUSTOMER_KEY = ["customer_id", "gender"]


def _as_of(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def customer_summary(clean: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """One profile per (customer_id, gender): dates, tenure, spending, units, category breadth,
    favourite category (most rows; ties to the least text), margin and days since last purchase.
    """
    per_category = clean.groupBy("customer_id", "gender", "category").agg(
        *M.partial_measures(),
        F.count(F.lit(1)).alias("_crows"),
        F.max("age").alias("_age"),
        F.max(bands.rank_of(F.col("age_group"), bands.AGE_ORDER)).alias("_age_rank"),
        F.min("sale_date").alias("_first"),
        F.max("sale_date").alias("_last"),
    )
    favourite = F.min(
        F.when(
            F.col("category").isNotNull(),
            F.struct((-F.col("_crows")).alias("n"), F.col("category").alias("c")),
        )
    )
    per_customer = per_category.groupBy(*CUSTOMER_KEY).agg(
        *M.merge_partials(),
        F.max("_age").alias("age"),
        bands.age_group_of_rank(F.max("_age_rank")).alias("age_group"),
        F.min("_first").alias("first_purchase_date"),
        F.max("_last").alias("last_purchase_date"),
        F.count("category").alias("categories_purchased"),
        favourite.alias("_fav"),
    )
    return per_customer.select(
        "customer_id",
        "gender",
        "age",
        "age_group",
        "first_purchase_date",
        "last_purchase_date",
        F.datediff("last_purchase_date", "first_purchase_date").alias("customer_tenure_days"),
        M.finish("TXN").alias("total_transactions"),
        M.finish("REV").alias("total_revenue"),
        M.finish("PROFIT").alias("total_profit"),
        M.finish("AOV").alias("avg_order_value"),
        M.finish("UNITS").alias("total_units_purchased"),
        F.col("categories_purchased").cast("bigint").alias("categories_purchased"),
        F.col("_fav.c").alias("preferred_category"),
        M.finish("MARGIN").alias("avg_margin_pct"),
        F.datediff(_as_of(as_of), F.col("last_purchase_date")).alias("days_since_last_purchase"),
    )


def rfm_raw(clean: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per (customer_id, gender), with age and age band."""
    return clean.groupBy(*CUSTOMER_KEY).agg(
        F.max("age").alias("age"),
        bands.age_group_of_rank(F.max(bands.rank_of(F.col("age_group"), bands.AGE_ORDER))).alias("age_group"),
        F.datediff(_as_of(as_of), F.max("sale_date")).alias("recency_days"),
        M.txn().alias("frequency"),
        M.rev().alias("monetary"),
    )


RECENCY_MODES = ("as_written", "recent_high")


def _tie_break() -> list[Column]:
    return [F.col("customer_id").asc_nulls_last(), F.col("gender").asc_nulls_last()]


def recency_order() -> list[Column]:
    """Customer rows by recency, the longest lapsed first."""
    return [F.col("recency_days").desc_nulls_first(), *_tie_break()]


def frequency_order() -> list[Column]:
    return [F.col("frequency").asc_nulls_last(), *_tie_break()]


def monetary_order() -> list[Column]:
    return [F.col("monetary").asc_nulls_last(), *_tie_break()]


def rfm_scores(rfm: DataFrame, recency: str = "as_written", k: int = 5) -> DataFrame:
    """Exact quintile scores over all customer rows, ties broken by customer_id then gender.

    Recency is ordered by recency_days descending with NULL first. With `recency="as_written"`
    the score is 6 minus that tile, so the longest-lapsed rows score 5; `"recent_high"` keeps
    the tile, so the most recent buyers score 5. Frequency and monetary tiles are ascending.
    """
    if recency not in RECENCY_MODES:
        raise ValueError(f"recency must be one of {RECENCY_MODES}")
    scored = add_tiles(
        rfm,
        [("_r", recency_order()), ("f_score", frequency_order()), ("m_score", monetary_order())],
        k,
    )
    r = (F.lit(k + 1) - F.col("_r")) if recency == "as_written" else F.col("_r")
    return scored.select(*rfm.columns, r.cast("int").alias("r_score"), "f_score", "m_score")


# Segment rules in order; the first match wins: (segment, action priority, condition on r, f, m).
SEGMENT_RULES = [
    ("Champions", 1, lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal Customers", 4, lambda r, f, m: (r >= 3) & (f >= 3) & (m >= 3)),
    ("Promising (New)", 3, lambda r, f, m: (r >= 4) & (f <= 2)),
    ("At Risk", 2, lambda r, f, m: (r <= 2) & (f >= 4) & (m >= 4)),
    ("Need Attention", 4, lambda r, f, m: (r <= 2) & (f >= 3)),
    ("Potential Loyalists", 4, lambda r, f, m: (r >= 3) & (f >= 3) & (m <= 2)),
    ("Lost / Churned", 4, lambda r, f, m: (r <= 2) & (f <= 2) & (m <= 2)),
]
OTHER_SEGMENT = ("Others", 4)


def segment_of(r: Column, f: Column, m: Column) -> tuple[Column, Column]:
    seg = prio = None
    for name, priority, rule in SEGMENT_RULES:
        cond = rule(r, f, m)
        seg = F.when(cond, name) if seg is None else seg.when(cond, name)
        prio = F.when(cond, priority) if prio is None else prio.when(cond, priority)
    return seg.otherwise(OTHER_SEGMENT[0]), prio.otherwise(OTHER_SEGMENT[1]).cast("int")


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Total score, three-digit code, named segment and action priority per customer row."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    seg, prio = segment_of(r, f, m)
    return scores.select(
        "*",
        (r + f + m).cast("int").alias("rfm_total_score"),
        F.concat_ws("", r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_code"),
        seg.alias("customer_segment"),
        prio.alias("action_priority"),
    )


def segments_from_clean(clean: DataFrame, as_of=DEFAULT_AS_OF, recency: str = "as_written") -> DataFrame:
    return rfm_segments(rfm_scores(rfm_raw(clean, as_of), recency))


def approx_rfm_scores(rfm: DataFrame, k: int = 5, accuracy: int = 10000) -> DataFrame:
    """Quintile-like scores from approximate cut points, in one pass and without a global sort.

    Cut points are `percentile_approx` quantiles of each metric; rows tied on a metric share a
    score, unlike exact tiles. Recency scores keep the as-written direction (lapsed rows high).
    """
    probs = [i / k for i in range(1, k)]
    cuts = rfm.agg(
        F.percentile_approx("recency_days", probs, accuracy).alias("r"),
        F.percentile_approx("frequency", probs, accuracy).alias("f"),
        F.percentile_approx("monetary", probs, accuracy).alias("m"),
    ).first()
    r_cuts = list(cuts["r"] or [])
    f_cuts = list(cuts["f"] or [])
    m_cuts = [float(x) for x in (cuts["m"] or [])]
    r_tile = approx_tile(F.col("recency_days"), r_cuts, descending=True)
    return rfm.select(
        "*",
        (F.lit(k + 1) - r_tile).cast("int").alias("r_score"),
        approx_tile(F.col("frequency"), f_cuts).alias("f_score"),
        approx_tile(F.col("monetary").cast("double"), m_cuts).alias("m_score"),
    )


def top_customers_by_revenue(summary: DataFrame, k: int = 100) -> DataFrame:
    """The k customer rows with the highest revenue, ranked 1..k.

    Planned as a per-partition top-k followed by a merge of at most k rows per partition.
    """
    if k < 1:
        raise ValueError("k must be positive")
    order = [
        F.col("total_revenue").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("gender").asc_nulls_last(),
    ]
    top = summary.select(
        "customer_id", "gender", "total_revenue", "total_transactions", "last_purchase_date"
    ).orderBy(*order).limit(k)
    # The window sees only the k rows kept above.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("revenue_rank"), "*"
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort of customers active in each later month.

    A customer is the customer_id alone. Activity is first reduced to distinct
    (customer, month) pairs, so a hot customer contributes at most one row per month.
    """
    month_idx = F.col("year") * 12 + F.col("month_num") - 1
    active = (
        clean.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("customer_id", month_idx.alias("_m"))
        .distinct()
    )
    first = F.min("_m").over(Window.partitionBy("customer_id"))
    with_cohort = active.select("customer_id", "_m", first.alias("_c"))
    sizes = with_cohort.where(F.col("_m") == F.col("_c")).groupBy("_c").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    counts = with_cohort.groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    cohort_label = F.date_format(
        F.make_date(F.floor(F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"), F.lit(1)),
        "yyyy-MM",
    )
    return (
        counts.join(sizes, "_c")
        .select(
            cohort_label.alias("cohort"),
            F.col("months_since").cast("int").alias("months_since"),
            "cohort_size",
            "customers",
            M.percent(F.col("customers"), F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("cohort", "months_since")
    )


# --- reference SQL (DuckDB, over a view named retail_sales; as_of 2024-01-01) ----------------

_AS_OF_SQL = "DATE '2024-01-01'"

CUSTOMER_SUMMARY_SQL = with_clean(f"""
, cat AS (
  SELECT customer_id, gender, category, count(*) AS n FROM clean
  WHERE category IS NOT NULL GROUP BY ALL),
fav AS (
  SELECT customer_id, gender, first(category ORDER BY n DESC, category ASC) AS preferred_category
  FROM cat GROUP BY ALL)
SELECT c.customer_id, c.gender, max(age) AS age, max(age_group) AS age_group,
  min(sale_date) AS first_purchase_date, max(sale_date) AS last_purchase_date,
  CAST(max(sale_date) - min(sale_date) AS INTEGER) AS customer_tenure_days,
  {TXN_SQL} AS total_transactions, {REV_SQL} AS total_revenue, {PROFIT_SQL} AS total_profit,
  {AOV_SQL} AS avg_order_value, {UNITS_SQL} AS total_units_purchased,
  count(DISTINCT category) AS categories_purchased, any_value(f.preferred_category) AS preferred_category,
  {MARGIN_SQL} AS avg_margin_pct,
  CAST({_AS_OF_SQL} - max(sale_date) AS INTEGER) AS days_since_last_purchase
FROM clean c LEFT JOIN fav f
  ON c.customer_id IS NOT DISTINCT FROM f.customer_id AND c.gender IS NOT DISTINCT FROM f.gender
GROUP BY c.customer_id, c.gender""")

_RFM_RAW_BODY = f"""
  SELECT customer_id, gender, max(age) AS age, max(age_group) AS age_group,
    CAST({_AS_OF_SQL} - max(sale_date) AS INTEGER) AS recency_days,
    {TXN_SQL} AS frequency, {REV_SQL} AS monetary
  FROM clean GROUP BY customer_id, gender"""
RFM_RAW_SQL = with_clean(_RFM_RAW_BODY)


def _scores_sql(recent_high: bool) -> str:
    tie = "customer_id ASC NULLS LAST, gender ASC NULLS LAST"
    r_tile = f"ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, {tie})"
    r = r_tile if recent_high else f"6 - {r_tile}"
    return f"""
, raw AS ({_RFM_RAW_BODY})
, scores AS (
  SELECT *, CAST({r} AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS LAST, {tie}) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS LAST, {tie}) AS INTEGER) AS m_score
  FROM raw)"""


SEGMENT_CASE_SQL = """CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'Promising (New)'
    WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'At Risk'
    WHEN r_score <= 2 AND f_score >= 3 THEN 'Need Attention'
    WHEN r_score >= 3 AND f_score >= 3 AND m_score <= 2 THEN 'Potential Loyalists'
    WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost / Churned'
    ELSE 'Others' END"""
_PRIORITY_CASE_SQL = """CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 1
    WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 4
    WHEN r_score >= 4 AND f_score <= 2 THEN 3
    WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 2
    ELSE 4 END"""


def _segments_cte(recent_high: bool = False) -> str:
    return _scores_sql(recent_high) + f"""
, segments AS (
  SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total_score,
    CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
    {SEGMENT_CASE_SQL} AS customer_segment, CAST({_PRIORITY_CASE_SQL} AS INTEGER) AS action_priority
  FROM scores)"""


RFM_SCORES_SQL = with_clean(_scores_sql(False) + "\nSELECT * FROM scores")
RFM_SEGMENTS_SQL = with_clean(_segments_cte(False) + "\nSELECT * FROM segments")
RFM_SEGMENTS_RECENT_HIGH_SQL = with_clean(_segments_cte(True) + "\nSELECT * FROM segments")
SEGMENT_COUNTS_SQL = with_clean(
    _segments_cte() + "\nSELECT customer_segment, count(*) AS customers FROM segments GROUP BY 1"
)
SEGMENT_REVENUE_SHARE_SQL = with_clean(_segments_cte() + f"""
, g AS (SELECT customer_segment, count(*) AS members, {money('sum(monetary)')} AS revenue
        FROM segments GROUP BY 1)
SELECT *, {pct_money('revenue', '(SELECT sum(revenue) FROM g)')} AS revenue_share_pct FROM g""")
RFM_CELL_COUNTS_SQL = with_clean(_segments_cte() + f"""
SELECT r_score, f_score, m_score, any_value(rfm_code) AS rfm_code,
  any_value(customer_segment) AS customer_segment, count(*) AS customers,
  {money('sum(monetary)')} AS revenue
FROM segments GROUP BY r_score, f_score, m_score""")
RFM_SEGMENT_PROFILE_SQL = with_clean(_segments_cte() + f"""
SELECT customer_segment, any_value(action_priority) AS action_priority, count(*) AS members,
  {hundredths(rdiv('sum(recency_days) * 100', 'count(recency_days)'))} AS avg_recency_days,
  {hundredths(rdiv('sum(frequency) * 100', 'count(frequency)'))} AS avg_frequency,
  {mean2('monetary')} AS avg_monetary,
  {hundredths(rdiv('sum(rfm_total_score) * 100', 'count(rfm_total_score)'))} AS avg_total_score
FROM segments GROUP BY customer_segment""")


def _segment_mix_sql(group: str) -> str:
    return with_clean(_segments_cte() + f"""
SELECT s.customer_segment, c.{group}, {money('sum(c.total_sale)')} AS revenue,
  count(c.transactions_id) AS transactions, count(DISTINCT c.customer_id) AS customers
FROM clean c JOIN segments s
  ON c.customer_id IS NOT DISTINCT FROM s.customer_id AND c.gender IS NOT DISTINCT FROM s.gender
GROUP BY s.customer_segment, c.{group}""")


SEGMENT_CATEGORY_MIX_SQL = _segment_mix_sql("category")
SEGMENT_MONTHLY_REVENUE_SQL = _segment_mix_sql("year_month")

TOP_CUSTOMERS_BY_REVENUE_SQL = with_clean(f"""
, s AS (SELECT customer_id, gender, {REV_SQL} AS total_revenue, {TXN_SQL} AS total_transactions,
        max(sale_date) AS last_purchase_date FROM clean GROUP BY customer_id, gender)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS LAST,
         gender ASC NULLS LAST) AS INTEGER) AS revenue_rank, *
FROM s ORDER BY revenue_rank LIMIT 100""")

COHORT_RETENTION_SQL = with_clean(f"""
, act AS (SELECT DISTINCT customer_id, year * 12 + month_num - 1 AS m FROM clean
          WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
firsts AS (SELECT customer_id, min(m) AS c FROM act GROUP BY 1),
sizes AS (SELECT c, count(*) AS cohort_size FROM firsts GROUP BY 1),
counts AS (SELECT f.c, a.m - f.c AS months_since, count(*) AS customers
           FROM act a JOIN firsts f USING (customer_id) GROUP BY 1, 2)
SELECT strftime(make_date(CAST(counts.c // 12 AS INTEGER), CAST(counts.c % 12 + 1 AS INTEGER), 1), '%Y-%m') AS cohort,
  CAST(months_since AS INTEGER) AS months_since, cohort_size, customers,
  {pct_count('customers', 'cohort_size')} AS retention_pct
FROM counts JOIN sizes USING (c)""")
