"""Reports over clean sales: time, category, demographic and headline views.

Each report is a function from the clean DataFrame to a DataFrame. Group keys are kept narrow
(integers where a label is a function of them; labels are added after the aggregate), and every
measure is a built-in aggregate that Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import bands, calendar
from tillroll.functions import measures as M
from tillroll.functions.sqltext import hundredths, mean2, money, pct_count, pct_money, ratio_count, ratio_money, rdiv
from tillroll.operators.cleaning import with_clean


def _asc(*names: str):
    return [F.col(n).asc_nulls_last() for n in names]


def _grouped(clean: DataFrame, keys: list[str], measures: list[Column], customers: str = "unique_customers") -> DataFrame:
    """Clean rows grouped by `keys`, with `measures` and then the exact distinct customers.

    A distinct count beside sums makes Spark shuffle all sums per customer. Counted apart, only customers are shuffled.
    """
    groups = clean.groupBy(*keys).agg(*measures)
    buyers = clean.where(F.col("customer_id").isNotNull()).select(*[F.col(k).alias(f"_{k}") for k in keys], "customer_id")
    counts = buyers.distinct().groupBy(*[f"_{k}" for k in keys]).agg(F.count(F.lit(1)).alias("_cust"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys), F.lit(True))
    return groups.join(counts, same, "left").select(*groups.columns, F.coalesce("_cust", F.lit(0)).alias(customers))


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Monthly transactions, customers, revenue, profit, margin, order value and units.

    Rows with no sale date form one group with NULL keys. Months with no sales have no row.
    """
    return (
        _grouped(clean, ["year", "month_num"], [
            M.txn().alias("total_transactions"),
            M.rev().alias("total_revenue"),
            M.profit().alias("total_profit"),
            M.margin().alias("avg_margin_pct"),
            M.aov().alias("avg_order_value"),
            M.units().alias("total_units_sold"),
        ])
        .select(
            "year",
            "month_num",
            *calendar.month_labels(),
            "total_transactions",
            "unique_customers",
            "total_revenue",
            "total_profit",
            "avg_margin_pct",
            "avg_order_value",
            "total_units_sold",
        )
        .orderBy(*_asc("year", "month_num"))
    )


def _year_pivot(per_year: DataFrame, keys: list[str], base: int, target: int) -> DataFrame:
    """From (keys, year, REV, TXN) rows, one row per key with greatest-of-conditional columns."""
    b, t = str(base), str(target)

    def pick(measure: str, year: int):
        return F.max(F.when(F.col("year") == year, F.col(measure)).otherwise(F.lit(0)))

    pivot = per_year.groupBy(*keys).agg(
        pick("_rev", base).cast(M.TOTAL).alias(f"revenue_{b}"),
        pick("_rev", target).cast(M.TOTAL).alias(f"revenue_{t}"),
        pick("_txn", base).cast("bigint").alias(f"txns_{b}"),
        pick("_txn", target).cast("bigint").alias(f"txns_{t}"),
    )
    growth = (F.col(f"revenue_{t}") - F.col(f"revenue_{b}")).cast(M.TOTAL)
    return pivot.select(
        *keys,
        F.col(f"revenue_{b}"),
        F.col(f"revenue_{t}"),
        growth.alias("revenue_growth"),
        M.percent(growth, F.col(f"revenue_{b}")).alias("revenue_growth_pct"),
        F.col(f"txns_{b}"),
        F.col(f"txns_{t}"),
    )


def yoy_comparison(clean: DataFrame, base: int = 2022, target: int = 2023) -> DataFrame:
    """Revenue and transactions per calendar month, year `target` against year `base`.

    Monthly totals are taken for every year first; a month absent in a year counts 0, and a
    negative monthly total becomes 0 when another year has that month (greatest of the two).
    """
    per_year = clean.groupBy("month_num", "year").agg(
        F.sum("total_sale").alias("_rev"), F.count("transactions_id").alias("_txn")
    )
    out = _year_pivot(per_year, ["month_num"], base, target)
    name = calendar.month_name(F.make_date(F.lit(2000), F.col("month_num"), F.lit(1)))
    cols = [c for c in out.columns if c != "month_num"]
    return out.select("month_num", name.alias("month_name"), *cols).orderBy(*_asc("month_num"))


def category_yoy_comparison(clean: DataFrame, base: int = 2022, target: int = 2023) -> DataFrame:
    """`yoy_comparison` within each category (exact text, NULL its own value)."""
    per_year = clean.groupBy("category", "month_num", "year").agg(
        F.sum("total_sale").alias("_rev"), F.count("transactions_id").alias("_txn")
    )
    out = _year_pivot(per_year, ["category", "month_num"], base, target)
    name = calendar.month_name(F.make_date(F.lit(2000), F.col("month_num"), F.lit(1)))
    cols = [c for c in out.columns if c not in ("category", "month_num")]
    return out.select("category", "month_num", name.alias("month_name"), *cols).orderBy(
        *_asc("category", "month_num")
    )


def category_performance(clean: DataFrame) -> DataFrame:
    """Per category: the shared measures, mean unit price and share of all revenue.

    The grand total is a window over the grouped rows only (one row per category).
    """
    measures = [
        M.rev().alias("total_revenue"),
        M.profit().alias("total_profit"),
        M.margin().alias("avg_margin_pct"),
        M.aov().alias("avg_order_value"),
        M.units().alias("units_sold"),
        M.mean_of(F.sum("price_per_unit"), F.count("price_per_unit")).alias("avg_price_per_unit"),
    ]
    grouped = _grouped(clean, ["category"], [M.txn().alias("total_transactions"), *measures])
    first = ["category", "total_transactions", "unique_customers"]
    grouped = grouped.select(*first, *[c for c in grouped.columns if c not in first])
    whole = F.sum("total_revenue").over(Window.partitionBy())
    return grouped.select(
        "*", M.percent(F.col("total_revenue"), whole).alias("revenue_share_pct")
    ).orderBy(F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_last())


def category_monthly_trend(clean: DataFrame) -> DataFrame:
    """Revenue, transactions, profit and margin per month and category."""
    grouped = clean.groupBy("year", "month_num", "category").agg(
        M.rev().alias("revenue"),
        M.txn().alias("transactions"),
        M.profit().alias("profit"),
        M.margin().alias("margin_pct"),
    )
    labels = calendar.month_labels()
    return grouped.select(
        labels[1],
        "year",
        "month_num",
        labels[0],
        "category",
        "revenue",
        "transactions",
        "profit",
        "margin_pct",
    ).orderBy(*_asc("year", "month_num", "category"))


def gender_analysis(clean: DataFrame) -> DataFrame:
    """Transactions, revenue, order value, units, margin and customers per gender and category."""
    return (
        _grouped(clean, ["gender", "category"], [
            M.txn().alias("total_transactions"),
            M.rev().alias("total_revenue"),
            M.aov().alias("avg_order_value"),
            M.units().alias("units_sold"),
            M.margin().alias("avg_margin_pct"),
        ])
        .orderBy(F.col("gender").asc_nulls_last(), F.col("total_revenue").desc_nulls_first())
    )


def age_analysis(clean: DataFrame) -> DataFrame:
    """Transactions, revenue, order value, units and customers per raw-age band and category."""
    return (
        _grouped(clean, ["age_group", "category"], [
            M.txn().alias("total_transactions"),
            M.rev().alias("total_revenue"),
            M.aov().alias("avg_order_value"),
            M.units().alias("units_sold"),
        ])
        .orderBy(
            bands.rank_of(F.col("age_group"), bands.AGE_ORDER).asc_nulls_last(),
            F.col("total_revenue").desc_nulls_first(),
        )
    )


def age_gender_matrix(clean: DataFrame) -> DataFrame:
    """Transactions, revenue, order value and customers per raw-age band and gender."""
    return (
        _grouped(clean, ["age_group", "gender"], [
            M.txn().alias("total_transactions"),
            M.rev().alias("total_revenue"),
            M.aov().alias("avg_order_value"),
        ])
        .orderBy(
            bands.rank_of(F.col("age_group"), bands.AGE_ORDER).asc_nulls_last(),
            F.col("gender").asc_nulls_last(),
        )
    )


def time_of_day_analysis(clean: DataFrame) -> DataFrame:
    """Transactions, revenue, order value and units per hour of day and day of week."""
    grouped = clean.groupBy("hour_of_day", "day_num").agg(
        M.txn().alias("total_transactions"),
        M.rev().alias("total_revenue"),
        M.aov().alias("avg_order_value"),
        M.units().alias("units_sold"),
    )
    # 2023-01-01 is a Sunday, so adding day_num gives a date with that weekday.
    weekday = F.date_add(F.lit("2023-01-01").cast("date"), F.col("day_num"))
    return grouped.select(
        "hour_of_day",
        bands.time_of_day(F.col("hour_of_day")).alias("time_of_day"),
        calendar.day_name(weekday).alias("day_of_week"),
        "day_num",
        "total_transactions",
        "total_revenue",
        "avg_order_value",
        "units_sold",
    ).orderBy(*_asc("hour_of_day", "day_num"))


def quarterly_performance(clean: DataFrame) -> DataFrame:
    """Shared measures per calendar quarter, computed from rows (never from monthly figures)."""
    grouped = _grouped(clean, ["year", "quarter"], [
        M.txn().alias("total_transactions"),
        M.rev().alias("total_revenue"),
        M.profit().alias("total_profit"),
        M.margin().alias("avg_margin_pct"),
        M.aov().alias("avg_order_value"),
    ])
    return grouped.select(
        "year",
        "quarter",
        calendar.quarter_label(F.col("quarter")).alias("quarter_label"),
        F.concat(F.col("year").cast("string"), F.lit("-Q"), F.col("quarter").cast("string")).alias(
            "year_quarter"
        ),
        "total_transactions",
        "unique_customers",
        "total_revenue",
        "total_profit",
        "avg_margin_pct",
        "avg_order_value",
    ).orderBy(*_asc("year", "quarter"))


def profitability_heatmap(clean: DataFrame) -> DataFrame:
    """Revenue, cost, profit, margin and transactions per month and category, in long form."""
    grouped = clean.groupBy("year", "month_num", "category").agg(
        M.rev().alias("revenue"),
        F.sum("cogs").cast(M.TOTAL).alias("total_cogs"),
        M.profit().alias("gross_profit"),
        M.margin().alias("margin_pct"),
        M.txn().alias("transactions"),
    )
    labels = calendar.month_labels()
    return grouped.select(
        "year",
        "month_num",
        labels[0],
        labels[1],
        "category",
        "revenue",
        "total_cogs",
        "gross_profit",
        "margin_pct",
        "transactions",
    ).orderBy(*_asc("year", "month_num", "category"))


def transaction_distribution(clean: DataFrame) -> DataFrame:
    """Transactions, revenue, mean sale and share of all transactions per tier, category, gender."""
    grouped = clean.groupBy("transaction_tier", "category", "gender").agg(
        M.txn().alias("count_of_transactions"),
        M.rev().alias("total_revenue"),
        M.aov().alias("avg_sale_value"),
    )
    whole = F.sum("count_of_transactions").over(Window.partitionBy())
    return grouped.select(
        "*", M.percent(F.col("count_of_transactions"), whole).alias("pct_of_total")
    ).orderBy(
        bands.rank_of(F.col("transaction_tier"), bands.TIER_ORDER).asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("gender").asc_nulls_last(),
    )


def kpi_columns() -> list:
    """The headline aggregates over a set of clean rows, but for the customers."""
    return [
        M.txn().alias("total_transactions"),
        M.rev().alias("total_revenue"),
        M.profit().alias("total_gross_profit"),
        M.margin().alias("avg_profit_margin_pct"),
        M.aov().alias("avg_order_value"),
        M.units().alias("total_units_sold"),
        F.min("sale_date").alias("data_start_date"),
        F.max("sale_date").alias("data_end_date"),
        F.count_distinct("year_month").alias("months_of_data"),
    ]


def kpi_ratios() -> list:
    return [
        M.quotient(F.col("total_revenue"), F.col("total_customers")).alias("revenue_per_customer"),
        M.quotient(F.col("total_transactions"), F.col("total_customers")).alias("avg_txns_per_customer"),
    ]


def executive_kpis(clean: DataFrame) -> DataFrame:
    """One row of headline figures over all clean rows, each computed from the rows themselves."""
    figures = _grouped(clean, [], kpi_columns(), "total_customers")
    first = ["total_transactions", "total_customers"]
    return figures.select(*first, *[c for c in figures.columns if c not in first], *kpi_ratios())


def monthly_category_share(clean: DataFrame) -> DataFrame:
    """Each category's share of revenue within its month (NULL month and category are values)."""
    grouped = clean.groupBy("year_month", "category").agg(F.sum("total_sale").cast(M.TOTAL).alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("year_month")).cast(M.TOTAL)
    return (
        grouped.select("year_month", "category", "revenue", month_total.alias("month_revenue"))
        .select("*", M.percent(F.col("revenue"), F.col("month_revenue")).alias("share_pct"))
        .orderBy(*_asc("year_month", "category"))
    )


def tier_share_by_month(clean: DataFrame) -> DataFrame:
    """Sale-size tier mix per month: transactions, revenue and share of the month's transactions."""
    grouped = clean.groupBy("year_month", "transaction_tier").agg(
        M.txn().alias("transactions"), M.rev().alias("revenue")
    )
    month_txn = F.sum("transactions").over(Window.partitionBy("year_month"))
    return grouped.select(
        "*", M.percent(F.col("transactions"), month_txn).alias("pct_of_month")
    ).orderBy(
        F.col("year_month").asc_nulls_last(),
        bands.rank_of(F.col("transaction_tier"), bands.TIER_ORDER).asc_nulls_last(),
    )


# --- reference SQL (DuckDB, over a view named retail_sales) --------------------------------

TXN_SQL = "count(transactions_id)"
CUST_SQL = "count(DISTINCT customer_id)"
REV_SQL = money("sum(total_sale)")
PROFIT_SQL = money("sum(gross_profit)")
MARGIN_SQL = mean2("profit_margin_pct")
AOV_SQL = mean2("total_sale")
UNITS_SQL = "CAST(sum(quantity) AS BIGINT)"

MONTHLY_SALES_SQL = with_clean(f"""
SELECT year, month_num, month_name, year_month, quarter_label,
  {TXN_SQL} AS total_transactions, {CUST_SQL} AS unique_customers, {REV_SQL} AS total_revenue,
  {PROFIT_SQL} AS total_profit, {MARGIN_SQL} AS avg_margin_pct, {AOV_SQL} AS avg_order_value,
  {UNITS_SQL} AS total_units_sold
FROM clean GROUP BY year, month_num, month_name, year_month, quarter_label""")


def _yoy_sql(keys: str, base: int, target: int) -> str:
    return with_clean(f"""
, per_year AS (
  SELECT {keys}, month_name, year, sum(total_sale) AS rev, count(transactions_id) AS txn
  FROM clean GROUP BY {keys}, month_name, year),
piv AS (
  SELECT {keys}, month_name,
    CAST(max(CASE WHEN year = {base} THEN rev ELSE 0 END) AS DECIMAL(38,2)) AS rb,
    CAST(max(CASE WHEN year = {target} THEN rev ELSE 0 END) AS DECIMAL(38,2)) AS rt,
    CAST(max(CASE WHEN year = {base} THEN txn ELSE 0 END) AS BIGINT) AS tb,
    CAST(max(CASE WHEN year = {target} THEN txn ELSE 0 END) AS BIGINT) AS tt
  FROM per_year GROUP BY {keys}, month_name)
SELECT {keys}, month_name, rb AS revenue_{base}, rt AS revenue_{target},
  CAST(rt - rb AS DECIMAL(38,2)) AS revenue_growth,
  {pct_money('rt - rb', 'rb')} AS revenue_growth_pct, tb AS txns_{base}, tt AS txns_{target}
FROM piv""")


YOY_COMPARISON_SQL = _yoy_sql("month_num", 2022, 2023)
CATEGORY_YOY_COMPARISON_SQL = _yoy_sql("category, month_num", 2022, 2023)

CATEGORY_PERFORMANCE_SQL = with_clean(f"""
, g AS (
  SELECT category, {TXN_SQL} AS total_transactions, {CUST_SQL} AS unique_customers,
    {REV_SQL} AS total_revenue, {PROFIT_SQL} AS total_profit, {MARGIN_SQL} AS avg_margin_pct,
    {AOV_SQL} AS avg_order_value, {UNITS_SQL} AS units_sold,
    {hundredths(rdiv("sum(CAST(price_per_unit * 1000000 AS HUGEINT))", "count(price_per_unit) * 10000"))}
      AS avg_price_per_unit
  FROM clean GROUP BY category)
SELECT *, {pct_money('total_revenue', '(SELECT sum(total_revenue) FROM g)')} AS revenue_share_pct FROM g
""")

CATEGORY_MONTHLY_TREND_SQL = with_clean(f"""
SELECT year_month, year, month_num, month_name, category, {REV_SQL} AS revenue, {TXN_SQL} AS transactions,
  {PROFIT_SQL} AS profit, {MARGIN_SQL} AS margin_pct
FROM clean GROUP BY year_month, year, month_num, month_name, category""")

GENDER_ANALYSIS_SQL = with_clean(f"""
SELECT gender, category, {TXN_SQL} AS total_transactions, {REV_SQL} AS total_revenue,
  {AOV_SQL} AS avg_order_value, {UNITS_SQL} AS units_sold, {MARGIN_SQL} AS avg_margin_pct,
  {CUST_SQL} AS unique_customers
FROM clean GROUP BY gender, category""")

AGE_ANALYSIS_SQL = with_clean(f"""
SELECT age_group, category, {TXN_SQL} AS total_transactions, {REV_SQL} AS total_revenue,
  {AOV_SQL} AS avg_order_value, {UNITS_SQL} AS units_sold, {CUST_SQL} AS unique_customers
FROM clean GROUP BY age_group, category""")

AGE_GENDER_MATRIX_SQL = with_clean(f"""
SELECT age_group, gender, {TXN_SQL} AS total_transactions, {REV_SQL} AS total_revenue,
  {AOV_SQL} AS avg_order_value, {CUST_SQL} AS unique_customers
FROM clean GROUP BY age_group, gender""")

TIME_OF_DAY_ANALYSIS_SQL = with_clean(f"""
SELECT hour_of_day, time_of_day, day_of_week, day_num, {TXN_SQL} AS total_transactions,
  {REV_SQL} AS total_revenue, {AOV_SQL} AS avg_order_value, {UNITS_SQL} AS units_sold
FROM clean GROUP BY hour_of_day, time_of_day, day_of_week, day_num""")

QUARTERLY_PERFORMANCE_SQL = with_clean(f"""
SELECT year, quarter, quarter_label, CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS year_quarter,
  {TXN_SQL} AS total_transactions, {CUST_SQL} AS unique_customers, {REV_SQL} AS total_revenue,
  {PROFIT_SQL} AS total_profit, {MARGIN_SQL} AS avg_margin_pct, {AOV_SQL} AS avg_order_value
FROM clean GROUP BY year, quarter, quarter_label""")

PROFITABILITY_HEATMAP_SQL = with_clean(f"""
SELECT year, month_num, month_name, year_month, category, {REV_SQL} AS revenue,
  {money('sum(cogs)')} AS total_cogs, {PROFIT_SQL} AS gross_profit, {MARGIN_SQL} AS margin_pct,
  {TXN_SQL} AS transactions
FROM clean GROUP BY year, month_num, month_name, year_month, category""")

TRANSACTION_DISTRIBUTION_SQL = with_clean(f"""
, g AS (
  SELECT transaction_tier, category, gender, {TXN_SQL} AS count_of_transactions,
    {REV_SQL} AS total_revenue, {AOV_SQL} AS avg_sale_value
  FROM clean GROUP BY transaction_tier, category, gender)
SELECT *, {pct_count('count_of_transactions', '(SELECT sum(count_of_transactions) FROM g)')} AS pct_of_total
FROM g""")

EXECUTIVE_KPIS_SQL = with_clean(f"""
, k AS (
  SELECT {TXN_SQL} AS total_transactions, {CUST_SQL} AS total_customers, {REV_SQL} AS total_revenue,
    {PROFIT_SQL} AS total_gross_profit, {MARGIN_SQL} AS avg_profit_margin_pct,
    {AOV_SQL} AS avg_order_value, {UNITS_SQL} AS total_units_sold,
    min(sale_date) AS data_start_date, max(sale_date) AS data_end_date,
    count(DISTINCT year_month) AS months_of_data
  FROM clean)
SELECT *, {ratio_money('total_revenue', 'total_customers')} AS revenue_per_customer,
  {ratio_count('total_transactions', 'total_customers')} AS avg_txns_per_customer
FROM k""")

MONTHLY_CATEGORY_SHARE_SQL = with_clean(f"""
, g AS (SELECT year_month, category, {REV_SQL} AS revenue FROM clean GROUP BY year_month, category),
m AS (SELECT year_month, CAST(sum(revenue) AS DECIMAL(38,2)) AS month_revenue FROM g GROUP BY year_month)
SELECT g.year_month, category, revenue, month_revenue, {pct_money('revenue', 'month_revenue')} AS share_pct
FROM g JOIN m ON g.year_month IS NOT DISTINCT FROM m.year_month""")

TIER_SHARE_BY_MONTH_SQL = with_clean(f"""
, g AS (SELECT year_month, transaction_tier, {TXN_SQL} AS transactions, {REV_SQL} AS revenue
        FROM clean GROUP BY year_month, transaction_tier),
m AS (SELECT year_month, sum(transactions) AS mt FROM g GROUP BY year_month)
SELECT g.year_month, transaction_tier, transactions, revenue, {pct_count('transactions', 'mt')} AS pct_of_month
FROM g JOIN m ON g.year_month IS NOT DISTINCT FROM m.year_month""")
