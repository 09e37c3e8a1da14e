"""Calendar-based analyses: date dimension, daily calendar, period comparisons, peak hours,
seasonality and a monthly revenue forecast.

Sales are first reduced to one row per period (day, month, quarter, year or hour); the gap
filling, shifting and running totals then work on those few rows, whose number is bounded by the
calendar span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar
from tillroll.functions import measures as M
from tillroll.functions.sqltext import cents, hundredths, pct_money, rdiv
from tillroll.operators.cleaning import with_clean


def _dated(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("sale_date").isNotNull())


def calendar_table(clean: DataFrame) -> DataFrame:
    """One row per day from the first to the last sale date, whether or not it has sales."""
    days_with_sales = _dated(clean).groupBy(F.col("sale_date").alias("date")).agg(F.lit(True).alias("has_sales"))
    bounds = _dated(clean).agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    return (
        days.join(days_with_sales, "date", "left")
        .select(
            "date",
            *calendar.date_columns(d),
            F.coalesce(F.col("has_sales"), F.lit(False)).alias("has_sales"),
        )
        .orderBy("date")
    )


def daily_revenue_calendar(clean: DataFrame) -> DataFrame:
    """Revenue, transactions and customers for every day of the sales period, with a running total."""
    daily = _dated(clean).groupBy(F.col("sale_date").alias("date")).agg(
        F.sum("total_sale").alias("_rev"),
        F.count("transactions_id").alias("_txn"),
        F.count_distinct("customer_id").alias("_cust"),
    )
    bounds = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    filled = days.join(daily, "date", "left").select(
        "date",
        F.coalesce(F.col("_rev"), F.lit(0)).cast(M.TOTAL).alias("revenue"),
        F.coalesce(F.col("_txn"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.col("_cust"), F.lit(0)).cast("bigint").alias("customers"),
    )
    # One row per calendar day, so the running window covers the date span only.
    running = F.sum("revenue").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return filled.select("*", running.cast(M.TOTAL).alias("running_revenue")).orderBy("date")


# Period grains: index of a (year, month) in the grain, periods per year, label and first day.
def _grain(grain: str):
    y, m = F.col("year"), F.col("month_num")
    if grain == "month":
        idx = y * 12 + m - 1

        def label(i: Column) -> Column:
            return F.date_format(start(i), "yyyy-MM")

        def start(i: Column) -> Column:
            return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))

        return idx, 12, label, start
    if grain == "quarter":
        idx = y * 4 + F.floor((m - 1) / 3).cast("int")

        def label(i: Column) -> Column:
            return F.concat(
                F.floor(i / 4).cast("int").cast("string"), F.lit("-Q"), (i % 4 + 1).cast("string")
            )

        def start(i: Column) -> Column:
            return F.make_date(F.floor(i / 4).cast("int"), ((i % 4) * 3 + 1).cast("int"), F.lit(1))

        return idx, 4, label, start
    if grain == "year":

        def label(i: Column) -> Column:
            return i.cast("string")

        def start(i: Column) -> Column:
            return F.make_date(i.cast("int"), F.lit(1), F.lit(1))

        return y, 1, label, start
    raise ValueError("grain must be month, quarter or year")


def period_comparison(clean: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per period with gaps filled, against the previous period and a year earlier.

    Growth percentages are NULL when the base is NULL (before the first period) or 0.
    """
    idx, per_year, label, start = _grain(grain)
    per = _dated(clean).groupBy(idx.cast("bigint").alias("_i")).agg(F.sum("total_sale").alias("_rev"))
    bounds = per.agg(F.min("_i").alias("lo"), F.max("_i").alias("hi"))
    periods = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("_i"))
    filled = periods.join(per, "_i", "left").select(
        "_i", F.coalesce(F.col("_rev"), F.lit(0)).cast(M.TOTAL).alias("revenue")
    )
    prev = filled.select((F.col("_i") + 1).alias("_i"), F.col("revenue").alias("prev_revenue"))
    ago = filled.select((F.col("_i") + per_year).alias("_i"), F.col("revenue").alias("year_ago_revenue"))
    out = filled.join(prev, "_i", "left").join(ago, "_i", "left")
    i = F.col("_i")
    return out.select(
        label(i).alias("period"),
        start(i).alias("period_start"),
        "revenue",
        "prev_revenue",
        M.percent(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("growth_pct"),
        "year_ago_revenue",
        M.percent(F.col("revenue") - F.col("year_ago_revenue"), F.col("year_ago_revenue")).alias(
            "yoy_growth_pct"
        ),
    ).orderBy("period_start")


def peak_window_share(clean: DataFrame, hours: int = 5) -> DataFrame:
    """Revenue and share of all revenue in each window of `hours` consecutive hours (wrapping)."""
    if not 1 <= hours <= 24:
        raise ValueError("hours must be between 1 and 24")
    hourly = clean.groupBy("hour_of_day").agg(F.sum("total_sale").alias("_rev"))
    # Each hour contributes to the windows that start up to hours-1 hours before it.
    starts = F.explode(
        F.array(*[((F.col("hour_of_day") - j + 24) % 24) for j in range(hours)])
    ).alias("start_hour")
    per_start = (
        hourly.where(F.col("hour_of_day").isNotNull())
        .select(starts, "_rev")
        .groupBy("start_hour")
        .agg(F.sum("_rev").alias("revenue"))
    )
    # The 24 start hours are generated from the one-row grand total, so each carries it.
    grid = hourly.agg(F.sum("_rev").alias("_all")).select(
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("start_hour"), "_all"
    )
    out = grid.join(per_start, "start_hour", "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(M.TOTAL)
    return out.select(
        "start_hour",
        ((F.col("start_hour") + hours - 1) % 24).cast("int").alias("end_hour"),
        revenue.alias("revenue"),
        M.percent(revenue, F.col("_all")).alias("share_pct"),
    ).orderBy("start_hour")


def seasonality_index(clean: DataFrame) -> DataFrame:
    """Per quarter number: mean monthly revenue inside it against mean monthly revenue outside."""
    months = _dated(clean).groupBy("year", "month_num").agg(F.sum("total_sale").alias("_rev"))
    quarter = (F.floor((F.col("month_num") - 1) / 3).cast("int") + 1).alias("quarter")
    quarters = months.groupBy(quarter).agg(
        F.sum("_rev").alias("_in_sum"), F.count(F.lit(1)).alias("months_inside")
    )
    everything = Window.partitionBy()
    q = quarters.select(
        "*",
        F.sum("_in_sum").over(everything).alias("_all_sum"),
        F.sum("months_inside").over(everything).alias("_all_n"),
    )
    out_sum = F.col("_all_sum") - F.col("_in_sum")
    out_n = F.col("_all_n") - F.col("months_inside")
    num = (F.col("_in_sum").cast("decimal(24,2)") * out_n.cast("decimal(10,0)")).cast("decimal(24,2)")
    den = (out_sum.cast("decimal(24,2)") * F.col("months_inside").cast("decimal(10,0)")).cast("decimal(24,2)")
    index = F.when(out_n > 0, F.round(F.try_divide(num, den), 2)).cast(M.TOTAL)
    return q.select(
        "quarter",
        F.col("months_inside").cast("bigint").alias("months_inside"),
        M.mean_of(F.col("_in_sum"), F.col("months_inside")).alias("mean_inside"),
        M.mean_of(out_sum, out_n).alias("mean_outside"),
        index.alias("seasonality_index"),
    ).orderBy("quarter")


def monthly_revenue_forecast(clean: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast monthly revenue for the `horizon` months after the last complete month.

    A first or last month with sales on less than half of its days is incomplete and left out; gaps between
    the others count as 0. The trend's slope is the mean change against the same month a year earlier, so that
    seasonal peaks don't pass for growth; level and seasonal factors (mean ratio of revenue to trend per month
    of the year) come from the last whole years. With less than a year of data there is no slope, and months of
    the year without data have factor 1.
    """
    days = _dated(clean).groupBy("sale_date").agg(F.sum("total_sale").cast("double").alias("_y"))
    index = F.year("sale_date") * 12 + F.month("sale_date") - 1
    per = days.groupBy(index.cast("bigint").alias("_i")).agg(
        F.sum("_y").alias("_y"), (F.count("*") * 2 >= F.dayofmonth(F.last_day(F.min("sale_date")))).alias("_whole")
    )
    edge = lambda f: F.coalesce(f(F.when(F.col("_whole"), F.col("_i"))), f("_i"))
    periods = per.agg(edge(F.min).alias("lo"), edge(F.max).alias("hi")).where("lo IS NOT NULL")
    hist = periods.select(F.explode(F.sequence("lo", "hi")).alias("_i")).join(per, "_i", "left")
    hist = hist.select("_i", F.coalesce("_y", F.lit(0.0)).alias("_y"))
    # One row per month: small enough for windows over all of them.
    everything = Window.partitionBy()
    hist = hist.select(
        "*", (F.col("_y") - F.lag("_y", 12).over(Window.orderBy("_i"))).alias("_change"),
        F.max("_i").over(everything).alias("last"), F.count("*").over(everything).alias("_n"),
    )
    hist = hist.select("*", F.coalesce(F.avg("_change").over(everything) / 12, F.lit(0.0)).alias("b"))
    used = F.when(F.col("_n") < 12, F.col("_n")).otherwise(F.col("_n") - F.col("_n") % 12)
    fitted = hist.where(F.col("_i") > F.col("last") - used)
    fitted = fitted.select("*", F.avg(F.col("_y") - F.col("b") * F.col("_i")).over(everything).alias("a"))
    trend = F.col("a") + F.col("b") * F.col("_i")
    seasonal = (
        fitted.select((F.col("_i") % 12).alias("_moy"), F.when(trend > 0, F.col("_y") / trend).alias("_ratio"))
        .groupBy("_moy")
        .agg(F.avg("_ratio").alias("_factor"))
    )
    future = fitted.where(F.col("_i") == F.col("last")).select(
        "a", "b", F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)).alias("_i")
    )
    out = future.join(seasonal, (F.col("_i") % 12) == F.col("_moy"), "left")
    factor = F.coalesce(F.col("_factor"), F.lit(1.0))
    start = F.make_date(F.floor(F.col("_i") / 12).cast("int"), (F.col("_i") % 12 + 1).cast("int"), F.lit(1))
    return out.select(
        F.date_format(start, "yyyy-MM").alias("period"),
        start.alias("period_start"),
        F.round(trend, 2).alias("trend_revenue"),
        F.round(factor, 4).alias("seasonal_factor"),
        F.round(F.greatest(trend * factor, F.lit(0.0)), 2).alias("forecast_revenue"),
    ).orderBy("period_start")


# --- reference SQL (DuckDB, over a view named retail_sales) --------------------------------

CALENDAR_TABLE_SQL = with_clean("""
, days AS (SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS date
           FROM clean WHERE sale_date IS NOT NULL HAVING min(sale_date) IS NOT NULL),
sold AS (SELECT DISTINCT sale_date FROM clean WHERE sale_date IS NOT NULL)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_num,
  rpad(monthname(date), 9, ' ') AS month_name, strftime(date, '%Y-%m') AS year_month,
  CAST(quarter(date) AS INTEGER) AS quarter, 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter_label,
  rpad(dayname(date), 9, ' ') AS day_of_week, CAST(dayofweek(date) AS INTEGER) AS day_num,
  sold.sale_date IS NOT NULL AS has_sales
FROM days LEFT JOIN sold ON days.date = sold.sale_date""")

DAILY_REVENUE_CALENDAR_SQL = with_clean("""
, days AS (SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS date
           FROM clean WHERE sale_date IS NOT NULL HAVING min(sale_date) IS NOT NULL),
daily AS (SELECT sale_date, sum(total_sale) AS rev, count(transactions_id) AS txn,
          count(DISTINCT customer_id) AS cust FROM clean WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT date, CAST(coalesce(rev, 0) AS DECIMAL(38,2)) AS revenue, coalesce(txn, 0) AS transactions,
  coalesce(cust, 0) AS customers,
  CAST(sum(coalesce(rev, 0)) OVER (ORDER BY date) AS DECIMAL(38,2)) AS running_revenue
FROM days LEFT JOIN daily ON days.date = daily.sale_date""")


def _period_sql(index: str, per_year: int, label: str, start: str) -> str:
    return with_clean(f"""
, per AS (SELECT {index} AS i, sum(total_sale) AS rev FROM clean WHERE sale_date IS NOT NULL GROUP BY 1),
periods AS (SELECT unnest(generate_series(min(i), max(i))) AS i FROM per HAVING min(i) IS NOT NULL),
filled AS (SELECT p.i, CAST(coalesce(rev, 0) AS DECIMAL(38,2)) AS revenue FROM periods p LEFT JOIN per USING (i))
SELECT {label} AS period, {start} AS period_start, f.revenue, p.revenue AS prev_revenue,
  {pct_money('f.revenue - p.revenue', 'p.revenue')} AS growth_pct,
  y.revenue AS year_ago_revenue,
  {pct_money('f.revenue - y.revenue', 'y.revenue')} AS yoy_growth_pct
FROM filled f LEFT JOIN filled p ON p.i = f.i - 1 LEFT JOIN filled y ON y.i = f.i - {per_year}""")


PERIOD_COMPARISON_MONTH_SQL = _period_sql(
    "year * 12 + month_num - 1", 12,
    "strftime(make_date(CAST(f.i // 12 AS INTEGER), CAST(f.i % 12 + 1 AS INTEGER), 1), '%Y-%m')",
    "make_date(CAST(f.i // 12 AS INTEGER), CAST(f.i % 12 + 1 AS INTEGER), 1)",
)
PERIOD_COMPARISON_QUARTER_SQL = _period_sql(
    "year * 4 + quarter - 1", 4,
    "CAST(f.i // 4 AS VARCHAR) || '-Q' || CAST(f.i % 4 + 1 AS VARCHAR)",
    "make_date(CAST(f.i // 4 AS INTEGER), CAST((f.i % 4) * 3 + 1 AS INTEGER), 1)",
)
PERIOD_COMPARISON_YEAR_SQL = _period_sql(
    "year", 1, "CAST(f.i AS VARCHAR)", "make_date(CAST(f.i AS INTEGER), 1, 1)"
)

PEAK_WINDOW_SHARE_SQL = with_clean(f"""
, starts AS (SELECT CAST(unnest(generate_series(0, 23)) AS INTEGER) AS start_hour),
w AS (SELECT s.start_hour, CAST(coalesce(sum(c.total_sale), 0) AS DECIMAL(38,2)) AS revenue
      FROM starts s LEFT JOIN clean c ON (c.hour_of_day - s.start_hour + 24) % 24 < 5
      GROUP BY s.start_hour)
SELECT start_hour, CAST((start_hour + 4) % 24 AS INTEGER) AS end_hour, revenue,
  {pct_money('revenue', '(SELECT sum(total_sale) FROM clean)')} AS share_pct
FROM w""")

SEASONALITY_INDEX_SQL = with_clean(f"""
, months AS (SELECT year, month_num, sum(total_sale) AS rev FROM clean WHERE sale_date IS NOT NULL GROUP BY 1, 2),
q AS (SELECT CAST((month_num - 1) // 3 + 1 AS INTEGER) AS quarter, sum(rev) AS s, count(*) AS n FROM months GROUP BY 1),
t AS (SELECT sum(rev) AS s, count(*) AS n FROM months)
SELECT quarter, q.n AS months_inside,
  {hundredths(rdiv(cents('q.s'), 'q.n'))} AS mean_inside,
  {hundredths(rdiv(cents('t.s - q.s'), 't.n - q.n'))} AS mean_outside,
  CASE WHEN t.n - q.n > 0 THEN {hundredths(rdiv(cents('q.s') + ' * (t.n - q.n) * 100', cents('t.s - q.s') + ' * q.n'))} END
    AS seasonality_index
FROM q, t""")
