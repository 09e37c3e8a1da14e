"""Profiling and cleaning of the raw sales table.

`clean_sales` is the foundation every report reads. Each derived column reads the raw value,
never a repaired sibling: an imputed age still falls in band 'Unknown', and a missing quantity
becomes 1 while the unit price beside it is derived from the raw quantity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import bands, calendar
from tillroll.functions.measures import TOTAL, percent_of_amount
from tillroll.functions.sqltext import cents, hundredths, rdiv

# The gender mean ages are broadcast to the fact rows when there are at most this many genders.
MAX_BROADCAST_GENDERS = 100_000

VALID_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

CLEAN_COLUMNS = [
    "transactions_id", "sale_date", "sale_time", "customer_id", "gender", "age", "category",
    "quantity", "price_per_unit", "cogs", "total_sale", "gross_profit", "profit_margin_pct",
    "year", "month_num", "month_name", "year_month", "quarter", "quarter_label", "day_of_week",
    "day_num", "hour_of_day", "time_of_day", "age_group", "transaction_tier",
]


def kept_sales(raw: DataFrame) -> DataFrame:
    """Rows with a sale amount; zero, negative and repeated sales stay."""
    return raw.where(F.col("total_sale").isNotNull())


def _round_half_away(total: str, count: str) -> Column:
    """Integer mean `total / count` rounded half away from zero, exactly, in integer arithmetic."""
    q = f"((2 * abs({total}) + {count}) div (2 * {count}))"
    return F.expr(
        f"CASE WHEN {count} > 0 THEN CAST(CASE WHEN {total} < 0 THEN -{q} ELSE {q} END AS INT) END"
    )


def gender_age_means(raw: DataFrame) -> DataFrame:
    """Per gender (exact text, NULL its own group) over kept rows: rows, ages present, mean age.

    The mean is over non-NULL raw ages, rounded half away from zero to a whole year; it is the
    value `clean_sales` gives to that gender's missing ages.
    """
    return (
        kept_sales(raw)
        .groupBy("gender")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("age").alias("ages_present"),
            F.sum("age").alias("_age_sum"),
        )
        .select(
            "gender",
            "rows",
            "ages_present",
            _round_half_away("_age_sum", "ages_present").alias("mean_age"),
        )
    )


def means_for_join(raw: DataFrame) -> tuple[DataFrame, bool]:
    """The (gender, mean) table and whether it is small enough to broadcast.

    The table has one row per distinct gender text. Its size is checked by fetching at most
    MAX_BROADCAST_GENDERS + 1 rows; when within the bound it becomes a local relation that is
    broadcast to the fact rows (no shuffle of the fact table, no re-scan). Beyond the bound the
    join is left to a shuffle, with adaptive skew handling splitting hot genders.
    """
    means = gender_age_means(raw).select(F.col("gender").alias("_g"), F.col("mean_age").alias("_mean"))
    rows = means.limit(MAX_BROADCAST_GENDERS + 1).collect()
    if len(rows) <= MAX_BROADCAST_GENDERS:
        schema = T.StructType(
            [T.StructField("_g", T.StringType()), T.StructField("_mean", T.IntegerType())]
        )
        local = raw.sparkSession.createDataFrame([tuple(r) for r in rows], schema)
        return local, True
    return means, False


def sale_hour(sale_time: Column) -> Column:
    """Hour of an `HH:mm:ss` time of day; a non-NULL time that is not valid fails the job."""
    return F.when(sale_time.isNull(), F.lit(None).cast("int")).when(
        sale_time.rlike(VALID_TIME), F.substring(sale_time, 1, 2).cast("int")
    ).otherwise(
        F.raise_error(F.concat(F.lit("invalid sale_time: "), sale_time)).cast("int")
    )


def enrich(kept: DataFrame, imputed_age: Column) -> DataFrame:
    """The clean projection of kept rows, given the imputed-age column.

    One `select` over raw columns, so no derived column sees a repaired sibling.
    """
    d = F.col("sale_date")
    hour = sale_hour(F.col("sale_time"))
    total = F.col("total_sale")
    cogs = F.coalesce(F.col("cogs"), F.lit(0).cast("decimal(18,2)"))
    gross = (total - cogs).cast("decimal(19,2)")
    derived_price = F.round(
        F.try_divide(total, F.when(F.col("quantiy") != 0, F.col("quantiy"))), 6
    )
    return kept.select(
        "transactions_id",
        d.alias("sale_date"),
        "sale_time",
        "customer_id",
        "gender",
        F.coalesce(F.col("age"), imputed_age).cast("int").alias("age"),
        "category",
        F.coalesce(F.col("quantiy"), F.lit(1)).cast("int").alias("quantity"),
        F.coalesce(F.col("price_per_unit").cast("decimal(22,6)"), derived_price.cast("decimal(22,6)"))
        .cast("decimal(22,6)")
        .alias("price_per_unit"),
        cogs.alias("cogs"),
        total.alias("total_sale"),
        gross.alias("gross_profit"),
        percent_of_amount(gross, total).alias("profit_margin_pct"),
        *calendar.date_columns(d)[:7],
        calendar.day_num(d).alias("day_num"),
        hour.alias("hour_of_day"),
        bands.time_of_day(hour).alias("time_of_day"),
        bands.age_group(F.col("age")).alias("age_group"),
        bands.transaction_tier(total).alias("transaction_tier"),
    )


def clean_sales(raw: DataFrame, means: tuple[DataFrame, bool] | None = None) -> DataFrame:
    """Cleaned, enriched sales: one row per raw row with a sale amount, repeats kept.

    Repairs: quantity defaults to 1; a missing unit price is the sale over the raw quantity
    (6 places, NULL for no or zero quantity); a missing cost is 0; a missing age is its
    gender's mean age over kept rows. Adds profit, margin, calendar, day-part, age-band and
    tier columns. The imputation table has one row per gender, broadcast after a size check. When
    `raw` is a part of a larger table, `means` is `means_for_join` of that table.
    """
    kept = kept_sales(raw)
    means, small = means or means_for_join(raw)
    right = F.broadcast(means) if small else means
    joined = kept.join(right, kept["gender"].eqNullSafe(right["_g"]), "left")
    return enrich(joined, F.col("_mean"))


def clean_without_ages(raw: DataFrame) -> DataFrame:
    """Clean rows for reports that never read the imputed age: the same columns, no age join."""
    return enrich(kept_sales(raw), F.lit(None).cast("int"))


def sales_bands(raw: DataFrame) -> DataFrame:
    """Day-part, age-band and sale-size labels for each kept sale, with its raw keys and amount."""
    hour = sale_hour(F.col("sale_time"))
    return kept_sales(raw).select(
        "transactions_id",
        "customer_id",
        "total_sale",
        bands.time_of_day(hour).alias("time_of_day"),
        bands.age_group(F.col("age")).alias("age_group"),
        bands.transaction_tier(F.col("total_sale")).alias("transaction_tier"),
    )


# --- checks on the raw table ------------------------------------------------------------------


def null_profile(raw: DataFrame) -> DataFrame:
    """One row over every raw row: the row count and present or missing key values."""
    agg = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("transactions_id").alias("valid_transaction_id"),
        F.count("age").alias("valid_age"),
        F.count("quantiy").alias("valid_quantity"),
        F.count("cogs").alias("valid_cogs"),
        F.count("total_sale").alias("valid_total_sale"),
    )
    return agg.select(
        "*",
        (F.col("total_rows") - F.col("valid_age")).alias("null_age"),
        (F.col("total_rows") - F.col("valid_quantity")).alias("null_quantity"),
        (F.col("total_rows") - F.col("valid_cogs")).alias("null_cogs"),
    )


# Expected value domains of the raw columns; a rule counts non-NULL values outside its domain.
KNOWN_CATEGORIES = ["Clothing", "Electronics", "Beauty"]
KNOWN_GENDERS = ["Male", "Female"]
PERIOD_START, PERIOD_END = "2022-01-01", "2023-12-31"


def domain_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("category_unknown", c("category").isNotNull() & ~c("category").isin(KNOWN_CATEGORIES)),
        ("gender_unknown", c("gender").isNotNull() & ~c("gender").isin(KNOWN_GENDERS)),
        ("age_out_of_range", (c("age") < 18) | (c("age") > 64)),
        ("quantity_not_positive", c("quantiy") <= 0),
        ("sale_not_positive", c("total_sale") <= 0),
        ("cost_above_sale", c("cogs") > c("total_sale")),
        (
            "date_out_of_period",
            (c("sale_date") < F.lit(PERIOD_START).cast("date"))
            | (c("sale_date") > F.lit(PERIOD_END).cast("date")),
        ),
    ]


def domain_violation_profile(raw: DataFrame) -> DataFrame:
    """One row per domain rule with the raw rows breaking it, zero counts included.

    All rules are counted in a single pass, then unpivoted.
    """
    rules = domain_rules()
    counts = raw.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, cond) in enumerate(rules)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("rows"))
                for i, (name, _) in enumerate(rules)
            ]
        )
    )
    return counts.select(stacked.alias("s")).select("s.rule", F.col("s.rows").cast("bigint").alias("rows"))


def duplicate_sales_profile(raw: DataFrame) -> DataFrame:
    """Repeated rows and reused sale numbers in the raw table, as one row.

    Rows are first collapsed to distinct rows with their copy counts (a map-side combined
    aggregate), then distinct rows are grouped by sale number; no group is ever materialised.
    """
    cols = raw.columns
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    # NULL sale numbers form one group here; they count as rows but never as reused ids.
    per_id = distinct_rows.groupBy("transactions_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    has_id = F.col("transactions_id").isNotNull()
    stats = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(has_id & (F.col("_rows") >= 2)).cast("bigint").alias("repeated_ids"),
        F.count_if(has_id & (F.col("_variants") >= 2)).cast("bigint").alias("conflicting_ids"),
    )
    return stats.select(
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_copies"),
        "repeated_ids",
        "conflicting_ids",
    )


def price_consistency_check(raw: DataFrame) -> DataFrame:
    """Raw rows whose amount differs from unit price times quantity, with the difference."""
    expected = (F.col("price_per_unit") * F.col("quantiy")).cast(TOTAL)
    return raw.where(
        F.col("price_per_unit").isNotNull()
        & F.col("quantiy").isNotNull()
        & F.col("total_sale").isNotNull()
        & (expected != F.col("total_sale"))
    ).select(
        "transactions_id",
        "quantiy",
        "price_per_unit",
        "total_sale",
        expected.alias("expected_total"),
        (F.col("total_sale") - expected).cast(TOTAL).alias("difference"),
    )


def loss_making_sales(clean: DataFrame) -> DataFrame:
    """Clean sales whose cost exceeds the sale amount, for review."""
    return clean.where(F.col("gross_profit") < 0).select(
        "transactions_id", "sale_date", "customer_id", "category", "total_sale", "cogs", "gross_profit"
    )


def revenue_total(clean: DataFrame) -> DataFrame:
    """Control total of revenue over the clean rows."""
    return clean.agg(F.sum("total_sale").cast(TOTAL).alias("total_revenue"))


def category_counts(clean: DataFrame) -> DataFrame:
    """Clean rows per category as stored (exact text; NULL is its own row)."""
    return clean.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))


def customer_gender_conflicts(clean: DataFrame) -> DataFrame:
    """Customers recorded under two or more gender values (NULL counts as one value).

    Pre-aggregates to (customer, gender) so a hot customer collapses map-side before the shuffle.
    """
    per_pair = (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "gender")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("total_sale").alias("_rev"))
    )
    return (
        per_pair.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("genders"),
            F.sum("_rows").cast("bigint").alias("rows"),
            F.sum("_rev").cast(TOTAL).alias("revenue"),
        )
        .where(F.col("genders") >= 2)
    )


# --- reference SQL (DuckDB, over a view named retail_sales) --------------------------------

_TIME_OF_DAY_SQL = """CASE WHEN h BETWEEN 6 AND 11 THEN 'Morning (6am-12pm)'
         WHEN h BETWEEN 12 AND 16 THEN 'Afternoon (12pm-5pm)'
         WHEN h BETWEEN 17 AND 20 THEN 'Evening (5pm-9pm)' ELSE 'Night (9pm+)' END"""
_AGE_GROUP_SQL = """CASE WHEN age BETWEEN 18 AND 25 THEN '18-25 (Gen Z)'
         WHEN age BETWEEN 26 AND 35 THEN '26-35 (Young Millennial)'
         WHEN age BETWEEN 36 AND 45 THEN '36-45 (Senior Millennial)'
         WHEN age BETWEEN 46 AND 55 THEN '46-55 (Gen X)'
         WHEN age BETWEEN 56 AND 64 THEN '56-64 (Boomer)' ELSE 'Unknown' END"""
_TIER_SQL = """CASE WHEN total_sale < 100 THEN 'Small (<100)' WHEN total_sale < 500 THEN 'Medium (100-499)'
         WHEN total_sale < 1000 THEN 'Large (500-999)' ELSE 'Premium (1000+)' END"""

GENDER_AGE_MEANS_SQL = f"""
SELECT gender, count(*) AS rows, count(age) AS ages_present,
       CAST({rdiv('sum(age)', 'count(age)')} AS INTEGER) AS mean_age
FROM retail_sales WHERE total_sale IS NOT NULL GROUP BY gender"""

CLEAN_SALES_SQL = f"""
WITH kept AS (
  SELECT *, CAST(substr(sale_time, 1, 2) AS INTEGER) AS h
  FROM retail_sales WHERE total_sale IS NOT NULL),
means AS ({GENDER_AGE_MEANS_SQL})
SELECT transactions_id, sale_date, sale_time, customer_id, k.gender,
  CAST(COALESCE(age, m.mean_age) AS INTEGER) AS age, category,
  CAST(COALESCE(quantiy, 1) AS INTEGER) AS quantity,
  CAST(COALESCE(CAST(price_per_unit AS DECIMAL(22,6)),
       CAST(CAST({rdiv(cents('total_sale') + ' * 10000', 'quantiy')} AS DECIMAL(24,0))
            * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6))) AS DECIMAL(22,6)) AS price_per_unit,
  CAST(COALESCE(cogs, 0) AS DECIMAL(18,2)) AS cogs,
  total_sale,
  CAST(total_sale - COALESCE(cogs, 0) AS DECIMAL(19,2)) AS gross_profit,
  {hundredths(rdiv(cents('total_sale - COALESCE(cogs, 0)') + ' * 10000', cents('total_sale')))} AS profit_margin_pct,
  CAST(year(sale_date) AS INTEGER) AS year,
  CAST(month(sale_date) AS INTEGER) AS month_num,
  rpad(monthname(sale_date), 9, ' ') AS month_name,
  strftime(sale_date, '%Y-%m') AS year_month,
  CAST(quarter(sale_date) AS INTEGER) AS quarter,
  'Q' || CAST(quarter(sale_date) AS VARCHAR) AS quarter_label,
  rpad(dayname(sale_date), 9, ' ') AS day_of_week,
  CAST(dayofweek(sale_date) AS INTEGER) AS day_num,
  h AS hour_of_day,
  {_TIME_OF_DAY_SQL} AS time_of_day,
  {_AGE_GROUP_SQL} AS age_group,
  {_TIER_SQL} AS transaction_tier
FROM kept k LEFT JOIN means m ON k.gender IS NOT DISTINCT FROM m.gender"""


def with_clean(select_sql: str) -> str:
    """A reference query over the clean rows, available as `clean`."""
    return f"WITH clean AS ({CLEAN_SALES_SQL})\n{select_sql}"


SALES_BANDS_SQL = f"""
SELECT transactions_id, customer_id, total_sale,
  {_TIME_OF_DAY_SQL.replace('h ', 'CAST(substr(sale_time, 1, 2) AS INTEGER) ')} AS time_of_day,
  {_AGE_GROUP_SQL} AS age_group, {_TIER_SQL} AS transaction_tier
FROM retail_sales WHERE total_sale IS NOT NULL"""

NULL_PROFILE_SQL = """
SELECT count(*) AS total_rows, count(transactions_id) AS valid_transaction_id, count(age) AS valid_age,
  count(quantiy) AS valid_quantity, count(cogs) AS valid_cogs, count(total_sale) AS valid_total_sale,
  count(*) - count(age) AS null_age, count(*) - count(quantiy) AS null_quantity,
  count(*) - count(cogs) AS null_cogs
FROM retail_sales"""

DOMAIN_VIOLATION_PROFILE_SQL = """
SELECT rule, rows FROM (
  SELECT count(*) FILTER (WHERE category NOT IN ('Clothing', 'Electronics', 'Beauty')) AS category_unknown,
    count(*) FILTER (WHERE gender NOT IN ('Male', 'Female')) AS gender_unknown,
    count(*) FILTER (WHERE age < 18 OR age > 64) AS age_out_of_range,
    count(*) FILTER (WHERE quantiy <= 0) AS quantity_not_positive,
    count(*) FILTER (WHERE total_sale <= 0) AS sale_not_positive,
    count(*) FILTER (WHERE cogs > total_sale) AS cost_above_sale,
    count(*) FILTER (WHERE sale_date < DATE '2022-01-01' OR sale_date > DATE '2023-12-31') AS date_out_of_period
  FROM retail_sales)
UNPIVOT (rows FOR rule IN (category_unknown, gender_unknown, age_out_of_range, quantity_not_positive,
                          sale_not_positive, cost_above_sale, date_out_of_period))"""

DUPLICATE_SALES_PROFILE_SQL = """
WITH rows_distinct AS (SELECT DISTINCT * FROM retail_sales),
ids AS (SELECT transactions_id, count(*) AS n FROM retail_sales WHERE transactions_id IS NOT NULL GROUP BY 1),
vars AS (SELECT transactions_id, count(*) AS v FROM rows_distinct WHERE transactions_id IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM retail_sales) AS total_rows,
       (SELECT count(*) FROM rows_distinct) AS distinct_rows,
       (SELECT count(*) FROM retail_sales) - (SELECT count(*) FROM rows_distinct) AS repeated_copies,
       (SELECT count(*) FROM ids WHERE n >= 2) AS repeated_ids,
       (SELECT count(*) FROM vars WHERE v >= 2) AS conflicting_ids"""

PRICE_CONSISTENCY_CHECK_SQL = """
SELECT transactions_id, quantiy, price_per_unit, total_sale,
  CAST(price_per_unit * quantiy AS DECIMAL(38,2)) AS expected_total,
  CAST(total_sale - price_per_unit * quantiy AS DECIMAL(38,2)) AS difference
FROM retail_sales
WHERE price_per_unit IS NOT NULL AND quantiy IS NOT NULL AND total_sale IS NOT NULL
  AND price_per_unit * quantiy <> total_sale"""

LOSS_MAKING_SALES_SQL = with_clean(
    "SELECT transactions_id, sale_date, customer_id, category, total_sale, cogs, gross_profit "
    "FROM clean WHERE gross_profit < 0"
)
REVENUE_TOTAL_SQL = with_clean("SELECT CAST(sum(total_sale) AS DECIMAL(38,2)) AS total_revenue FROM clean")
CATEGORY_COUNTS_SQL = with_clean("SELECT category, count(*) AS rows FROM clean GROUP BY category")
CUSTOMER_GENDER_CONFLICTS_SQL = with_clean(
    """SELECT customer_id, count(DISTINCT coalesce(gender, chr(0))) AS genders, count(*) AS rows,
  CAST(sum(total_sale) AS DECIMAL(38,2)) AS revenue
FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT coalesce(gender, chr(0))) >= 2"""
)
