"""Categories that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import with_clean


def category_basket_pairs(clean: DataFrame) -> DataFrame:
    """Pairs of categories bought by one customer in one month, with support and lift.

    Sales are reduced to distinct (customer, month, category) rows first, so a customer with very many sales
    adds no more than the categories of each month.
    """
    known = clean.where("customer_id IS NOT NULL AND sale_date IS NOT NULL AND category IS NOT NULL")
    bought = known.select("customer_id", "year_month", "category").distinct()
    total = bought.select("customer_id", "year_month").distinct().count()
    left, right = (bought.withColumnRenamed("category", name) for name in ("category_a", "category_b"))
    pairs = left.join(right, ["customer_id", "year_month"]).where("category_a < category_b")
    pairs = pairs.groupBy("category_a", "category_b").agg(F.count("*").alias("baskets"))
    single = bought.groupBy("category").agg((F.count("*") / total).alias("share"))
    share = lambda side: single.select(F.col("category").alias(f"category_{side}"), F.col("share").alias(f"_{side}"))
    support = F.col("baskets") / total
    return pairs.join(share("a"), "category_a").join(share("b"), "category_b").select(
        "category_a", "category_b", "baskets", support.alias("support"),
        (support / (F.col("_a") * F.col("_b"))).alias("lift"),
    )


# --- reference SQL (DuckDB, over a view named retail_sales) --------------------------------

CATEGORY_BASKET_PAIRS_SQL = with_clean("""
, bought AS (SELECT DISTINCT customer_id, year_month, category FROM clean
             WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND category IS NOT NULL),
n AS (SELECT count(*) AS total FROM (SELECT DISTINCT customer_id, year_month FROM bought)),
one AS (SELECT category, count(*) AS c FROM bought GROUP BY 1),
two AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS baskets
        FROM bought a JOIN bought b USING (customer_id, year_month) WHERE a.category < b.category GROUP BY 1, 2)
SELECT category_a, category_b, baskets, baskets / total AS support,
  (baskets / total) / ((a.c / total) * (b.c / total)) AS lift
FROM two JOIN one a ON a.category = category_a JOIN one b ON b.category = category_b, n""")
