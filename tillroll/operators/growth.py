"""Which groups of customers and products made revenue grow or shrink from one year to the next."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import TOTAL
from tillroll.functions.sqltext import cents, money, rdiv
from tillroll.operators import overlaps
from tillroll.operators.cleaning import with_clean
from tillroll.session import work_root

DIMENSIONS = ("category", "gender", "age_group", "time_of_day")


def _rounded_quotient(num: Column, den: Column) -> Column:
    """Whole number nearest to num / den, halves away from zero, from whole decimals."""
    doubled = 2 * F.abs(num) + F.abs(den)
    whole = (doubled - doubled % (2 * F.abs(den))) / (2 * F.abs(den))
    return F.signum(num).cast("int") * F.signum(den).cast("int") * whole.cast("decimal(20,0)")


def _customers_by_repeating(sales: DataFrame, in_subset: list[Column]) -> DataFrame:
    """Distinct customers per group and year, by repeating each customer per subset."""
    buyers = sales.where(F.col("customer_id").isNotNull()).select(*DIMENSIONS, "year", "customer_id").distinct()
    rows = buyers.select(F.explode(F.array(*in_subset)).alias("_in"), "year", "customer_id").select("_in.*", "year", "customer_id")
    return rows.distinct().groupBy("_subset", *DIMENSIONS, "year").agg(F.count(F.lit(1)).alias("_cust"))


def growth_drivers(clean: DataFrame, base: int = 2022, target: int = 2023) -> DataFrame:
    """Revenue and customers of two years for every combination of the dashboard's filters.

    There is one row per subset of `DIMENSIONS`, named in `dimensions`, and combination of values in it. `excess_change`
    is what a group gained beyond growth at the rate of all revenue; it is NULL if the base year has no revenue.

    Revenue is summed per combination of all filters before it is repeated per subset. Customers are not repeated.
    """
    in_year = lambda year: F.col("year") == year
    both = clean.where(in_year(base) | in_year(target))
    sold = lambda year: F.coalesce(F.sum(F.when(in_year(year), F.col("total_sale"))), F.lit(0)).cast(TOTAL)
    overall = both.agg(sold(base).alias("base"), sold(target).alias("target")).first()

    work_root(clean.sparkSession)  # checkpoints go to the session's shared folder
    cell = overlaps.value_id([F.col(name) for name in (*DIMENSIONS, "year")])
    cells = both.groupBy(*DIMENSIONS, "year").agg(sold(base).alias("_r0"), sold(target).alias("_r1"))
    cells = cells.withColumn("_cell", cell).checkpoint()
    subsets = [subset for size in range(len(DIMENSIONS) + 1) for subset in combinations(DIMENSIONS, size)]
    in_subset = [
        F.struct(
            F.lit(sum(1 << len(DIMENSIONS) - i for i, name in enumerate(DIMENSIONS) if name not in subset)).alias("_subset"),
            *[(F.col(name) if name in subset else F.lit(None).cast("string")).alias(name) for name in DIMENSIONS],
        )
        for subset in subsets
    ]
    keys = ["_subset", *DIMENSIONS]
    group = overlaps.value_id([F.col(name) for name in (*keys, "year")])
    repeated = cells.select(F.explode(F.array(*in_subset)).alias("_in"), "year", "_cell", "_r0", "_r1").select("_in.*", "year", "_cell", "_r0", "_r1")
    pairs = repeated.withColumn("_group", group)
    if overlaps.fits(cells, pairs, [*keys, "year"]):
        customers = overlaps.customers_per_group(both.select("customer_id", cell.alias("_cell")), pairs)
        same = F.col("_id") == F.col("_group")
    else:
        customers = _customers_by_repeating(both, in_subset)
        same = reduce(and_, (F.col(f"_s.{name}").eqNullSafe(F.col(f"_c.{name}")) for name in (*keys, "year")))
    buyers = lambda year: F.coalesce(F.sum(F.when(F.col("_s.year") == year, F.col("_cust"))), F.lit(0)).cast("bigint")
    per_year = repeated.groupBy(*keys, "year").agg(F.sum("_r0").alias("_r0"), F.sum("_r1").alias("_r1")).withColumn("_id", group)
    groups = per_year.alias("_s").join(customers.alias("_c"), same, "left").groupBy(*[F.col(f"_s.{name}") for name in keys]).agg(
        F.sum("_r0").cast(TOTAL).alias("revenue_base"),
        F.sum("_r1").cast(TOTAL).alias("revenue_target"),
        buyers(base).alias("customers_base"),
        buyers(target).alias("customers_target"),
    )
    # The first column is the highest bit of the subset's number; 0 means grouped by.
    named = [
        F.when(F.col("_subset").bitwiseAND(1 << len(DIMENSIONS) - i) == 0, name) for i, name in enumerate(DIMENSIONS)
    ]
    change = (F.col("revenue_target") - F.col("revenue_base")).cast(TOTAL)
    whole_cents = lambda amount: (amount * 100).cast("decimal(18,0)")
    total = F.lit(int(overall["base"] * 100)).cast("decimal(18,0)")
    growth = F.lit(int((overall["target"] - overall["base"]) * 100)).cast("decimal(18,0)")
    excess = _rounded_quotient(whole_cents(change) * total - whole_cents(F.col("revenue_base")) * growth, total)
    return groups.select(
        F.concat_ws(",", *named).alias("dimensions"),
        *DIMENSIONS,
        "revenue_base",
        "revenue_target",
        "customers_base",
        "customers_target",
        change.alias("change"),
        (excess * F.lit(0.01).cast("decimal(3,2)") if overall["base"] else F.lit(None)).cast(TOTAL).alias("excess_change"),
    )


# --- reference SQL (DuckDB, over a view named retail_sales) --------------------------------

_NAMES_SQL = ", ".join(f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in DIMENSIONS)
_EXCESS_SQL = rdiv(
    f"({cents('g.r1 - g.r0')} * {cents('t.r0')} - {cents('g.r0')} * {cents('t.r1 - t.r0')})", cents("t.r0")
)

GROWTH_DRIVERS_SQL = with_clean(f"""
, both_years AS (SELECT *, CASE WHEN year = 2022 THEN total_sale ELSE 0 END AS s0,
                   CASE WHEN year = 2023 THEN total_sale ELSE 0 END AS s1 FROM clean WHERE year IN (2022, 2023)),
g AS (SELECT concat_ws(',', {_NAMES_SQL}) AS dimensions, {', '.join(DIMENSIONS)}, sum(s0) AS r0, sum(s1) AS r1,
        count(DISTINCT customer_id) FILTER (WHERE year = 2022) AS c0,
        count(DISTINCT customer_id) FILTER (WHERE year = 2023) AS c1
      FROM both_years GROUP BY CUBE ({', '.join(DIMENSIONS)})),
t AS (SELECT sum(s0) AS r0, sum(s1) AS r1 FROM both_years)
SELECT dimensions, {', '.join(f'g.{name}' for name in DIMENSIONS)}, {money('g.r0')} AS revenue_base,
  {money('g.r1')} AS revenue_target, c0 AS customers_base, c1 AS customers_target, {money('g.r1 - g.r0')} AS change,
  CAST(CAST({_EXCESS_SQL} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS excess_change
FROM g, t""")
