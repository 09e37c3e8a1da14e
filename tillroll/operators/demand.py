"""Units per category and week, forecast eight weeks before the week begins.

The forecast starts from the same week a year earlier. Where a category's weeks differ no more than chance has it,
that week is drawn towards the mean of the weeks around it; where they differ more, as in a festive season, it stands
as it is. The category's growth over the year, as far as it was known eight weeks ahead, then scales it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2024, 1, 1)
YEAR = 52  # weeks
AHEAD = 8  # whole weeks whose sales aren't known yet when a week is forecast
FIRST, LAST = -YEAR, AHEAD - 1  # weeks returned, counted from `as_of`
GROWTH_WEEKS = 13
EVEN_GROWTH = 300  # units that speak for no growth, so that rare categories don't swing
OLDEST = FIRST - AHEAD - GROWTH_WEEKS - YEAR


def weekly_units(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Units of every category in every week from OLDEST to LAST, weeks without sales included.

    `known` tells the weeks after the one of the category's first sale; `noise` is the variance that units would have
    if buyers came independently of each other.
    """
    week = F.floor(F.datediff("sale_date", F.lit(as_of)) / 7).cast("int")
    sold = sales.groupBy("category", week.alias("week")).agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity").cast("double") ** 2).alias("noise")
    )
    weeks = F.explode(F.sequence(F.lit(OLDEST), F.lit(LAST))).alias("week")
    every = sold.groupBy("category").agg(F.min("week").alias("first")).select("category", "first", weeks)
    return every.join(sold, ["category", "week"], "left").select(
        "category",
        "week",
        F.coalesce("units", F.lit(0)).alias("units"),
        F.coalesce("noise", F.lit(0.0)).alias("noise"),
        (F.col("week") > F.col("first")).alias("known"),
    )


def weekly_demand_forecast(clean: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per category and week, from a year before `as_of` to eight weeks after it: units expected and units sold.

    A week's forecast uses sales dated more than 56 days before the week only. `actual_units` is null from `as_of` on.
    Sales are reduced to categories and weeks first, so a window holds a category's weeks, not its sales.
    """
    sales = clean.where(F.col("category").isNotNull() & (F.col("sale_date") < F.lit(as_of)))
    by_week = Window.partitionBy("category").orderBy("week")
    over = lambda first, last: by_week.rowsBetween(first, last)
    around = F.avg(F.when(F.col("known"), F.col("units")))
    weeks = weekly_units(sales, as_of).select(
        "*",
        around.over(over(-2, 2)).alias("level"),
        F.when(F.lag("known", YEAR).over(by_week), F.lag("units", YEAR).over(by_week)).alias("year_ago"),
    )
    latest = over(-AHEAD - GROWTH_WEEKS, -AHEAD - 1)
    season = over(-YEAR - AHEAD, -YEAR + AHEAD)
    comparable = F.when(F.col("year_ago").isNotNull(), F.col("units"))
    now, before = (F.coalesce(F.sum(c).over(latest), F.lit(0)) for c in (comparable, F.col("year_ago")))
    # The mean of five weeks holds the week itself, which takes a fifth off the differences that chance makes.
    chance = 0.8 * F.sum("noise").over(season)
    differences = F.sum((F.col("units") - F.col("level")) ** 2).over(season)
    forecast = weeks.select(
        "category",
        "week",
        "units",
        "year_ago",
        F.lag("level", YEAR).over(by_week).alias("level"),
        F.least(F.lit(1.0), F.coalesce(F.try_divide(chance, differences), F.lit(1.0))).alias("evenness"),
        (F.greatest(now, F.lit(0)) + EVEN_GROWTH).alias("now"),
        (F.greatest(before, F.lit(0)) + EVEN_GROWTH).alias("before"),
        around.over(over(-2 * AHEAD, -AHEAD - 1)).alias("lately"),
    ).where(F.col("week") >= FIRST)
    seasonal = F.col("year_ago") + F.col("evenness") * (F.col("level") - F.col("year_ago"))
    expected = F.coalesce(seasonal * F.col("now") / F.col("before"), F.col("lately"), F.lit(0.0))
    return forecast.select(
        "category",
        F.date_add(F.lit(as_of), F.col("week") * 7).alias("week_start"),
        F.greatest(expected, F.lit(0.0)).alias("forecast_units"),
        F.when(F.col("week") < 0, F.col("units")).cast("bigint").alias("actual_units"),
    )
