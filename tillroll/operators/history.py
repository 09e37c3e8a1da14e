"""Every version of every sale with the time during which it held, and what months were known to have earned."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar
from tillroll.functions.measures import TOTAL
from tillroll.operators.ingest import replaced_numbers
from tillroll.schema import SALES_COLUMNS

MONTH_ENDS = [dt.date(2022 + i // 12, i % 12 + 1, 1) for i in range(1, 26)]


def sales_history(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """All stored and incoming sales with `valid_from` and `valid_to`.

    `incoming` holds ingested rows with their `arrived_at`, `file_name` and `line_no`. Rows with one sale number
    replace one another in that order, and the first of them replaces the stored rows with the number. Stored rows hold
    from the start (NULL `valid_from`); rows that nothing replaced hold still (NULL `valid_to`). Sales without a
    number are never replaced.

    Only the distinct arrivals of each number pass through a window, so a number on very many lines stays small there.
    """
    line = F.struct("file_name", "line_no")
    arrivals = (
        incoming.where("transactions_id IS NOT NULL")
        .groupBy(F.col("transactions_id").alias("_id"), F.col("arrived_at").alias("_at"))
        .agg(F.max(line).alias("_last"))
    )
    following = F.lead("_at").over(Window.partitionBy("_id").orderBy("_at"))
    arrivals = arrivals.withColumn("_next", following)
    # All lines of one arrival but the last are replaced at once, by the next line of the same arrival.
    same = (F.col("transactions_id") == F.col("_id")) & (F.col("arrived_at") == F.col("_at"))
    lines = incoming.join(arrivals, same, "left").select(
        *SALES_COLUMNS,
        "file_name",
        "line_no",
        F.col("arrived_at").alias("valid_from"),
        F.when(line == F.col("_last"), F.col("_next")).otherwise(F.col("_at")).alias("valid_to"),
    )
    # Few stored sales are replaced. When the first arrivals of those go to every task, stored rows needn't be shuffled.
    numbers, few = replaced_numbers(stored, incoming)
    first = arrivals.groupBy("_id").agg(F.min("_at").alias("valid_to")).join(numbers, "_id", "left_semi")
    first = F.broadcast(first) if few else first
    replaced = stored.join(first, stored["transactions_id"] == first["_id"], "left").select(
        *SALES_COLUMNS,
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        "valid_to",
    )
    return replaced.unionByName(lines)


def revenue_restatements(history: DataFrame, known_at_dates: Iterable[dt.date] = MONTH_ENDS) -> DataFrame:
    """Revenue per month as it was known at the start of each date, against what was known at the date before.

    Known at a date are the versions that held just before its midnight, of sales made before it. Each version counts
    for a run of consecutive dates. Versions are summed by month and run first, and only these sums are repeated per date.
    """
    dates = sorted(set(known_at_dates))
    if not dates:
        raise ValueError("no dates given")
    known_at = F.array(*map(F.lit, dates))
    midnights = F.transform(known_at, lambda d: d.cast("timestamp_ntz"))
    up_to = lambda time: F.size(F.filter(midnights, lambda d: d <= time))
    since = F.greatest("valid_from", F.col("sale_date").cast("timestamp_ntz"))
    runs = (
        history.where("total_sale IS NOT NULL AND sale_date IS NOT NULL")
        .select(
            calendar.year_month(F.col("sale_date")).alias("year_month"),
            up_to(since).alias("_start"),
            F.when(F.col("valid_to").isNull(), len(dates)).otherwise(up_to(F.col("valid_to"))).alias("_end"),
            "total_sale",
        )
        .where("_start < _end")
        .groupBy("year_month", "_start", "_end")
        .agg(F.sum("total_sale").alias("_sum"))
    )
    places = F.explode(F.sequence("_start", F.col("_end") - 1)).alias("_place")
    known = runs.select("year_month", "_sum", places).groupBy("year_month", "_place").agg(F.sum("_sum").cast(TOTAL).alias("revenue"))
    before = F.lag(F.struct("_place", "revenue")).over(Window.partitionBy("year_month").orderBy("_place"))
    previous = F.when(F.col("_before._place") == F.col("_place") - 1, F.col("_before.revenue"))
    return known.withColumn("_before", before).select(
        F.get(known_at, F.col("_place")).alias("known_at"),
        "year_month",
        "revenue",
        previous.alias("previous_revenue"),
        (F.col("revenue") - previous).cast(TOTAL).alias("restated"),
    )
