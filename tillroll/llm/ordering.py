"""Exact positions of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

_PART_SHIFT = 33  # monotonically_increasing_id holds the partition above bit 33


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add `position`, counted from 0 within each value of `group`, and `size`, the rows of that group.

    No task holds a whole group: rows are dealt by ranges of the complete sort key, and one row per partition and
    group says how many came before. `rows` should be a stored table, since Spark reads it twice to find the
    ranges. A null group is a group like any other.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    placed = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()),
        "ordered-rows",
    ).withColumn("_part", F.shiftright("_at", _PART_SHIFT))
    parts = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_in")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows")
    )
    whole = Window.partitionBy("_group")  # at most one row per partition of the table
    before = whole.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")
    parts = stored(
        parts.select("_group", "_in", shift.alias("_shift"), F.sum("_rows").over(whole).alias("size")), "ordered-parts"
    )
    return (
        placed.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")))
        .withColumn("position", F.col("_at") + F.col("_shift"))
        .drop("_at", "_part", "_group", "_in", "_shift")
    )
