"""Exact global tiles (`NTILE`) without moving every row to one task.

A window `ntile(k) OVER (ORDER BY x)` with no partition sends the whole table to a single task
and sorts it there. Here the rows are range-partitioned on the complete sort key (which spreads
heavy ties, since the key is unique), sorted within each partition, numbered inside their
partition, and saved to the session's reliable checkpoint folder so that the partition layout is
fixed even if executors are lost. Partition sizes (one number per partition) give each
partition's offset, so a row's global rank is its offset plus its position. The tile follows
from the rank and the row count with the usual rule: the first `n mod k` tiles hold one row more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.storage import stored
from tillroll.session import work_root

_PART_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def tile_of_rank(rank: Column, n: Column | int, k: int) -> Column:
    """The 1-based tile of a 1-based rank among `n` rows split into `k` near-equal tiles."""
    n = F.lit(n) if isinstance(n, int) else n
    q = F.floor(n / k).cast("bigint")
    e = (n % k).cast("bigint")
    h = e * (q + 1)
    big = F.floor((rank - 1) / (q + 1)) + 1
    small = e + F.floor((rank - 1 - h) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= h, big).otherwise(small).cast("int")


def global_rank(
    df: DataFrame, order: list[Column], name: str = "_rank", partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Add the 1-based position of each row in one total order over the whole DataFrame.

    `order` must be a total order (ties fully broken), so the result is deterministic.
    Returns the ranked DataFrame and the row count.
    """
    spark = df.sparkSession
    work_root(spark)  # checkpoints go to the session's shared folder
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Fix the sampled range bounds and the numbering on reliable storage before counting.
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for pid, count in sorted((r["_pid"], r["_n"]) for r in sizes):
        offsets.append((pid, running))
        running += count
    schema = T.StructType([T.StructField("_opid", T.IntegerType()), T.StructField("_off", T.LongType())])
    # One row per partition: its size is bounded by the partition count.
    table = spark.createDataFrame(offsets, schema)
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PART_SHIFT)
    ranked = (
        ordered.join(F.broadcast(table), F.col("_pid") == F.col("_opid"), "left")
        .withColumn(name, F.col("_off") + within + 1)
        .drop("_pid", "_mid", "_opid", "_off")
    )
    return ranked, running


def add_tiles(df: DataFrame, specs: list[tuple[str, list[Column]]], k: int = 5) -> DataFrame:
    """Add one exact tile column per (name, total order) spec, over all rows of `df`."""
    out = df
    for name, order in specs:
        ranked, n = global_rank(out, order, "_rank")
        out = ranked.withColumn(name, tile_of_rank(F.col("_rank"), n, k)).drop("_rank")
    return out


def add_tiles_within(df: DataFrame, group: str, specs: list[tuple[str, list[Column]]], k: int = 5) -> DataFrame:
    """Add one exact tile column per (name, total order) spec, over the rows of each value of `group`.

    Groups may be of any size: rows are dealt by ranges of group and order, and each partition's share of a group
    tells how many of its rows came before. `group` must not be NULL.
    """
    # Stored as Parquet, which takes a fraction of a checkpoint's space; `_mid` keeps each row's place.
    columns, out = df.columns, stored(df, "tiles")
    for name, order in specs:
        keys = [F.col(group), *order]
        placed = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
        placed = stored(placed.withColumn("_mid", F.monotonically_increasing_id()), "tiles")
        part = F.shiftright("_mid", _PART_SHIFT)
        whole = Window.partitionBy("_g")
        before = whole.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        shares = (
            placed.groupBy(F.col(group).alias("_g"), part.alias("_pid"))
            .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_share"))
            .withColumn("_off", F.coalesce(F.sum("_share").over(before), F.lit(0)))
            .withColumn("_n", F.sum("_share").over(whole))
        )
        rank = F.col("_mid") - F.col("_first") + F.col("_off") + 1
        columns = [*columns, name]
        out = (
            placed.join(shares, (F.col(group) == F.col("_g")) & (part == F.col("_pid")))
            .withColumn(name, tile_of_rank(rank, F.col("_n"), k))
            .select(*columns)
        )
    return out


def approx_tile(value: Column, cuts: list, descending: bool = False) -> Column:
    """Tile 1..len(cuts)+1 of a value against ascending cut points (ties share a tile).

    With `descending`, larger values get the lower tiles. NULL values get tile 1 when
    descending (first in order) and the last tile otherwise.
    """
    k = len(cuts) + 1
    above = sum(
        (F.when(value > F.lit(c), 1).otherwise(0) for c in cuts if c is not None), F.lit(0)
    )
    tile = (F.lit(k) - above) if descending else (above + 1)
    null_tile = 1 if descending else k
    return F.when(value.isNull(), F.lit(null_tile)).otherwise(tile).cast("int")
