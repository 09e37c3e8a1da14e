"""Distributed exact tiles equal a single-partition NTILE, and the segment rules cover the grid."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.customers import SEGMENT_RULES, segment_of
from tillroll.operators.ranking import add_tiles


@pytest.mark.parametrize("n", [1, 3, 4, 7, 23, 101])
def test_tiles_equal_ntile_with_ties_and_nulls(spark, n):
    # Made-up values with heavy ties and some NULLs.
    rows = [(i, None if i % 7 == 0 else i % 3) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, v int")
    order = [F.col("v").desc_nulls_first(), F.col("id").asc_nulls_last()]
    ours = add_tiles(df.repartition(5), [("t", order)], k=5)
    ref = df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("t_ref"))
    joined = ours.join(ref, "id").collect()
    assert len(joined) == n
    assert all(r["t"] == r["t_ref"] for r in joined)
    sizes = [r["count"] for r in ours.groupBy("t").count().collect()]
    assert max(sizes) - min(sizes) <= 1


def test_segment_rules_reach_expected_cells(spark):
    grid = spark.createDataFrame(list(itertools.product(range(1, 6), repeat=3)), "r int, f int, m int")
    seg, _ = segment_of(F.col("r"), F.col("f"), F.col("m"))
    counts = {r["s"]: r["count"] for r in grid.select(seg.alias("s")).groupBy("s").count().collect()}
    names = [name for name, _, _ in SEGMENT_RULES] + ["Others"]
    assert [counts.get(n, 0) for n in names] == [8, 19, 20, 8, 22, 18, 8, 22]
