"""A bounded sample holds the same rows, whether or not most rows are left out before sorting."""

from pyspark.sql import functions as F

from tillroll.llm.sampling import smallest_hashes


def test_sample_equals_a_full_sort(spark):
    rows = spark.range(20_000).withColumn("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")))
    full = [r["id"] for r in rows.orderBy(F.xxhash64("id"), "id").collect()]
    for limit in (1_000, 15_000, 30_000):
        assert [r["id"] for r in smallest_hashes(rows, "id", limit).collect()] == full[:limit]
    assert smallest_hashes(rows.limit(0), "id", 5).count() == 0
