"""Daily revenue from the export-line stream with a lateness allowance.

Whether a line is late is decided by its own dates: it counts if it arrived on its sale date or within the
allowance after it. The result therefore doesn't depend on how the lines were grouped into files or batches, as
long as files are read in order of arrival. The watermark only says when a day can be closed and its state
dropped: it trails the newest sale date by one day more than the allowance, which no line in time can miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import measures as M
from tillroll.operators.ingest import parse_lines
from tillroll.schema import CSV_LINES_SCHEMA


def daily_revenue_with_cutoff(lines: DataFrame, allowance_days: int = 3) -> DataFrame:
    """Streaming (or batch) DataFrame of closed days: day, revenue, transactions, lines.

    Lines without a sale date or amount, and those dated after their arrival, don't count.
    """
    lag = F.datediff(F.to_date("arrived_at"), F.col("sale_date"))
    counts = (F.col("status") == "accepted") & F.col("total_sale").isNotNull() & lag.between(0, allowance_days)
    timed = parse_lines(lines).where(counts).select(
        "file_name", "line_no", "total_sale", "transactions_id",
        F.col("sale_date").cast("timestamp").alias("event_time"),
    )
    deduped = timed.withWatermark("event_time", f"{allowance_days + 1} days").dropDuplicatesWithinWatermark(
        ["file_name", "line_no"]
    )
    return deduped.groupBy(F.window("event_time", "1 day")).agg(
        F.sum("total_sale").cast(M.TOTAL).alias("revenue"),
        F.count("transactions_id").alias("transactions"),
        F.count(F.lit(1)).alias("lines"),
    ).select(F.to_date(F.col("window.start")).alias("day"), "revenue", "transactions", "lines")


def start_daily_cutoff(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    allowance_days: int = 3, files_per_batch: int = 1,
) -> StreamingQuery:
    """Append each closed day to Parquet files under `out_dir`; stops when the landed files are read."""
    source = (
        spark.readStream.schema(CSV_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    return (
        daily_revenue_with_cutoff(source, allowance_days)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
