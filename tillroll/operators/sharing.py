"""Sales tables for others to use: unified spellings, and customers nobody can recognise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import bands
from tillroll.operators.text import fold_column
from tillroll.schema import SALES_COLUMNS

MIN_GROUP_CUSTOMERS = 5
# Replaced spellings are broadcast to the sales when there are at most this many.
MAX_BROADCAST_SPELLINGS = 100_000


def _unified(sales: DataFrame, column: str) -> DataFrame:
    """Replace each spelling by the most frequent one with the same folded form (ties: the least text)."""
    spellings = sales.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_text")).agg(F.count("*").alias("_n"))
    spellings = spellings.withColumn("_folded", fold_column(F.col("_text")))
    best = spellings.groupBy("_folded").agg(F.min(F.struct(-F.col("_n"), "_text"))["_text"].alias("_best"))
    changed = spellings.join(best, "_folded").where("_text != _best").select("_text", "_best")
    # Most sales share a few spellings, so a shuffle by spelling would send them to a few tasks.
    rows = changed.limit(MAX_BROADCAST_SPELLINGS + 1).collect()
    if len(rows) <= MAX_BROADCAST_SPELLINGS:
        changed = F.broadcast(sales.sparkSession.createDataFrame(rows, changed.schema))
    out = sales.join(changed, sales[column] == changed["_text"], "left")
    return out.withColumn(column, F.coalesce("_best", column)).select(*sales.columns)


def standardized_sales(raw: DataFrame) -> DataFrame:
    """All sales with one spelling per category and gender, rows equal in every column kept once."""
    return _unified(_unified(raw.select(*SALES_COLUMNS), "category"), "gender").distinct()


def customer_token(customer_id: Column, secret: str) -> Column:
    """A keyed hash of a customer number, nested so that it cannot be continued without the secret."""
    keyed = lambda text: F.sha2(F.concat(F.lit(f"{secret}|"), text).cast("binary"), 256)
    return keyed(keyed(customer_id.cast("string")))


def anonymized_sales(raw: DataFrame, secret: str, k: int = MIN_GROUP_CUSTOMERS) -> DataFrame:
    """All sales with customers behind tokens and ages as bands, without sale numbers.

    Gender and age band are both NULL where fewer than `k` customers share them.
    """
    sales = raw.withColumn("age_group", bands.age_group(F.col("age")))
    groups = sales.groupBy(F.col("gender").alias("_g"), F.col("age_group").alias("_a")).agg(
        F.count_distinct("customer_id").alias("_customers")
    )
    common = groups.where(F.col("_customers") >= k)
    same = sales["gender"].eqNullSafe(common["_g"]) & sales["age_group"].eqNullSafe(common["_a"])
    return sales.join(common, same, "left").select(
        customer_token(F.col("customer_id"), secret).alias("customer_token"),
        "sale_date", "sale_time", F.col("_g").alias("gender"), F.col("_a").alias("age_group"),
        "category", "quantiy", "price_per_unit", "cogs", "total_sale",
    )
