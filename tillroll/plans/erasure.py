"""Erasing customers' personal data from the sales, the delivered export lines and all that is made from them.

The erased tables go to a folder of their own, so nothing there ever held the data: no older copy, no staged batch.
Once readers use that folder, operators remove the one that it replaces, as nothing is deleted here.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import ingest
from tillroll.plans import export
from tillroll.schema import SALES_COLUMNS
from tillroll.sources import versioned

INACTIVE_SINCE = dt.date(2023, 1, 1)
PERSONAL = ["customer_id", "gender", "age"]


def inactive_customers(sales: DataFrame, lines: DataFrame, since: dt.date = INACTIVE_SINCE) -> DataFrame:
    """`customer_id` of those whose last dated sale, stored or delivered, was before `since`."""
    dated = [rows.select("customer_id", "sale_date") for rows in (sales, ingest.ingest_sales_csv(lines))]
    last = dated[0].unionByName(dated[1]).groupBy("customer_id").agg(F.max("sale_date").alias("last"))
    return last.where(F.col("customer_id").isNotNull() & (F.col("last") < F.lit(since))).select("customer_id")


def _marked(rows: DataFrame, customer, erased: DataFrame) -> DataFrame:
    """`rows` with `_erased`, true where `customer` is one of the erased and null elsewhere."""
    known = erased.select(F.col("customer_id").alias("_id")).distinct().withColumn("_erased", F.lit(True))
    return rows.join(known, customer == known["_id"], "left").drop("_id")


def erase_from_sales(sales: DataFrame, erased: DataFrame) -> DataFrame:
    """All sales; those of erased customers have no customer, gender or age."""
    marked = _marked(sales, sales["customer_id"], erased)
    return marked.select(
        *[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in SALES_COLUMNS]
    )


def erase_from_lines(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """Delivered lines, every delivery, without erased customers.

    A line that loads as a sale stays, with its fields for customer, gender and age emptied. One that doesn't may hold
    personal data anywhere, so it goes.
    """
    fields = ingest.split_fields(F.regexp_replace("line", r"\r\z", ""))
    # As the row of a generator, the customer is read once and not copied into every condition of the join.
    customer = F.inline(F.array(F.struct(ingest.integer_field(fields, "customer_id").alias("_customer"))))
    marked = _marked(lines.select("*", customer), F.col("_customer"), erased)
    others = marked.where("_erased IS NULL").select(lines.columns)
    theirs = ingest.parse_lines(marked.where("_erased")).where("status = 'accepted'")
    first = SALES_COLUMNS.index(PERSONAL[0])
    kept = F.array_join(
        F.concat(
            F.slice(fields, 1, first),
            F.array(*[F.lit("")] * len(PERSONAL)),
            F.slice(fields, first + len(PERSONAL) + 1, len(SALES_COLUMNS)),
        ),
        ",",
    )
    ending = F.when(F.col("line").endswith("\r"), F.lit("\r")).otherwise("")
    return others.unionByName(theirs.withColumn("line", F.concat(kept, ending)).select(lines.columns))


def erase_customer_data(
    sales: DataFrame, lines: DataFrame, root: str, customer_ids: DataFrame | Iterable[int] | None = None
) -> DataFrame:
    """Write sales, export lines, quarantine and reports without some customers' data below `root`; return the sales.

    `customer_ids` is a list or a DataFrame with a column of that name; without it, customers inactive since
    INACTIVE_SINCE are erased. Unknown, null and repeated ids do nothing. Rows and amounts stay as they are.
    """
    spark = sales.sparkSession
    if customer_ids is None:
        customer_ids = inactive_customers(sales, lines)
    elif not isinstance(customer_ids, DataFrame):
        customer_ids = spark.createDataFrame([(i,) for i in customer_ids], "customer_id bigint")
    erased = customer_ids.select("customer_id").distinct().checkpoint()
    kept_sales = spark.read.parquet(versioned.write_version(erase_from_sales(sales, erased), f"{root}/sales"))
    kept_lines = spark.read.parquet(versioned.write_version(erase_from_lines(lines, erased), f"{root}/export_lines"))
    versioned.write_version(ingest.quarantine_bad_csv_lines(kept_lines), f"{root}/quarantine")
    export.export_reports(kept_sales, f"{root}/reports")
    return kept_sales
