"""Tables stored by month, where a write replaces whole months and leaves the files of all others alone.

Each write puts its rows into a new folder `rows/<version>/month=<YYYY-MM>`. A small file in `versions`, written last,
lists which folders make up the table from then on, so a failed write changes nothing and readers never see half of
one. Nothing is deleted; operators may remove folders that no kept version lists.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources import versioned

NO_MONTH = "none"


def month_of(date: str | Column) -> Column:
    """The month that a row with this date is stored under."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(NO_MONTH))


def months_of(rows: DataFrame, date: str = "sale_date") -> list[str]:
    """The distinct months of some rows: as many as the calendar has, however many rows there are."""
    return [r[0] for r in rows.select(month_of(date)).distinct().collect()]


def _current(spark: SparkSession, root: str) -> dict | None:
    names = versioned.child_names(spark, f"{root}/versions")
    return json.loads(versioned.read_marker(spark, f"{root}/versions/{names[-1]}")) if names else None


def stored_months(spark: SparkSession, root: str) -> dict[str, str]:
    """Month to the folder that holds its rows."""
    return (_current(spark, root) or {"months": {}})["months"]


def read_months(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame | None:
    """The table's rows, or those of some months only; None if nothing was ever written."""
    current = _current(spark, root)
    if current is None:
        return None
    schema = T.StructType.fromJson(current["schema"])
    wanted = current["months"] if months is None else set(months) & current["months"].keys()
    paths = [f"{root}/{current['months'][month]}" for month in sorted(wanted)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_months(
    rows: DataFrame, root: str, month: Column, months: list[str] | None = None, placed: DataFrame | None = None
) -> None:
    """Replace `months`, or the whole table, by `rows`; a month without rows disappears.

    `month` gives each row's month, which must be one of `months`. Rows read from a table stored by month can be given
    as `placed`: each of their tasks holds few months already, so they are written without a shuffle.
    """
    spark, version = rows.sparkSession, versioned.new_name()
    folder = f"rows/{version}"
    # Rebalancing gives each month few files, and splits a month that is too large for one task.
    dealt = rows.withColumn("month", month).hint("rebalance", "month")
    if placed is not None:
        dealt = placed.withColumn("month", month).unionByName(dealt)
    dealt.write.partitionBy("month").parquet(f"{root}/{folder}")
    kept = {} if months is None else {m: f for m, f in stored_months(spark, root).items() if m not in set(months)}
    written = [name for name in versioned.child_names(spark, f"{root}/{folder}") if name.startswith("month=")]
    listed = kept | {name.removeprefix("month="): f"{folder}/{name}" for name in written}
    text = json.dumps({"schema": rows.schema.jsonValue(), "months": listed})
    versioned.write_marker(spark, f"{root}/versions/{version}", text)
