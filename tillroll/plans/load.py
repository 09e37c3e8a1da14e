"""Batch loads of register CSV exports and merges into the stored sales table.

A load classifies the counted lines of export files not loaded before. Accepted rows are appended to the table
`sales`, rejected lines to the table `quarantine`, which operators inspect.
Each load writes into folders of its own; a registry entry naming that folder is written last and is
what commits the load. Readers read committed loads only, so a load that failed part-way is ignored
and simply done again by the next run, and a load that finished is skipped because its files are in
the registry. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ingest import (
    accepted_with_arrival, counted_lines, is_header, kept_after_merge, latest_sales, merge_sales_corrections, parse_lines,
    quarantine_bad_csv_lines, replaced_numbers,
)
from tillroll.schema import CSV_LINES_SCHEMA, SALES_COLUMNS
from tillroll.sources import csv_files, monthly, versioned


def _registry(spark: SparkSession, target_dir: str) -> DataFrame | None:
    path = f"{target_dir}/registry"
    return spark.read.parquet(path) if versioned.exists(spark, path) else None


def _write_load(parsed: DataFrame, files: DataFrame, target_dir: str) -> str:
    """Write accepted rows and rejected lines to their tables, then the registry entry that commits both."""
    load = f"load-{uuid.uuid4().hex[:16]}"
    parsed = versioned.stage_batch(parsed, target_dir)
    accepted, rejected = (parsed.where(F.col("status") == status) for status in ("accepted", "rejected"))
    accepted.select("file_name", "line_no", "arrived_at", *SALES_COLUMNS).write.parquet(f"{target_dir}/sales/{load}")
    rejected.select("file_name", "line_no", "line", "reason").write.parquet(f"{target_dir}/quarantine/{load}")
    files.withColumn("load", F.lit(load)).write.mode("append").parquet(f"{target_dir}/registry")
    return load


def load_sales_csv(lines: DataFrame, target_dir: str) -> str | None:
    """Load new export files from `lines` into `target_dir`; return the load's name, None if nothing new."""
    registry = _registry(lines.sparkSession, target_dir)
    fresh = lines if registry is None else lines.join(
        registry.select("file_name").distinct(), "file_name", "left_anti"
    )
    deliveries = fresh.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    if deliveries.isEmpty():
        return None
    return _write_load(parse_lines(counted_lines(fresh)), deliveries, target_dir)


def import_sales_files(spark: SparkSession, folder: str, target_dir: str) -> str | None:
    """Load the CSV files below `folder` that `target_dir` doesn't hold yet; return the load's name or None.

    New files are found by name, and only they are opened.

    A file whose first line isn't the header of the sales table goes to the quarantine as a whole, with the
    reason `bad_header`. The other lines are checked like delivered lines.
    """
    files = csv_files.listed_files(spark, folder)
    registry = _registry(spark, target_dir)
    if registry is not None:
        files = files.join(registry.select("file_name").distinct(), "file_name", "left_anti")
    paths = [r["path"] for r in files.select("path").collect()]  # the new files' names, not their lines
    if not paths:
        return None
    lines = csv_files.numbered_lines(spark, folder, f"{target_dir}/_read", paths)
    if lines.isEmpty():
        return None
    headers = lines.where("line_no = 1").select("file_name", is_header(F.col("line")).alias("_proper"))
    parsed = parse_lines(lines).join(headers, "file_name")
    blank = F.when(F.col("status") == "blank", "blank")
    parsed = parsed.withColumn("reason", F.when(F.col("_proper"), F.col("reason")).otherwise("bad_header"))
    parsed = parsed.withColumn("status", F.when(F.col("_proper"), F.col("status")).otherwise(F.coalesce(blank, F.lit("rejected"))))
    files = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return _write_load(parsed.drop("_proper"), files, target_dir)


def _committed(spark: SparkSession, target_dir: str, table: str) -> DataFrame | None:
    registry = _registry(spark, target_dir)
    if registry is None:
        return None
    loads = sorted(r["load"] for r in registry.select("load").distinct().collect())  # one per load run
    return spark.read.parquet(*[f"{target_dir}/{table}/{name}" for name in loads])


def loaded_sales(spark: SparkSession, target_dir: str) -> DataFrame:
    """Accepted typed rows of every committed load (keyed by file_name and line_no)."""
    rows = _committed(spark, target_dir, "sales")
    return accepted_with_arrival(spark.createDataFrame([], CSV_LINES_SCHEMA)) if rows is None else rows


def quarantined_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    """Rejected lines of every committed load, with the reason."""
    rows = _committed(spark, target_dir, "quarantine")
    return quarantine_bad_csv_lines(spark.createDataFrame([], CSV_LINES_SCHEMA)) if rows is None else rows


def merge_into_table(
    spark: SparkSession, table_root: str, lines: DataFrame, initial: DataFrame | None = None
) -> DataFrame:
    """Merge parsed CSV sales into a versioned sales table and return the merged rows.

    The current version (or `initial` when the table has none yet) is read, corrected rows are
    upserted by sale number, and the result is written as a new version; a failed write leaves
    the previous version current. The parsed incoming rows are staged once beside the versions.
    """
    current = versioned.read_current(spark, table_root)
    if current is None:
        if initial is None:
            raise ValueError(f"no committed version under {table_root}")
        current = initial
    incoming = versioned.stage_batch(accepted_with_arrival(lines), table_root)
    merged = merge_sales_corrections(current.select(*SALES_COLUMNS), incoming)
    path = versioned.write_version(merged, table_root)
    return spark.read.parquet(path)


def merge_into_months(spark: SparkSession, table_root: str, lines: DataFrame) -> list[str]:
    """Merge parsed CSV sales into a sales table stored by month; return the months that were rewritten.

    Those are the months of the incoming rows and of the stored rows that they replace. To find the latter, all
    months are searched by sale number and date alone; whole rows are read and written for the touched months only.
    """
    incoming = versioned.stage_batch(accepted_with_arrival(lines), table_root)
    stored = monthly.read_months(spark, table_root)
    numbers, few = replaced_numbers(stored, incoming)
    replaced = stored.join(numbers, stored["transactions_id"] == numbers["_id"], "left_semi")
    touched = monthly.months_of(replaced.select("sale_date").unionByName(incoming.select("sale_date")))
    if touched:
        kept, latest = kept_after_merge(monthly.read_months(spark, table_root, touched), numbers), latest_sales(incoming)
        month = monthly.month_of("sale_date")
        if few:
            monthly.write_months(latest, table_root, month, touched, placed=kept)
        else:
            monthly.write_months(kept.unionByName(latest), table_root, month, touched)
    return touched
