"""Lines of text files with their position in the file, for files of any size."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _name_below(spark: SparkSession, folder: str) -> Column:
    """The path of a row's file, as seen from `folder`."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring_index(path, root.rstrip("/") + "/", -1)


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """`file_name` below `folder` and `path` of every file; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select(_name_below(spark, folder).alias("file_name"), "path")


def numbered_lines(spark: SparkSession, folder: str, work_dir: str, paths: list[str] | None = None) -> DataFrame:
    """`file_name` below `folder`, `line_no` from 1, `line` and `arrived_at` (the file's time) of every line.

    `paths` names the files to read, if not all. Only line feeds end lines. Large files are read in blocks by many
    tasks: lines are numbered within their block first, and the line counts of a file's earlier blocks, one row per
    block, are added to that. The lines are kept under `work_dir` in between, so that both steps see the same blocks.
    """
    # File names may hold characters that Spark takes for wildcards.
    wanted = folder if paths is None else [re.sub(r"([\\\[\]{}*?])", r"\\\1", path) for path in paths]
    kept = f"{work_dir}/{uuid.uuid4().hex[:16]}"
    (
        spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(wanted)
        .select(
            _name_below(spark, folder).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        )
        .write.parquet(kept)
    )
    lines = spark.read.parquet(kept)
    blocks = lines.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "arrived_at", "line"
    )
