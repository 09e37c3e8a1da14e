"""Tables replaced as a whole, with one current copy.

A table's rows are in its folder `current`, which other tools read as plain Parquet. A write goes to a hidden
folder first and takes the place of the current copy when it is complete, so a failed write leaves the old copy as
it was. Replaced copies move to the hidden folder `_old`, where operators can remove them; nothing is deleted here.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_name() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; empty if there is no such folder."""
    hpath, fs = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def _move(spark: SparkSession, source: str, target: str) -> None:
    hpath, fs = _fs(spark, target)
    fs.mkdirs(hpath.getParent())
    if not fs.rename(_fs(spark, source)[0], hpath):
        raise OSError(f"cannot move {source} to {target}")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current copy of a table, or None if it has none."""
    root = root.rstrip("/")
    if exists(spark, f"{root}/current"):
        return spark.read.parquet(f"{root}/current")
    # A writer that stopped between its two moves has left the last copy among the replaced ones.
    names = child_names(spark, f"{root}/_old")
    return spark.read.parquet(f"{root}/_old/{names[-1]}") if names else None


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write `df` as the table's current copy and return its folder."""
    root, name = root.rstrip("/"), new_name()
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(f"{root}/_new/{name}")
    current = f"{root}/current"
    if exists(spark := df.sparkSession, current):
        _move(spark, current, f"{root}/_old/{name}")
    _move(spark, f"{root}/_new/{name}", current)
    return current


def stage_batch(df: DataFrame, root: str) -> DataFrame:
    """Write one incoming batch under the table's hidden folder `_incoming` and return it read back.

    A batch that several steps read (a merge reads its incoming rows three times) is computed
    once, and the staged copy records what each version was built from.
    """
    path = f"{root.rstrip('/')}/_incoming/{new_name()}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small marker file holding `text`; False if it already exists (never replaced)."""
    hpath, fs = _fs(spark, path)
    if fs.exists(hpath):
        return False
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return True


def read_marker(spark: SparkSession, path: str) -> str | None:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    text = reader.readLine()
    reader.close()
    return text


def list_markers(spark: SparkSession, folder: str, known: dict[str, str]) -> dict[str, str]:
    """Marker name to text for every marker file in a folder; those in `known` are not opened again."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return {}
    out = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out[name] = known.get(name) or read_marker(spark, f"{folder.rstrip('/')}/{name}")
    return out
