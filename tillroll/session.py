"""Session settings and the shared work folder.

Jobs that write (checkpoints, stored tables, exports, stream state) work under the folder the
cluster names in `spark.checkpoint.dir`, which must be storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on (adaptive execution, skew splitting)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raise if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        # A single-machine session with no setting: a fresh folder of its own.
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for one job under the work root; `fresh` gives a new one for this run."""
    path = f"{work_root(spark)}/tillroll/{job}"
    return f"{path}/run-{uuid.uuid4().hex[:12]}" if fresh else path
