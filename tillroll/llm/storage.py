"""Intermediate results written once to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import job_folder

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet under the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and nothing is computed twice. The shuffle
    files of the write are of no use afterwards, so Spark removes them at once.
    """
    spark = df.sparkSession
    folder = job_folder(spark, job, fresh=True)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)
