"""Reading the stored sales table and raw sales CSV files with the fixed 11-column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import SALES_SCHEMA


class SchemaMismatch(ValueError):
    """The stored table lacks a required column or stores it with an incompatible type."""


def _compatible(stored: T.DataType, wanted: T.DataType) -> bool:
    if stored == wanted:
        return True
    if isinstance(wanted, T.LongType):
        return isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(wanted, T.IntegerType):
        return isinstance(stored, (T.ShortType, T.ByteType))
    if isinstance(wanted, T.DecimalType) and isinstance(stored, T.DecimalType):
        return stored.scale <= wanted.scale and (
            stored.precision - stored.scale <= wanted.precision - wanted.scale
        )
    return False


def check_sales_schema(schema: T.StructType) -> None:
    """Raise SchemaMismatch unless every sales column is present with a compatible type."""
    stored = {f.name: f.dataType for f in schema.fields}
    problems = []
    for field in SALES_SCHEMA.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _compatible(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def conform_sales(df: DataFrame) -> DataFrame:
    """Check a DataFrame against the sales schema and project it to the fixed order and types."""
    check_sales_schema(df.schema)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SALES_SCHEMA.fields])


def scan_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored sales table (Parquet) with its fixed 11-column schema.

    The schema is merged from the footers of all files and checked before any row is read: a column of
    another name or an incompatible type in any file raises instead of reading as NULL.
    """
    stored = spark.read.option("mergeSchema", True).parquet(path)
    if unknown := sorted(set(stored.columns).difference(SALES_SCHEMA.names)):
        raise SchemaMismatch(f"unknown columns {', '.join(unknown)}")
    return conform_sales(stored)


def read_sales_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Load sales CSV files with a header line into the 11-column table, with no inference."""
    return (
        spark.read.schema(SALES_SCHEMA)
        .option("header", True)
        .option("mode", mode)
        .option("enforceSchema", False)
        .csv(path)
    )
