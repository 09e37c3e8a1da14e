"""Fixed schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

# The stored sales table: 11 columns, names (including the misspelt `quantiy`) and order as exported.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("transactions_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("sale_time", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantiy", T.IntegerType()),
        T.StructField("price_per_unit", MONEY),
        T.StructField("cogs", MONEY),
        T.StructField("total_sale", MONEY),
    ]
)
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

# Raw lines of the register CSV exports, one row per delivered line.
CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

# Filter selections applied by report viewers; a NULL filter means "any".
SLICES_SCHEMA = T.StructType(
    [
        T.StructField("slice_id", T.LongType()),
        T.StructField("viewer", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("time_of_day", T.StringType()),
    ]
)
SLICE_FILTERS = ["year", "month_num", "category", "gender", "age_group", "time_of_day"]
