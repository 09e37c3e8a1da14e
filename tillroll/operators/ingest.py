"""Parsing and validation of the raw lines of register CSV exports.

Only the earliest delivery of each export file counts, and a line number counts once within it.
Line 1 of a file is its header. Lines are split and validated with JVM-side string functions
(regular expressions and safe casts) on fixed field positions, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.schema import SALES_COLUMNS, SALES_SCHEMA
from tillroll.session import work_root

# Replaced sale numbers go to every task when there are at most this many.
MAX_BROADCAST_NUMBERS = 4_000_000

# A field and the comma before it: wrapped in double quotes up to the next comma or the end, or plain.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
# These end in \z, since $ also matches before a final line break.
INTEGER = r"^[+-]?[0-9]+\z"
MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

EXPORT_NAME = r"(?s)^pos_export/([0-9]{4})/([0-9]{2})/([0-9]{2})/(reg[0-9]{2})_.*\.csv\z"

_KIND = {
    "transactions_id": "bigint",
    "customer_id": "bigint",
    "age": "int",
    "quantiy": "int",
    "sale_date": "date",
    "sale_time": "time",
    "gender": "text",
    "category": "text",
    "price_per_unit": "money",
    "cogs": "money",
    "total_sale": "money",
}


def counted_lines(lines: DataFrame) -> DataFrame:
    """The lines that count: the earliest delivery of each file, each line number once.

    Nothing is shuffled by file name alone, so one very large export file never lands in a
    single task: the first arrival per file is pre-aggregated map-side (one row per file), the
    lines of that delivery are kept by a semi join on (file, arrival) that adaptive execution
    broadcasts when the file table is small and splits when a file is skewed, and repeats are
    removed by a grouping on (file, line number), which spreads a large file over many tasks.
    """
    firsts = lines.groupBy(F.col("file_name").alias("_file")).agg(F.min("arrived_at").alias("_first"))
    first_delivery = lines.join(
        firsts,
        (lines["file_name"] == firsts["_file"]) & (lines["arrived_at"] == firsts["_first"]),
        "left_semi",
    )
    return first_delivery.groupBy("file_name", "line_no").agg(
        F.min("arrived_at").alias("arrived_at"), F.min("line").alias("line")
    )


def _unquoted_or_null(x: Column) -> Column:
    """A field without its surrounding double quotes (doubled quotes inside become one); NULL if empty."""
    inner = F.regexp_replace(x.substr(F.lit(2), F.length(x) - 2), '""', '"')
    return F.nullif(F.when(x.rlike(r'(?s)^".*"\z'), inner).otherwise(x), F.lit(""))


def _fails(value: Column, kind: str) -> Column:
    """True when a non-empty field does not parse as its kind (spaces around numbers allowed)."""
    t = F.trim(value)
    if kind == "bigint":
        parses = t.rlike(INTEGER) & t.try_cast("bigint").isNotNull()
    elif kind == "int":
        parses = t.rlike(INTEGER) & t.try_cast("int").isNotNull()
    elif kind == "money":
        parses = t.rlike(MONEY) & t.try_cast("decimal(18,2)").isNotNull()
    elif kind == "date":
        parses = value.rlike(DATE) & value.try_cast("date").isNotNull()
    elif kind == "time":
        parses = value.rlike(TIME)
    else:
        return F.lit(False)
    return value.isNotNull() & ~parses


def _typed(value: Column, kind: str) -> Column:
    if kind in ("bigint", "int"):
        return F.trim(value).try_cast(kind)
    if kind == "money":
        return F.trim(value).try_cast("decimal(18,2)")
    if kind == "date":
        return value.try_cast("date")
    return value


def split_fields(text: Column) -> Column:
    """The fields of a CSV line: split on commas outside fields wrapped in double quotes.

    A quote inside an unwrapped field is an ordinary character. A line without a double quote is
    split on every comma, which is what the quote-aware pattern does there too; only lines holding
    quotes pay for the pattern.
    """
    return F.when(
        F.instr(text, '"') > 0, F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1)
    ).otherwise(F.split(text, ",", -1))


def integer_field(fields: Column, name: str) -> Column:
    """The value of a bigint column in a line's split fields, whatever else the line holds; NULL if it doesn't parse."""
    value = _unquoted_or_null(F.get(fields, SALES_COLUMNS.index(name)))
    return F.when(~_fails(value, "bigint"), _typed(value, "bigint"))


def is_header(line: Column) -> Column:
    """True for a line that names the sales table's columns in order, a byte-order mark in front allowed."""
    text = F.regexp_replace(line, r"^\x{FEFF}|\r\z", "")
    return F.transform(split_fields(text), _unquoted_or_null) == F.array(*map(F.lit, SALES_COLUMNS))


def parse_lines(counted: DataFrame) -> DataFrame:
    """Classify each counted line and type its fields.

    Adds `status` ('header', 'blank', 'accepted' or 'rejected'), `reason` for rejected lines
    ('field_count' or 'bad_<column>' for the first field, in header order, that does not parse)
    and the 11 typed sales columns (NULL unless accepted). Each line is split once; the 11
    fields are then cleaned and checked by one expression each, all inside generated code.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    stage = counted.select(
        "file_name", "line_no", "arrived_at", "line", text.alias("_text"), split_fields(text).alias("_raw")
    )
    # Fields past the end of a short line are NULL; such lines are rejected on their field count.
    vals = [_unquoted_or_null(F.get(F.col("_raw"), i)).alias(f"_v{i}") for i in range(len(SALES_COLUMNS))]
    stage = stage.select(
        "file_name", "line_no", "arrived_at", "line", "_text", F.size("_raw").alias("_n"), *vals
    )
    first_bad = F.coalesce(
        *[F.when(_fails(F.col(f"_v{i}"), _KIND[n]), F.lit(f"bad_{n}")) for i, n in enumerate(SALES_COLUMNS)]
    )
    reason = F.when(F.col("_n") != len(SALES_COLUMNS), F.lit("field_count")).otherwise(first_bad)
    status = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("_text") == "", F.lit("blank"))
        .when(reason.isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    stage = stage.select("*", status.alias("status"), reason.alias("_reason"))
    accepted = F.col("status") == "accepted"
    parsed = F.struct(
        F.col("status"),
        F.when(F.col("status") == "rejected", F.col("_reason")).alias("reason"),
        *[
            F.when(accepted, _typed(F.col(f"_v{i}"), _KIND[f.name])).cast(f.dataType).alias(f.name)
            for i, f in enumerate(SALES_SCHEMA.fields)
        ],
    )
    # The result leaves as the single row of a generator: a filter on its columns (say, on the
    # status) then stays above the parse instead of being rewritten into a copy of it, so every
    # line is split and checked once.
    return stage.select("file_name", "line_no", "arrived_at", "line", F.inline(F.array(parsed)))


def accepted_with_arrival(lines: DataFrame) -> DataFrame:
    """Accepted typed rows with the arrival time of their counted delivery."""
    parsed = parse_lines(counted_lines(lines))
    return parsed.where(F.col("status") == "accepted").select(
        "file_name", "line_no", "arrived_at", *SALES_COLUMNS
    )


def ingest_sales_csv(lines: DataFrame) -> DataFrame:
    """Typed sales rows of the accepted lines, keyed by file_name and line_no."""
    parsed = parse_lines(counted_lines(lines))
    return parsed.where(F.col("status") == "accepted").select("file_name", "line_no", *SALES_COLUMNS)


def quarantine_bad_csv_lines(lines: DataFrame) -> DataFrame:
    """Every counted, non-blank data line that fails validation, with the first reason."""
    parsed = parse_lines(counted_lines(lines))
    return parsed.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")


def csv_reject_reasons(lines: DataFrame) -> DataFrame:
    """Rejected lines and files per failure reason."""
    return (
        quarantine_bad_csv_lines(lines)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"))
        .orderBy(F.col("lines").desc(), "reason")
    )


def csv_load_audit(lines: DataFrame) -> DataFrame:
    """Per export file: deliveries, lines delivered and the fate of its counted lines."""
    delivered = lines.groupBy("file_name").agg(
        F.count_distinct("arrived_at").alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("lines_delivered"),
    )
    parsed = parse_lines(counted_lines(lines))
    fates = parsed.groupBy("file_name").agg(
        F.count_if(F.col("status") != "header").alias("data_lines"),
        F.count_if(F.col("status") == "blank").alias("blank_lines"),
        F.count_if(F.col("status") == "accepted").alias("accepted_lines"),
        F.count_if(F.col("status") == "rejected").alias("rejected_lines"),
    )
    out = delivered.join(fates, "file_name", "left")
    return out.select(
        "file_name",
        "deliveries",
        "first_arrived_at",
        "lines_delivered",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("data_lines", "blank_lines", "accepted_lines", "rejected_lines")
        ],
    )


def register_daily_health(audit: DataFrame) -> DataFrame:
    """Per register and export day: files, lines, share rejected and the latest arrival, from `csv_load_audit`.

    Register and day come from names like `pos_export/2023/05/01/reg07_x.csv`; other files form one NULL group.
    """
    part = lambda i: F.regexp_extract("file_name", EXPORT_NAME, i)
    date = F.concat_ws("-", part(1), part(2), part(3)).try_cast("date")
    files = audit.select("*", date.alias("export_date"), F.when(date.isNotNull(), part(4)).alias("register"))
    arrived = F.col("first_arrived_at")
    days = F.datediff(F.to_date(arrived), F.col("export_date")).cast("bigint")
    lag = days * 1440 + F.hour(arrived) * 60 + F.minute(arrived)
    checked = F.sum("accepted_lines") + F.sum("rejected_lines")
    return files.groupBy("register", "export_date").agg(
        F.count("*").alias("files"),
        *[F.sum(c).alias(c) for c in ("lines_delivered", "accepted_lines", "rejected_lines")],
        M.percent(F.sum("rejected_lines"), checked).alias("rejected_pct"),
        F.max(lag).alias("arrival_lag_minutes"),
    )


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Accepted lines and revenue by days between the sale and the arrival of its file."""
    parsed = parse_lines(counted_lines(lines))
    accepted = parsed.where((F.col("status") == "accepted") & F.col("sale_date").isNotNull())
    lag = F.datediff(F.to_date("arrived_at"), F.col("sale_date")).alias("lag_days")
    return (
        accepted.groupBy(lag)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_sale").cast(M.TOTAL).alias("revenue"))
        .orderBy("lag_days")
    )


def replaced_numbers(stored: DataFrame, incoming: DataFrame) -> tuple[DataFrame, bool]:
    """The sale numbers that both have, and whether they are few enough to go to every task.

    Corrections are rare beside the stored sales. To find them only the numbers are shuffled, so that the whole rows
    can stay where they are.
    """
    work_root(stored.sparkSession)  # checkpoints go to the session's shared folder
    numbers = incoming.where(F.col("transactions_id").isNotNull()).select(F.col("transactions_id").alias("_id")).distinct()
    found = stored.select("transactions_id").join(numbers, F.col("transactions_id") == F.col("_id"), "left_semi")
    found = found.select(F.col("transactions_id").alias("_id")).distinct().checkpoint()
    few = found.count() <= MAX_BROADCAST_NUMBERS
    return (F.broadcast(found) if few else found), few


def kept_after_merge(stored: DataFrame, numbers: DataFrame) -> DataFrame:
    """Stored rows whose number is not among the replaced `numbers`."""
    return stored.join(numbers, stored["transactions_id"] == numbers["_id"], "left_anti").select(*SALES_COLUMNS)


def latest_sales(incoming: DataFrame) -> DataFrame:
    """Per sale number its latest incoming row (then the greatest file name, then line number); all rows without one."""
    keyed = incoming.where(F.col("transactions_id").isNotNull())
    order = F.struct("arrived_at", "file_name", "line_no", *SALES_COLUMNS)
    winners = keyed.groupBy("transactions_id").agg(F.max(order).alias("_w")).select(
        *[F.col(f"_w.{c}").alias(c) for c in SALES_COLUMNS]
    )
    return winners.unionByName(incoming.where(F.col("transactions_id").isNull()).select(*SALES_COLUMNS))


def merge_sales_corrections(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert parsed CSV sales into the stored table by sale number.

    `incoming` holds ingested rows with their `arrived_at`, `file_name` and `line_no`. Among
    incoming rows sharing a sale number the latest arrival wins (then the greatest file name,
    then line number). Stored rows whose number is replaced disappear, repeats included;
    incoming rows without a number are added as they are.
    """
    numbers, _ = replaced_numbers(stored, incoming)
    return kept_after_merge(stored, numbers).unionByName(latest_sales(incoming))
