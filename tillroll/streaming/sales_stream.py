"""Continuous loading of register CSV export lines with Structured Streaming.

Export lines land as Parquet files (schema `CSV_LINES_SCHEMA`) in a landing folder, in arrival
order. One streaming query reads them and, per micro-batch (`foreachBatch`):

1. keeps only the first delivery of each export file, using a registry of deliveries already
   loaded, so a file delivered again later adds nothing, across restarts too;
2. counts each (file, line number) once, also when copies fall in different batches;
3. parses and validates the lines and appends accepted rows to the table `sales` and rejected lines to
   `quarantine`, in a folder per batch;
4. folds the batch into the state tables of the requested reports and writes each report anew, to be read at
   `reports/<name>/current`.

Every output of batch `b` goes to folders of its own (named after `b` and a fresh attempt id), and
a marker file `commits/b` naming the attempt is written last. Readers use committed attempts only.
A batch that Structured Streaming replays after a failure finds its marker and does nothing if it
had finished, or writes a new attempt if it had not; the checkpoint makes a restart continue after
the last committed batch. No row is lost or counted twice, and nothing is overwritten or deleted.

Report states hold additive partials at the finest grain a report needs (for instance one row per
category and customer), so exact distinct counts and global quintiles are recomputed from the
whole state, never summed over batches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import measures as M
from tillroll.operators import cleaning, customers, reports
from tillroll.operators.ingest import ingest_sales_csv, parse_lines, quarantine_bad_csv_lines
from tillroll.schema import CSV_LINES_SCHEMA, SALES_COLUMNS
from tillroll.sources import versioned

REPORTS = ("monthly_revenue", "category_performance", "executive_kpis", "rfm_segments")


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


# --- state per report ----------------------------------------------------------------------------

_GRAINS = {
    "monthly_revenue": ["year_month"],
    "category_performance": ["category", "customer_id"],
    "executive_kpis": ["customer_id", "year_month"],
    "rfm_segments": ["customer_id", "gender"],
}


def _partials(rows: DataFrame, report: str) -> DataFrame:
    """Additive partial aggregates of clean rows at the report's grain."""
    extra = []
    if report == "category_performance":
        extra = [F.sum("price_per_unit").alias("_price_sum"), F.count("price_per_unit").alias("_price_n")]
    if report == "executive_kpis":
        extra = [F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last")]
    if report == "rfm_segments":
        extra = [
            F.max("sale_date").alias("_last"),
            F.max("age").alias("_max_age"),
            F.sum("age").alias("_age_sum"),
            F.count("age").alias("_age_n"),
            F.count_if(F.col("age").isNull()).alias("_no_age"),
            F.max("age_group").alias("_age_group"),
        ]
    return rows.groupBy(*_GRAINS[report]).agg(*M.partial_measures(), *extra)


def _merge(old: DataFrame | None, new: DataFrame, report: str) -> DataFrame:
    """Combine a state with a batch's partials at the same grain."""
    both = new if old is None else old.unionByName(new)
    extra = []
    if report == "category_performance":
        extra = [F.sum("_price_sum").alias("_price_sum"), F.sum("_price_n").alias("_price_n")]
    if report == "executive_kpis":
        extra = [F.min("_first").alias("_first"), F.max("_last").alias("_last")]
    if report == "rfm_segments":
        extra = [
            F.max("_last").alias("_last"),
            F.max("_max_age").alias("_max_age"),
            F.sum("_age_sum").alias("_age_sum"),
            F.sum("_age_n").alias("_age_n"),
            F.sum("_no_age").alias("_no_age"),
            F.max("_age_group").alias("_age_group"),
        ]
    return both.groupBy(*_GRAINS[report]).agg(*M.merge_partials(), *extra)


def report_from_state(state: DataFrame, report: str, as_of: dt.date | str = customers.DEFAULT_AS_OF) -> DataFrame:
    """The finished report computed from its whole state."""
    spark = state.sparkSession
    if report == "monthly_revenue":
        return state.select(
            "year_month", M.finish("REV").alias("revenue"), M.finish("TXN").alias("transactions")
        ).orderBy(F.col("year_month").asc_nulls_last())
    if report == "category_performance":
        grouped = state.groupBy("category").agg(
            *M.merge_partials(),
            F.count("customer_id").alias("unique_customers"),
            F.sum("_price_sum").alias("_price_sum"),
            F.sum("_price_n").alias("_price_n"),
        )
        whole = F.sum("_rev").over(Window.partitionBy())
        return grouped.select(
            "category",
            M.finish("TXN").alias("total_transactions"),
            "unique_customers",
            M.finish("REV").alias("total_revenue"),
            M.finish("PROFIT").alias("total_profit"),
            M.finish("MARGIN").alias("avg_margin_pct"),
            M.finish("AOV").alias("avg_order_value"),
            M.finish("UNITS").alias("units_sold"),
            M.mean_of(F.col("_price_sum"), F.col("_price_n")).alias("avg_price_per_unit"),
            M.percent(F.col("_rev"), whole).alias("revenue_share_pct"),
        )
    if report == "executive_kpis":
        totals = state.agg(
            *M.merge_partials(),
            F.count_distinct("customer_id").alias("total_customers"),
            F.min("_first").alias("data_start_date"),
            F.max("_last").alias("data_end_date"),
            F.count_distinct("year_month").alias("months_of_data"),
        )
        return totals.select(
            M.finish("TXN").alias("total_transactions"),
            "total_customers",
            M.finish("REV").alias("total_revenue"),
            M.finish("PROFIT").alias("total_gross_profit"),
            M.finish("MARGIN").alias("avg_profit_margin_pct"),
            M.finish("AOV").alias("avg_order_value"),
            M.finish("UNITS").alias("total_units_sold"),
            "data_start_date",
            "data_end_date",
            "months_of_data",
        ).select("*", *reports.kpi_ratios())
    if report == "rfm_segments":
        means = state.groupBy("gender").agg(
            F.sum("_age_sum").alias("_s"), F.sum("_age_n").alias("_n")
        )
        means = means.select(F.col("gender").alias("_g"), cleaning._round_half_away("_s", "_n").alias("_mean"))
        # One row per gender text: small, and its size is checked like the batch cleaning does.
        rows = means.limit(cleaning.MAX_BROADCAST_GENDERS + 1).collect()
        right = means
        if len(rows) <= cleaning.MAX_BROADCAST_GENDERS:
            right = F.broadcast(spark.createDataFrame([tuple(r) for r in rows], "_g string, _mean int"))
        joined = state.join(right, state["gender"].eqNullSafe(right["_g"]), "left")
        imputed = F.when(F.col("_no_age") > 0, F.col("_mean"))
        rfm = joined.select(
            "customer_id",
            "gender",
            F.greatest(F.col("_max_age"), imputed).cast("int").alias("age"),
            F.col("_age_group").alias("age_group"),
            F.datediff(F.lit(str(as_of)).cast("date"), F.col("_last")).alias("recency_days"),
            M.finish("TXN").alias("frequency"),
            M.finish("REV").alias("monetary"),
        )
        return customers.rfm_segments(customers.rfm_scores(rfm))
    raise ValueError(report)


# --- the batch step ----------------------------------------------------------------------------


class SalesStream:
    """Configuration and batch step of the export-line stream."""

    def __init__(
        self, landing_dir: str, state_dir: str, reports: tuple[str, ...] = (), as_of: dt.date | str = customers.DEFAULT_AS_OF
    ):
        unknown = set(reports) - set(REPORTS)
        if unknown:
            raise ValueError(f"unknown reports {sorted(unknown)}")
        self.landing_dir = landing_dir
        self.state_dir = state_dir.rstrip("/")
        self.reports = tuple(reports)
        self.as_of = as_of
        self._known: dict[str, str] = {}

    # --- committed outputs -----------------------------------------------------------------

    def _commits(self, spark: SparkSession) -> dict[str, str]:
        """Batch name to committed attempt folder name."""
        self._known = versioned.list_markers(spark, f"{self.state_dir}/commits", self._known)
        return self._known

    def _attempts(self, spark: SparkSession, kind: str, before: int | None = None) -> list[str]:
        commits = self._commits(spark)
        names = sorted(b for b in commits if before is None or b < _batch_name(before))
        paths = [f"{self.state_dir}/{kind}/{commits[b]}" for b in names]
        return [p for p in paths if versioned.exists(spark, p)]

    def _read(self, spark: SparkSession, kind: str, before: int | None = None) -> DataFrame | None:
        paths = self._attempts(spark, kind, before)
        return spark.read.parquet(*paths) if paths else None

    def _state(self, spark: SparkSession, report: str, before: int | None = None) -> DataFrame | None:
        paths = self._attempts(spark, f"state/{report}", before)
        return spark.read.parquet(paths[-1]) if paths else None

    # --- the batch step --------------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{self.state_dir}/commits/{_batch_name(batch_id)}"
        if versioned.read_marker(spark, marker) is not None:
            return  # this batch finished before a restart; its outputs are committed
        attempt = f"b{_batch_name(batch_id)}-{uuid.uuid4().hex[:8]}"
        batch = batch.select([F.col(f.name).cast(f.dataType) for f in CSV_LINES_SCHEMA.fields])
        registry = self._read(spark, "registry", batch_id)
        firsts = batch.groupBy("file_name").agg(F.min("arrived_at").alias("_batch_first"))
        if registry is not None:
            known = registry.groupBy("file_name").agg(F.min("arrived_at").alias("_known"))
            firsts = firsts.join(known, "file_name", "left").select(
                "file_name", F.coalesce("_known", "_batch_first").alias("_first")
            )
        else:
            firsts = firsts.select("file_name", F.col("_batch_first").alias("_first"))
        # Keyed on (file, arrival) rather than the file alone, so a large file is not one task.
        on_first = (batch["file_name"] == firsts["file_name"]) & (batch["arrived_at"] == firsts["_first"])
        counted = (
            batch.join(firsts, on_first, "left_semi")
            .groupBy("file_name", "line_no")
            .agg(F.min("arrived_at").alias("arrived_at"), F.min("line").alias("line"))
        )
        tables = [self._read(spark, kind, batch_id) for kind in ("sales", "quarantine")]
        if registry is not None and all(table is not None for table in tables):
            # Only files that continue an earlier delivery can repeat an already counted line.
            continuing = firsts.join(registry.select("file_name").distinct(), "file_name", "left_semi")
            seen = tables[0].select("file_name", "line_no").unionByName(tables[1].select("file_name", "line_no"))
            keys = seen.join(continuing, "file_name", "left_semi")
            counted = counted.join(keys, ["file_name", "line_no"], "left_anti")
        parsed = versioned.stage_batch(parse_lines(counted), self.state_dir)
        accepted = parsed.where(F.col("status") == "accepted").select("file_name", "line_no", *SALES_COLUMNS)
        accepted.write.mode("errorifexists").parquet(f"{self.state_dir}/sales/{attempt}")
        rejected = parsed.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")
        rejected.write.mode("errorifexists").parquet(f"{self.state_dir}/quarantine/{attempt}")
        firsts.select("file_name", F.col("_first").alias("arrived_at")).write.mode("errorifexists").parquet(
            f"{self.state_dir}/registry/{attempt}"
        )
        if self.reports:
            # Raw ages are kept in the state; missing ages are imputed from the whole state when read.
            clean_rows = cleaning.clean_without_ages(accepted.select(*SALES_COLUMNS))
            for report in self.reports:
                old = self._state(spark, report, batch_id)
                merged = _merge(old, _partials(clean_rows, report), report)
                state = f"{self.state_dir}/state/{report}/{attempt}"
                merged.write.mode("errorifexists").parquet(state)
                finished = report_from_state(spark.read.parquet(state), report, self.as_of)
                versioned.write_version(finished, f"{self.state_dir}/reports/{report}")
        versioned.write_marker(spark, marker, attempt)

    # --- running -------------------------------------------------------------------------

    def start(self, spark: SparkSession, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
        """Start the stream; with `available_now` it processes what has landed and stops."""
        source = (
            spark.readStream.schema(CSV_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(self.landing_dir)
        )
        writer = source.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self, spark: SparkSession, files_per_batch: int = 1) -> None:
        query = self.start(spark, files_per_batch)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

    # --- results -------------------------------------------------------------------------

    def loaded_sales(self, spark: SparkSession) -> DataFrame:
        """Accepted typed rows of all committed batches."""
        rows = self._read(spark, "sales")
        return ingest_sales_csv(spark.createDataFrame([], CSV_LINES_SCHEMA)) if rows is None else rows

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Rejected lines of all committed batches, with the reason."""
        rows = self._read(spark, "quarantine")
        return quarantine_bad_csv_lines(spark.createDataFrame([], CSV_LINES_SCHEMA)) if rows is None else rows

    def report(self, spark: SparkSession, report: str) -> DataFrame:
        """The report as the last batch has written it."""
        found = versioned.read_current(spark, f"{self.state_dir}/reports/{report}")
        if found is None:
            raise RuntimeError(f"{report} has not been written yet")
        return found
