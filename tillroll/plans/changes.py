"""What a merge changes: the stored history of sales, and the report rows that differ afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import cleaning, history
from tillroll.operators.customers import DEFAULT_AS_OF
from tillroll.operators.ingest import accepted_with_arrival, kept_after_merge, latest_sales, replaced_numbers
from tillroll.plans.export import REPORT_NAMES, report_frames
from tillroll.schema import SALES_COLUMNS
from tillroll.sources import versioned

# The columns that identify a row of each report. The headline figures are a single row; clean sales have no key.
REPORT_KEYS = {
    "monthly_sales": ["year", "month_num"],
    "yoy_comparison": ["month_num"],
    "category_performance": ["category"],
    "category_monthly_trend": ["year_month", "category"],
    "customer_summary": ["customer_id", "gender"],
    "gender_analysis": ["gender", "category"],
    "age_analysis": ["age_group", "category"],
    "time_of_day_analysis": ["hour_of_day", "day_num"],
    "quarterly_performance": ["year", "quarter"],
    "profitability_heatmap": ["year", "month_num", "category"],
    "rfm_raw": ["customer_id", "gender"],
    "rfm_scores": ["customer_id", "gender"],
    "rfm_segments": ["customer_id", "gender"],
    "transaction_distribution": ["transaction_tier", "category", "gender"],
    "executive_kpis": [],
}


def sale_versions(stored: DataFrame, lines: DataFrame, work_root: str) -> DataFrame:
    """Every version of every sale. Only the parsed lines are written; what reads a few columns needs no copy of all."""
    return history.sales_history(stored, versioned.stage_batch(accepted_with_arrival(lines), work_root))


def store_sales_history(stored: DataFrame, lines: DataFrame, table_root: str) -> DataFrame:
    """Write the history of all sales as the table's current copy and return it read back."""
    path = versioned.write_version(sale_versions(stored, lines, table_root), table_root)
    return stored.sparkSession.read.parquet(path)


def changed_rows(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows of `new` that `old` lacks ('added') or has otherwise ('changed'), and rows of `old` that are gone ('removed').

    Rows are matched by `key`, NULL matching NULL; each key occurs once a side. `copies` is 1 for every row.
    """
    row = F.struct(*new.columns)
    sides = old.select(*key, row.alias("_old"), F.lit(None).cast(new.select(row.alias("r")).schema["r"].dataType).alias("_new"))
    sides = sides.unionByName(new.select(*key, F.lit(None).cast(sides.schema["_old"].dataType).alias("_old"), row.alias("_new")))
    matched = sides.groupBy(*key).agg(*(F.first(side, ignorenulls=True).alias(side) for side in ("_old", "_new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return (
        matched.where(~F.col("_old").eqNullSafe(F.col("_new")))
        .select(change.alias("change"), F.lit(1).cast("bigint").alias("copies"), F.coalesce("_new", "_old").alias("_row"))
        .select("change", "copies", "_row.*")
    )


def changed_copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that occur more often in `new` ('added') or in `old` ('removed'), with the number of `copies` between them."""
    count = lambda df, sign: df.groupBy(*df.columns).agg((sign * F.count("*")).alias("_n"))
    more = count(old, -1).unionByName(count(new, 1)).groupBy(*new.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed")
    return more.select(change.alias("change"), F.abs("_n").alias("copies"), *new.columns)


def clean_sides(stored: DataFrame, kept: DataFrame, latest: DataFrame, numbers: DataFrame, old_means, new_means):
    """The clean rows that a merge can change, as they were before it and as they are after it.

    Those are the replaced and the new sales. Of the `kept` ones only missing ages can change, where the mean age that
    fills them did. All other clean rows are the same on both sides, so there is no need to compare them.
    """
    replaced = stored.join(numbers, stored["transactions_id"] == numbers["_id"], "left_semi").select(*SALES_COLUMNS)
    before, after = (m.select(F.col("_g").alias(f"_g{i}"), F.col("_mean").alias(f"_mean{i}")) for i, (m, _) in enumerate((old_means, new_means)))
    moved = before.join(after, F.col("_g0").eqNullSafe(F.col("_g1"))).where(~F.col("_mean0").eqNullSafe(F.col("_mean1")))
    refilled = kept.where("age IS NULL").join(moved, F.col("gender").eqNullSafe(F.col("_g0")), "left_semi")
    sides = (replaced, old_means), (latest, new_means)
    return tuple(cleaning.clean_sales(sales.unionByName(refilled), means) for sales, means in sides)


def report_changes_after_merge(stored: DataFrame, lines: DataFrame, out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge CSV sales, write the report rows that this adds, changes or removes, and count them per report.

    A dashboard that holds the old reports takes the rows of `<out_dir>/<report>/current`: it drops those marked
    'removed', replaces those marked 'changed' by key and adds the others. `stored` itself stays as it is.
    """
    spark, out = stored.sparkSession, out_dir.rstrip("/")
    incoming = versioned.stage_batch(accepted_with_arrival(lines), f"{out}/_work")
    numbers, _ = replaced_numbers(stored, incoming)
    kept, latest = kept_after_merge(stored, numbers), versioned.stage_batch(latest_sales(incoming), f"{out}/_work")
    merged = kept.unionByName(latest)
    means = [cleaning.means_for_join(sales) for sales in (stored, merged)]
    # Both clean tables are written once, since every report reads them.
    old, new = (
        versioned.stage_batch(cleaning.clean_sales(sales, m), f"{out}/_work") for sales, m in zip((stored, merged), means)
    )
    old_reports, new_reports = report_frames(old, as_of), report_frames(new, as_of)
    counts = []
    for name in REPORT_NAMES:
        if name == "clean_sales":
            changes = changed_copies(*clean_sides(stored, kept, latest, numbers, *means))
        else:
            changes = changed_rows(old_reports[name], new_reports[name], REPORT_KEYS[name])
        written = spark.read.parquet(versioned.write_version(changes, f"{out}/{name}"))
        number = lambda change: F.coalesce(F.sum(F.when(F.col("change") == change, F.col("copies"))), F.lit(0))
        counts.append((name, *written.agg(*map(number, ("added", "changed", "removed"))).first()))
    return spark.createDataFrame(counts, "report string, added bigint, changed bigint, removed bigint")
