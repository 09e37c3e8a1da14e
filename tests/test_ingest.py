"""CSV export parsing, quarantine, audit and merges on small made-up lines and the test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import cleaning, history, ingest, reports
from tillroll.plans import export, load
from tillroll.schema import CSV_LINES_SCHEMA, SALES_COLUMNS, SALES_SCHEMA

HEADER = ",".join(SALES_COLUMNS)
T1 = dt.datetime(2023, 1, 2, 1, 0, 0)
T2 = dt.datetime(2023, 2, 1, 1, 0, 0)

# Made-up export lines for the test: quoted commas, a carriage return, a blank line, a repeated
# line, a later redelivery, and bad fields of several kinds.
LINES = [
    ("a.csv", 1, T1, "﻿" + HEADER),
    ("a.csv", 2, T1, '1,2023-01-01,10:00:00,7,Female,30,"Home, Garden",2,  10.50 ,3.00,21.00'),
    ("a.csv", 3, T1, "2,2023-01-01,10:00:00,7,Female,,Beauty,,,,5.00\r"),
    ("a.csv", 4, T1, ""),
    ("a.csv", 5, T1, "3,2023-02-30,10:00:00,7,Female,30,Beauty,1,5.00,1.00,5.00"),
    ("a.csv", 6, T1, "4,2023-01-01,24:00:00,7,Female,30,Beauty,1,5.00,1.00,5.00"),
    ("a.csv", 7, T1, "5,2023-01-01,10:00:00,7,Female,30,Beauty,1,5.00,1.00,N/A"),
    ("a.csv", 8, T1, "6,2023-01-01,10:00:00,7,Female,30,Beauty,1,5.00"),
    ("a.csv", 9, T1, "7,2023-01-01,10:00:00,7,Female,30,Beauty,1,12O.50,1.00,5.00"),
    ("a.csv", 9, T1, "7,2023-01-01,10:00:00,7,Female,30,Beauty,1,12O.50,1.00,5.00"),
    ("a.csv", 2, T2, '1,2023-01-01,10:00:00,7,Female,30,"Home, Garden",2,  10.50 ,3.00,21.00'),
    ("b.csv", 1, T2, HEADER),
    ("b.csv", 2, T2, "1,2023-01-05,11:00:00,8,Male,40,Beauty,1,9.00,1.00,9.00"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, CSV_LINES_SCHEMA)


def test_accepted_rows(spark):
    rows = {(r["file_name"], r["line_no"]): r for r in ingest.ingest_sales_csv(_lines(spark)).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2)}
    first = rows[("a.csv", 2)]
    assert first["category"] == "Home, Garden" and first["price_per_unit"] == D("10.50")
    second = rows[("a.csv", 3)]
    assert second["age"] is None and second["quantiy"] is None and second["total_sale"] == D("5.00")


def test_quarantine_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in ingest.quarantine_bad_csv_lines(_lines(spark)).collect()}
    assert got == {5: "bad_sale_date", 6: "bad_sale_time", 7: "bad_total_sale", 8: "field_count", 9: "bad_price_per_unit"}


def test_audit_law(spark):
    audit = {r["file_name"]: r for r in ingest.csv_load_audit(_lines(spark)).collect()}
    a = audit["a.csv"]
    assert (a["deliveries"], a["lines_delivered"], a["data_lines"]) == (2, 11, 8)
    assert (a["blank_lines"], a["accepted_lines"], a["rejected_lines"]) == (1, 2, 5)
    for r in audit.values():
        assert r["data_lines"] == r["blank_lines"] + r["accepted_lines"] + r["rejected_lines"]


def test_merge_replaces_by_latest_arrival(spark):
    stored = spark.createDataFrame(
        [(1, dt.date(2022, 1, 1), "10:00:00", 9, "Male", 50, "Beauty", 1, D("1.00"), D("0.50"), D("1.00"))] * 2
        + [(9, dt.date(2022, 1, 1), "10:00:00", 9, "Male", 50, "Beauty", 1, D("1.00"), D("0.50"), D("1.00"))],
        SALES_SCHEMA,
    )
    merged = ingest.merge_sales_corrections(stored, ingest.accepted_with_arrival(_lines(spark))).collect()
    by_id = {}
    for r in merged:
        by_id.setdefault(r["transactions_id"], []).append(r)
    assert len(by_id[9]) == 1 and len(by_id[2]) == 1
    assert len(by_id[1]) == 1 and by_id[1][0]["customer_id"] == 8  # b.csv arrived later than a.csv


def test_merge_brute_force_on_tables(spark):
    tables = data_dir("odd")
    stored = jobs.raw_sales(spark, tables)
    incoming = ingest.accepted_with_arrival(jobs.csv_lines(spark, tables))
    merged = ingest.merge_sales_corrections(stored, incoming)
    inc = incoming.collect()
    winners = {}
    for r in inc:
        if r["transactions_id"] is None:
            continue
        key = (r["arrived_at"], r["file_name"], r["line_no"])
        if r["transactions_id"] not in winners or key > winners[r["transactions_id"]][0]:
            winners[r["transactions_id"]] = (key, tuple(r[c] for c in SALES_COLUMNS))
    expected = [tuple(r) for r in stored.collect() if r["transactions_id"] is None or r["transactions_id"] not in winners]
    expected += [w[1] for w in winners.values()]
    expected += [tuple(r[c] for c in SALES_COLUMNS) for r in inc if r["transactions_id"] is None]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in merged.collect())


def test_load_is_idempotent(spark, scratch_dir):
    lines = jobs.csv_lines(spark, data_dir("sf0.001"))
    first = load.load_sales_csv(lines, scratch_dir)
    assert first is not None
    assert load.load_sales_csv(lines, scratch_dir) is None  # every file is already loaded
    loaded = load.loaded_sales(spark, scratch_dir).drop("arrived_at")
    expected = ingest.ingest_sales_csv(lines)
    assert loaded.count() == expected.count() == loaded.join(expected, ["file_name", "line_no"]).count()


def test_reject_reasons_add_up(spark):
    lines = jobs.csv_lines(spark, data_dir("odd"))
    reasons = ingest.csv_reject_reasons(lines).agg(F.sum("lines")).first()[0]
    audit = ingest.csv_load_audit(lines).agg(F.sum("rejected_lines")).first()[0]
    assert reasons == audit


def test_incremental_report_equals_recompute(spark, scratch_dir):
    tables = data_dir("odd")
    stored = jobs.raw_sales(spark, tables)
    lines = jobs.csv_lines(spark, tables)
    got = export.incremental_monthly_sales(spark, stored, lines, f"{scratch_dir}/report", f"{scratch_dir}/sales")
    merged = ingest.merge_sales_corrections(stored, ingest.accepted_with_arrival(lines))
    expected = reports.monthly_sales(cleaning.clean_without_ages(merged))
    assert sorted(map(repr, got.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))


def test_stream_batch_replay_adds_nothing(spark, scratch_dir):
    from tillroll.streaming.sales_stream import SalesStream

    stream = SalesStream(f"{scratch_dir}/landing", f"{scratch_dir}/state", ("monthly_revenue",))
    batch = _lines(spark)
    stream.process(batch, 0)
    stream.process(batch, 0)  # a replay of a finished batch
    stream.process(batch, 1)  # the same files delivered again in a later batch
    loaded = stream.loaded_sales(spark)
    assert loaded.count() == ingest.ingest_sales_csv(batch).count() == 3
    revenue = stream.report(spark, "monthly_revenue").agg(F.sum("revenue")).first()[0]
    assert revenue == D("35.00")


def test_quotes_and_carriage_returns(spark):
    # Made-up lines: a stray quote, a wrapped field at either end, two carriage returns, one inside a field.
    good = "1,2023-01-01,10:00:00,7,{},30,Beauty,1,5.00,1.00,{}"
    texts = [
        good.format('TV 5" screen', "5.00"), good.format('"a,b"', "5.00"), good.format('"a ""b"", c"', '"5.00"'),
        good.format("x", "5.00\r"), good.format("x", "5.00\r\r"), good.format("x", "5.00").replace(":00,7", ":00\r,7"),
        ',,,,"' + "long, " * 20_000 + '",,,,,,5.00', good.format("x", "5.00") + "\n",
    ]
    lines = spark.createDataFrame([("f.csv", i + 2, T1, t) for i, t in enumerate(texts)], CSV_LINES_SCHEMA)
    rows = {r["line_no"] - 2: r for r in ingest.parse_lines(lines).collect()}
    assert [rows[i]["reason"] for i in range(8)] == [None] * 4 + ["bad_total_sale", "bad_sale_time", None, "bad_total_sale"]
    assert [rows[i]["gender"] for i in range(4)] == ['TV 5" screen', "a,b", 'a "b", c', "x"]
    assert rows[6]["gender"] == "long, " * 20_000


def test_late_arrivals(spark):
    found = [tuple(r) for r in ingest.late_arrival_profile(_lines(spark)).collect()]
    assert found == [(1, 2, D("26.00")), (27, 1, D("9.00"))]


def test_nightly_refresh_quarantines_rejected_lines(spark, scratch_dir):
    stored = spark.createDataFrame([], SALES_SCHEMA)
    for _ in range(2):
        written = export.refresh_reports_after_merge(stored, _lines(spark), f"{scratch_dir}/sales", f"{scratch_dir}/out")
        assert {r["report"]: r["rows"] for r in written.collect()}["clean_sales"] == 2
        rejected = spark.read.parquet(f"{scratch_dir}/sales_quarantine/current")
        assert rejected.count() == ingest.quarantine_bad_csv_lines(_lines(spark)).count() > 0


def _counted_brute_force(rows):
    """Earliest delivery per file, each line number once (least line text among its copies)."""
    first = {}
    for r in rows:
        if r["file_name"] not in first or r["arrived_at"] < first[r["file_name"]]:
            first[r["file_name"]] = r["arrived_at"]
    kept = {}
    for r in rows:
        if r["arrived_at"] == first[r["file_name"]]:
            key = (r["file_name"], r["line_no"])
            if key not in kept or r["line"] < kept[key]:
                kept[key] = r["line"]
    return sorted((f, n, first[f], line) for (f, n), line in kept.items())


def test_counted_lines_brute_force_on_tables(spark):
    for scale in ("odd", "sf0.01"):
        lines = jobs.csv_lines(spark, data_dir(scale))
        got = ingest.counted_lines(lines).select("file_name", "line_no", "arrived_at", "line")
        expected = _counted_brute_force(lines.collect())
        assert sorted(tuple(r) for r in got.collect()) == expected, scale


def test_counted_lines_spread_one_large_file(spark):
    # Made-up lines: one file holds most of the rows, with a redelivery and repeated line numbers.
    rows = [("big.csv", n, T1, f"line {n % 7}") for n in range(1, 3001)]
    rows += [("big.csv", n, T1, f"copy {n}") for n in range(1, 3001, 10)]
    rows += [("big.csv", n, T2, "later") for n in range(1, 4001, 3)]
    rows += [("small.csv", 1, T2, HEADER), ("small.csv", 2, T2, "x")]
    lines = spark.createDataFrame(rows, CSV_LINES_SCHEMA).repartition(8)
    got = ingest.counted_lines(lines).select("file_name", "line_no", "arrived_at", "line")
    assert sorted(tuple(r) for r in got.collect()) == _counted_brute_force(lines.collect())


def test_merges_leave_stored_rows_where_they_are(spark):
    stored = jobs.raw_sales(spark, data_dir("sf0.001"))
    incoming = ingest.accepted_with_arrival(jobs.csv_lines(spark, data_dir("sf0.001"))).localCheckpoint()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large for it
    try:
        merged, versions = ingest.merge_sales_corrections(stored, incoming), history.sales_history(stored, incoming)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (merged, versions)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plans[0]
    assert "BroadcastHashJoin" in plans[1]
