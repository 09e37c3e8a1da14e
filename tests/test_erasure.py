"""Erased customers leave no trace in any table, and all else stays as it was."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import ingest
from tillroll.plans import erasure
from tillroll.schema import CSV_LINES_SCHEMA, SALES_COLUMNS

T1, T2 = dt.datetime(2023, 1, 2), dt.datetime(2023, 2, 1)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_lines_of_erased_customers(spark):
    # Made-up export lines for the test.
    given = {
        '1,2022-01-01,10:00:00, 7 ,Female,30,"Home, ""Garden""",2,10.50,3.00,21.00\r': '1,2022-01-01,10:00:00,,,,"Home, ""Garden""",2,10.50,3.00,21.00\r',
        '2,2022-01-01,10:00:00,"7",Female,30,Beauty,,,,5.00': "2,2022-01-01,10:00:00,,,,Beauty,,,,5.00",
        "3,2022-02-30,10:00:00,7,Female,30,Beauty,1,5.00,1.00,5.00": None,
        "4,2022-01-01,10:00:00,7": None,
        "5,2022-01-01,10:00:00,77,Male,7,Beauty,7,7.00,7.00,7.00": "5,2022-01-01,10:00:00,77,Male,7,Beauty,7,7.00,7.00,7.00",
        "7,2022-01-01,10:00:00,x7,Male,7": "7,2022-01-01,10:00:00,x7,Male,7",
        "": "",
    }
    lines = [(f"{t:%m}.csv", i, t, line) for t in (T1, T2) for i, line in enumerate(given, 2)]
    erased = spark.createDataFrame([(7,), (7,), (None,), (12345,)], "customer_id bigint")
    left = erasure.erase_from_lines(spark.createDataFrame(lines, CSV_LINES_SCHEMA), erased)
    assert rows(left) == Counter((*row[:3], given[row[3]]) for row in lines if given[row[3]] is not None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_without_inactive_customers(spark, scratch_dir, scale):
    sales, lines = jobs.raw_sales(spark, data_dir(scale)), jobs.csv_lines(spark, data_dir(scale))
    last = {}
    for table in (sales, ingest.ingest_sales_csv(lines)):
        for r in table.select("customer_id", "sale_date").collect():
            if r["customer_id"] is not None and r["sale_date"]:
                last[r["customer_id"]] = max(last.get(r["customer_id"], r["sale_date"]), r["sale_date"])
    erased = {customer for customer, day in last.items() if day < erasure.INACTIVE_SINCE}
    assert erased

    kept = erasure.erase_customer_data(sales, lines, f"{scratch_dir}/first")
    place = [SALES_COLUMNS.index(c) for c in erasure.PERSONAL]
    hidden = lambda row: tuple(None if i in place and row[place[0]] in erased else v for i, v in enumerate(row))
    assert rows(kept) == Counter(hidden(tuple(r)) for r in sales.collect())

    read = lambda name: spark.read.parquet(f"{scratch_dir}/first/{name}/current")
    merged = ingest.merge_sales_corrections(kept, ingest.accepted_with_arrival(read("export_lines")))
    for table in (merged, read("reports/clean_sales"), read("reports/customer_summary"), read("reports/rfm_segments")):
        assert not erased & {r[0] for r in table.select("customer_id").distinct().collect()}
    parts = (r["line"].split(",") for r in read("quarantine").collect())
    assert not {str(i) for i in erased} & {p[3].strip(' "') for p in parts if len(p) > 3}

    again = erasure.erase_customer_data(kept, read("export_lines"), f"{scratch_dir}/second", sorted(erased))
    assert rows(again) == rows(kept)
    assert rows(spark.read.parquet(f"{scratch_dir}/second/export_lines/current")) == rows(read("export_lines"))
