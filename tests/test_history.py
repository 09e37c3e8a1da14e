"""The history of sales reproduces every past state of the merged table, and the revenue known then."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import history, ingest
from tillroll.schema import SALES_COLUMNS


def sales(df):
    return Counter(tuple(r) for r in df.select(*SALES_COLUMNS).collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


def test_history_holds_every_past_merge(spark, tables):
    versions = jobs.sales_history(spark, tables)
    stored, lines = jobs.raw_sales(spark, tables), jobs.csv_lines(spark, tables)
    assert versions.count() == stored.count() + ingest.ingest_sales_csv(lines).count()
    incoming = ingest.accepted_with_arrival(lines)
    assert sales(versions.where("valid_to IS NULL")) == sales(ingest.merge_sales_corrections(stored, incoming))
    arrivals = sorted(r[0] for r in lines.select("arrived_at").distinct().collect())
    for time in (arrivals[0], arrivals[len(arrivals) // 2]):
        at = f"timestamp_ntz'{time}'"
        held = versions.where(f"(valid_from IS NULL OR valid_from <= {at}) AND (valid_to IS NULL OR valid_to > {at})")
        then = ingest.merge_sales_corrections(stored, ingest.accepted_with_arrival(lines.where(f"arrived_at <= {at}")))
        assert sales(held) == sales(then)


def test_restatements_equal_a_count_per_date(spark, tables):
    versions = jobs.sales_history(spark, tables)
    dates = [dt.date(2023, 6, 1), dt.date(2022, 3, 1), dt.date(2024, 6, 1), dt.date(2022, 3, 1), dt.date(2021, 1, 1)]
    expected = defaultdict(lambda: defaultdict(int))
    for r in versions.where("total_sale IS NOT NULL AND sale_date IS NOT NULL").collect():
        for date in set(dates):
            start = dt.datetime.combine(date, dt.time())
            began = r["valid_from"] is None or r["valid_from"] < start
            if began and (r["valid_to"] is None or r["valid_to"] >= start) and r["sale_date"] < date:
                expected[date][f"{r['sale_date']:%Y-%m}"] += r["total_sale"]
    found = history.revenue_restatements(versions, dates).collect()
    assert len(found) == sum(map(len, expected.values()))
    order = sorted(set(dates))
    for r in found:
        assert r["revenue"] == expected[r["known_at"]][r["year_month"]]
        place = order.index(r["known_at"])
        before = expected[order[place - 1]].get(r["year_month"]) if place else None
        assert r["previous_revenue"] == before
        assert r["restated"] == (None if before is None else r["revenue"] - before)


def test_restatements_read_the_sales_without_storing_their_history(spark):
    files = jobs.revenue_restatements(spark, data_dir("sf0.001")).inputFiles()
    assert any(f.endswith("/retail_sales.parquet") for f in files)
