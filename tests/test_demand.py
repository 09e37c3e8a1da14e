"""The weekly demand forecast: what it may know, and how close it comes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import demand

AS_OF = demand.DEFAULT_AS_OF


def by_week(clean):
    return {(r["category"], r["week_start"]): r for r in demand.weekly_demand_forecast(clean).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_closer_than_the_same_week_a_year_earlier(spark, scale):
    clean = jobs.clean_no_age(spark, data_dir(scale))
    sold = clean.where("category IS NOT NULL").groupBy("category", "sale_date").agg(F.sum("quantity").alias("units"))
    units = {(r["category"], r["sale_date"]): r["units"] for r in sold.collect()}
    week = lambda name, start: sum(units.get((name, start + dt.timedelta(i)), 0) for i in range(7))
    found = by_week(clean)
    assert {start for _, start in found} == {AS_OF + dt.timedelta(7 * i) for i in range(-52, 8)}
    assert len(found) == 60 * len({name for name, day in units if day and day < AS_OF})
    ours = plain = 0
    for (name, start), row in found.items():
        assert row["forecast_units"] >= 0
        assert row["actual_units"] == (week(name, start) if start < AS_OF else None)
        if start < AS_OF:
            ours += abs(row["forecast_units"] - row["actual_units"])
            plain += abs(week(name, start - dt.timedelta(364)) - row["actual_units"])
    assert ours <= plain


def test_sales_of_the_last_eight_weeks_change_nothing(spark):
    clean = jobs.clean_no_age(spark, data_dir("sf0.001")).select("category", "sale_date", "quantity")
    whole = by_week(clean)
    for start in (dt.date(2023, 1, 2), dt.date(2023, 7, 3), dt.date(2024, 2, 19)):
        last = start - dt.timedelta(57)
        known = by_week(clean.where(F.col("sale_date") <= F.lit(last)))
        for name in {name for name, _ in known}:
            assert known[name, start]["forecast_units"] == pytest.approx(whole[name, start]["forecast_units"])


def test_new_categories_and_empty_tables(spark):
    days = [(AS_OF - dt.timedelta(i), "New", 2) for i in range(1, 200)] + [(None, "New", 1), (AS_OF, "Later", 1)]
    clean = spark.createDataFrame(days, "sale_date date, category string, quantity int")
    found = by_week(clean)
    assert {name for name, _ in found} == {"New"}
    assert found["New", AS_OF]["forecast_units"] == 14 and found["New", dt.date(2023, 1, 2)]["forecast_units"] == 0
    assert by_week(clean.limit(0)) == {}
