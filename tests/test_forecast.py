"""The revenue forecast on made-up series with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators import periods

SEASON = [100, 90, 100, 100, 110, 100, 95, 105, 100, 180, 220, 300]


def clean_rows(spark, first, last, amount):
    """One sale a day, so that each month brings in `amount(year, month)`."""
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    in_month = {(d.year, d.month): sum((x.year, x.month) == (d.year, d.month) for x in days) for d in days}
    rows = [(d, d.year, d.month, amount(d.year, d.month) / in_month[d.year, d.month]) for d in days]
    return spark.createDataFrame(rows, "sale_date date, year int, month_num int, total_sale double")


def forecast(clean):
    return {r["period"]: r["forecast_revenue"] for r in periods.monthly_revenue_forecast(clean).collect()}


def test_flat_series_with_a_peak_forecasts_itself(spark):
    clean = clean_rows(spark, dt.date(2022, 1, 1), dt.date(2023, 12, 31), lambda _, m: SEASON[m - 1])
    stray = clean_rows(spark, dt.date(2021, 12, 30), dt.date(2021, 12, 31), lambda *_: 7)
    stray = stray.unionByName(clean_rows(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 3), lambda *_: 9))
    found = forecast(clean.unionByName(stray))
    assert found == {f"2024-{m:02}": pytest.approx(SEASON[m - 1], rel=0.001) for m in range(1, 13)}


def test_growth_goes_on(spark):
    clean = clean_rows(spark, dt.date(2021, 1, 1), dt.date(2023, 6, 30), lambda y, m: 1000 + 10 * (12 * (y - 2021) + m))
    found = forecast(clean)
    assert list(found)[0] == "2023-07" and found["2023-07"] == pytest.approx(1310, rel=0.02)


def test_short_and_empty_series(spark):
    clean = clean_rows(spark, dt.date(2023, 3, 1), dt.date(2023, 4, 30), lambda *_: 50)
    assert set(forecast(clean).values()) == {50.0}
    assert forecast(clean.limit(0)) == {}
