"""Hand-worked cases on a small made-up sales table, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.operators import cleaning, customers, reports
from tillroll.schema import SALES_SCHEMA

# Made-up sales for the test: boundary hours, missing age, quantity, price, cost and sale,
# a zero-unit sale, a customer under two genders and a row without a sale number.
ROWS = [
    (1, "2022-01-02", "05:59:59", 1, "Female", 25, "Beauty", 2, "50.00", "30.00", "100.00"),
    (2, "2022-01-03", "06:00:00", 1, "Female", 26, "Clothing", 1, "99.99", None, "99.99"),
    (3, "2022-05-01", "12:00:00", 2, "Female", None, "Clothing", 4, None, "125.00", "500.00"),
    (4, "2022-09-14", "17:00:00", 1, "Male", 64, "Electronics", None, None, "1200.00", "1000.00"),
    (5, "2023-01-07", "20:59:59", 3, "Male", 65, "Beauty", 0, None, "10.00", "0.00"),
    (6, "2023-01-31", "21:00:00", 3, "Male", 17, "Beauty", 3, "100.00", "100.00", "300.00"),
    (7, "2023-06-01", "10:00:00", 4, "Female", 60, "Beauty", 2, "25.00", "10.00", None),
    (None, "2023-12-31", "16:59:59", 5, None, None, "Electronics", 1, "999.99", "0.00", "999.99"),
]


def _table(spark, rows=ROWS):
    def conv(r):
        tid, d, t, cid, g, age, cat, q, p, c, s = r
        return (
            tid, dt.date.fromisoformat(d) if d else None, t, cid, g, age, cat, q,
            D(p) if p else None, D(c) if c else None, D(s) if s else None,
        )

    return spark.createDataFrame([conv(r) for r in rows], SALES_SCHEMA)


@pytest.fixture()
def raw(spark):
    return _table(spark)


def test_clean_sales(raw):
    rows = {r["transactions_id"]: r for r in cleaning.clean_sales(raw).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6, None}  # the row without a sale amount is dropped
    assert rows[3]["age"] == 26 and rows[3]["age_group"] == "Unknown"
    assert rows[3]["price_per_unit"] == D("125.000000")
    assert rows[4]["quantity"] == 1 and rows[4]["price_per_unit"] is None
    assert rows[4]["gross_profit"] == D("-200.00") and rows[4]["profit_margin_pct"] == D("-20.00")
    assert rows[5]["profit_margin_pct"] is None and rows[5]["time_of_day"] == "Evening (5pm-9pm)"
    assert rows[6]["profit_margin_pct"] == D("66.67") and rows[6]["time_of_day"] == "Night (9pm+)"
    assert rows[1]["time_of_day"] == "Night (9pm+)" and rows[2]["time_of_day"] == "Morning (6am-12pm)"
    assert rows[2]["transaction_tier"] == "Small (<100)" and rows[4]["transaction_tier"] == "Premium (1000+)"
    assert [rows[i]["day_num"] for i in (1, 2, 3, 4, 5, 6, None)] == [0, 1, 0, 3, 6, 2, 0]
    assert rows[1]["month_name"] == "January  " and rows[4]["day_of_week"] == "Wednesday"
    assert rows[None]["age"] is None


def test_null_profile(raw):
    assert tuple(cleaning.null_profile(raw).first()) == (8, 7, 6, 7, 7, 7, 2, 1, 1)


def test_executive_kpis(raw):
    row = reports.executive_kpis(cleaning.clean_sales(raw)).first()
    assert tuple(row) == (
        6, 4, D("2999.98"), D("1534.98"), D("65.28"), D("428.57"), 12,
        dt.date(2022, 1, 2), dt.date(2023, 12, 31), 5, D("750.00"), D("1.50"),
    )


def test_yoy_comparison(raw):
    out = {r["month_num"]: tuple(r)[2:] for r in reports.yoy_comparison(cleaning.clean_sales(raw)).collect()}
    assert out[1] == (D("199.99"), D("300.00"), D("100.01"), D("50.01"), 2, 2)
    assert out[5] == (D("500.00"), D("0.00"), D("-500.00"), D("-100.00"), 1, 0)
    assert out[12] == (D("0.00"), D("999.99"), D("999.99"), None, 0, 0)


def test_customer_summary_two_genders_and_ties(raw):
    out = customers.customer_summary(cleaning.clean_sales(raw)).collect()
    keyed = {(r["customer_id"], r["gender"]): r for r in out}
    assert (1, "Female") in keyed and (1, "Male") in keyed
    assert keyed[(1, "Female")]["preferred_category"] == "Beauty"


@pytest.mark.parametrize("mode, expected", [
    ("as_written", {(1, "Female"): "541", (2, "Female"): "433", (1, "Male"): "325",
                    (3, "Male"): "252", (5, None): "114"}),
    ("recent_high", {(1, "Female"): "141", (2, "Female"): "233", (1, "Male"): "325",
                     (3, "Male"): "452", (5, None): "514"}),
])
def test_rfm_codes(raw, mode, expected):
    clean = cleaning.clean_sales(raw)
    seg = customers.segments_from_clean(clean, as_of="2024-01-01", recency=mode)
    got = {(r["customer_id"], r["gender"]): r["rfm_code"] for r in seg.collect()}
    assert got == expected


def test_invalid_time_fails(spark):
    bad = [(1, "2022-01-02", "24:00:00", 1, "Female", 25, "Beauty", 2, "50.00", "30.00", "100.00")]
    with pytest.raises(Exception):
        cleaning.clean_sales(_table(spark, bad)).collect()


def test_empty_table(spark):
    raw = _table(spark, [])
    row = reports.executive_kpis(cleaning.clean_sales(raw)).first()
    assert row["total_transactions"] == 0 and row["total_customers"] == 0
    assert row["total_revenue"] is None and row["revenue_per_customer"] is None


def test_margins_of_small_and_very_large_amounts(spark):
    rows = [(part, whole) for part in ("0.01", "-0.01", "1.25", "9999999999999.99") for whole in ("2.00", "-8.00", "0.00", "3e13")]
    amounts = spark.createDataFrame(rows, "a string, b string").select(F.col("a").cast("decimal(19,2)"), F.col("b").cast("decimal(18,2)"))
    for part, whole, found in amounts.select("a", "b", M.percent_of_amount(F.col("a"), F.col("b"))).collect():
        expected = (part * 100 / whole).quantize(D("0.01"), ROUND_HALF_UP) if whole else None
        assert found == expected
