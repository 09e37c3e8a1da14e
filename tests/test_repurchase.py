"""The prediction ranks buyers at least as well as purchase counts do, and never looks beyond its cutoff."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators.repurchase import DEFAULT_CUTOFF, repurchase_prediction


def ranking_quality(rows):
    """The chance that a random buyer has a higher score than a random other customer; ties count half."""
    buyers, others = ([score for bought, score in rows if bought is wanted] for wanted in (True, False))
    return sum((b > o) + (b == o) / 2 for b in buyers for o in others) / (len(buyers) * len(others))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_no_worse_than_purchase_counts(spark, scale):
    sales = jobs.clean_no_age(spark, data_dir(scale))
    before = sales.where(F.col("sale_date") < F.lit(DEFAULT_CUTOFF)).groupBy("customer_id").count()
    rows = repurchase_prediction(sales).join(before, "customer_id").collect()
    assert len(rows) == before.where("customer_id IS NOT NULL").count()
    model = ranking_quality([(r["bought"], r["probability"]) for r in rows])
    assert model >= ranking_quality([(r["bought"], r["count"]) for r in rows]) - 0.02


def test_later_sales_change_no_probability(spark):
    day = dt.date(2023, 1, 1)
    # Made-up sales: customers who buy every so many days; customer 9 comes later, and some rows lack a value.
    sales = [(c, day + dt.timedelta(days=d)) for c in range(1, 8) for d in range(c, 270, 20 * c)]
    later = [(1, dt.date(2023, 10, 1)), (2, dt.date(2023, 12, 29)), (3, dt.date(2023, 12, 30)), (9, dt.date(2023, 11, 1))]
    schema = "customer_id bigint, sale_date date"
    few, many = (
        {r["customer_id"]: r for r in repurchase_prediction(spark.createDataFrame(rows, schema)).collect()}
        for rows in (sales + [(None, day), (4, None)], sales + later)
    )
    assert few.keys() == many.keys() == set(range(1, 8))
    assert all(abs(few[c]["probability"] - many[c]["probability"]) < 1e-9 for c in few)
    assert [c for c in many if many[c]["bought"]] == [1, 2] and not any(r["bought"] for r in few.values())


def test_nothing_to_learn_from(spark):
    sales = spark.createDataFrame([(1, dt.date(2023, 9, 1)), (1, dt.date(2023, 9, 2)), (2, dt.date(2023, 9, 3))],
                                  "customer_id bigint, sale_date date")
    chances = {r["customer_id"]: r["probability"] for r in repurchase_prediction(sales).collect()}
    assert 0 < chances[2] < chances[1] < 1
    assert repurchase_prediction(sales.limit(0)).count() == 0
