"""Which customers will buy again soon, learned from what customers did before.

The model looks at each customer twice. One horizon before the cutoff, it sees what the customer had bought by then,
and whether they bought again before the cutoff; that is what it learns from. At the cutoff, the same description of
the customer gives the probability. Sales from the cutoff on only say what happened, for comparison.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CUTOFF = dt.date(2023, 10, 1)
FEATURES = ["log_purchases", "log_recent_purchases", "log_days_since"]


def _history(sales: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    """One row per customer who bought before `cutoff`: purchases by then, and whether they bought within `horizon`.

    One pass, combined before the shuffle, so an account shared by many buyers is as cheap as any other.
    """
    start = F.lit(cutoff)
    before = F.col("sale_date") < start
    recent = before & (F.col("sale_date") >= F.date_sub(start, horizon))
    after = (F.col("sale_date") >= start) & (F.col("sale_date") < F.date_add(start, horizon))
    return (
        sales.groupBy("customer_id")
        .agg(
            F.count_if(before).alias("purchases"),
            F.count_if(recent).alias("recent_purchases"),
            F.datediff(start, F.max(F.when(before, F.col("sale_date")))).alias("days_since"),
            F.max(after).alias("bought"),
        )
        .where("purchases > 0")
        .withColumns({name: F.log1p(F.col(name.removeprefix("log_")).cast("double")) for name in FEATURES})
    )


def _probability(past: DataFrame, now: DataFrame) -> tuple[DataFrame, Column]:
    """`now` with the model's output, and the column of the probability."""
    outcomes = past.agg(F.count_if("bought"), F.count_if(~F.col("bought"))).first()
    if not all(outcomes):
        # Everybody or nobody came back, so there is nothing to learn; frequent buyers come first.
        return now, F.col("purchases") / (F.col("purchases") + 1)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    learner = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.001)
    model = learner.fit(assembler.transform(past.withColumn("_label", F.col("bought").cast("double"))))
    return model.transform(assembler.transform(now)), vector_to_array("probability")[1]


def repurchase_prediction(clean: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, horizon: int = 90) -> DataFrame:
    """Per customer who bought before `cutoff`: whether they bought in the `horizon` days from it, and the probability."""
    sales = clean.where("customer_id IS NOT NULL AND sale_date IS NOT NULL").select("customer_id", "sale_date")
    known = sales.where(F.col("sale_date") < F.lit(cutoff))
    past = _history(known, cutoff - dt.timedelta(days=horizon), horizon)
    scored, probability = _probability(past, _history(sales, cutoff, horizon))
    return scored.select("customer_id", "bought", probability.alias("probability"))
