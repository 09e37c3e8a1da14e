"""Moves between segments against segments computed date by date, and the health of registers."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import customers, ingest, segments


def test_moves_add_up(spark):
    clean = jobs.clean_no_age(spark, data_dir("odd"))
    dates = [dt.date(2022, 7, 1), dt.date(2023, 1, 1), dt.date(2024, 1, 1)]
    at = {}
    for day in dates:
        rows = customers.segments_from_clean(clean.where(F.col("sale_date") <= F.lit(day)), day).collect()
        at[day] = {(r["customer_id"], r["gender"]): r["customer_segment"] for r in rows}
    expected = Counter()
    for first, second in zip(dates, dates[1:]):
        expected.update((first, second, at[first].get(c), s) for c, s in at[second].items())
    found = segments.segment_transitions(clean, [dates[2], dates[0], dates[1], dates[0]]).collect()
    assert Counter({tuple(r)[:4]: r["customers"] for r in found}) == expected


def test_register_health(spark):
    t = dt.datetime
    rows = [
        ("pos_export/2023/01/02/reg07_a.csv", t(2023, 1, 2, 1, 30, 59), 10, 8, 1),
        ("pos_export/2023/01/02/reg07_b/c.csv", t(2023, 1, 1, 23, 59, 30), 5, 0, 2),
        ("pos_export/2023/02/30/reg07_a.csv", t(2023, 3, 1), 4, 0, 0),
        ("other.csv", t(2023, 3, 1), 3, 0, 0),
    ]
    audit = spark.createDataFrame(
        rows, "file_name string, first_arrived_at timestamp_ntz, lines_delivered bigint, accepted_lines bigint, rejected_lines bigint"
    )
    found = {r["register"]: tuple(r)[1:] for r in ingest.register_daily_health(audit).collect()}
    assert found[None] == (None, 2, 7, 0, 0, None, None)
    assert found["reg07"][:5] == (dt.date(2023, 1, 2), 2, 15, 8, 3)
    assert str(found["reg07"][5]) == "27.27" and found["reg07"][6] == 90
