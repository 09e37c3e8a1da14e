"""Standardised and anonymised sales, against brute force on the odd test table."""

from __future__ import annotations

from collections import Counter, defaultdict

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.functions import bands
from tillroll.operators import sharing
from tillroll.operators.text import fold_text


def test_standardized_sales_equal_brute_force(spark):
    raw = jobs.raw_sales(spark, data_dir("odd"))
    rows = [r.asDict() for r in raw.collect()]
    for column in ("category", "gender"):
        counts = Counter(r[column] for r in rows if r[column] is not None)
        best = {}
        for text in sorted(counts, key=lambda t: (-counts[t], t.encode())):
            best.setdefault(fold_text(text), text)
        for r in rows:
            r[column] = best.get(fold_text(r[column]))
    standard = sharing.standardized_sales(raw)
    expected = sorted({repr(tuple(r.values())) for r in rows})
    assert sorted(repr(tuple(r)) for r in standard.collect()) == expected
    assert sorted(repr(tuple(r)) for r in sharing.standardized_sales(standard).collect()) == expected


def test_sales_are_not_shuffled_by_spelling(spark, capsys):
    raw = jobs.raw_sales(spark, data_dir("odd"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sharing.standardized_sales(raw).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_anonymized_sales_hide_rare_groups_and_keep_rows(spark):
    raw = jobs.raw_sales(spark, data_dir("odd"))
    labelled = raw.select("customer_id", "gender", bands.age_group(raw["age"]).alias("age_group")).collect()
    customers = defaultdict(set)
    for r in labelled:
        customers[r["gender"], r["age_group"]].add(r["customer_id"])
    common = {g for g, ids in customers.items() if len(ids - {None}) >= 5}
    # "s" is a made-up secret.
    found = sharing.anonymized_sales(raw, "s").collect()
    groups = [(r["gender"], r["age_group"]) for r in labelled]
    assert Counter((r["gender"], r["age_group"]) for r in found) == Counter(g if g in common else (None, None) for g in groups)
    per_customer = Counter(r["customer_id"] for r in labelled)
    per_token = Counter(r["customer_token"] for r in found)
    assert sorted(per_token.values()) == sorted(per_customer.values()) and per_token[None] == per_customer[None]
    again, other = (sharing.anonymized_sales(raw, secret).collect() for secret in ("s", "t"))
    assert {r["customer_token"] for r in again} == set(per_token)
    assert {r["customer_token"] for r in other} & set(per_token) <= {None}
