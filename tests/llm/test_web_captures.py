"""Revisits against a search through all captures. URLs and headers are made up."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tillroll.llm import web_captures

SCHEMA = "capture_id bigint, url string, fetched_at timestamp, status int, headers map<string, string>"


def test_canonical_urls(spark):
    urls = [
        "HTTP://www.Example.com:80/a/?b=2&utm_source=x&a=1#top", "https://example.com/a?a=1&b=2", "example.com/a/?a=1&b=2&ref=f",
    ]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r[0] for r in frame.select(web_captures.canonical_url(F.col("url"))).collect()} == {"example.com/a?a=1&b=2"}


def test_revisits_equal_a_full_search(spark):
    rng, start = random.Random(8), datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        url = "https://hot.example/" if rng.random() < 0.5 else f"https://site.example/{rng.randint(0, 20)}"
        headers = {"ETag": f"v{rng.randint(0, 1)}", "Content-Length": str(i), "Date": str(i)}
        rows.append((i, url, start + timedelta(hours=rng.randint(0, 200)), rng.choice([200, 304, 304, 404]), headers))
    found = {r["capture_id"]: r for r in web_captures.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {r[0] for r in rows if r[3] == 304}
    for i, url, at, status, headers in rows:
        if status != 304:
            continue
        full = max(((r[2], r[0]) for r in rows if r[1] == url and r[3] == 200 and r[2] < at), default=None)
        same = full and rows[full[1]][4]["ETag"] == headers["ETag"]
        assert found[i]["status"] == ("missing" if not full else "resolved" if same else "changed")
        assert found[i]["response_id"] == (full[1] if same else None)
        if same:
            merged = {h["name"]: h["value"] for h in found[i]["headers"]}
            assert merged == {"etag": headers["ETag"], "content-length": str(full[1]), "date": str(i)}


def test_responses_without_url_or_time_resolve_nothing(spark):
    now = datetime(2024, 1, 1)
    later = now + timedelta(hours=1)
    rows = [(1, None, now, 200, {"ETag": "a"}), (2, None, later, 304, {"ETag": "b"}), (3, None, later, 304, {}),
            (4, "u", None, 200, {}), (5, "u", None, 304, {}), (6, "u", later, 304, {})]
    found = web_captures.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["capture_id"], r["status"], r["response_id"]) for r in found} == {(i, "missing", None) for i in (2, 3, 5, 6)}


def test_odd_rows(spark):
    now = datetime(2024, 1, 1)
    rows = [(1, None, now, 304, {}), (2, "u", None, 304, None), (3, "u", now, 200, None), (4, "u", now + timedelta(days=400), 304, None)]
    found = {r["capture_id"]: r["status"] for r in web_captures.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: "missing", 2: "missing", 4: "resolved"}
    assert web_captures.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
