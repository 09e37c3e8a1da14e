"""Resolution of web archive captures that say "not modified".

Such a revisit record has headers but no page. It stands for the latest earlier full response of the same
canonical URL, if the validators of both agree, with the stored headers updated by those that a
"not modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FULL, NOT_MODIFIED = 200, 304
SLICE = "day"
TRACKING_PARAMETERS = r"^(utm_[^=]*|ref|fbclid|gclid|sessionid)(=|$)"
# What describes the transfer or the body of one answer is never taken over from a later one.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Host, path and sorted query of a URL, without scheme, "www.", default port, fragment and tracking."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i)[a-z][a-z0-9+.-]*://(www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETERS)))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _headers(headers: Column) -> Column:
    """Headers as a list that can be compared, names in lower case."""
    entries = F.map_entries(headers)
    return F.transform(entries, lambda h: F.struct(F.lower(h["key"]).alias("name"), h["value"].alias("value")))


def _header(headers: Column, name: str) -> Column:
    return F.element_at(F.filter(headers, lambda h: h["name"] == name), 1)["value"]


def _validators_agree(old: Column, new: Column) -> Column:
    """Entity tags decide if both have one (weak comparison), else the dates; null if there is nothing to compare."""
    tag = lambda headers: F.regexp_replace(_header(headers, "etag"), "^W/", "")
    return F.coalesce(
        tag(old) == tag(new), _header(old, "last-modified") == _header(new, "last-modified")
    )


def _merged(old: Column, new: Column) -> Column:
    updates = F.filter(new, lambda h: ~h["name"].isin(*KEPT_HEADERS))
    names = F.transform(updates, lambda h: h["name"])
    stays = F.filter(old, lambda h: ~F.array_contains(names, h["name"]))
    return F.concat(stays, updates)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per "not modified" capture: `capture_id`, `url_key`, `response_id`, `status` and `headers`.

    Captures have `capture_id`, `url`, `fetched_at`, `status` and a map of `headers`. `status` says "resolved",
    "changed" (the validators differ) or "missing" (no earlier full response). Without a validator on either
    side the latest response counts. Captures without a URL or time are missing; of full responses of one
    moment the one with the highest id counts. Other columns are ignored.
    """
    rows = captures.where(F.col("status").isin(FULL, NOT_MODIFIED)).select(
        "capture_id",
        canonical_url(F.col("url")).alias("url_key"),
        F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("at"),
        F.date_trunc(SLICE, "fetched_at").alias("slice"),
        (F.col("status") == NOT_MODIFIED).alias("revisit"),
        _headers(F.col("headers")).alias("headers"),
    )
    # Rows without a URL would all count as one page, and those without a time as one moment.
    placed = F.col("url_key").isNotNull() & F.col("at").isNotNull()
    response = F.when(~F.col("revisit") & placed, F.struct("at", "capture_id", "headers"))
    # A URL's captures are sorted within one time slice only, so a URL with very many is not one task's work.
    within = Window.partitionBy("url_key", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("response", F.max(response).over(within)).where("revisit")
    slices = rows.groupBy("url_key", "slice").agg(F.max(response).alias("last"))
    earlier = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("url_key", "slice", F.max("last").over(earlier).alias("before")).where("before is not null")
    found = found.join(slices, ["url_key", "slice"], "left").withColumn("response", F.coalesce("response", "before"))
    agree = F.coalesce(_validators_agree(F.col("response.headers"), F.col("headers")), F.lit(True))
    known = F.col("response").isNotNull()
    return found.select(
        "capture_id",
        "url_key",
        F.when(known & agree, F.col("response.capture_id")).alias("response_id"),
        F.when(~known, "missing").when(agree, "resolved").otherwise("changed").alias("status"),
        F.when(known & agree, F.array_sort(_merged(F.col("response.headers"), F.col("headers")))).alias("headers"),
    )
