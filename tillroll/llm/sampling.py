"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """The `limit` rows whose ids have the smallest hashes; all rows if there are no more.

    Rows that cannot be among them are left out before sorting, so that the sort handles about twice `limit`
    rows however many there are.
    """
    key = F.xxhash64(id_col)
    total = rows.count()
    if total > 2 * limit:
        rows = rows.where(key < int(2 * limit / total * 2**64) - 2**63)
    return rows.orderBy(key, id_col).limit(limit)
