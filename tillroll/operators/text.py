"""Category text clean-up aids.

Spark has no Unicode normalisation function, so the fold runs in an Arrow-batched pandas UDF,
but only over the distinct stored spellings (a handful), never over every sale.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _make_fold():
    # Built in a closure so that Spark ships the function itself to the Python workers.
    space = re.compile(r"\s")

    def fold(text: str | None) -> str | None:
        """Unicode white space to plain spaces, trimmed, accents removed, lower-cased."""
        if text is None:
            return None
        s = space.sub(" ", text).strip(" ")
        s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
        return s.lower()

    return fold


fold_text = _make_fold()


def fold_column(c):
    """The folded form of a text column, computed in Arrow batches."""
    fold = fold_text

    @F.pandas_udf(T.StringType())
    def fold_series(texts: pd.Series) -> pd.Series:
        return texts.map(fold)

    return fold_series(c)


def category_spelling_variants(raw: DataFrame) -> DataFrame:
    """Per distinct stored category: its folded form, its rows and how many spellings share it."""
    spellings = (
        raw.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    folded = spellings.select("category", fold_column(F.col("category")).alias("folded"), "rows")
    # One row per distinct spelling, so the window sees only the spellings.
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return folded.select("category", "folded", "rows", variants.alias("variants")).orderBy(
        "folded", "category"
    )
