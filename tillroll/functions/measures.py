"""Column builders for the measures every report shares, and exact decimal rounding.

Rounding is half away from zero, which is what Spark's `round` does on decimals. Means and
ratios are computed as `sum / count` on narrowed decimals so the quotient keeps at least 12
fractional digits before rounding to 2 (Spark's decimal `avg` stops at 6, which can round twice).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "decimal(38,2)"
# 20,000 times the cents of this amount fit in 64 bits, and doubles hold them exactly.
MAX_FAST_AMOUNT = 2_000_000_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quotient(num: Column, den: Column, scale: int = 2) -> Column:
    """`num / den` rounded half away from zero to `scale` places; NULL when `den` is 0 or NULL.

    `num` is a decimal with two places (or an integer), `den` a count or a decimal with two places.
    """
    n = num.cast("decimal(32,6)")
    d = den.cast("decimal(20,2)")
    return F.round(F.try_divide(n, d), scale).cast(TOTAL)


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """`part / whole * 100`, rounded half away from zero; NULL when `whole` is 0 or NULL."""
    n = part.cast("decimal(21,2)") * F.lit(100).cast("decimal(3,0)")
    d = whole.cast("decimal(20,2)")
    return F.round(F.try_divide(n, d), scale).cast(TOTAL)


def percent_of_amount(part: Column, amount: Column) -> Column:
    """`percent(part, amount)` of two amounts of money, for every row of a large table.

    Decimal division takes most of the time of cleaning a sale. Amounts of up to MAX_FAST_AMOUNT are divided as whole
    cents instead, which is exact too.
    """
    cents = lambda x: F.rint(x.cast("double") * 100).cast("bigint")
    p, a = cents(part) * 10_000, cents(amount)
    # Adding half of the divisor, with the sign of the dividend, rounds half away from zero.
    hundredths = F.call_function("div", 2 * p + F.signum(p).cast("bigint") * F.abs(a), F.nullif(2 * a, F.lit(0)))
    small = (F.abs(part.cast("double")) <= MAX_FAST_AMOUNT) & (F.abs(amount.cast("double")) <= MAX_FAST_AMOUNT)
    exact = (hundredths.cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast(TOTAL)
    return F.when(small, exact).otherwise(percent(part, amount))


def mean_of(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean from a partial sum and count, rounded; NULL when the count is 0."""
    return quotient(total, count, scale)


# --- the shared measures -------------------------------------------------------------------


def txn() -> Column:
    """TXN: non-NULL transaction numbers, repeats counted (not the row count)."""
    return F.count("transactions_id")


def rev() -> Column:
    """REV: sum of the sale amounts."""
    return F.sum("total_sale").cast(TOTAL)


def profit() -> Column:
    """PROFIT: sum of gross profit."""
    return F.sum("gross_profit").cast(TOTAL)


def margin() -> Column:
    """MARGIN: plain mean of the already rounded row margins, to two places."""
    return mean_of(F.sum("profit_margin_pct").cast("decimal(28,2)"), F.count("profit_margin_pct"))


def aov() -> Column:
    """AOV: mean sale amount over rows, to two places."""
    return mean_of(F.sum("total_sale"), F.count("total_sale"))


def units() -> Column:
    """UNITS: sum of repaired quantities."""
    return F.sum("quantity").cast("bigint")


# --- partial forms, for reports that pre-aggregate before a second grouping ------------------


def partial_measures() -> list[Column]:
    """Additive partial aggregates from which every shared measure but CUST can be finished."""
    return [
        F.count("transactions_id").alias("_txn"),
        F.sum("total_sale").alias("_rev"),
        F.count("total_sale").alias("_rows"),
        F.sum("gross_profit").alias("_profit"),
        F.sum("profit_margin_pct").cast("decimal(28,2)").alias("_margin_sum"),
        F.count("profit_margin_pct").alias("_margin_n"),
        F.sum("quantity").cast("bigint").alias("_units"),
    ]


def merge_partials() -> list[Column]:
    """Re-aggregate partial columns produced by `partial_measures`."""
    return [
        F.sum("_txn").alias("_txn"),
        F.sum("_rev").alias("_rev"),
        F.sum("_rows").alias("_rows"),
        F.sum("_profit").alias("_profit"),
        F.sum("_margin_sum").cast("decimal(28,2)").alias("_margin_sum"),
        F.sum("_margin_n").alias("_margin_n"),
        F.sum("_units").alias("_units"),
    ]


def finish(name: str) -> Column:
    """Finish one shared measure from partial columns."""
    if name == "TXN":
        return F.coalesce(F.col("_txn"), F.lit(0)).cast("bigint")
    if name == "REV":
        return F.col("_rev").cast(TOTAL)
    if name == "PROFIT":
        return F.col("_profit").cast(TOTAL)
    if name == "MARGIN":
        return mean_of(F.col("_margin_sum"), F.col("_margin_n"))
    if name == "AOV":
        return mean_of(F.col("_rev"), F.col("_rows"))
    if name == "UNITS":
        return F.col("_units").cast("bigint")
    raise ValueError(name)
