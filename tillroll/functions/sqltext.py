"""Helpers that write DuckDB SQL text for exact decimal rounding in reference queries.

DuckDB divides decimals as doubles, so reference SQL rounds ratios in integer arithmetic:
`num / den` to the nearest integer, halves away from zero, is
`sign(num) * sign(den) * ((2 * |num| + |den|) // (2 * |den|))`.
"""

from __future__ import annotations


def rdiv(num: str, den: str) -> str:
    """Integer nearest to num / den, halves away from zero; NULL when den is 0 or NULL."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
        f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)"
    )


def hundredths(expr: str) -> str:
    """Integer hundredths to a DECIMAL(38,2)."""
    return f"CAST(CAST({expr} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2))"


def cents(expr: str) -> str:
    """A two-place decimal as integer hundredths."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def mean2(expr: str) -> str:
    """Mean of a two-place decimal column over non-NULL rows, rounded to 2 places."""
    return hundredths(rdiv(f"sum({cents(expr)})", f"count({expr})"))


def pct_money(part: str, whole: str) -> str:
    """part / whole * 100 for two-place decimals, rounded to 2 places."""
    return hundredths(rdiv(f"{cents(part)} * 10000", cents(whole)))


def pct_count(part: str, whole: str) -> str:
    """part / whole * 100 for counts, rounded to 2 places."""
    return hundredths(rdiv(f"CAST({part} AS HUGEINT) * 10000", f"CAST({whole} AS HUGEINT)"))


def ratio_money(num: str, den: str) -> str:
    """A two-place decimal over a count, rounded to 2 places."""
    return hundredths(rdiv(cents(num), f"CAST({den} AS HUGEINT)"))


def ratio_count(num: str, den: str) -> str:
    """A count over a count, rounded to 2 places."""
    return hundredths(rdiv(f"CAST({num} AS HUGEINT) * 100", f"CAST({den} AS HUGEINT)"))


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38,2))"
