"""Label bands used by every report: day part, age band and sale-size tier.

Bands include both ends. The label texts below are the exact values the reports and the
dashboard filters compare against.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day parts by hour of sale (inclusive bounds); every other hour, and no hour, is night.
DAY_PARTS = [
    (6, 11, "Morning (6am-12pm)"),
    (12, 16, "Afternoon (12pm-5pm)"),
    (17, 20, "Evening (5pm-9pm)"),
]
NIGHT = "Night (9pm+)"

# Age bands by raw age in years (inclusive bounds); other ages, and no age, are unknown.
AGE_BANDS = [
    (18, 25, "18-25 (Gen Z)"),
    (26, 35, "26-35 (Young Millennial)"),
    (36, 45, "36-45 (Senior Millennial)"),
    (46, 55, "46-55 (Gen X)"),
    (56, 64, "56-64 (Boomer)"),
]
UNKNOWN_AGE = "Unknown"

# Sale-size tiers by sale amount: below each bound in turn, else premium.
TIERS = [
    (100, "Small (<100)"),
    (500, "Medium (100-499)"),
    (1000, "Large (500-999)"),
]
PREMIUM = "Premium (1000+)"
TIER_ORDER = [t for _, t in TIERS] + [PREMIUM]
AGE_ORDER = [b for _, _, b in AGE_BANDS] + [UNKNOWN_AGE]


def _ranges(value: Column, bands, otherwise: str) -> Column:
    expr = None
    for lo, hi, label in bands:
        cond = value.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def time_of_day(hour: Column) -> Column:
    return _ranges(hour, DAY_PARTS, NIGHT)


def age_group(age: Column) -> Column:
    return _ranges(age, AGE_BANDS, UNKNOWN_AGE)


def transaction_tier(amount: Column) -> Column:
    expr = None
    for bound, label in TIERS:
        cond = amount < bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(PREMIUM)


def rank_of(value: Column, order: list[str]) -> Column:
    """Position of a label in its business order, for sorting; NULL for other text."""
    expr = None
    for i, label in enumerate(order):
        cond = value == label
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr


def age_group_of_rank(rank: Column) -> Column:
    """The age band at a position of AGE_ORDER, which is in the order of the texts too.

    The greatest rank of a group of rows is much cheaper than the greatest text, for which Spark sorts the rows.
    """
    return F.get(F.array(*map(F.lit, AGE_ORDER)), rank)
