"""Exact money arithmetic and half-up rounding.

Sums of doubles depend on the order rows arrive in, so money is summed as a
decimal.  Spark rounds decimals half up; averages are divided as decimals and
rounded once, so the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,10)"
COUNT = "decimal(20,0)"

PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NUMBER = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"


def col_of(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """A double amount as an exact decimal (its shortest decimal text)."""
    return col_of(col).cast(MONEY)


def round_half_up(col: Column, places: int) -> Column:
    """Round half up to ``places`` decimals and return a double."""
    return F.round(col, places).cast("double")


def money_avg(total: Column, count: Column, places: int = 2) -> Column:
    """Decimal total / count rounded half up; 0 without any counted row."""
    value = round_half_up(total.cast(MONEY) / count.cast(COUNT), places)
    return F.when(count > 0, value).otherwise(F.lit(0.0))


def count_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half up; NULL on a zero or NULL divisor."""
    value = round_half_up(numerator.cast(MONEY) / denominator.cast(COUNT), places)
    return F.when(denominator != 0, value)


def parse_plain_number(text: Column) -> Column:
    """A double from text in plain decimal form (optional sign, digits, optional fraction); else NULL."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def coerce_to_number(text: Column) -> Column:
    """A double from text, where a missing, empty, non-numeric or NaN value becomes 0."""
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(NUMBER), trimmed.try_cast("double"))
    return F.when(value.isNull() | F.isnan(value), F.lit(0.0)).otherwise(value)
