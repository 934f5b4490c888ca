"""Threshold bands and value lookups as plain CASE expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_below(col: Column, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First label whose bound the value is below; ``otherwise`` for the rest (NULL included)."""
    expr = None
    for bound, label in bands:
        expr = F.when(col < bound, label) if expr is None else expr.when(col < bound, label)
    return expr.otherwise(otherwise)


def band_at_least(col: Column, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First label whose bound the value reaches; ``otherwise`` for the rest (NULL included)."""
    expr = None
    for bound, label in bands:
        expr = F.when(col >= bound, label) if expr is None else expr.when(col >= bound, label)
    return expr.otherwise(otherwise)


def lookup(col: Column, groups: Sequence[tuple[Sequence[str], str]], otherwise: str) -> Column:
    """Label of the first group listing the exact value; ``otherwise`` for the rest."""
    expr = None
    for values, label in groups:
        cond = col.isin(*values)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)
