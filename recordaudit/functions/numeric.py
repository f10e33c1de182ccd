"""Exact means and decimal rounding.

Means of integers and two-decimal amounts are taken from the exact sum and
count as a decimal with 18 places, so rounding to 0-2 places is exact: half to
even with ``bround``, half away from zero with ``round``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordaudit.functions.text import col_of


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values as decimal(38,18); null when there are none."""
    c = col_of(c)
    total = F.sum(c)
    return _divide(total, F.count(c))


def _divide(total: Column, n: Column) -> Column:
    return F.when(n > 0, total / n.cast("decimal(20,0)"))


def exact_int_mean(c: str | Column) -> Column:
    """Mean of an integer column as decimal(38,18); null when there are none."""
    c = col_of(c)
    return _divide(F.sum(c).cast("decimal(20,0)"), F.count(c))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator for integer counts, as decimal(38,18); null when the denominator is 0."""
    return F.when(
        denominator != 0, numerator.cast("decimal(20,0)") / denominator.cast("decimal(20,0)")
    )
