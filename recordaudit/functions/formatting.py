"""Display formats for dashboard tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(share: Column) -> Column:
    """A decimal percentage as text with one decimal, halves to even, then '%'."""
    return F.concat(F.bround(share, 1).cast("decimal(38,1)").cast("string"), F.lit("%"))


def rupees(amount: Column) -> Column:
    """'₹' then the amount truncated toward zero, grouped by commas; null stays null."""
    whole = amount.cast("decimal(38,2)").cast("long")
    return F.when(amount.isNotNull(), F.concat(F.lit("₹"), F.format_number(whole, 0)))
