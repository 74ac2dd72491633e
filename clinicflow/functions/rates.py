"""Percentages rounded half up to one decimal, computed in integers.

Rounding the binary double 100*n/d can send exact ties either way; the
integer form ((2000*n + d) div (2*d)) / 10 is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_1dp(numerator: Column, denominator: Column) -> Column:
    """100*n/d rounded half up to one decimal; 0.0 when d is 0 or NULL."""
    n = numerator.cast("long")
    d = F.nullif(denominator.cast("long"), F.lit(0))
    a = F.lit(2000) * n + d
    b = F.lit(2) * d
    # a - a % b is an exact multiple of b, so the quotient is an exact integer.
    tenths = (a - a % b) / b
    return F.coalesce(tenths / 10.0, F.lit(0.0))
