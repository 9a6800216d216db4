"""Exact decimal money.

All money is DECIMAL(14,2). Products of money and rates use DECIMAL literals, never Python
floats, so sums stay exact and are rounded half up once, when cast to the stored type.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"
WIDE_MONEY = "decimal(24,2)"


def dec(value: str) -> Column:
    """A DECIMAL literal with exactly the digits written (``dec("0.25")`` is DECIMAL(3,2))."""
    return F.lit(Decimal(value))


def to_money(col: Column) -> Column:
    """Round half up to cents as DECIMAL(14,2); NULL when it does not fit."""
    return col.try_cast(MONEY)


def ratio_half_up(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half up to ``scale`` places, exactly, for integer num >= 0, den > 0.

    Decimal division in Spark rounds at an intermediate scale first; for averages over many
    rows that double rounding can flip the last digit. Integer arithmetic avoids it.
    """
    factor = 10**scale
    a = num.cast("long") * F.lit(2 * factor) + den.cast("long")
    b = den.cast("long") * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast("long")  # exact: the numerator is a multiple of b
    return (q.cast("decimal(38,0)") / F.lit(Decimal(factor))).cast(f"decimal(38,{scale})")
