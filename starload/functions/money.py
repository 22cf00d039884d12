"""Exact money arithmetic.

Amounts stay decimals end to end.  A line total multiplies the exact price text by
the quantity and rounds once, half-up, to the four places of the stored money type,
so a price of 1.00004 times 10 gives 10.0004, not 10.0000.
"""

from __future__ import annotations

from pyspark.sql import Column

MONEY = "decimal(19,4)"


def round_money(col: Column) -> Column:
    """Round an exact decimal half-up to four places (the stored money type)."""
    return col.cast(MONEY)


def line_total(exact_price: Column, quantity: Column) -> Column:
    """Price times quantity, rounded once to money; no discount, tax or freight.

    decimal(27,10) times decimal(10,0) is decimal(38,10), so the product is exact for
    every integer quantity and Spark never trims its scale before the final rounding.
    """
    return round_money(exact_price.cast("decimal(27,10)") * quantity.cast("decimal(10,0)"))
