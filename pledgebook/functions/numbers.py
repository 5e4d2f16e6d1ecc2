"""Column expressions for exact integer arithmetic and ether amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgebook.functions.columns import as_column
from pledgebook.schemas import WEI_TOTAL

WEI_PER_ETH = 1e18


def floor_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding towards negative infinity without using floats."""
    dividend = as_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide with IEEE 754 semantics: a zero divisor gives signed infinity, or NaN for 0/0."""
    return F.when(divisor == 0, dividend * float("inf")).otherwise(dividend / divisor)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rate(flag: Column | str) -> Column:
    """Aggregate function: return the fraction of rows in which ``flag`` is true."""
    return F.avg(as_column(flag).cast("int"))


def wei_to_eth(wei: Column | str) -> Column:
    """Convert an amount from wei to ETH."""
    return as_column(wei).cast("double") / WEI_PER_ETH


def to_summable_wei(wei: Column | str) -> Column:
    """Cast a wei amount to a type wide enough to sum without overflow, replacing null with 0."""
    return F.coalesce(wei, F.lit(0)).cast(WEI_TOTAL)


def sum_wei(wei: Column | str) -> Column:
    """Aggregate function: return the exact sum of wei amounts, treating nulls as 0."""
    return F.sum(to_summable_wei(wei))
