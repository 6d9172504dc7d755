"""Exact arithmetic on dollar amounts.

Amounts are summed as integer cents. This is as exact as a decimal sum up to 90 quadrillion dollars, and
lets Spark store and shuffle a 64-bit integer instead of a BigDecimal.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from claimloom.schemas import MONEY

MONEY_TOTAL_TYPE = DecimalType(20, 2)


def cents(amount: Column | str) -> Column:
    """Convert a dollar amount to integer cents.

    Up to ten trillion dollars, floating-point error is well below half a cent, so the rounded result is exact.
    """
    return rint(_to_column(amount).cast("double") * 100).cast("long")


def cents_to_dollars(amount_cents: Column | str) -> Column:
    """Convert integer cents to dollars as ``MONEY_TOTAL_TYPE``."""
    return (_to_column(amount_cents) * lit(Decimal("0.01"))).cast(MONEY_TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return cents_to_dollars(F.sum(cents(amount)))


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def mean(value: Column | str) -> Column:
    """Compute the unrounded mean of a group. The sum is exact, so the result is independent of row order."""
    return try_divide(F.sum(value).cast("double"), F.count(value))


def divide_to_cents(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded once to cents (half away from zero), or null if ``count`` is 0.

    A decimal average is already rounded to six places, so rounding it again can be off by a cent.
    Integer division of the doubled cents avoids this double rounding.
    """
    abs_cents = call_function(
        "div", F.abs(amount) * 200 + count, when(count != 0, count * 2)
    )
    return cents_to_dollars(when(amount < 0, -abs_cents).otherwise(abs_cents)).cast(
        MONEY
    )


def mean_to_cents(amount: Column | str) -> Column:
    """Compute the mean of the non-null amounts in a group, rounded once to cents."""
    return divide_to_cents(total(amount), F.count(amount))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
