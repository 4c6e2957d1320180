"""Exact money arithmetic.

Prices and amounts travel as doubles, but sums of money are taken as decimals
in cents so that the result does not depend on row order or partitioning, and
ratios are rounded half-up in integers so that a tie such as 10.075 always
rounds to 10.08.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type of one money value in cents; sums widen it by ten digits. A value
# beyond it has no exact form; money_total adds such values as doubles.
MONEY = "decimal(28,2)"
BEYOND_MONEY = 1e26


# Whole numbers as large as a sum of money in cents.
WHOLE = "decimal(38,0)"


def as_money(col: Column | str) -> Column:
    """A double amount as an exact decimal in cents (half-up at the cent)."""
    return F.col(col).try_cast(MONEY) if isinstance(col, str) else col.try_cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column; null when every value is null."""
    return F.sum(as_money(col))


def large_money_sum(col: Column | str) -> Column:
    """Sum of the values that are too large for money_sum; null when there are none."""
    amount = F.col(col) if isinstance(col, str) else col
    return F.sum(F.when((F.abs(amount) >= BEYOND_MONEY) & ~F.isnan(amount), amount))


def money_total(col: Column | str) -> Column:
    """Sum of a money column as a double, exact in cents unless a value is 1e26 or more."""
    return with_large_money(money_sum(col), large_money_sum(col))


def with_large_money(exact: Column, large: Column) -> Column:
    """An exact sum and the sum of the values beyond it, as one double."""
    return F.when(large.isNull(), exact.cast("double")).otherwise(F.coalesce(exact.cast("double"), F.lit(0.0)) + large)


def cents(decimal_money: Column) -> Column:
    """A decimal money value (scale 2) as a whole number of cents."""
    return (decimal_money * F.lit(100)).cast(WHOLE)


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) half away from zero, in integers.

    Both arguments are integral columns. The result is null when either is
    null or the denominator is 0.
    """
    den = F.nullif(denominator.cast("bigint"), F.lit(0)).cast(WHOLE)
    num = numerator.cast(WHOLE)
    rest = F.abs(num) % F.abs(den)
    # Without the rest the division comes out even, whatever scale it is given.
    quotient = ((F.abs(num) - rest) / F.abs(den)).cast(WHOLE) + F.when(F.lit(2) * rest >= F.abs(den), 1).otherwise(0)
    return F.when((num < 0) != (den < 0), -quotient).otherwise(quotient).cast(WHOLE)


def cents_to_double(cents_col: Column) -> Column:
    """Whole cents as a double amount: 1008 -> 10.08."""
    return cents_col.cast("double") / F.lit(100.0)


def ratio_to_cents(money_total: Column, count: Column) -> Column:
    """money_total / count, half-up to the cent, as a double.

    money_total is an exact decimal with scale 2 (a money_sum), count an
    integer; null when count is 0 or null.
    """
    return cents_to_double(half_up_div(cents(money_total), count))
