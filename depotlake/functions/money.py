"""Exact aggregation of monetary amounts.

Amounts are stored as doubles, and floating-point sums depend on row order. To keep results deterministic,
amounts are summed as integer cents and converted back only at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    shiftright,
    signum,
    when,
    zeroifnull,
)

# Amounts at or above this magnitude are treated as parsing errors and excluded from sums.
AMOUNT_LIMIT = 1e12

_LOW_BITS = 21


def cents(amount: Column) -> Column:
    """Convert to integer cents, rounding half away from zero. Return null for null, NaN or out-of-range amounts.

    Comparing against the double nearest to the midpoint is equivalent to rounding the amount's
    shortest decimal representation (1.005 gives 101), but avoids formatting a string for every row.
    """
    abs_amount = F.abs(amount)
    floor_cents = floor(abs_amount * 100)
    rounded_cents = floor_cents + (abs_amount >= (floor_cents + 0.5) / 100).cast("long")
    return when(abs_amount < AMOUNT_LIMIT, rounded_cents * signum(amount).cast("long"))


def to_amount(total_cents: Column) -> Column:
    """Convert integer cents back to an amount as a double."""
    return (total_cents / 100).cast("double")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_cents(amount: Column) -> Column:
    """Sum integer cents into a decimal, returning 0 for empty or all-null input.

    A single 64-bit sum could overflow, and a decimal sum is several times slower. The high and low bits
    are therefore summed separately, which is safe for hundreds of billions of amounts at ``AMOUNT_LIMIT``.
    """
    high_sum = F.sum(shiftright(amount, _LOW_BITS))
    low_sum = F.sum(amount.bitwiseAND(2**_LOW_BITS - 1))
    return zeroifnull(high_sum.cast("decimal(19,0)") * 2**_LOW_BITS + low_sum).cast(
        "decimal(26,0)"
    )


def revenue_cents() -> Column:
    """Return the exact sum of ``totalprice`` in cents."""
    return sum_cents(cents(col("totalprice")))


def revenue() -> Column:
    """Return the exact sum of ``totalprice``, aliased as ``revenue``."""
    return to_amount(revenue_cents()).alias("revenue")


def units() -> Column:
    """Return the total quantity sold, net of returns, aliased as ``units``."""
    return sum_or_zero("quantity").alias("units")
