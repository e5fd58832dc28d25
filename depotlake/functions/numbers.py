"""Parse the numeric fields of an order line. Malformed values become null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, when


def parse_amount(text: Column) -> Column:
    """Parse a price or total. All commas are treated as thousands separators, so ``1,75`` gives 175."""
    return replace(text, lit(",")).try_cast("double")


def parse_quantity(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction: ``3.7`` gives 3, ``.5`` gives 0 and ``1e2`` gives null."""
    decimal_pattern = r"^\s*([+-]?)(?=\.?[0-9])([0-9]*)\.[0-9]*\s*\z"
    integer_text = when(
        text.contains("."), regexp_replace(text, decimal_pattern, r"$1\0$2")
    ).otherwise(text)
    return integer_text.try_cast("int")


def parse_discount(text: Column) -> Column:
    """Parse a discount without normalizing it. Values containing commas or percent signs become null."""
    return text.try_cast("double")


def normalize_discount(discount: Column) -> Column:
    """Normalize a discount to a fraction with four decimal places. Values above 1 are percentages; 1 means 100%."""
    return F.round(when(discount > 1, discount / 100).otherwise(discount), 4)


def line_total(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """Compute the expected line total after discount, or null if any input is null."""
    return unit_price * quantity * (1 - discount)


def impute_total(
    total: Column, unit_price: Column, quantity: Column, discount: Column
) -> Column:
    """Impute a null total from unit price, quantity and discount. Existing totals are kept without validation."""
    return coalesce(total, line_total(unit_price, quantity, discount))


def round_total(total: Column) -> Column:
    """Round to cents with ties away from zero: 1.005 gives 1.01."""
    return F.round(total, 2)


def is_finite(number: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Return null for null input."""
    return F.abs(number) < float("inf")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
