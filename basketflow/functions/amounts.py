"""Number parsing and money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number text: optional sign, ASCII digits.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal text: optional minus, digits, optional point followed by digits.
DECIMAL_TEXT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_quantity(text: Column) -> Column:
    """Lenient integer: outer spaces ignored, then an optional sign and digits within the
    64-bit range; anything else (``two``, ``3.0``, ``1,000``, empty) is NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_TEXT_PATTERN), trimmed.try_cast("bigint"))


def parse_money_strict(text: Column, name: str) -> Column:
    """Decimal text to decimal(18,2), rounded half up. Text that is not a decimal number
    fails the job, since a silently dropped amount would corrupt revenue."""
    return (
        F.when(text.isNull(), F.lit(None).cast("decimal(18,2)"))
        .when(text.rlike(DECIMAL_TEXT_PATTERN), text.cast("decimal(18,2)"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{name} is not decimal text: "), text)))
    )


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price, exact; NULL if either is NULL."""
    return quantity * unit_price


def ratio_2dp(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to 2 places; NULL when the
    denominator is 0 or either side is NULL."""
    return F.round(F.try_divide(numerator, denominator), 2)


def money_from_float(value: Column) -> Column:
    """A float amount to decimal(18,2), rounded half up from its printed (shortest) form, so
    1.005 becomes 1.01 rather than the 1.00 its binary value would round to."""
    return value.cast("string").cast("decimal(18,2)")
