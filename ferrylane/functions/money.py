"""Convert amounts and quantities from strings and floats to exact numeric types."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    lit,
    log10,
    replace,
    rint,
    signum,
    trim,
    when,
)

from ferrylane.functions import ColumnOrName, as_column
from ferrylane.functions.text import matches

# Accepted formats: a quantity, a shop price, and a payment amount without and with
# thousands separators.
QUANTITY_PATTERN = r"\d{1,9}"
PRICE_PATTERN = r"\d{1,9}([.,]\d{1,2})?"
PLAIN_AMOUNT_PATTERN = r"-?\d+([.,]\d+)?"
GROUPED_AMOUNT_PATTERN = r"-?\d{1,3}(\.\d{3})++,\d+"

MONEY_TYPE = "decimal(12,2)"
EXACT_TOTAL_TYPE = "decimal(38,0)"

_SIGNIFICANT_DIGITS = 15
_FRACTION_STEPS = 2**60


def parse_quantity(value: ColumnOrName) -> Column:
    """Parse trimmed text as an unsigned integer; null if invalid."""
    text = trim(value)
    return when(matches(text, QUANTITY_PATTERN), text.try_cast("int"))


def parse_cents(value: ColumnOrName) -> Column:
    """Parse a trimmed price with a decimal comma or point into cents; null if invalid."""
    text = trim(value)
    cents = _normalize_decimal_separator(text).try_cast("decimal(11,2)") * 100
    return when(matches(text, PRICE_PATTERN), cents.cast("bigint"))


def is_amount(value: ColumnOrName) -> Column:
    """Check whether the text is a payment amount of any magnitude; null for null input."""
    return matches(value, f"{PLAIN_AMOUNT_PATTERN}|{GROUPED_AMOUNT_PATTERN}")


def parse_amount(value: ColumnOrName) -> Column:
    """Parse a signed payment amount to the nearest cent; null if invalid or out of range."""
    ungrouped = when(matches(value, PLAIN_AMOUNT_PATTERN), as_column(value)).when(
        matches(value, GROUPED_AMOUNT_PATTERN), replace(value, lit("."))
    )
    return _normalize_decimal_separator(ungrouped).try_cast(MONEY_TYPE)


def _normalize_decimal_separator(text: Column) -> Column:
    return replace(text, lit(","), lit("."))


def line_total_cents(quantity: ColumnOrName, unit_cents: ColumnOrName) -> Column:
    """Multiply quantity by unit price as a decimal, since valid input can overflow 64 bits."""
    return as_column(quantity).cast("decimal(10,0)") * as_column(unit_cents)


def exact_total(value: ColumnOrName) -> Column:
    """Sum integers across rows with 38-digit precision; return 0 for empty input."""
    return coalesce(F.sum(as_column(value).cast(EXACT_TOTAL_TYPE)), lit(0)).cast(
        EXACT_TOTAL_TYPE
    )


def float_to_cents(value: ColumnOrName) -> Column:
    """Convert a float to integer cents with half-even rounding; null on 64-bit overflow."""
    cents = rint(as_column(value) * 100)
    return when((cents >= -(2.0**63)) & (cents < 2.0**63), cents.try_cast("bigint"))


def float_to_money(value: ColumnOrName) -> Column:
    """Convert a double to its intended decimal amount, e.g. 2.675 to 2.68; null on overflow.

    A double is accurate to 15 significant digits. Rounding to that precision and then to cents is
    equivalent to adding half a unit in the 15th digit and rounding once. This requires the double's
    exact value, which a cast would lose, so the fractional part is scaled by a power of two.
    """
    number = as_column(value)
    magnitude = F.abs(number)
    scaled_fraction = (
        ((magnitude % 1) * float(_FRACTION_STEPS))
        .try_cast("bigint")
        .cast("decimal(19,0)")
    )
    fraction = (scaled_fraction / lit(Decimal(_FRACTION_STEPS))).cast("decimal(20,19)")
    half_unit = 5 * F.pow(
        10.0, floor(log10(greatest(magnitude, lit(0.001)))) - _SIGNIFICANT_DIGITS
    )
    adjusted = (
        floor(magnitude).try_cast("decimal(10,0)")
        + fraction
        + half_unit.cast("decimal(20,19)")
    )
    return when(
        magnitude < 1e10,
        (adjusted * signum(number).cast("decimal(1,0)")).try_cast(MONEY_TYPE),
    )
