"""Column expressions for monetary amounts, percentages, and number parsing and formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, rint, when


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, so that sums do not depend on the order of addition."""
    return rint(amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents back to an amount."""
    return cents / 100


def plain_decimal(number: Column) -> Column:
    """Format a number as the shortest string with at least one decimal place and no exponent: 2500.0, 1200.25."""
    return call_function("format_number", number, lit("0.0###############"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null unless the denominator is positive."""
    return when(denominator > 0, numerator * 100.0 / denominator)


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse a string of 1 to `max_digits` ASCII digits as an integer; return null for anything else."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))
