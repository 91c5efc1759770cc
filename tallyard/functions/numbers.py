"""Parse numbers from free text and format them. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.text import as_column, matches, null_if_empty


def extract_first_digits(text: Column | str) -> Column:
    """Extract the first run of ASCII digits, or null if there is none: '12 500' gives '12'."""
    return F.regexp_substr(text, F.lit("[0-9]+"))


def extract_all_digits(text: Column | str) -> Column:
    """Concatenate all ASCII digits: '12 500' gives '12500' and '99.50' gives '9950'."""
    return F.regexp_replace(text, r"\D+", "")


def to_number(text: Column | str, data_type: str = "bigint") -> Column:
    """Cast text to the given numeric type, returning null on invalid input or overflow."""
    return null_if_empty(text).try_cast(data_type)


def first_run_price(text: Column | str) -> Column:
    """Parse a price using the landing rule: take the first run of digits."""
    return to_number(extract_first_digits(text))


def all_digits_price(text: Column | str) -> Column:
    """Parse a price using the warehouse rule: concatenate all digits."""
    return to_number(extract_all_digits(text))


def parse_amount(text: Column | str) -> Column:
    """Parse a formatted amount with sign and decimals: '12 500,50 руб.' gives 12500.50."""
    compact = F.regexp_replace(text, r"(?U)\s+", "")
    amount = F.regexp_extract(
        compact, r"\A(-?[0-9]{1,12}(?:[.,][0-9]{1,2})?)[^0-9]*+\z", 1
    )
    return to_number(F.translate(amount, ",", "."), "decimal(14,2)")


def parse_hours(text: Column | str) -> Column:
    """Parse hours with up to four integer digits and up to two decimals after a point or comma."""
    is_valid = matches(text, "[0-9]{1,4}(?:[.,][0-9]{1,2})?")
    return F.when(is_valid, F.translate(text, ",", ".").cast("decimal(6,2)"))


def parse_integer(text: Column | str, pattern: str = "-?[0-9]+") -> Column:
    """Parse an integer if the entire text matches ``pattern``. Whitespace is not trimmed."""
    return F.when(matches(text, pattern), as_column(text).try_cast("bigint"))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, so that sums and means ignore it."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(price: Column | str) -> Column:
    """Sum integer prices as exact decimals to avoid 64-bit overflow. Empty input returns 0."""
    return sum_or_zero(as_column(price).cast("decimal(28,0)"))


def exact_sum(value: Column | str) -> Column:
    """Sum doubles like ``sum_or_zero``, but independently of row order.

    Values are summed as decimals with scale 12. Only magnitudes of 10**16 or more are summed as
    doubles.
    """
    value = as_column(value)
    fits_decimal = F.abs(value) < 1e16
    decimal_sum = sum_or_zero(F.when(fits_decimal, value.cast("decimal(28,12)")))
    return decimal_sum.cast("double") + sum_or_zero(F.when(~fits_decimal, value))


def plain_number(value: Column | str) -> Column:
    """Format a double without the scientific notation Spark uses for very large or small values."""
    value = as_column(value)
    # 325 decimal places are enough to format any double.
    fixed_point = F.call_function("format_number", value, F.lit("0.0" + "#" * 324))
    return F.when(value.cast("string").contains("E"), fixed_point).otherwise(
        value.cast("string")
    )


def format_with_unit(value: Column | str, unit: str) -> Column:
    """Format with thousands separators, two decimals (half-even) and a unit: '1,300.50 ₽'."""
    return F.concat(F.format_number(value, 2), F.lit(f" {unit}"))
