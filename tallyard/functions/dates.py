"""Date and timestamp functions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.text import as_column, matches, slice_chars, zero_pad


def parse_day(text: Column | str) -> Column:
    """Parse a date in strict dd.MM.yyyy format, returning null if it is invalid."""
    iso = F.concat_ws(
        "-", slice_chars(text, 6, 10), slice_chars(text, 3, 5), slice_chars(text, 0, 2)
    )
    return F.when(
        matches(text, r"[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}"), iso.try_cast("date")
    )


def parse_timestamp(value: Column | str, pattern: str | None = None) -> Column:
    """Parse ISO text, or text in ``pattern``, as ``timestamp_ntz``. Invalid text fails the job."""
    value = as_column(value)
    parsed = (
        F.to_timestamp_ntz(value, F.lit(pattern))
        if pattern
        else value.try_cast("timestamp_ntz")
    )
    parse_error = F.raise_error(
        F.concat(F.lit("Not a timestamp: "), value.cast("string"))
    )
    return F.when(value.isNotNull(), F.coalesce(parsed, parse_error))


def in_year(timestamp: Column | str, year: int) -> Column:
    """Check whether a timestamp is in a calendar year, using a range for predicate pushdown."""
    start, end = (
        F.lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1)
    )
    timestamp = as_column(timestamp)
    return (timestamp >= start) & (timestamp < end)


def month_index(date: Column | str) -> Column:
    """Count months since January of year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_label(index: Column | str) -> Column:
    """Format a ``month_index`` as yyyy-MM."""
    year = F.floor(as_column(index) / 12)
    month = F.pmod(index, 12) + 1
    return F.concat(zero_pad(year, 4), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def sheet_month(sheet_name: Column | str) -> Column:
    """Return yyyy-MM if the sheet name is a valid dd.MM.yyyy date, otherwise 'undated'."""
    return F.coalesce(
        slice_chars(parse_day(sheet_name).cast("string"), 0, 7), F.lit("undated")
    )
