"""Text cleaning functions. Characters are Unicode code points, and nulls always propagate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Anchored at a word's start and possessive, so that matching is linear in the text's length.
_PLAIN_WORD = r"(?U)(?<!\S)[^\s.]++(?!\S)"
_START_OF_DOTTED_WORD = r"(?U)(?<!\S)(?=[^\s.]*+\.)\S"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Strip whitespace from both ends, including the tabs and no-break spaces ``trim`` leaves."""
    whitespace = F.lit(WHITESPACE)
    if not isinstance(text, str):
        return F.btrim(F.trim(text), whitespace)
    # A column reference is cheap to re-evaluate, and checking first avoids copying most values.
    first = F.substring(text, 1, 1)
    last = F.substring(text, -1, 1)
    is_padded = whitespace.contains(first) | whitespace.contains(last)
    return F.when(is_padded, F.btrim(text, whitespace)).otherwise(F.col(text))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def slice_chars(text: Column | str, start: int, end: int) -> Column:
    """Return the substring from zero-based ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.substring(text, start + 1, end - start)


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches ``pattern``."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def drop_abbreviations(text: Column | str) -> Column:
    """Drop every word containing a dot and join the rest with single spaces."""
    return F.array_join(F.regexp_extract_all(text, F.lit(_PLAIN_WORD), 0), " ")


def first_initial(text: Column | str) -> Column:
    """Return the first character of the first word containing a dot, or null if there is none."""
    return F.regexp_substr(text, F.lit(_START_OF_DOTTED_WORD))


def split_full_name(name: Column | str) -> list[Column]:
    """Split a name on its first two spaces into last_name, first_name and patronymic.

    Missing parts are null, and any extra words remain in the patronymic.
    """
    parts = F.split(name, " ", 3)
    aliases = ("last_name", "first_name", "patronymic")
    return [F.get(parts, index).alias(alias) for index, alias in enumerate(aliases)]


def zero_pad(code: Column | str, width: int) -> Column:
    """Left-pad a code with zeros. Unlike ``lpad``, keep the sign first and never truncate."""
    text = as_column(code).cast("string")
    first_char = F.substring(text, 1, 1)
    signed = F.concat(first_char, F.lpad(F.substring(text, 2, width), width - 1, "0"))
    return (
        F.when(F.length(text) >= width, text)
        .when(first_char.isin("-", "+"), signed)
        .otherwise(F.lpad(text, width, "0"))
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase text, replace 'ё' with 'е' and collapse each whitespace run to one space."""
    return F.regexp_replace(
        F.replace(F.lower(text), F.lit("ё"), F.lit("е")), r"(?U)\s+", " "
    )


def remove_char_at(text: Column | str, position: Column | str) -> Column:
    """Remove the character at the one-based ``position``."""
    return F.overlay(text, F.lit(""), position, 1)
