"""Column expressions for parsing fields, numbers and genre names. They never raise on malformed input."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches ASCII digits with an optional sign, decimal point, exponent and surrounding spaces or tabs.
# The capture groups are the sign, integer digits, fractional digits and exponent. Spark's casts
# would also accept '4f', 'NaN' and hexadecimal. Possessive quantifiers keep matching time linear.
NUMBER_PATTERN = r"\A[ \t]*+([+-]?+)(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?+[0-9]++))?+[ \t]*+\z"
PLAIN_INTEGER_PATTERN = r"\A[0-9]{1,18}+\z"
BLANK_PATTERN = r"\A[ \t]*+\z"

MAX_INTEGER_DIGITS = 19


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a line on a literal separator, left to right. Quotes get no special handling."""
    return F.split(line, re.escape(separator))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces and tabs."""
    return text.rlike(BLANK_PATTERN)


def parse_double(text: Column) -> Column:
    """Parse a string as a double, returning null if it is invalid or not finite."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_long(text: Column) -> Column:
    """Parse a string as a long, truncating any fraction. Returns null if it is invalid or overflows 64 bits.

    Casting through double would corrupt ids beyond 53 bits, so the decimal point is shifted in the string instead.
    """
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(int_part, frac_part), F.lit("0"))
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0.0)) - F.length(frac_part)
    width = F.least(
        F.greatest(F.length(digits) + shift, F.lit(0)), F.lit(MAX_INTEGER_DIGITS + 1)
    )
    int_text = F.concat(sign, F.lit("0"), F.rpad(digits, width.cast("int"), "0"))
    return (
        F.when(text.rlike(PLAIN_INTEGER_PATTERN), text)
        .when(text.rlike(NUMBER_PATTERN), int_text)
        .try_cast("bigint")
    )


def split_genres(genres: Column | str = "genres") -> Column:
    """Split a pipe-delimited genres string into distinct non-empty names, without normalizing them."""
    return F.array_distinct(F.array_remove(split_fields(genres, "|"), ""))
