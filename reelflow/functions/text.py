"""Lenient text parsing as column expressions.

Rating lines come from producers that do not validate anything, so every
parser here yields NULL for a malformed value instead of failing the batch
(ANSI casts would throw). All of them compile to JVM expressions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written exactly as yyyy-MM-dd, nothing before or after.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Leading or trailing control characters and blanks (code 32 or below).
EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# An optional sign, decimal digits and an optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The integer part of such a number.
INTEGER_PART_PATTERN = r"^[+-]?[0-9]+"

SECONDS_PER_DAY = 86400


def decode_utf8(binary: Column) -> Column:
    """Bytes to text, decoded as UTF-8."""
    return binary.cast("string")


def comma_fields(text: Column) -> Column:
    """Split at every comma; quotes mean nothing and empty fields stay."""
    return F.split(text, ",", -1)


def field(fields: Column, index: int) -> Column:
    """The 0-based field of a split line, NULL when the line is shorter."""
    return F.get(fields, index)


def strict_date_timestamp(text: Column) -> Column:
    """Midnight UTC of a yyyy-MM-dd calendar date, else NULL.

    Rejects other layouts (2023/04/05, 20230405, dates with blanks) and
    impossible days (2023-02-30). Built from the day number, so the result
    does not depend on the session time zone.
    """
    day = F.unix_date(F.try_to_date(text, "yyyy-MM-dd"))
    return F.when(
        text.rlike(ISO_DATE_PATTERN),
        F.timestamp_seconds(day.cast("long") * SECONDS_PER_DAY),
    )


def strip_edge_controls(text: Column) -> Column:
    """Remove leading and trailing characters of code 32 or below."""
    return F.regexp_replace(text, EDGE_CONTROL_PATTERN, "")


def lenient_int(text: Column) -> Column:
    """A 32-bit integer from loosely written text, else NULL.

    Blanks and control characters around the value are ignored, a sign is
    allowed and a decimal fraction is cut off (``4.5`` gives 4). Anything
    else (``x``, ``NaN``, ``#17``, ``4.5.1``) and values outside the 32-bit
    range give NULL.

    ``try_cast`` already trims characters of code 32 or below and reads a
    signed integer, so it settles the common case without a regular
    expression; only text it rejects is tried as a number with a fraction.
    It would trim a DEL character (code 127) too, which makes a value malformed.
    """
    stripped = strip_edge_controls(text)
    with_fraction = F.when(
        stripped.rlike(DECIMAL_PATTERN),
        F.regexp_extract(stripped, INTEGER_PART_PATTERN, 0).try_cast("int"),
    )
    plain = F.when(~text.contains("\x7f"), text.try_cast("int"))
    return F.coalesce(plain, with_fraction)


def trimmed_int(text: Column) -> Column:
    """A 32-bit decimal integer after removing surrounding white space.

    Leading zeros are ignored; a sign is allowed; anything else is NULL.
    """
    stripped = F.regexp_replace(text, r"^\s+|\s+\z", "")
    return F.when(stripped.rlike(r"^[+-]?[0-9]+\z"), stripped.try_cast("int"))


def strip_line_break(text: Column) -> Column:
    """Drop one carriage return that ends a line (a CRLF file's line break)."""
    return F.regexp_replace(text, r"\r\z", "")


def before_first_comma(text: Column) -> Column:
    """The text before the first comma, or the whole text without one."""
    return F.substring_index(text, ",", 1)


def only_commas(text: Column) -> Column:
    """True for a non-empty line made only of commas."""
    return text.rlike(r"^,+\z")
