"""Column expressions for reading raw text lines.

Every function here returns a Spark Column built from built-in functions only, so it stays
inside whole-stage code generation and never calls into Python per row.

Conventions shared by all line formats:
    * one trailing carriage return is dropped (lines written on Windows hosts end in CR);
    * a "field" is the text between single separators, so two spaces make an empty field;
    * empty fields at the end of a line do not count (a trailing separator adds nothing).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed integer: optional '+' or '-', then one or more ASCII digits.
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction (or a fraction alone),
# and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# English month abbreviations, in calendar order, for dd/Mon/yyyy stamps.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line) -> Column:
    """The line without one trailing carriage return."""
    c = _col(line)
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def is_blank(line) -> Column:
    """True for a non-empty line made only of spaces (tabs are not spaces here)."""
    c = _col(line)
    return (F.length(c) > 0) & (F.translate(c, " ", "") == "")


def is_empty_or_blank(line) -> Column:
    """True for an empty line or one made only of spaces."""
    return F.translate(_col(line), " ", "") == ""


def leading_token(line, sep: str = " ") -> Column:
    """Text before the first ``sep``; the whole line when there is none.

    An empty line or a line starting with ``sep`` gives ''.
    """
    return F.substring_index(_col(line), sep, 1)


def fields(line, sep: str) -> Column:
    """Split at every single ``sep``, dropping empty fields at the end of the line.

    ``sep`` is a literal character. The result is an empty array for a line holding nothing
    but separators (or nothing at all).
    """
    c = _col(line)
    esc = "\\" + sep if sep in r".$^{[(|)*+?\\" else sep
    trimmed = F.regexp_replace(c, f"({esc})+\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, esc))


def field(arr, i: int) -> Column:
    """1-based field ``i`` of an array of fields, or null when missing."""
    return F.try_element_at(_col(arr), F.lit(i))


def is_signed_int(text) -> Column:
    """True when ``text`` is a signed integer that fits in 64 bits."""
    c = _col(text)
    return F.coalesce(c.rlike(SIGNED_INT_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal(text) -> Column:
    """True when ``text`` is a decimal number such as 12, -3.00, .5 or 1.5E+03."""
    return F.coalesce(_col(text).rlike(DECIMAL_PATTERN), F.lit(False))


def parent_folder(path) -> Column:
    """Name of the folder directly holding ``path``: the text between its last two '/'."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-2))


def _month_number(abbrev: Column) -> Column:
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS)
                            for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(months, F.lower(abbrev))


# The first '[' of the line, then dd/Mon/yyyy.
_BRACKET_DATE = r"^[^\[]*\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4})"
# The first '[' of the line, then dd/Mon/yyyy:HH:MM:SS, a space and a +hhmm or -hhmm zone.
_BRACKET_STAMP = (r"^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}"
                  r" [+-][0-9]{4})")


def bracket_date(line) -> Column:
    """Calendar date written as dd/Mon/yyyy right after the first '[', in the line's own zone.

    Null when the first '[' is not followed by such a date or the date is impossible.
    """
    c = _col(line)
    day = F.regexp_extract(c, _BRACKET_DATE, 1)
    month = _month_number(F.regexp_extract(c, _BRACKET_DATE, 2))
    year = F.regexp_extract(c, _BRACKET_DATE, 3)
    text = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), day)
    return F.when(c.rlike(_BRACKET_DATE) & month.isNotNull(),
                  F.try_to_date(text, "yyyy-MM-dd"))


def bracket_event_time(line) -> Column:
    """UTC timestamp of a dd/Mon/yyyy:HH:MM:SS +hhmm stamp after the first '['; else null."""
    stamp = F.regexp_extract(_col(line), _BRACKET_STAMP, 1)
    return F.try_to_timestamp(stamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def prefix_bucket(phone, prefixes=("133", "135", "137", "138"), default: int = 4) -> Column:
    """Bucket of a phone number by its first three characters.

    The default prefixes are the operator prefixes 133, 135, 137 and 138, giving buckets 0 to 3
    in that order; anything else, short numbers included, goes to ``default``.
    """
    c = _col(phone)
    lookup = F.create_map(*[x for i, p in enumerate(prefixes) for x in (F.lit(p), F.lit(i))])
    key = F.when(F.length(c) >= 3, F.substring(c, 1, 3))
    return F.coalesce(F.try_element_at(lookup, key), F.lit(default)).cast("int")
