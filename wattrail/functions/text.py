"""Text-to-number rules shared by typing, validation and log parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer numeral: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Characters allowed in a string signal: ASCII letters and digits, space, and _ - + . ,
SAFE_STRING_PATTERN = r"^[A-Za-z0-9_ +.,-]+\z"

WHITESPACE = " \t\n\r\f\u000b"


def strip_space(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def finite_number(text: Column) -> Column:
    """The text, trimmed of white space, as a finite double; NULL when it is not a decimal number.

    ' 42 ' and '1e3' convert; 'NaN', 'inf', '12,5', '0x1F' and '' do not, nor does a
    numeral too large for a double.
    """
    trimmed = strip_space(text)
    number = trimmed.try_cast("double")
    finite = F.abs(number) < F.lit(float("inf"))
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & finite, number)


def integer_numeral(text: Column) -> Column:
    """The trimmed text as a long when it is an integer numeral ('3.7' is not); else NULL."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("long"))


def is_safe_string(text: Column) -> Column:
    """Non-NULL, non-empty, and only ASCII letters, digits, space and _ - + . , characters."""
    return F.coalesce(text.rlike(SAFE_STRING_PATTERN), F.lit(False))


def split_list(text: Column, sep: str = ",") -> Column:
    """A comma list as an array: parts trimmed of spaces, empty parts dropped, NULL stays NULL."""
    parts = F.transform(F.split(text, sep), lambda p: F.btrim(p, F.lit(" ")))
    return F.filter(parts, lambda p: p != F.lit(""))
