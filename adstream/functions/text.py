"""Text normalisation for listing fields.

Spark's ``trim`` removes only spaces and its casts reject Persian digits, so
white space and digits are handled here with regular expressions and
``translate``; everything stays a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by Python's str.strip(): the Unicode White_Space
# characters plus the information separators U+001C..U+001F.
WHITE_SPACE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
               r"\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]")
_EDGE_SPACE = f"^{WHITE_SPACE}+|{WHITE_SPACE}+\\z"

# Decimal digits accepted in numbers: ASCII, Extended Arabic-Indic (Persian)
# U+06F0..U+06F9 and Arabic-Indic U+0660..U+0669.
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
ASCII_DIGITS = "0123456789"
DIGITS_ONLY = r"^[0-9\x{06F0}-\x{06F9}\x{0660}-\x{0669}]+\z"

# Arabic thousands separator U+066C.
ARABIC_THOUSANDS = "٬"

# Title separator between make, model and trim: Arabic comma U+060C and a space.
TITLE_SEPARATOR = "، "

# Mileage words: "used" and "zero"; either means a mileage of 0.
MILEAGE_USED = "کارکرده"
MILEAGE_ZERO = "صفر"


def strip(text: Column) -> Column:
    """Remove Unicode white space at both ends, like Python's str.strip()."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def ascii_digits(text: Column) -> Column:
    """Persian and Arabic-Indic digits turned into ASCII digits."""
    return F.translate(F.translate(text, PERSIAN_DIGITS, ASCII_DIGITS),
                       ARABIC_INDIC_DIGITS, ASCII_DIGITS)


def digits_to_long(text: Column) -> Column:
    """One or more ASCII/Persian/Arabic-Indic digits as a BIGINT, else NULL."""
    return F.when(text.rlike(DIGITS_ONLY),
                  ascii_digits(text).try_cast("bigint"))


def numeric_price(price: Column) -> Column:
    """A price without ASCII commas and U+066C, as a BIGINT above 0, else NULL."""
    cleaned = F.translate(price, "," + ARABIC_THOUSANDS, "")
    value = digits_to_long(cleaned)
    return F.when(value > 0, value)


def title_part(title: Column, index: int) -> Column:
    """Part ``index`` of a title split on the separator, stripped; NULL if absent."""
    return strip(F.get(F.split(title, TITLE_SEPARATOR), index))


def mileage_number(mileage: Column) -> Column:
    """Mileage as ASCII digits without leading zeros, else NULL.

    "0" when the text says used or zero; otherwise the text before the first
    ASCII space, without ASCII commas, must be digits fitting a BIGINT.
    """
    token = F.translate(F.substring_index(mileage, " ", 1), ",", "")
    number = digits_to_long(token)
    return (F.when(mileage.contains(MILEAGE_USED) | mileage.contains(MILEAGE_ZERO),
                   F.lit("0"))
            .otherwise(number.cast("string")))
