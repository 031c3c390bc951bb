"""Reading decimal numbers out of raw text, as native Spark expressions.

Raw review fields arrive as text: ``'5'``, ``' 5'``, ``'4.5'``, ``'5.0'``,
``'n/a'``, ``'123.0'``, numbers above 2^31.  The rules here read the text as
a decimal number with surrounding white space ignored and give null for
anything else.  Integer readings cut the fraction toward zero.  Nothing here
depends on ANSI mode: every cast is a ``try_cast`` behind a shape check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.  NaN and infinity spellings are not
# numbers here.  Surrounding white space (tabs and line breaks included) is
# allowed by the patterns themselves, so no separate strip pass is needed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_PLAIN_DECIMAL = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
_BARE_FRACTION = r"^\s*[+-]?\.[0-9]+\s*$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _whole_number(c: Column, sql_type: str) -> Column:
    s = c.cast("string")
    # The integer part of plain decimal text is read exactly, so 64-bit ids
    # keep every digit; exponent forms are read as an exact decimal (wide
    # enough for every 64-bit value) and cut toward zero.
    return (
        F.when(s.rlike(_PLAIN_DECIMAL), F.regexp_extract(s, _PLAIN_DECIMAL, 1).try_cast(sql_type))
        .when(s.rlike(_BARE_FRACTION), F.lit(0).cast(sql_type))
        .when(s.rlike(NUMBER_PATTERN), strip_space(s).try_cast("decimal(38,18)").try_cast(sql_type))
    )


def text_to_long(c: Column) -> Column:
    """Read text as a decimal number cut toward zero, as a 64-bit integer, else null."""
    return _whole_number(c, "bigint")


def text_to_int(c: Column) -> Column:
    """Read text as a decimal number cut toward zero, as a 32-bit integer, else null."""
    return _whole_number(c, "int")


def text_to_double(c: Column) -> Column:
    """Read text as a decimal number, fraction kept, else null."""
    s = c.cast("string")
    return F.when(s.rlike(NUMBER_PATTERN), strip_space(s).try_cast("double"))
