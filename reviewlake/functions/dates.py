"""Reading review days out of raw date text.

Two readings exist because the two rule sets disagree:

* the rollup rule (:func:`iso_date`) accepts only ``yyyy-MM-dd`` with two-digit
  month and day that names a real date;
* the serving rule (:func:`serving_date`) ignores surrounding white space and
  takes the first of six formats that forms a real calendar date.

Both are compositions of ``rlike`` shape checks, ``regexp_replace`` and one
``try_to_date`` per candidate, so they stay inside whole-stage code
generation, never raise on junk, and keep the generated code small enough
for the JIT compiler.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The serving formats in the order they are tried.  Month-first wins when a
# text reads both ways (01-02-03 is January 2).  M and d take one or two
# digits, yyyy four digits, yy exactly two (69-99 in the 1900s, 00-68 in the
# 2000s).
SERVING_DATE_FORMATS = ("yyyy-M-d", "M-d-yy", "M/d/yy", "yyyy/M/d", "d-M-yy", "d/M/yy")

# Four-digit year first, dash or slash used twice; surrounding white space
# (tabs included) is allowed and ignored.
_FULL_YEAR = r"^\s*(?!0000)([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})\s*$"
# Two one-or-two-digit fields, then a two-digit year.
_SHORT_YEAR = r"^\s*([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{2})\s*$"
_READ = "yyyy-M-d"


def _short_year(c: Column, first: str, second: str) -> Column:
    # Rewrite to yy-M-d, then put the century in front.
    ymd = F.regexp_replace(c, _SHORT_YEAR, f"$4-{first}-{second}")
    century = F.when(F.substring(ymd, 1, 2) >= F.lit("69"), F.lit("19")).otherwise(F.lit("20"))
    return F.when(c.rlike(_SHORT_YEAR), F.try_to_date(F.concat(century, ymd), _READ))


def _candidates(c: Column) -> list[Column]:
    full = F.when(c.rlike(_FULL_YEAR), F.try_to_date(F.regexp_replace(c, _FULL_YEAR, "$1-$3-$4"), _READ))
    month_first = _short_year(c, "$1", "$3")
    day_first = _short_year(c, "$3", "$1")
    return [full, month_first, day_first]


def serving_date(c: Column) -> Column:
    """Serving rule: first of :data:`SERVING_DATE_FORMATS` giving a real date, else null.

    The two four-digit-year formats and the two separators of each short
    format never read the same text, so three candidates cover the six
    formats in their order.
    """
    return F.coalesce(*_candidates(c.cast("string")))


def serving_date_format(c: Column) -> Column:
    """The first serving format that reads ``c`` as a real date, else null."""
    s = c.cast("string")
    full, month_first, day_first = _candidates(s)
    slash = s.contains("/")
    return (
        F.when(full.isNotNull(), F.when(slash, F.lit("yyyy/M/d")).otherwise(F.lit("yyyy-M-d")))
        .when(month_first.isNotNull(), F.when(slash, F.lit("M/d/yy")).otherwise(F.lit("M-d-yy")))
        .when(day_first.isNotNull(), F.when(slash, F.lit("d/M/yy")).otherwise(F.lit("d-M-yy")))
    )


def iso_date(c: Column) -> Column:
    """Rollup rule: a date only for exact ``yyyy-MM-dd`` text naming a real day."""
    s = c.cast("string")
    return F.when(s.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
