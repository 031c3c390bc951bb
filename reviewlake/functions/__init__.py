"""Column expressions: reading numbers, flags and dates out of raw review text."""

from reviewlake.functions.numbers import (
    NUMBER_PATTERN,
    strip_space,
    text_to_double,
    text_to_int,
    text_to_long,
)
from reviewlake.functions.dates import (
    SERVING_DATE_FORMATS,
    iso_date,
    serving_date,
    serving_date_format,
    utc_day,
)
from reviewlake.functions.flags import verified_flag, is_verified_text

__all__ = [
    "NUMBER_PATTERN",
    "strip_space",
    "text_to_double",
    "text_to_int",
    "text_to_long",
    "SERVING_DATE_FORMATS",
    "iso_date",
    "serving_date",
    "serving_date_format",
    "utc_day",
    "verified_flag",
    "is_verified_text",
]
