"""The purchase flag: verified exactly when the raw text is ``'1'``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_verified_text(c: Column) -> Column:
    """True when the raw flag text is exactly ``'1'``; null when the text is null."""
    return c.cast("string") == F.lit("1")


def verified_flag(c: Column) -> Column:
    """Serving flag: true exactly for ``'1'``; null, ``'Y'``, ``'true'`` and the rest are false."""
    return F.coalesce(is_verified_text(c), F.lit(False))
