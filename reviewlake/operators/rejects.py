"""Quarantine: the raw rows each rule set drops, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import is_verified_text
from reviewlake.operators.cleaning import REQUIRED_COLUMNS, serving_typed

SERVING_REJECT_REASONS = (
    "missing_review_id",
    "missing_product_id",
    "bad_star_rating",
    "bad_review_date",
)
ROLLUP_REJECT_REASONS = ("missing_field", "not_verified")


def serving_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row the serving rules drop, with the first failing reason.

    Rows kept by :func:`~reviewlake.operators.cleaning.clean_for_serving` never
    appear, so rejects plus kept rows equal the raw rows in number.
    """
    typed = serving_typed(raw)
    reason = (
        F.when(F.col("review_id").isNull(), F.lit("missing_review_id"))
        .when(F.col("product_id").isNull(), F.lit("missing_product_id"))
        .when(F.col("star_rating").isNull(), F.lit("bad_star_rating"))
        .when(F.col("review_date").isNull(), F.lit("bad_review_date"))
    )
    return (
        typed.select("src_file", "src_line", "review_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def rollup_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row the rollup rules drop: a missing required field, else unverified."""
    missing = None
    for name in REQUIRED_COLUMNS:
        test = F.col(name).isNull()
        missing = test if missing is None else missing | test
    verified = F.coalesce(is_verified_text(F.col("verified_purchase")), F.lit(False))
    reason = F.when(missing, F.lit("missing_field")).when(~verified, F.lit("not_verified"))
    return (
        raw.select("src_file", "src_line", "review_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
