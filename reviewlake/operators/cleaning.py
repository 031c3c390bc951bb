"""The two cleaning rule sets.

The rollup rules and the serving rules give different answers on the same
rows, so both are kept:

=====================  ===============================  ================================
                       rollup                           serving
=====================  ===============================  ================================
step order             drop nulls on raw text, keep     read numbers, flag and date,
                       verified, then read              then drop nulls
dates                  exact ``yyyy-MM-dd`` only;       six formats after stripping;
                       unreadable dates stay as null    unreadable dates drop the row
rating ``n/a``         stays, null rating               drops the row
rating ``4.5``         4.5                              4
unverified review      dropped                          kept, flag false
=====================  ===============================  ================================

Both are narrow projections and filters (no shuffle), so Catalyst fuses them
with the scan and pushes the null filters into Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import (
    iso_date,
    is_verified_text,
    serving_date,
    text_to_double,
    text_to_int,
    text_to_long,
    verified_flag,
)

REVIEW_TEXT_COLUMNS = (
    "review_id",
    "product_id",
    "customer_id",
    "star_rating",
    "review_date",
    "verified_purchase",
    "review_body",
)
REQUIRED_COLUMNS = ("review_id", "product_id", "star_rating", "review_date")

SERVING_COLUMNS = (
    "review_id",
    "product_id",
    "customer_id",
    "star_rating",
    "review_date",
    "verified_purchase",
    "review_body",
)
ROLLUP_COLUMNS = ("product_id", "customer_id", "star_rating", "review_date")


def drop_incomplete(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.dropna(subset=list(required))


def keep_verified(df: DataFrame, column: str = "verified_purchase") -> DataFrame:
    """Keep verified rows: raw text ``'1'`` or a true serving flag."""
    c = F.col(column)
    return df.where(c == F.lit(True) if dict(df.dtypes)[column] == "boolean" else is_verified_text(c))


def keep_ratings(df: DataFrame, stars: Iterable[int], column: str = "star_rating") -> DataFrame:
    """Keep a rating band, e.g. ``(1, 2)`` for haters or ``(4, 5)`` for backers."""
    return df.where(F.col(column).isin(list(stars)))


def coerce_integers(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Read rating and customer id text as whole numbers cut toward zero; junk is null."""
    types = types or {"star_rating": "int", "customer_id": "bigint"}
    readers = {"int": text_to_int, "bigint": text_to_long}
    return df.withColumns({name: readers[t](F.col(name)) for name, t in types.items()})


def normalize_verified(df: DataFrame, column: str = "verified_purchase") -> DataFrame:
    """Serving flag: true exactly for raw ``'1'``, false otherwise (null included)."""
    return df.withColumn(column, verified_flag(F.col(column)))


def normalize_dates(df: DataFrame, column: str = "review_date") -> DataFrame:
    """Serving date rule: strip, then the first of six formats forming a real date."""
    return df.withColumn(column, serving_date(F.col(column)))


def parse_iso_dates(df: DataFrame, column: str = "review_date") -> DataFrame:
    """Rollup date rule: exact ``yyyy-MM-dd`` naming a real day, else null."""
    return df.withColumn(column, iso_date(F.col(column)))


def add_year_month(df: DataFrame, column: str = "review_date") -> DataFrame:
    """Add calendar ``year`` and ``month`` of a date column; null in, null out."""
    return df.withColumns({"year": F.year(column), "month": F.month(column)})


def serving_typed(raw: DataFrame) -> DataFrame:
    """Raw rows with the serving readings applied, before any row is dropped.

    Extra columns of ``raw`` (source file, line, arrival time) pass through so
    quarantine and streaming jobs can keep them.

    The rating and date readings decide which rows survive.  They come out of
    a one-row generator so each is evaluated once per row: with a plain
    projection Catalyst would copy both readings into any filter placed on
    them and evaluate them again.  The customer and flag readings stay
    ordinary projections, so a query that never uses them never computes
    them.
    """
    readings = F.struct(
        text_to_int(F.col("star_rating")).alias("_star"),
        serving_date(F.col("review_date")).alias("_day"),
    )
    return (
        raw.select("*", F.inline(F.array(readings)))
        .withColumns(
            {
                "customer_id": text_to_long(F.col("customer_id")),
                "star_rating": F.col("_star"),
                "review_date": F.col("_day"),
                "verified_purchase": verified_flag(F.col("verified_purchase")),
            }
        )
        .drop("_star", "_day")
    )


def serving_kept(typed: DataFrame) -> Column:
    """The serving keep condition over :func:`serving_typed` rows."""
    cond = None
    for name in REQUIRED_COLUMNS:
        test = F.col(name).isNotNull()
        cond = test if cond is None else cond & test
    return cond


def clean_for_serving(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Serving rule set: read numbers, flag and date, then drop incomplete rows.

    One output row per surviving input row, repeats included.  ``keep`` names
    extra input columns to carry along (for example ``arrived_at``).  The id
    null checks run before any reading and are pushed into the Parquet scan.
    """
    present = raw.where(F.col("review_id").isNotNull() & F.col("product_id").isNotNull())
    typed = serving_typed(present)
    return typed.where(serving_kept(typed)).select(*SERVING_COLUMNS, *keep)


def rollup_kept(raw: DataFrame) -> Column:
    """Rollup keep condition on raw text: required fields present and flag ``'1'``."""
    cond = is_verified_text(F.col("verified_purchase"))
    for name in REQUIRED_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond


def clean_for_rollups(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Rollup rule set: drop rows with raw nulls or no verified flag, then read.

    Nulls are judged on the raw text, so a row whose rating or date cannot be
    read stays with a null value: ``'n/a'`` ratings count as reviews but not
    in the mean, and unreadable dates form a null month.
    """
    return raw.where(rollup_kept(raw)).select(
        "product_id",
        text_to_long(F.col("customer_id")).alias("customer_id"),
        text_to_double(F.col("star_rating")).alias("star_rating"),
        iso_date(F.col("review_date")).alias("review_date"),
        *keep,
    )
