"""Schemas, keys and layouts of the nine stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from reviewlake.sources.store import TableSpec


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The correction batch that a row of a detail table came with; null for rows of the feed.
_CORRECTION = (StructField("sent_at", TimestampType()), StructField("batch_id", LongType()))

PRODUCT_REVIEWS = TableSpec(
    name="product_reviews",
    schema=_schema(("product_id", StringType()), ("total_reviews", LongType()), ("avg_rating", DoubleType())),
    key=("product_id",),
    cluster_by=("product_id",),
    order=(),
)
CUSTOMER_REVIEWS = TableSpec(
    name="customer_reviews",
    schema=_schema(("customer_id", LongType()), ("verified_review_count", LongType())),
    key=("customer_id",),
    cluster_by=("customer_id",),
    order=(),
)
MONTHLY_PRODUCT_TRENDS = TableSpec(
    name="monthly_product_trends",
    schema=_schema(
        ("product_id", StringType()), ("year", IntegerType()), ("month", IntegerType()),
        ("monthly_review_count", LongType()),
    ),
    key=("product_id", "year", "month"),
    cluster_by=("product_id",),
    order=(("year", True), ("month", True)),
)
REVIEWS_BY_PRODUCT = TableSpec(
    name="reviews_by_product",
    schema=_schema(
        ("product_id", StringType()), ("star_rating", IntegerType()), ("review_id", StringType()),
        ("review_date", DateType()), ("customer_id", LongType()), ("review_body", StringType()),
        ("verified_purchase", BooleanType()),
    ),
    key=("product_id", "star_rating", "review_id"),
    cluster_by=("product_id",),
    order=(("star_rating", True), ("review_id", False)),
    precedence=_CORRECTION,
)
REVIEWS_BY_CUSTOMER = TableSpec(
    name="reviews_by_customer",
    schema=_schema(
        ("customer_id", LongType()), ("review_date", DateType()), ("review_id", StringType()),
        ("product_id", StringType()), ("star_rating", IntegerType()), ("review_body", StringType()),
        ("verified_purchase", BooleanType()),
    ),
    key=("customer_id", "review_date", "review_id"),
    cluster_by=("customer_id",),
    order=(("review_date", False), ("review_id", False)),
    precedence=_CORRECTION,
)


def _daily(name: str, id_column: str, id_type) -> TableSpec:
    return TableSpec(
        name=name,
        schema=_schema(("review_date", DateType()), (id_column, id_type), ("review_count", LongType())),
        key=("review_date", id_column),
        cluster_by=("review_date",),
        order=(("review_count", False), (id_column, True)),
        month_folders=True,
    )


PRODUCT_REVIEW_COUNTS_BY_DATE = _daily("product_review_counts_by_date", "product_id", StringType())
CUSTOMER_VERIFIED_REVIEW_COUNTS_BY_DATE = _daily(
    "customer_verified_review_counts_by_date", "customer_id", LongType()
)
CUSTOMER_HATERS_BY_DATE = _daily("customer_haters_by_date", "customer_id", LongType())
CUSTOMER_BACKERS_BY_DATE = _daily("customer_backers_by_date", "customer_id", LongType())

ROLLUP_TABLES = (PRODUCT_REVIEWS, CUSTOMER_REVIEWS, MONTHLY_PRODUCT_TRENDS)
SERVING_TABLES = (
    REVIEWS_BY_PRODUCT,
    REVIEWS_BY_CUSTOMER,
    PRODUCT_REVIEW_COUNTS_BY_DATE,
    CUSTOMER_VERIFIED_REVIEW_COUNTS_BY_DATE,
    CUSTOMER_HATERS_BY_DATE,
    CUSTOMER_BACKERS_BY_DATE,
)
ALL_TABLES = ROLLUP_TABLES + SERVING_TABLES

# Daily board name -> stored table spec and its id column.
DAILY_TABLE_BY_BOARD = {
    "products": (PRODUCT_REVIEW_COUNTS_BY_DATE, "product_id"),
    "verified": (CUSTOMER_VERIFIED_REVIEW_COUNTS_BY_DATE, "customer_id"),
    "haters": (CUSTOMER_HATERS_BY_DATE, "customer_id"),
    "backers": (CUSTOMER_BACKERS_BY_DATE, "customer_id"),
}
