"""Key lookups over the stored tables, in the order the lookup service returns.

Each is a filter on bare key columns, so it is pushed into the Parquet scan
(and, over a freshly computed table, through the aggregate to the raw scan),
followed by an explicit sort.  An unknown key gives an empty frame with the
full schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_product_reviews(reviews_by_product: DataFrame, product_id: str) -> DataFrame:
    """All reviews of one product: lowest rating first, then review ids descending."""
    return reviews_by_product.where(F.col("product_id") == F.lit(product_id)).orderBy(
        F.col("star_rating").asc(), F.col("review_id").desc()
    )


def lookup_product_reviews_by_star(
    reviews_by_product: DataFrame, product_id: str, star_rating: int
) -> DataFrame:
    """A product's reviews with one rating, review ids descending."""
    return reviews_by_product.where(
        (F.col("product_id") == F.lit(product_id)) & (F.col("star_rating") == F.lit(int(star_rating)))
    ).orderBy(F.col("review_id").desc())


def lookup_customer_reviews(reviews_by_customer: DataFrame, customer_id: int) -> DataFrame:
    """All reviews of one customer: newest review day first, then review ids descending."""
    return reviews_by_customer.where(F.col("customer_id") == F.lit(None if customer_id is None else int(customer_id))).orderBy(
        F.col("review_date").desc(), F.col("review_id").desc()
    )


def lookup_product_stats(product_stats: DataFrame, product_id: str) -> DataFrame:
    """One product's verified review count and mean rating (at most one row)."""
    return product_stats.where(F.col("product_id") == F.lit(product_id))


def lookup_customer_total(customer_totals: DataFrame, customer_id: int) -> DataFrame:
    """One customer's verified review count; the null customer group never matches."""
    return customer_totals.where(F.col("customer_id") == F.lit(None if customer_id is None else int(customer_id)))


def lookup_product_trend(monthly_trends: DataFrame, product_id: str) -> DataFrame:
    """One product's monthly counts in calendar order, the null month last."""
    return monthly_trends.where(F.col("product_id") == F.lit(product_id)).orderBy(
        F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()
    )
