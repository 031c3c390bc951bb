"""The two review detail tables: one stored row per lookup key.

A key can arrive several times (repeated files, edited copies).  The stored
row is the one whose payload is greatest, compared field by field in a fixed
order, texts by bytes, false below true and null below every value.  That is
``max(struct(payload))`` per key: an aggregate with a partial, map-side step,
shuffled on the full key, so a hot product or customer spreads over the
review ids instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_TABLE_KEY = ("product_id", "star_rating", "review_id")
PRODUCT_TABLE_PAYLOAD = ("review_date", "customer_id", "review_body", "verified_purchase")
PRODUCT_TABLE_COLUMNS = PRODUCT_TABLE_KEY + PRODUCT_TABLE_PAYLOAD

CUSTOMER_TABLE_KEY = ("customer_id", "review_date", "review_id")
CUSTOMER_TABLE_PAYLOAD = ("product_id", "star_rating", "review_body", "verified_purchase")
CUSTOMER_TABLE_COLUMNS = CUSTOMER_TABLE_KEY + CUSTOMER_TABLE_PAYLOAD


def latest_per_key(rows: DataFrame, key, payload, order_first=()) -> DataFrame:
    """One row per ``key``: the greatest ``(*order_first, *payload)``.

    ``order_first`` puts ranking columns (a batch sequence, an arrival time)
    ahead of the payload, so a newer copy wins before payloads are compared.
    """
    ranked = F.max(F.struct(*order_first, *payload)).alias("_winner")
    return rows.groupBy(*key).agg(ranked).select(
        *key, *[F.col(f"_winner.{c}").alias(c) for c in payload]
    )


def reviews_by_product(serving_clean: DataFrame) -> DataFrame:
    """Product review table: one row per (product_id, star_rating, review_id)."""
    return latest_per_key(serving_clean, PRODUCT_TABLE_KEY, PRODUCT_TABLE_PAYLOAD)


def reviews_by_customer(serving_clean: DataFrame) -> DataFrame:
    """Customer review table: one row per (customer_id, review_date, review_id), known customers only."""
    known = serving_clean.where(F.col("customer_id").isNotNull())
    return latest_per_key(known, CUSTOMER_TABLE_KEY, CUSTOMER_TABLE_PAYLOAD)
