"""Erasing customers from the nine stored tables.

Whatever an erased review entered is computed anew from the reviews that remain: each
count, mean and detail row whose group it was in.  All other groups, and the files of
subfolders without such groups, stay as they are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import text_to_long
from reviewlake.operators import aggregates, detail_tables
from reviewlake.operators.cleaning import clean_for_rollups, clean_for_serving
from reviewlake.sources import specs
from reviewlake.sources.store import TableStore

# Of each table: its rule set, how it is computed, and the columns whose groups are computed anew.
_TABLES = (
    (specs.PRODUCT_REVIEWS, clean_for_rollups, aggregates.product_rating_stats, ("product_id",)),
    (specs.CUSTOMER_REVIEWS, clean_for_rollups, aggregates.customer_verified_totals, ("customer_id",)),
    (specs.MONTHLY_PRODUCT_TRENDS, clean_for_rollups, aggregates.monthly_product_trends, ("product_id",)),
    (specs.REVIEWS_BY_PRODUCT, clean_for_serving, detail_tables.reviews_by_product, detail_tables.PRODUCT_TABLE_KEY),
    (specs.REVIEWS_BY_CUSTOMER, clean_for_serving, detail_tables.reviews_by_customer, ("customer_id",)),
    (specs.PRODUCT_REVIEW_COUNTS_BY_DATE, clean_for_serving, aggregates.daily_product_counts, ("review_date", "product_id")),
    (specs.CUSTOMER_VERIFIED_REVIEW_COUNTS_BY_DATE, clean_for_serving, aggregates.daily_verified_counts, ("review_date", "customer_id")),
    (specs.CUSTOMER_HATERS_BY_DATE, clean_for_serving, aggregates.daily_hater_counts, ("review_date", "customer_id")),
    (specs.CUSTOMER_BACKERS_BY_DATE, clean_for_serving, aggregates.daily_backer_counts, ("review_date", "customer_id")),
)


def _changed(before: DataFrame, after: DataFrame, spec) -> int:
    """How many keys have other values than before; means may differ by rounding."""
    same = F.lit(True)
    for f in spec.schema:
        if f.name not in spec.key:
            old, new = F.col(f"old.{f.name}"), F.col(f"new.{f.name}")
            equal = old.eqNullSafe(new)
            if f.dataType.typeName() == "double":
                equal = equal | F.coalesce(F.abs(old - new) <= 1e-9 * F.abs(old), F.lit(False))
            same = same & equal
    keys = F.lit(True)
    for k in spec.key:
        keys = keys & F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}"))
    return before.alias("old").join(after.alias("new"), keys).where(~same).count()


def _sized(keys: DataFrame) -> DataFrame:
    """``keys``, kept and counted, so that Spark knows how few they are and need not shuffle all reviews to meet them."""
    keys = keys.persist()
    keys.count()
    return keys


def erase_customers(raw: DataFrame, store: TableStore, customers: DataFrame) -> DataFrame:
    """Remove the reviews of ``customers`` (one column of numbers) from all nine tables of ``store``.

    ``raw`` holds the rows that the tables were loaded from.  Returns ``table_name``,
    ``rows_before``, ``rows_after`` and ``rows_changed`` (keys that stay with other values).
    Rows without a readable customer number stay; unknown customers change nothing, and neither does erasing twice.
    """
    (column,) = customers.columns
    customers = _sized(customers.select(F.col(column).cast("long").alias("_erased")).distinct())
    theirs = text_to_long(F.col("customer_id")) == F.col("_erased")
    gone = raw.join(customers, theirs, "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    remaining, found = raw.join(customers, theirs, "left_anti"), []
    try:
        for spec, clean, build, groups in _TABLES:
            groups = list(groups)
            touched = _sized(build(clean(gone)).select(*groups).distinct())
            before = store.read(spec).join(touched, groups, "left_semi").persist(StorageLevel.DISK_ONLY)
            after = build(clean(remaining).join(touched, groups, "left_semi")).persist(StorageLevel.DISK_ONLY)
            rows, fewer = store.row_count(spec), before.count() - after.count()
            found.append((spec.name, rows, rows - fewer, _changed(before, after, spec)))
            store.replace_groups(after, spec, touched)
            for df in (touched, before, after):
                df.unpersist()
    finally:
        gone.unpersist()
        customers.unpersist()
    return store.spark.createDataFrame(found, "table_name string, rows_before long, rows_after long, rows_changed long")
