"""The load jobs: rollups, serving tables and the full refresh.

Each job cleans its input once per rule set and persists the cleaned frame
for the job, so the tables built from it share one scan of the raw rows
(the raw rows are never inferred or re-read per table).  Rollups replace
their snapshots wholesale; serving tables are upserted by key, so reloading
the same input leaves every table unchanged and a reload of a day replaces
its counts instead of adding to them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import aggregates, detail_tables
from reviewlake.operators.cleaning import clean_for_rollups, clean_for_serving
from reviewlake.sources import specs
from reviewlake.sources.store import TableStore


def _counts(store: TableStore, tables) -> DataFrame:
    rows = [(t.name, store.row_count(t)) for t in tables]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


def _upsert_daily(clean: DataFrame, store: TableStore) -> None:
    """Upsert the four daily count tables; each has one row per (day, id) key."""
    for spec, build in (
        (specs.PRODUCT_REVIEW_COUNTS_BY_DATE, aggregates.daily_product_counts),
        (specs.CUSTOMER_VERIFIED_REVIEW_COUNTS_BY_DATE, aggregates.daily_verified_counts),
        (specs.CUSTOMER_HATERS_BY_DATE, aggregates.daily_hater_counts),
        (specs.CUSTOMER_BACKERS_BY_DATE, aggregates.daily_backer_counts),
    ):
        store.upsert(build(clean), spec, loaded_unique=True)


def rollup_job(raw: DataFrame, store: TableStore) -> DataFrame:
    """Clean once with the rollup rules, then replace the three rollup snapshots.

    Returns one row per stored table with its row count after the run.
    """
    clean = clean_for_rollups(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = [
            (specs.PRODUCT_REVIEWS, aggregates.product_rating_stats(clean)),
            (specs.CUSTOMER_REVIEWS, aggregates.customer_verified_totals(clean)),
            (specs.MONTHLY_PRODUCT_TRENDS, aggregates.monthly_product_trends(clean)),
        ]
        for spec, df in tables:
            store.replace(df, spec)
    finally:
        clean.unpersist()
    return _counts(store, specs.ROLLUP_TABLES)


def serving_job(raw: DataFrame, store: TableStore) -> DataFrame:
    """Clean once with the serving rules, then upsert the six serving tables by key.

    Null customers stay in the product tables and are left out of the
    customer-keyed ones.  Returns one row per table with its row count.
    """
    clean = clean_for_serving(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Detail rows go to the upsert as they are: the keyed merge keeps the
        # greatest payload per key, which is the detail tables' own rule.
        store.upsert(clean.select(*detail_tables.PRODUCT_TABLE_COLUMNS), specs.REVIEWS_BY_PRODUCT,
                     detail_tables.PRODUCT_TABLE_PAYLOAD)
        known = clean.where(F.col("customer_id").isNotNull())
        store.upsert(known.select(*detail_tables.CUSTOMER_TABLE_COLUMNS), specs.REVIEWS_BY_CUSTOMER,
                     detail_tables.CUSTOMER_TABLE_PAYLOAD)
        _upsert_daily(clean, store)
    finally:
        clean.unpersist()
    return _counts(store, specs.SERVING_TABLES)


def daily_tables_job(raw: DataFrame, store: TableStore) -> DataFrame:
    """Clean once with the serving rules and upsert only the four daily count tables."""
    clean = clean_for_serving(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _upsert_daily(clean, store)
    finally:
        clean.unpersist()
    return _counts(store, specs.SERVING_TABLES[2:])


def full_refresh(raw: DataFrame, store: TableStore) -> DataFrame:
    """Both jobs on one input: three rollups replaced, six serving tables upserted."""
    rollups = rollup_job(raw, store)
    serving = serving_job(raw, store)
    return rollups.unionByName(serving)


def full_refresh_from_csv(spark: SparkSession, path: str, store: TableStore, **csv_options) -> DataFrame:
    """The load as a review file arrives: read a headed CSV as text, then :func:`full_refresh`."""
    from reviewlake.sources.tables import csv_scan

    raw = csv_scan(spark, path, **csv_options)
    for name in ("review_id", "product_id", "customer_id", "star_rating", "review_date",
                 "verified_purchase", "review_body"):
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("string"))
    return full_refresh(raw, store)
