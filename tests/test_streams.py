"""Streams restarted between files neither lose nor double count rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlake.operators import aggregates, cleaning, detail_tables
from reviewlake.plans.incremental import BOARD_COUNTS
from reviewlake.sources import specs
from reviewlake.sources.store import TableStore, fresh_folder
from reviewlake.sources.tables import RAW_REVIEW_SCHEMA, read_feed
from reviewlake.operators.rankings import top_per_day
from reviewlake.streaming.daily_counts import DAILY_TOP_PRODUCTS, start_daily_counts_stream, start_daily_top_products_stream
from reviewlake.streaming.review_table import customer_table, start_customer_table_stream
from reviewlake.streaming.rollups import start_rollup_stream
from reviewlake.streaming.sources import parquet_stream, run_to_end
from tests.compare import spark_rows


def _landing(spark, feed):
    """Split the feed into three arrival slices written as separate files of one landing folder."""
    folder = fresh_folder(spark, "test-landing")
    cuts = feed.approxQuantile("src_line", [0.5], 0.0)
    ts = sorted(r[0] for r in feed.select("arrived_at").distinct().collect())
    edges = [ts[len(ts) // 3], ts[2 * len(ts) // 3]]
    slices = [
        feed.where(F.col("arrived_at") < edges[0]),
        feed.where((F.col("arrived_at") >= edges[0]) & (F.col("arrived_at") < edges[1])),
        feed.where(F.col("arrived_at") >= edges[1]),
    ]
    return folder, slices


def test_restarted_streams_equal_batch(spark, sf0001):
    feed = read_feed(spark, sf0001)
    folder, slices = _landing(spark, feed)
    root = fresh_folder(spark, "test-streams")
    store = TableStore(spark, f"{root}/store")
    # First run sees two slices, the restart sees the third.
    for i, part in enumerate(slices):
        part.coalesce(1).write.mode("append").parquet(folder)
        if i == 0:
            continue
        for start, name in [(start_daily_counts_stream, "counts"), (start_rollup_stream, "rollups"),
                            (start_customer_table_stream, "customers")]:
            run_to_end(start(parquet_stream(spark, folder), store, f"{root}/checkpoint-{name}"))
    clean = cleaning.clean_for_serving(feed)
    want_counts = spark_rows(aggregates.all_board_counts(clean).select(*BOARD_COUNTS.columns))
    assert spark_rows(store.read(BOARD_COUNTS)) == want_counts
    want_stats = spark_rows(aggregates.product_rating_stats(cleaning.clean_for_rollups(feed)))
    assert spark_rows(store.read(specs.PRODUCT_REVIEWS)) == want_stats
    got = spark_rows(customer_table(store))
    assert len(got) == detail_tables.reviews_by_customer(clean).count()


def test_small_files_are_stored_together(spark, sf0001):
    """A table is rewritten for a fair amount of rows, not for each file."""
    root = fresh_folder(spark, "test-small-files")
    read_feed(spark, sf0001).repartition(5).write.parquet(f"{root}/feed")
    query = start_daily_counts_stream(parquet_stream(spark, f"{root}/feed"), TableStore(spark, f"{root}/store"), f"{root}/checkpoint")
    run_to_end(query)
    assert query.lastProgress["batchId"] == 0


def test_top_products_count_each_micro_batch_once(spark):
    """Ranking the days of a micro-batch reads its counts; it does not update the running counts again."""
    root = fresh_folder(spark, "test-top-products")
    # Reviews made up for this test: product P0 has one, P1 two, P2 three.
    rows = [(f"R{p}{i}", f"P{p}", "7", "5", "2024-01-02", "1", "fine") for p in range(3) for i in range(p + 1)]
    spark.createDataFrame(rows, RAW_REVIEW_SCHEMA).coalesce(1).write.parquet(f"{root}/feed")
    store = TableStore(spark, f"{root}/store")
    query = start_daily_top_products_stream(parquet_stream(spark, f"{root}/feed"), store, f"{root}/checkpoint")
    run_to_end(query)
    ranked = store.read(DAILY_TOP_PRODUCTS).orderBy("rank").select("rank", "product_id", "review_count").collect()
    assert [tuple(r) for r in ranked] == [(1, "P2", 3), (2, "P1", 2), (3, "P0", 1)]
    assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] == 3
