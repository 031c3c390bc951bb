"""Properties: lookup order, ANSI independence, partitioning independence, rollup consistency."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlake import queries
from reviewlake.operators import aggregates, cleaning, lookups
from reviewlake.sources.tables import read_feed
from tests.compare import spark_rows


def test_by_star_lookup_is_review_id_descending(spark, sf001):
    rows = queries.lookup_product_reviews_by_star(spark, sf001).collect()
    ids = [r["review_id"].encode() for r in rows]
    assert rows and ids == sorted(ids, reverse=True)
    assert {r["star_rating"] for r in rows} == {5}


def test_product_lookup_order(spark, sf001):
    rows = queries.lookup_product_reviews(spark, sf001).collect()
    keys = [(r["star_rating"], [-b for b in r["review_id"].encode()]) for r in rows]
    assert keys == sorted(keys)


def test_trend_is_calendar_order_with_null_month_last(spark):
    df = spark.createDataFrame(
        [("P", None, None, 4), ("P", 2024, 2, 1), ("P", 2023, 12, 2), ("P", 2024, 1, 3), ("Q", 2020, 1, 9)],
        "product_id string, year int, month int, monthly_review_count long",
    )
    got = [(r["year"], r["month"]) for r in lookups.lookup_product_trend(df, "P").collect()]
    assert got == [(2023, 12), (2024, 1), (2024, 2), (None, None)]


def test_results_do_not_depend_on_ansi_mode(spark, sf001):
    feed = read_feed(spark, sf001)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = (spark_rows(cleaning.clean_for_serving(feed)), spark_rows(cleaning.clean_for_rollups(feed)))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = (spark_rows(cleaning.clean_for_serving(feed)), spark_rows(cleaning.clean_for_rollups(feed)))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off


def test_results_do_not_depend_on_partitioning(spark, sf001):
    feed = read_feed(spark, sf001)
    one = spark_rows(aggregates.daily_product_counts(cleaning.clean_for_serving(feed.coalesce(1))))
    many = spark_rows(aggregates.daily_product_counts(cleaning.clean_for_serving(feed.repartition(13))))
    assert one == many


def test_monthly_counts_add_up_to_totals(spark, sf001):
    check = queries.rollup_consistency_check(spark, sf001)
    assert check.where(~F.col("matches")).count() == 0
    totals = queries.product_rating_stats(spark, sf001).agg(F.sum("total_reviews")).first()[0]
    customers = queries.customer_verified_totals(spark, sf001).agg(F.sum("verified_review_count")).first()[0]
    assert totals == customers
