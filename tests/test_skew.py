"""A product holding a third of all rows is spread over tasks, never gathered in one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake.operators.positions import with_group_positions
from reviewlake.sources import specs
from reviewlake.sources.store import merge_by_key

TASKS = 8


@pytest.fixture()
def hot_reviews(spark):
    # Made-up detail rows: product HOT holds a third, 500 other products share the rest.
    n = 30000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("P%04d", F.col("id") % 500)).alias("product_id"),
        (F.col("id") % 5 + 1).cast("int").alias("star_rating"),
        F.format_string("R%08d", F.col("id")).alias("review_id"),
        F.lit(None).cast("date").alias("review_date"),
        F.col("id").alias("customer_id"),
        F.lit("body").alias("review_body"),
        F.lit(True).alias("verified_purchase"),
    )
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(TASKS))
    yield df, n
    for k, v in before.items():
        spark.conf.set(k, v)


def largest_task_share(df, n):
    sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    return max(r["count"] for r in sizes) / n


def test_keyed_merge_spreads_a_hot_product(hot_reviews):
    df, n = hot_reviews
    merged = merge_by_key(None, df, specs.REVIEWS_BY_PRODUCT)
    assert merged.count() == n
    assert largest_task_share(merged, n) < 0.25


def test_positions_spread_a_hot_product(hot_reviews):
    df, n = hot_reviews
    positioned = with_group_positions(df, [(["product_id"], "position")], [F.col("review_id").desc()])
    assert largest_task_share(positioned, n) < 0.25
    hot = positioned.where(F.col("product_id") == "HOT").agg(F.min("position"), F.max("position"), F.count("*")).first()
    assert tuple(hot) == (1, n // 3, n // 3)
