"""Small-memory summaries: heavy hitters with a bounded count error, and distinct counts.

``approx_top_products`` keeps a Misra-Gries summary of at most ``counters``
counts per partition (built batch by batch in ``mapInPandas``, so memory per
task is bounded by the counter budget plus one Arrow batch).  Summaries are
merged with an ordinary grouped sum.  Per partition each counter
under-counts by at most the partition's total decrement D_i, and
sum(D_i) <= N / (counters + 1), so adding the total decrement D to the summed
counter gives an estimate with c(p) <= estimate <= c(p) + N / (counters + 1).
With ``counters = ceil(1 / epsilon)`` the error is at most ``epsilon * N``.

``approx_distinct_reviewers`` is a Theta sketch per product (Spark's built-in
``theta_sketch_agg``): exact while a product has fewer distinct customers than
the sketch's nominal entries, and within a relative standard error of
1/sqrt(entries) beyond.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.rankings import check_limit


def _misra_gries(column: str, counters: int):
    def summarize(batches):
        summary = pd.Series(dtype="int64")
        decrement = 0
        for pdf in batches:
            summary = summary.add(pdf[column].value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = int(summary.nlargest(counters + 1).iloc[-1])
                decrement += cut
                summary = summary[summary > cut] - cut
        yield pd.DataFrame(
            {
                column: pd.Series(list(summary.index) + [None], dtype="object"),
                "counter": pd.Series(list(summary.values) + [decrement], dtype="int64"),
                "is_decrement": [False] * len(summary) + [True],
            }
        )

    return summarize


def misra_gries_summaries(values: DataFrame, column: str, counters: int) -> DataFrame:
    """One Misra-Gries summary per partition: (value, counter) rows plus a decrement row."""
    schema = f"{column} string, counter bigint, is_decrement boolean"
    return values.select(column).mapInPandas(_misra_gries(column, counters), schema)


def approx_top_products(rows: DataFrame, k: int = 10, epsilon: float = 0.001) -> DataFrame:
    """Approximate top-k products by review count: rank, product_id, estimated_count.

    ``rows`` are review rows (one per review) of the span of interest.  Every
    estimate lies between the exact count and the exact count plus
    ``epsilon`` times the number of rows.
    """
    check_limit(k)
    counters = math.ceil(1 / epsilon)
    summaries = misra_gries_summaries(rows.where(F.col("product_id").isNotNull()), "product_id", counters).cache()
    try:
        decrement = summaries.where(F.col("is_decrement")).agg(F.sum("counter")).first()[0] or 0
        merged = (
            summaries.where(~F.col("is_decrement"))
            .groupBy("product_id")
            .agg((F.sum("counter") + F.lit(decrement)).cast("bigint").alias("estimated_count"))
        )
        order = [F.col("estimated_count").desc(), F.col("product_id").asc()]
        top = merged.orderBy(*order).limit(k)
        have = top.count()
        if have < k and decrement > 0:
            # Products with no counter left are below the decrement; the
            # decrement itself bounds their count from above.
            filler = (
                rows.select("product_id").where(F.col("product_id").isNotNull()).distinct()
                .join(merged.select("product_id"), on="product_id", how="left_anti")
                .orderBy("product_id").limit(k - have)
                .select("product_id", F.lit(decrement).cast("bigint").alias("estimated_count"))
            )
            top = top.unionByName(filler)
        # At most k rows: the report itself, small enough to hold before the
        # cached summaries are released.
        ranked = top.orderBy(*order).collect()
        schema = "rank int, product_id string, estimated_count bigint"
        return rows.sparkSession.createDataFrame(
            [(i + 1, r["product_id"], r["estimated_count"]) for i, r in enumerate(ranked)], schema
        )
    finally:
        summaries.unpersist()


def approx_distinct_reviewers(rows: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Per product, the estimated number of distinct non-null customers (0 when none)."""
    return rows.groupBy("product_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col("customer_id"), lg_entries))
        .cast("bigint")
        .alias("estimated_reviewers")
    )
