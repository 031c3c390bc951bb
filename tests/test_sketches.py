"""Sketch error bounds against exact counts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reviewlake import queries
from reviewlake.operators.sketches import approx_distinct_reviewers, approx_top_products


def test_misra_gries_bounds_with_decrements(spark):
    # Made-up skewed product stream with many rare products, so summaries must decrement.
    rng = random.Random(7)
    rows = [(f"P{min(int(rng.paretovariate(1.1)), 5000):05d}",) for _ in range(60000)]
    df = spark.createDataFrame(rows, "product_id string").repartition(6)
    k, epsilon = 10, 0.01
    got = approx_top_products(df, k=k, epsilon=epsilon).collect()
    exact = {r["product_id"]: r["n"] for r in df.groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    n, e = len(rows), epsilon * len(rows)
    assert len(got) == k
    assert [r["rank"] for r in got] == list(range(1, k + 1))
    for r in got:
        assert exact[r["product_id"]] <= r["estimated_count"] <= exact[r["product_id"]] + e
    kth = sorted(exact.values(), reverse=True)[k - 1]
    chosen = {r["product_id"] for r in got}
    assert all(p in chosen for p, c in exact.items() if c > kth + e)
    ests = [(-r["estimated_count"], r["product_id"]) for r in got]
    assert ests == sorted(ests)


def test_approx_top_period_matches_bounds(spark, sf001):
    got = queries.approx_top_products_period(spark, sf001).collect()
    exact = queries.top_products_period(spark, sf001, limit=10).collect()
    n = queries.clean_for_serving(spark, sf001).count()
    exact_all = {r["product_id"]: r["review_count"] for r in queries.top_products_period(spark, sf001, limit=100000).collect()}
    assert len(got) == 10
    for r in got:
        assert exact_all[r["product_id"]] <= r["estimated_count"] <= exact_all[r["product_id"]] + 0.001 * n
    kth = exact[-1]["review_count"]
    must = {p for p, c in exact_all.items() if c > kth + 0.001 * n}
    assert must <= {r["product_id"] for r in got}


def test_distinct_reviewers_within_error(spark, sf001):
    clean = queries.clean_for_serving(spark, sf001)
    exact = {
        r["product_id"]: r["n"]
        for r in clean.groupBy("product_id").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    got = {r["product_id"]: r["estimated_reviewers"] for r in approx_distinct_reviewers(clean).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        if n < 100:
            assert got[p] == n, p
        else:
            assert abs(got[p] - n) <= 0.05 * n, p


def test_distinct_reviewers_large_group(spark):
    # Made-up product with 50,000 distinct customers, beyond the sketch's exact range.
    df = spark.range(0, 120000).select(
        F.lit("HOT").alias("product_id"), (F.col("id") % 50000).alias("customer_id")
    )
    est = approx_distinct_reviewers(df).first()["estimated_reviewers"]
    assert abs(est - 50000) <= 0.05 * 50000
