"""Products that the same customers reviewed.

Products are numbered in order of their ids and dealt into blocks.  Each block gets the
products of every customer who reviewed one of its own, so the common reviewers of a
product are counted in one place and only its first few suggestions leave it: pairs of
products are never stored or shuffled.

A customer with very many products would still make the square of their number of pairs.
The few most active customers, the *collectors*, are left out of that count and are a bit
each in a product's number instead: products with the same collectors stand in the same
relation to any other product, and so only the first few of each set can be suggested.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.positions import with_global_index

# Customers with more products than this may be collectors.
MANY_PRODUCTS = 500
# The most collectors there are; there are no more sets of them than fit into so many bits.
COLLECTORS = 8
BLOCKS = 128


def _best(pairs: DataFrame, group: str, n: int) -> DataFrame:
    """The first ``n`` rows of each ``group``; only so many leave each task."""
    order = Window.partitionBy(group).orderBy(F.desc("common_reviewers"), "other")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _suggestions(block: int, baskets: pa.Table, n: int) -> pa.Table:
    """The ``n`` first others of each product of ``block``: number, other, common_reviewers.

    ``baskets`` has the ``products`` of a customer in each row, a number followed by the bits of its collectors.
    """
    lists = baskets.column("products").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    products, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    each = np.split(products, ends[:-1])
    own = np.flatnonzero((products >> COLLECTORS) % BLOCKS == block)
    own = own[np.argsort(products[own], kind="stable")]
    customers = np.searchsorted(ends, own, side="right")
    starts = np.flatnonzero(np.diff(products[own], prepend=-1))
    found = []
    for product, theirs in zip(products[own[starts]], np.split(customers, starts[1:])):
        others, common = np.unique(np.concatenate([each[c] for c in theirs]), return_counts=True)
        common = (common + np.bitwise_count(others & product & ((1 << COLLECTORS) - 1)))[others != product]
        others = others[others != product]
        if len(others) > n:  # others are in order, so the first of equals are taken
            least = np.partition(common, -n)[-n]
            more = np.flatnonzero(common > least)
            first = np.concatenate([more, np.flatnonzero(common == least)[: n - len(more)]])
            others, common = others[first], common[first]
        found.append((np.full(len(others), product), others, common))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)]
    return pa.table([columns[0] >> COLLECTORS, columns[1] >> COLLECTORS, columns[2]], ["number", "other", "common_reviewers"])


def _shared_by_collectors(products: DataFrame, n: int) -> DataFrame:
    """For each product with collectors, the ``n`` others that share most of them: number, other, common_reviewers."""
    products = products.where("collectors > 0").select("number", "collectors")
    order = Window.partitionBy("collectors").orderBy("number")
    # One more than asked for, since a product is among those of its own set.
    first = products.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n + 1)
    first = first.select(F.col("number").alias("other"), F.col("collectors").alias("others"))
    common = products.select("collectors").distinct().crossJoin(F.broadcast(first))
    common = common.withColumn("common_reviewers", F.expr("cast(bit_count(collectors & others) as long)")).where("common_reviewers > 0")
    best = F.broadcast(_best(common, "collectors", n + 1).drop("others", "rank"))
    return products.join(best, "collectors").where("number <> other").select("number", "other", "common_reviewers")


def also_reviewed_products(reviews: DataFrame, n: int = 10, many: int = MANY_PRODUCTS) -> DataFrame:
    """For each product, the ``n`` others with the most reviewers in common: product_id, rank, other_product_id, common_reviewers.

    ``reviews`` has a ``customer_id`` and a ``product_id`` in each row; rows without a customer don't count,
    and repeated ones count once.  Ties go to the lesser product id.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    reviewed = reviews.where("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
    totals = reviewed.groupBy("customer_id").agg(F.count("*").alias("products")).where(F.col("products") > many)
    collectors = [r[0] for r in totals.orderBy(F.desc("products"), "customer_id").limit(COLLECTORS).collect()]
    bits = F.lit(0)
    for k, customer in enumerate(collectors):
        bits = F.when(F.col("customer_id") == F.lit(customer), 1 << k).otherwise(bits)
    products = with_global_index(reviewed.groupBy("product_id").agg(F.bit_or(bits).alias("collectors")), [F.col("product_id")], "number")

    numbered = products.select("product_id", (F.col("number") * (1 << COLLECTORS) + F.col("collectors")).alias("product"))
    baskets = reviewed.where(~F.col("customer_id").isin(collectors)).join(numbered, "product_id")
    baskets = baskets.groupBy("customer_id").agg(F.collect_list("product").alias("products")).where("size(products) > 1")
    blocks = F.array_distinct(F.transform("products", lambda p: F.shiftright(p, COLLECTORS) % BLOCKS))
    dealt = baskets.select(F.explode(blocks).alias("block"), "products").groupBy("block")
    pairs = dealt.applyInArrow(lambda key, rows: _suggestions(key[0].as_py(), rows, n), "number long, other long, common_reviewers long")

    pairs = pairs.unionByName(_shared_by_collectors(products, n)).groupBy("number", "other").agg(F.max("common_reviewers").alias("common_reviewers"))
    names = products.select("number", "product_id")
    found = _best(pairs, "number", n).join(names, "number").join(names.toDF("other", "other_product_id"), "other")
    return found.select("product_id", "rank", "other_product_id", "common_reviewers")
