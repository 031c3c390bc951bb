"""1-based positions of rows within groups, without a window per group.

A ``row_number()`` window partitioned by product puts all reviews of a hot
product into one task.  Instead the rows are sorted globally (a range
shuffle on the full sort key, which splits a hot group over many tasks),
numbered with a global index, and each row's position is its index minus
the smallest index of its group plus one.  Besides the sort, the plan needs
only two small aggregates: the row count of each sorted partition (one row
per partition, broadcast) and the first index of each group per partition
it spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.sources.store import ready_for_checkpoints

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_global_index(df: DataFrame, order: Sequence[Column], index_column: str = "_idx") -> DataFrame:
    """``df`` sorted by ``order`` with a dense 0-based index of each row in that order.

    The result also carries ``_part``, the sorted partition a row sits in.

    ``order`` must be a total order (end with a unique key).  The numbered
    frame is checkpointed to the shared checkpoint folder: it is read twice
    (partition sizes, then rows), and a reliable checkpoint fixes the ids, so
    a partition recomputed after a lost executor can never be renumbered.
    """
    ready_for_checkpoints(df.sparkSession)
    numbered = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
        .withColumn("_row", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per sorted partition: a size bound of the partition count, so
    # broadcasting it is safe at any data size.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        numbered.join(F.broadcast(offsets), on="_part", how="inner")
        .withColumn(index_column, F.col("_offset") + F.col("_row"))
        .drop("_mid", "_row", "_offset")
    )


def with_group_positions(
    df: DataFrame,
    groups: Sequence[tuple[Sequence[str], str]],
    order: Sequence[Column],
    index_column: str = "_idx",
) -> DataFrame:
    """Add 1-based positions of each row within one or more nested groupings.

    ``groups`` lists ``(group columns, position column)`` pairs, each grouping
    a prefix of the next-longest one; rows are sorted once by the longest
    grouping and then ``order``, so every grouping is a contiguous run of the
    one global index.  For example groups ``[(["product_id"], "pos"),
    (["product_id", "star_rating"], "pos_in_star")]`` with order
    ``review_id desc`` numbers reviews within a product and within a rating.
    """
    longest = max((list(g) for g, _ in groups), key=len)
    indexed = with_global_index(df, [*[F.col(g).asc() for g in longest], *order], index_column)
    out = indexed
    for group, position_column in groups:
        group = list(group)
        # First index of each group, found per (sorted partition, group) pair
        # and then over the few partitions a group spans.  Joining back on the
        # pair keeps a hot group split over its partitions, not in one task.
        local = indexed.groupBy("_part", *group).agg(F.min(index_column).alias("_local_start"))
        renamed = [f"_g{i}" for i in range(len(group))]
        starts = local.select(
            F.col("_part").alias("_gp"),
            *[F.col(g).alias(r) for g, r in zip(group, renamed)],
            F.min("_local_start").over(Window.partitionBy(*group)).alias("_start"),
        )
        cond = out["_part"] == starts["_gp"]
        for g, r in zip(group, renamed):
            cond = cond & out[g].eqNullSafe(starts[r])
        out = out.join(starts, on=cond, how="inner").select(
            *[out[c] for c in out.columns],
            (out[index_column] - F.col("_start") + 1).cast("int").alias(position_column),
        )
    return out.drop("_part", index_column)
