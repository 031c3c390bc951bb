"""The four daily count boards and the daily top products, kept current from the feed stream.

Counts live in Spark's state store (checkpointed with the stream's
progress); each micro-batch emits the new totals of the (board, day, id)
keys it touched, which replace the stored counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from reviewlake.operators.aggregates import board_rows
from reviewlake.operators.cleaning import clean_for_serving
from reviewlake.operators.rankings import top_per_day
from reviewlake.plans.incremental import BOARD_COUNTS
from reviewlake.sources.store import TableSpec, TableStore
from reviewlake.streaming.sources import held

DAILY_TOP_PRODUCTS = TableSpec(
    name="daily_top_products",
    schema=StructType(
        [
            StructField("review_date", DateType()),
            StructField("rank", IntegerType()),
            StructField("product_id", StringType()),
            StructField("review_count", LongType()),
        ]
    ),
    key=("review_date", "rank"),
    cluster_by=("review_date",),
    order=(("rank", True),),
    month_folders=True,
)


def running_board_counts(feed_stream: DataFrame) -> DataFrame:
    """Streaming running counts per (board, review_date, product_id, customer_id)."""
    return (
        board_rows(clean_for_serving(feed_stream))
        .groupBy("board", "review_date", "product_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def start_daily_counts_stream(feed_stream: DataFrame, store: TableStore, checkpoint: str, trigger=None):
    """Keep the four boards current: each micro-batch's new totals replace stored counts by key."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with held(batch.select(*BOARD_COUNTS.columns)) as rows:
            store.upsert(rows, BOARD_COUNTS, loaded_unique=True)

    writer = (
        running_board_counts(feed_stream)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_daily_top_products_stream(
    feed_stream: DataFrame, store: TableStore, checkpoint: str, limit: int = 10, trigger=None
):
    """Keep every day's top products current: recount the touched days' rankings each micro-batch."""
    counts = running_board_counts(feed_stream).where(F.col("board") == "products")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*BOARD_COUNTS.columns).cache()
        try:
            store.upsert(batch, BOARD_COUNTS, loaded_unique=True)
            # Bounded by the days of the calendar, whatever the batch holds.  As a list of their own, they
            # can be joined again and again without the running counts being computed anew.
            days = batch.select("review_date").distinct().collect()
            touched = F.broadcast(batch.sparkSession.createDataFrame(days, "review_date date"))
            months = {f"{day:%Y-%m}" for (day,) in days}
            day_counts = (
                store.read_months(BOARD_COUNTS, months)
                .where(F.col("board") == "products")
                .join(touched, on="review_date", how="left_semi")
            )
            fresh = top_per_day(day_counts.select("review_date", "product_id", "review_count"), "product_id", limit)
            store.replace_groups(fresh, DAILY_TOP_PRODUCTS, touched)
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
