"""Per-product verified review totals and mean ratings kept current from the feed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.cleaning import clean_for_rollups
from reviewlake.sources import specs
from reviewlake.sources.store import TableStore
from reviewlake.streaming.sources import held


def start_rollup_stream(feed_stream: DataFrame, store: TableStore, checkpoint: str, trigger=None):
    """Running count and mean rating per product; each micro-batch's totals replace the stored ones."""
    totals = (
        clean_for_rollups(feed_stream)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("total_reviews"), F.avg("star_rating").alias("avg_rating"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with held(batch) as rows:
            store.upsert(rows, specs.PRODUCT_REVIEWS, loaded_unique=True)

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
