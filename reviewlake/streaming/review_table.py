"""The customer review table kept current from the review feed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from reviewlake.operators.cleaning import clean_for_serving
from reviewlake.operators.detail_tables import CUSTOMER_TABLE_COLUMNS, CUSTOMER_TABLE_KEY, CUSTOMER_TABLE_PAYLOAD
from reviewlake.sources import specs
from reviewlake.sources.store import TableSpec, TableStore
from reviewlake.streaming.sources import held

# The stored table keeps each row's arrival time, so a later arrival wins
# whatever order the micro-batches come in.  The review day is part of the
# key, so the table is kept in month folders: a micro-batch rereads and
# rewrites only the months its rows fall in.
STREAMED_CUSTOMER_TABLE = TableSpec(
    name="reviews_by_customer_streamed",
    schema=StructType(list(specs.REVIEWS_BY_CUSTOMER.schema.fields) + [StructField("arrived_at", TimestampType())]),
    key=CUSTOMER_TABLE_KEY,
    cluster_by=specs.REVIEWS_BY_CUSTOMER.cluster_by,
    order=specs.REVIEWS_BY_CUSTOMER.order,
    month_folders=True,
)


def start_customer_table_stream(feed_stream: DataFrame, store: TableStore, checkpoint: str, trigger=None):
    """Clean each streamed row, drop failures and null customers, upsert by key; newest arrival wins."""
    rows = clean_for_serving(feed_stream, keep=("arrived_at",)).where(F.col("customer_id").isNotNull())
    order = ("arrived_at", *CUSTOMER_TABLE_PAYLOAD)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with held(batch) as rows:
            store.upsert(rows, STREAMED_CUSTOMER_TABLE, payload_order=order, loaded_wins=False)

    writer = rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def customer_table(store: TableStore) -> DataFrame:
    """The streamed customer review table, in the columns of the batch table."""
    return store.read(STREAMED_CUSTOMER_TABLE).select(*CUSTOMER_TABLE_COLUMNS)
