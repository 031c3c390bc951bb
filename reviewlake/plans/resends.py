"""Applying correction batches to the serving detail tables.

Batches re-send reviews after the first load.  They apply oldest first
(``sent_at``, then ``batch_id``); every batch row replaces the stored row with
its key or is added, and nothing is deleted.  Applying pending batches one
after another is the same as, per key, keeping the row of the newest batch
holding that key (rows of one batch resolve by payload as in the detail
tables), so all pending batches are merged in one keyed pass: one shuffle on
the table key however many batches wait.

A ledger of applied batch ids sits beside the table.  A run applies only
batches absent from it, and records them after the table version commits.
A run that stops in between is repeated whole on restart, which gives the
same table, so replaying applied batches changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from reviewlake.operators.cleaning import clean_for_serving
from reviewlake.sources.store import TableSpec, TableStore

_LEDGER_SCHEMA = StructType([StructField("batch_id", LongType()), StructField("sent_at", TimestampType())])


def _ledger_path(store: TableStore, spec: TableSpec) -> str:
    return f"{store.table_dir(spec.name)}_applied_batches"


def applied_batches(store: TableStore, spec: TableSpec) -> DataFrame:
    path = _ledger_path(store, spec)
    if not store.files.exists(path):
        return store.spark.createDataFrame([], _LEDGER_SCHEMA)
    return store.spark.read.schema(_LEDGER_SCHEMA).parquet(path)


def apply_resends(
    store: TableStore,
    spec: TableSpec,
    resends: DataFrame,
    payload: tuple[str, ...],
    known_customers_only: bool = False,
) -> int:
    """Apply every pending correction batch to the stored table; return how many were applied."""
    # The pending batch ids are fixed before anything is written: one row per
    # correction batch, a small list however many rows the batches hold.
    pending_ids = (
        resends.select("batch_id", "sent_at").distinct()
        .join(applied_batches(store, spec).select("batch_id"), on="batch_id", how="left_anti")
        .collect()
    )
    if not pending_ids:
        return 0
    pending = resends.join(F.broadcast(store.spark.createDataFrame(pending_ids).select("batch_id")), "batch_id", "left_semi")
    rows = clean_for_serving(pending, keep=("batch_id", "sent_at"))
    if known_customers_only:
        rows = rows.where(F.col("customer_id").isNotNull())
    # Rows of the feed have no batch and lose to any correction; among corrections the
    # newest batch wins, whichever run it came in, then the greatest payload.
    store.upsert(rows, spec, payload_order=("sent_at", "batch_id", *payload), loaded_wins=False)
    ledger = store.spark.createDataFrame([(r["batch_id"], r["sent_at"]) for r in pending_ids], _LEDGER_SCHEMA)
    ledger.write.mode("append").parquet(_ledger_path(store, spec))
    return len(pending_ids)
