"""Refreshing the daily count tables load by load.

Review rows arrive over time; a load is the rows that arrived between two
cut-offs.  Each load recounts only the (board, day) pairs it touches, over
every row arrived so far, and replaces the stored counts of those days;
other days stay.  Counts never add up across loads, so rerunning a load
changes nothing, and the last processed cut-off is recorded so a restart
resumes after it.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from reviewlake.operators.aggregates import board_rows
from reviewlake.operators.cleaning import clean_for_serving
from reviewlake.sources.store import TableSpec, TableStore

BOARD_COUNTS = TableSpec(
    name="daily_board_counts",
    schema=StructType(
        [
            StructField("board", StringType()),
            StructField("review_date", DateType()),
            StructField("product_id", StringType()),
            StructField("customer_id", LongType()),
            StructField("review_count", LongType()),
        ]
    ),
    key=("board", "review_date", "product_id", "customer_id"),
    cluster_by=("board", "review_date"),
    order=(("review_count", False), ("product_id", True), ("customer_id", True)),
    month_folders=True,
)


def _progress_path(store: TableStore) -> str:
    return f"{store.table_dir(BOARD_COUNTS.name)}_progress.json"


def last_cutoff(store: TableStore) -> dt.datetime | None:
    path = _progress_path(store)
    if not store.files.exists(path):
        return None
    return dt.datetime.fromisoformat(json.loads(store.files.read_text(path))["last_cutoff"])


def arrived_board_rows(feed: DataFrame) -> DataFrame:
    """Serving-cleaned feed rows tagged with their boards, keeping the arrival time."""
    return board_rows(clean_for_serving(feed, keep=("arrived_at",)), keep=("arrived_at",))


def refresh_load(store: TableStore, rows: DataFrame, start, end) -> None:
    """Recount the days touched by rows arrived in ``[start, end)`` and replace them in the store.

    ``rows`` are :func:`arrived_board_rows`; ``start=None`` means from the
    beginning, ``end=None`` up to the last row.
    """
    arrived = F.lit(True) if end is None else F.col("arrived_at") < F.lit(end)
    in_load = arrived if start is None else arrived & (F.col("arrived_at") >= F.lit(start))
    # At most four boards times the days of the calendar: a bound that does
    # not grow with the rows, so the touched days are broadcast and a day
    # holding most rows is never shuffled into one task.
    touched = F.broadcast(rows.where(in_load).select("board", "review_date").distinct())
    recounted = (
        rows.where(arrived)
        .join(touched, on=["board", "review_date"], how="left_semi")
        .groupBy(*BOARD_COUNTS.key)
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    # Only the months of the touched days are read and rewritten.
    store.replace_groups(recounted, BOARD_COUNTS, touched)


def refresh_by_cutoffs(store: TableStore, feed: DataFrame, cutoffs) -> DataFrame:
    """Run every load after the last recorded cut-off, recording progress; return the counts.

    Loads are: rows before the first cut-off, then each span between
    consecutive cut-offs, then rows from the last cut-off on.  When several
    loads are pending (a catch-up), the feed is cleaned once and each load
    filters the cleaned rows by arrival time.
    """
    cutoffs = sorted(cutoffs)
    done = last_cutoff(store)
    bounds = [None, *cutoffs]
    rows = arrived_board_rows(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for i, start in enumerate(bounds):
            end = cutoffs[i] if i < len(cutoffs) else None
            if done is not None and end is not None and end <= done:
                continue
            refresh_load(store, rows, start, end)
            if end is not None:
                store.files.write_text(_progress_path(store), json.dumps({"last_cutoff": end.isoformat()}))
    finally:
        rows.unpersist()
    return store.read(BOARD_COUNTS)


def quarter_cutoffs(feed: DataFrame) -> list[dt.datetime]:
    """Calendar-quarter starts spanning the arrival times of ``feed``."""
    lo, hi = feed.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    if lo is None:
        return []
    out = []
    y, q = lo.year, (lo.month - 1) // 3
    while True:
        q += 1
        if q == 4:
            y, q = y + 1, 0
        start = dt.datetime(y, 3 * q + 1, 1)
        if start > hi.replace(tzinfo=None):
            break
        out.append(start)
    return out
