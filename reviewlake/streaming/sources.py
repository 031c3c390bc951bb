"""Streaming sources: a folder of Parquet files read as it grows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources.store import HadoopFiles


# Each micro-batch rereads and rewrites the subfolders its rows fall in, and late rows fall in nearly
# all of them, so a micro-batch takes in as much as a table can be rewritten for.
BATCH_BYTES = 2 << 30


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or file) of Parquet files as a stream.

    A micro-batch takes the files that wait, oldest first, up to ``BATCH_BYTES``
    or to the given number of files.  The schema is taken from the files present
    now and declared to the stream, as Structured Streaming requires.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if HadoopFiles(spark).is_file(path):
        # A file stream watches folders: watch the file's folder for that name.
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """A micro-batch kept while it is stored, so that each step of that reads it instead of computing it anew."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
