"""Helpers for adding columns made in Python and for keeping intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.llm.text import bounded
from reviewlake.sources.store import fresh_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    This cuts the lineage: what follows rereads the files, even after executors
    were lost, and never repeats the work behind them.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_columns(
    df: DataFrame,
    columns: str,
    make: Callable[[pa.RecordBatch], list],
    keep: Iterable[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Columns that ``make`` computes for slices of about a megabyte of text.

    ``columns`` is their schema, ``make`` returns one array or list for each.
    ``keep`` names the input columns to return (all by default); one with the
    name of a new column is replaced by it.
    """
    added = StructType.fromDDL(columns)
    taken = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    fields = [df.schema[c] for c in kept] + list(added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in bounded(batch, text):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in make(piece)]
                yield pa.RecordBatch.from_arrays([piece.column(c) for c in kept] + made, [f.name for f in fields])

    return df.mapInArrow(run, StructType(fields))


def text_apart(docs: DataFrame, text: str) -> DataFrame:
    """Each row of ``docs`` as ``_row``, with a null for its text, and ``_text``.

    Python tasks that return whole rows so get and return each text once, not twice.
    """
    rows, name = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), _named(docs, text)
    return rows.withColumn("_row", F.col("_row").withField(name, F.lit(None).cast(docs.schema[name].dataType)))


def text_back(rows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The rows of ``docs`` that ``text_apart`` took apart and that are still in ``rows``."""
    return rows.select(F.col("_row").withField(_named(docs, text), F.col("_text")).alias("_row")).select("_row.*")


def _named(docs: DataFrame, text: str) -> str:
    """The column name as ``docs`` spells it."""
    return next(c for c in docs.columns if c.lower() == text.lower())


def map_texts(
    df: DataFrame,
    columns: str,
    make: Callable[[pa.RecordBatch], tuple],
    keep: Iterable[str],
    text: str = "text",
) -> DataFrame:
    """Any number of rows for each input row, made for slices of about a megabyte of text.

    ``make`` returns, for each new row, the place of its input row in the slice,
    and the values of the new ``columns``; ``keep`` names the input columns to repeat.
    """
    added, kept = StructType.fromDDL(columns), list(keep)
    fields = [df.schema[c] for c in kept] + list(added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in bounded(batch, text):
                owner, made = make(piece)
                owner = pa.array(owner, pa.int64())
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in made]
                yield pa.RecordBatch.from_arrays([piece.column(c).take(owner) for c in kept] + made, [f.name for f in fields])

    return df.mapInArrow(run, StructType(fields))
