"""Quarantine tables: rejected rows written aside with their reason, for review and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources.store import fresh_folder


def quarantine(spark: SparkSession, rejected: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``rejected`` as a Parquet quarantine table and return the stored rows.

    ``root`` defaults to a fresh folder under the shared working folder.
    """
    path = f"{root.rstrip('/')}/{name}" if root else fresh_folder(spark, f"quarantine-{name}")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)
