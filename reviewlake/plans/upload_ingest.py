"""Ingesting uploaded CSV files exactly once, across restarts.

An ingest folder holds three tables:

* ``records``: well-formed records, one folder per ingest batch;
* ``quarantine``: malformed records with their position and reason;
* ``ledger``: one row per ingested file with the batch that holds it.

A run parses only files absent from the ledger, writes their records and
quarantine rows under a new batch id, and only then appends the files to
the ledger.  Readers see only batches named in the ledger, so a run that
dies before its ledger entry leaves no visible rows and its files are
parsed again on restart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from reviewlake.sources.store import HadoopFiles
from reviewlake.sources.uploads import UPLOAD_FIELDS, malformed_records, parse_uploads, upload_records

_LEDGER_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("uploaded_at", TimestampType()),
        StructField("batch", StringType()),
    ]
)


class UploadIngest:
    """The ingest folder of uploaded review files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ledger(self) -> DataFrame:
        if not self.files.exists(self._path("ledger")):
            return self.spark.createDataFrame([], _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self._path("ledger"))

    def _committed(self, table: str) -> DataFrame | None:
        if not self.files.exists(self._path(table)):
            return None
        # One row per ingest run: a small, bounded list.
        batches = [r[0] for r in self.ledger().select("batch").distinct().collect()]
        return self.spark.read.parquet(self._path(table)).where(F.col("batch").isin(batches)).drop("batch")

    def run(self, uploads: DataFrame) -> str | None:
        """Parse every upload not yet in the ledger; return the new batch id, or None if nothing was new."""
        batch = uuid.uuid4().hex
        # Fix the batch's file list first, so later writes cannot change it.
        listing = self._path(f"pending/batch={batch}")
        uploads.select("file_name", "uploaded_at").join(
            self.ledger().select("file_name"), on="file_name", how="left_anti"
        ).write.parquet(listing)
        files = self.spark.read.parquet(listing)
        if files.isEmpty():
            return None
        new = uploads.join(files.select("file_name"), on="file_name", how="left_semi")
        parsed = parse_uploads(new.select("file_name", "uploaded_at", "content")).cache()
        try:
            upload_records(parsed).withColumn("batch", F.lit(batch)).write.mode("append").partitionBy(
                "batch"
            ).parquet(self._path("records"))
            malformed_records(parsed).withColumn("batch", F.lit(batch)).write.mode("append").partitionBy(
                "batch"
            ).parquet(self._path("quarantine"))
        finally:
            parsed.unpersist()
        files.select("file_name", "uploaded_at", F.lit(batch).alias("batch")).write.mode("append").parquet(
            self._path("ledger")
        )
        return batch

    def records(self) -> DataFrame:
        """Well-formed records of every committed batch."""
        df = self._committed("records")
        if df is None:
            schema = "file_name string, record_no bigint, " + ", ".join(f"{c} string" for c in UPLOAD_FIELDS)
            return self.spark.createDataFrame([], schema)
        return df.select("file_name", "record_no", *UPLOAD_FIELDS)

    def quarantine(self) -> DataFrame:
        """Malformed records of every committed batch."""
        df = self._committed("quarantine")
        if df is None:
            return self.spark.createDataFrame([], "file_name string, record_no bigint, reason string, field_count int")
        return df.select("file_name", "record_no", "reason", "field_count")
