"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table (``review_feed.parquet``,
``review_resends.parquet``, ``review_uploads.parquet``, ``api_requests.parquet``).
Readers are lazy: Catalyst prunes the columns each query uses and pushes its
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

REVIEW_FEED = "review_feed"
REVIEW_RESENDS = "review_resends"
REVIEW_UPLOADS = "review_uploads"
API_REQUESTS = "api_requests"

RAW_REVIEW_SCHEMA = StructType(
    [
        StructField(name, StringType(), True)
        for name in (
            "review_id",
            "product_id",
            "customer_id",
            "star_rating",
            "review_date",
            "verified_purchase",
            "review_body",
        )
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` as a lazy DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review feed: raw review text plus source file, line and arrival time."""
    return read_table(spark, data_dir, REVIEW_FEED)


def csv_scan(spark: SparkSession, path: str, infer: bool = False, **options) -> DataFrame:
    """A headed review CSV file or folder.

    By default every column is read as text, so each rule set does its own
    reading; ``infer=True`` asks Spark to infer types.  Pass ``escape='"'``
    and ``multiLine=True`` for files with doubled quotes or line breaks in
    bodies (multi-line files cannot be split across tasks).
    """
    reader = spark.read.options(header=True, inferSchema=infer, **options)
    if not infer:
        reader = reader.options(inferSchema=False)
    return reader.csv(path)
