"""Exports of stored tables in the shape the lookup service returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from reviewlake.operators.detail_tables import PRODUCT_TABLE_COLUMNS

_KEY_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("star_rating", IntegerType()),
        StructField("review_id", StringType()),
    ]
)


def review_json(table: DataFrame) -> DataFrame:
    """Each review as one JSON object of its seven fields; nulls written as null."""
    obj = F.to_json(F.struct(*PRODUCT_TABLE_COLUMNS), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return table.select(obj.alias("json"))


def export_reviews_json(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """Write the product review table as JSON lines under ``path`` and return the lines read back.

    The result carries the key columns parsed from each line next to the raw
    ``json`` text, so an export can be checked against the table it came from.
    """
    review_json(table).write.mode("errorifexists").text(path)
    lines = spark.read.text(path).select(F.col("value").alias("json"))
    key = F.from_json("json", _KEY_SCHEMA)
    return lines.select(
        key["product_id"].alias("product_id"),
        key["star_rating"].alias("star_rating"),
        key["review_id"].alias("review_id"),
        "json",
    )
