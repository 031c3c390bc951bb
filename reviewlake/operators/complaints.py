"""Words that unhappy reviewers of a product use and happy ones rarely do."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def words_of(body: Column) -> Column:
    """The different words of a text: longest runs of letters of any script, in lower case; line-break tags are none."""
    letters = F.regexp_extract_all(F.regexp_replace(body, "(?i)<br />", " "), F.lit(r"\p{L}+"), F.lit(0))
    return F.array_distinct(F.transform(letters, F.lower))


def complaint_words_by_product(reviews: DataFrame, n: int = 10, factor: int | float | Decimal = 2) -> DataFrame:
    """product_id, rank, word, low_reviews and high_reviews: up to ``n`` words for each product.

    Of a product's reviews with one or two stars, at least ``factor`` times as large a share has such a word as
    of those with four or five.  Shares are compared as whole products, without rounding.  The words
    of most low reviews come first.  Reviews with three stars or without a text don't count.
    """
    rated = reviews.where("review_body is not null and star_rating in (1, 2, 4, 5)")
    rated = rated.select("product_id", F.expr("int(star_rating <= 2)").alias("low"), "review_body")
    counts = [F.sum("low").alias("low"), F.sum(1 - F.col("low")).alias("high")]
    totals = rated.groupBy("product_id").agg(*counts).withColumnsRenamed({"low": "all_low", "high": "all_high"}).where("all_low > 0")
    words = rated.select("product_id", "low", F.explode(words_of(F.col("review_body"))).alias("word"))
    words = words.groupBy("product_id", "word").agg(*counts).where("low > 0").join(totals, "product_id")
    low, high = (F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)") for a, b in (("low", "all_high"), ("high", "all_low")))
    top, bottom = Decimal(str(factor)).as_integer_ratio()
    words = words.where(low * F.lit(bottom) >= high * F.lit(top))
    order = Window.partitionBy("product_id").orderBy(F.desc("low"), "word")
    words = words.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return words.select("product_id", "rank", "word", F.col("low").alias("low_reviews"), F.col("high").alias("high_reviews"))
