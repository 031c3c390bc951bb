"""Grouped aggregates: the three verified rollups and the four daily count tables.

All are plain ``groupBy().agg()``: Spark runs them as a partial (map-side)
aggregate, one shuffle on the group key and a final aggregate, so a hot
product or customer is combined inside each task before it is shuffled and
never lands whole in one task.  Counts are ``count(*)``: repeated rows count
every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.cleaning import add_year_month, keep_ratings

# Daily boards: name, id column, and the row filter each applies to
# serving-cleaned rows.
DAILY_BOARDS = ("products", "verified", "haters", "backers")
HATER_STARS = (1, 2)
BACKER_STARS = (4, 5)


def product_rating_stats(rollup_clean: DataFrame) -> DataFrame:
    """Per product: verified review count and the mean of the readable ratings."""
    return rollup_clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("star_rating").alias("avg_rating"),
    )


def customer_verified_totals(rollup_clean: DataFrame) -> DataFrame:
    """Per customer (unreadable ids form one null group): verified review count."""
    return rollup_clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("verified_review_count")
    )


def monthly_product_trends(rollup_clean: DataFrame) -> DataFrame:
    """Per product and calendar month: verified review count; null dates form a null month."""
    return (
        rollup_clean.transform(add_year_month)
        .groupBy("product_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("monthly_review_count"))
    )


def _daily_counts(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.groupBy("review_date", id_column).agg(F.count(F.lit(1)).alias("review_count"))


def _known_customers(serving_clean: DataFrame) -> DataFrame:
    return serving_clean.where(F.col("customer_id").isNotNull())


def daily_product_counts(serving_clean: DataFrame) -> DataFrame:
    """Per review day and product: serving-cleaned reviews, verified or not."""
    return _daily_counts(serving_clean, "product_id")


def marketplace_daily_counts(serving_clean: DataFrame) -> DataFrame:
    """Per review day and marketplace: serving-cleaned reviews, which carry ``marketplace``."""
    return serving_clean.groupBy("review_date", "marketplace").agg(F.count(F.lit(1)).alias("review_count"))


def daily_verified_counts(serving_clean: DataFrame) -> DataFrame:
    """Per review day and known customer: verified serving-cleaned reviews."""
    rows = _known_customers(serving_clean).where(F.col("verified_purchase"))
    return _daily_counts(rows, "customer_id")


def daily_hater_counts(serving_clean: DataFrame) -> DataFrame:
    """Per review day and known customer: one- and two-star reviews."""
    return _daily_counts(keep_ratings(_known_customers(serving_clean), HATER_STARS), "customer_id")


def daily_backer_counts(serving_clean: DataFrame) -> DataFrame:
    """Per review day and known customer: four- and five-star reviews."""
    return _daily_counts(keep_ratings(_known_customers(serving_clean), BACKER_STARS), "customer_id")


DAILY_COUNT_BUILDERS = {
    "products": daily_product_counts,
    "verified": daily_verified_counts,
    "haters": daily_hater_counts,
    "backers": daily_backer_counts,
}


def board_rows(serving_clean: DataFrame, keep=()) -> DataFrame:
    """Serving rows tagged with every daily board they count on.

    One row per (row, board): every row counts on ``products``; rows with a
    known customer also on ``verified`` (if verified), ``haters`` (1-2 stars)
    and ``backers`` (4-5 stars).  Counting the four boards from this one
    projection needs one scan and one shuffle instead of four.  ``keep``
    names extra columns to carry (for example the arrival time).
    """
    known = F.col("customer_id").isNotNull()
    stars = F.col("star_rating")
    boards = F.array(
        F.lit("products"),
        F.when(known & F.col("verified_purchase"), F.lit("verified")),
        F.when(known & stars.isin(*HATER_STARS), F.lit("haters")),
        F.when(known & stars.isin(*BACKER_STARS), F.lit("backers")),
    )
    return (
        serving_clean.select("review_date", "product_id", "customer_id", *keep, F.explode(boards).alias("board"))
        .where(F.col("board").isNotNull())
        .select(
            "board",
            "review_date",
            F.when(F.col("board") == "products", F.col("product_id")).alias("product_id"),
            F.when(F.col("board") != "products", F.col("customer_id")).alias("customer_id"),
            *keep,
        )
    )


def all_board_counts(serving_clean: DataFrame) -> DataFrame:
    """The four daily count tables as one frame: board, review_date, product_id, customer_id, review_count."""
    return (
        board_rows(serving_clean)
        .groupBy("board", "review_date", "product_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
