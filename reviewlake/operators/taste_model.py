"""Predicting the stars a customer gives a product from what both got and gave before.

A prediction is the mean rating plus how much better the product does than others,
plus how much kinder the customer is than others of the same products.  Both are means
over earlier reviews, drawn towards zero where there are few (and zero where there are none).
They depend on each other and are fitted in turns, by grouping and joining only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.sources.store import ready_for_checkpoints

SPLIT_DAY = dt.date(2024, 1, 1)
# As many reviews of average outcome are added to those of each product and customer.
PRODUCT_PRIOR, CUSTOMER_PRIOR = 20, 40


def _drawn_mean(total: Column, n: Column, prior: float) -> Column:
    return total / (n + F.lit(prior))


def fit(ratings: DataFrame, turns: int = 3, product_prior: float = PRODUCT_PRIOR, customer_prior: float = CUSTOMER_PRIOR) -> tuple[float, DataFrame, DataFrame]:
    """The mean rating, ``product_effect`` by product_id and ``customer_effect`` by customer_id."""
    ready_for_checkpoints(ratings.sparkSession)
    # Repeated reviews of one customer and product become one row with sums.
    ratings = ratings.groupBy("customer_id", "product_id").agg(F.count("*").alias("n"), F.sum("star_rating").alias("stars")).checkpoint()
    mean = ratings.agg(F.sum("stars") / F.sum("n")).first()[0] or 0.0
    customers = ratings.select("customer_id", F.lit(0.0).alias("customer_effect")).distinct()
    for _ in range(turns):
        rest = F.col("stars") - F.col("n") * (F.lit(mean) + F.col("customer_effect"))
        products = ratings.join(customers, "customer_id").groupBy("product_id")
        products = products.agg(_drawn_mean(F.sum(rest), F.sum("n"), product_prior).alias("product_effect")).checkpoint()
        rest = F.col("stars") - F.col("n") * (F.lit(mean) + F.col("product_effect"))
        customers = ratings.join(products, "product_id").groupBy("customer_id")
        customers = customers.agg(_drawn_mean(F.sum(rest), F.sum("n"), customer_prior).alias("customer_effect")).checkpoint()
    return mean, products, customers


def customer_rating_prediction(serving_clean: DataFrame, split_day: dt.date = SPLIT_DAY) -> DataFrame:
    """Learn from reviews before ``split_day`` and predict each one from then on: review_id, customer_id, product_id, star_rating, predicted_rating.

    Reviews without a customer or with other ratings than 1 to 5 are left out.  Without earlier reviews each
    prediction is 3.
    """
    rated = serving_clean.where("customer_id is not null and star_rating between 1 and 5")
    earlier, later = rated.where(F.col("review_date") < F.lit(split_day)), rated.where(F.col("review_date") >= F.lit(split_day))
    mean, products, customers = fit(earlier)
    effects = F.coalesce("product_effect", F.lit(0.0)) + F.coalesce("customer_effect", F.lit(0.0))
    predicted = F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.lit(mean or 3.0) + effects))
    later = later.join(products, "product_id", "left").join(customers, "customer_id", "left")
    return later.select("review_id", "customer_id", "product_id", "star_rating", predicted.alias("predicted_rating"))
