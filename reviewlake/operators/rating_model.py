"""Predicting a review's star rating from its text.

A Spark ML pipeline: tokenize the body into words (letters and digits of
any script), hash words into a fixed-size feature space and fit a
multinomial logistic regression over the five ratings.  Fitting is
distributed (each iteration aggregates gradients over the partitions) and
the hashed feature space keeps the model a fixed size however large the
vocabulary grows.

The prediction first picks a side, positive (4-5 stars) when the model's
probability of 4 or 5 exceeds one half, then the most likely rating on that
side, so the rating agrees with where the probability mass lies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_DAY = dt.date(2024, 1, 1)


def labeled_reviews(serving_clean: DataFrame) -> DataFrame:
    """Rows with a body and a rating of 1 to 5: review_id, review_date, review_body, star_rating."""
    return serving_clean.where(
        F.col("review_body").isNotNull() & F.col("star_rating").between(1, 5)
    ).select("review_id", "review_date", "review_body", "star_rating")


def rating_pipeline(num_features: int = 1 << 16, max_iter: int = 15, reg: float = 0.01) -> Pipeline:
    tokens = RegexTokenizer(inputCol="review_body", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    label = SQLTransformer(statement="SELECT *, CAST(star_rating - 1 AS DOUBLE) AS label FROM __THIS__")
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[tokens, tf, label, lr])


def predicted_rating(probability) -> F.Column:
    """The rating on the more probable side (4-5 against 1-3), most likely within that side."""
    known = vector_to_array(probability)
    p = [F.coalesce(F.get(known, F.lit(i)), F.lit(0.0)) for i in range(5)]  # the vector ends at the highest rating learnt
    positive = (p[3] + p[4]) > F.lit(0.5)
    best_high = F.when(p[4] >= p[3], F.lit(5)).otherwise(F.lit(4))
    best_low = F.when((p[0] >= p[1]) & (p[0] >= p[2]), F.lit(1)).when(p[1] >= p[2], F.lit(2)).otherwise(F.lit(3))
    return F.when(positive, best_high).otherwise(best_low)


def star_rating_from_text(serving_clean: DataFrame, split_day: dt.date = SPLIT_DAY) -> DataFrame:
    """Fit on reviews before ``split_day``; predict every labeled review from that day on.

    Returns review_id, star_rating (true) and predicted_rating (1 to 5; null if
    there is no earlier review to learn from).
    """
    labeled = labeled_reviews(serving_clean)
    train = labeled.where(F.col("review_date") < F.lit(split_day))
    test = labeled.where(F.col("review_date") >= F.lit(split_day))
    if train.isEmpty():
        return test.select("review_id", "star_rating", F.lit(None).cast("int").alias("predicted_rating"))
    model = rating_pipeline().fit(train)
    return model.transform(test).select(
        "review_id", "star_rating", predicted_rating(F.col("probability")).cast("int").alias("predicted_rating")
    )
