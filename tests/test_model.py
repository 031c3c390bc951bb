"""The text rating model meets its acceptance bar on held-out newer reviews."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlake import queries
from reviewlake.operators.rating_model import SPLIT_DAY, labeled_reviews


def test_positive_side_accuracy(spark, sf001):
    pred = queries.star_rating_from_text(spark, sf001).cache()
    labeled = labeled_reviews(queries.clean_for_serving(spark, sf001))
    assert pred.count() == labeled.where(F.col("review_date") >= F.lit(SPLIT_DAY)).count()
    assert pred.where(~F.col("predicted_rating").between(1, 5)).count() == 0
    positive = lambda c: F.col(c) >= 4
    acc, pos_share = pred.agg(
        F.avg((positive("star_rating") == positive("predicted_rating")).cast("double")),
        F.avg(positive("star_rating").cast("double")),
    ).first()
    train_pos = labeled.where(F.col("review_date") < F.lit(SPLIT_DAY)).agg(
        F.avg(positive("star_rating").cast("double"))
    ).first()[0]
    baseline = pos_share if train_pos >= 0.5 else 1 - pos_share
    assert acc >= 0.80
    assert acc >= baseline + 0.05
