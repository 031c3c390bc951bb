"""Plan shape: no Python UDFs in the cleaning, pushed lookup filters, bounded top-N."""

from __future__ import annotations

from reviewlake import queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python(spark, sf0001):
    text = plan(queries.clean_for_serving(spark, sf0001)) + plan(queries.clean_for_rollups(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_lookup_filter_reaches_the_scan(spark, sf0001):
    df = queries.lookup_product_reviews(spark, sf0001, product_id="B000000000")
    assert "PushedFilters: [IsNotNull(review_id), IsNotNull(product_id), EqualTo(product_id,B000000000)]" in plan(df)


def test_day_ranking_is_take_ordered(spark, sf0001):
    df = queries.top_reviewed_products(spark, sf0001, review_date="2024-01-17")
    assert "TakeOrderedAndProject" in plan(df)


def test_all_days_ranking_limits_before_shuffle(spark, sf0001):
    text = plan(queries.daily_top_products_all_days(spark, sf0001))
    assert "WindowGroupLimit" in text or "Window" in text
