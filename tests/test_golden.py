"""A fifteen-row review file that tells the two rule sets apart, with every table it yields."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewlake.operators import aggregates, cleaning, detail_tables, lookups, rankings

# Made-up review rows: nulls, junk ratings and dates, an odd flag and an exact repeat.
GOLDEN = [
    ("R01", "A", "1", "5", "2015-08-31", "1", "great"),
    ("R02", "A", "2", "1", "2015-08-31", "1", "bad"),
    ("R03", "A", "2", "2", "08/31/15", "0", "poor"),
    ("R04", "B", "1", "4", "31-08-15", "1", "good"),
    ("R05", "B", "3", "3", "2015-09-01", "1", None),
    ("R06", "B", "3", "5", "junk", "1", "bad date"),
    ("R07", "C", "10", "4.5", "2015-08-31", "1", "half star"),
    ("R08", "C", "2", "n/a", "2015-08-31", "1", "bad rating"),
    ("R09", None, "1", "5", "2015-08-31", "1", "no product"),
    (None, "A", "1", "5", "2015-08-31", "1", "no id"),
    ("R11", "A", "1", None, "2015-08-31", "1", "no rating"),
    ("R12", "A", "1", "5", None, "1", "no date"),
    ("R13", "C", None, "1", "2015-08-31", "1", "no customer"),
    ("R14", "A", "3", "5", "2015/08/31", "Y", "odd flag"),
    ("R01", "A", "1", "5", "2015-08-31", "1", "great"),
]
SCHEMA = "review_id string, product_id string, customer_id string, star_rating string, review_date string, verified_purchase string, review_body string"
AUG31 = dt.date(2015, 8, 31)
SEP1 = dt.date(2015, 9, 1)


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(GOLDEN, SCHEMA)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_each_rule_set_keeps_nine(raw):
    assert cleaning.clean_for_rollups(raw).count() == 9
    assert cleaning.clean_for_serving(raw).count() == 9


def test_rollups(raw):
    clean = cleaning.clean_for_rollups(raw)
    stats = {r["product_id"]: (r["total_reviews"], r["avg_rating"]) for r in aggregates.product_rating_stats(clean).collect()}
    assert stats["A"][0] == 3 and stats["A"][1] == pytest.approx(11 / 3)
    assert stats["B"] == (3, 4.0)
    assert stats["C"][0] == 3 and stats["C"][1] == pytest.approx(2.75)
    totals = {r["customer_id"]: r["verified_review_count"] for r in aggregates.customer_verified_totals(clean).collect()}
    assert totals == {1: 3, 2: 2, 3: 2, 10: 1, None: 1}
    trends = rows(aggregates.monthly_product_trends(clean), "product_id", "year", "month", "monthly_review_count")
    assert sorted(trends, key=str) == sorted(
        [("A", 2015, 8, 3), ("B", 2015, 9, 1), ("B", None, None, 2), ("C", 2015, 8, 3)], key=str
    )


def test_detail_tables_in_lookup_order(raw):
    clean = cleaning.clean_for_serving(raw)
    by_product = detail_tables.reviews_by_product(clean)
    order = {p: [r["review_id"] for r in lookups.lookup_product_reviews(by_product, p).collect()] for p in "ABC"}
    assert order == {"A": ["R02", "R03", "R14", "R01"], "B": ["R05", "R04"], "C": ["R13", "R07"]}
    by_customer = detail_tables.reviews_by_customer(clean)
    order = {c: [r["review_id"] for r in lookups.lookup_customer_reviews(by_customer, c).collect()] for c in (1, 2, 3, 10)}
    assert order == {1: ["R04", "R01"], 2: ["R03", "R02"], 3: ["R05", "R14"], 10: ["R07"]}


def test_daily_rankings_in_order(raw):
    clean = cleaning.clean_for_serving(raw)
    products = aggregates.daily_product_counts(clean)
    assert [(r["product_id"], r["review_count"]) for r in rankings.top_for_day(products, "2015-08-31", "product_id").collect()] == [
        ("A", 5), ("C", 2), ("B", 1)]
    assert [(r["product_id"], r["review_count"]) for r in rankings.top_for_day(products, "2015-09-01", "product_id").collect()] == [("B", 1)]
    verified = aggregates.daily_verified_counts(clean)
    assert [(r["customer_id"], r["review_count"]) for r in rankings.top_for_day(verified, AUG31, "customer_id").collect()] == [
        (1, 3), (2, 1), (10, 1)]
    haters = aggregates.daily_hater_counts(clean)
    assert [(r["customer_id"], r["review_count"]) for r in rankings.top_for_day(haters, AUG31, "customer_id").collect()] == [(2, 2)]
    backers = aggregates.daily_backer_counts(clean)
    assert [(r["customer_id"], r["review_count"]) for r in rankings.top_for_day(backers, AUG31, "customer_id").collect()] == [
        (1, 3), (3, 1), (10, 1)]


@pytest.mark.parametrize("day,limit", [("2015-13-01", 10), ("08/31/2015", 10), ("2015-02-30", 10), ("2015-08-31", 0)])
def test_bad_ranking_parameters_raise(raw, day, limit):
    daily = aggregates.daily_product_counts(cleaning.clean_for_serving(raw))
    with pytest.raises(ValueError):
        rankings.top_for_day(daily, day, "product_id", limit)


def test_unknown_keys_give_empty_frames(raw):
    clean = cleaning.clean_for_serving(raw)
    empty = lookups.lookup_product_reviews(detail_tables.reviews_by_product(clean), "nope")
    assert empty.count() == 0 and len(empty.columns) == 7
    assert lookups.lookup_product_reviews_by_star(detail_tables.reviews_by_product(clean), "A", 7).count() == 0
