"""Related products, complaint words, edit histories and predicted ratings against plain versions, on made-up reviews."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlake import queries
from reviewlake.operators import related_products
from reviewlake.operators.complaints import complaint_words_by_product
from reviewlake.operators.edit_history import FIELDS, review_edit_history
from reviewlake.operators.related_products import also_reviewed_products
from reviewlake.operators.taste_model import customer_rating_prediction


@pytest.mark.parametrize("many", [500, 12, 1])  # no customer with very many products, a few, and nearly all
def test_related_products(spark, many):
    rng = random.Random(2)
    rows = [(c, f"P{rng.randrange(40):02}") for c in range(60) for _ in range(rng.choice((1, 3, 6, 25)))]
    rows += [(1000, f"P{k:02}") for k in range(45)] * 3 + [(None, "P01"), (None, "P02"), (1001, "alone"), (1002, "p01"), (1002, "P01")]
    reviewers = defaultdict(set)
    for customer, product in rows:
        if customer is not None:
            reviewers[product].add(customer)
    want = set()
    for a in reviewers:
        common = sorted((-len(reviewers[a] & reviewers[b]), b) for b in reviewers if b != a and reviewers[a] & reviewers[b])
        want |= {(a, k + 1, b, -n) for k, (n, b) in enumerate(common[:7])}
    got = also_reviewed_products(spark.createDataFrame(rows, "customer_id long, product_id string"), 7, many).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_few_of_many_active_customers_are_collectors(spark, monkeypatch):
    rng, seen = random.Random(3), []
    rows = [(c, f"P{p:03}") for c in range(60) for p in rng.sample(range(300), 40)]
    shared = related_products._shared_by_collectors
    monkeypatch.setattr(related_products, "_shared_by_collectors", lambda products, n: seen.append(products) or shared(products, n))
    got = also_reviewed_products(spark.createDataFrame(rows, "customer_id long, product_id string"), 3, 10).collect()
    by = defaultdict(set)
    for c, p in rows:
        by[p].add(c)
    want = {(a, k + 1, b, -n) for a in by for k, (n, b) in enumerate(sorted((-len(by[a] & by[b]), b) for b in by if b != a and by[a] & by[b])[:3])}
    assert set(map(tuple, got)) == want
    assert seen[0].agg(F.bit_or("collectors")).first()[0] == 2**related_products.COLLECTORS - 1


def test_pairs_of_a_customer_with_a_third_of_all_rows_are_not_made(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("customer_id"), F.format_string("P%05d", "id").alias("product_id"))
    got = also_reviewed_products(rows, 2).collect()
    assert len(got) == 2000 and {r.common_reviewers for r in got} == {1}
    assert {tuple(r) for r in got if r.product_id == "P00000"} == {("P00000", 1, "P00003", 1), ("P00000", 2, "P00006", 1)}


def test_n_below_one_is_an_error(spark):
    with pytest.raises(ValueError):
        also_reviewed_products(spark.createDataFrame([], "customer_id long, product_id string"), 0)


def test_complaint_words(spark):
    rows = [
        ("A", 1, "Broken<br />BROKEN zip, Größe"), ("A", 2, "broken again"), ("A", 4, "broken but good"), ("A", 5, "good"), ("A", 5, "great"),
        ("A", 5, "zip"), ("A", 3, "again and again"), ("A", 1, None), ("B", 1, "bad<BR />BAD 漢字"), ("C", 5, "fine"), ("D", 2, "123 <br />"),
    ]
    got = complaint_words_by_product(spark.createDataFrame(rows, "product_id string, star_rating int, review_body string"), 3)
    # Of A, two of two low and one of four high reviews say "broken"; "zip" has 1/2 against 1/4, just enough.
    want = {("A", 1, "broken", 2, 1), ("A", 2, "again", 1, 0), ("A", 3, "größe", 1, 0), ("B", 1, "bad", 1, 0), ("B", 2, "漢字", 1, 0)}
    assert set(map(tuple, got.collect())) == want
    more = complaint_words_by_product(spark.createDataFrame(rows, "product_id string, star_rating int, review_body string"), 9, 2)
    assert ("A", 4, "zip", 1, 1) in set(map(tuple, more.collect()))
    fewer = complaint_words_by_product(spark.createDataFrame(rows, "product_id string, star_rating int, review_body string"), 9, 2.1)
    assert "zip" not in {r.word for r in fewer.collect()}


def test_edit_history(spark):
    rng, day = random.Random(8), dt.datetime(2024, 1, 1)
    rows = [
        (f"R{min(rng.randrange(12), 5)}", "P", rng.choice(("1", None)), rng.choice("12"), None, "1", rng.choice((None, "", "x", "X")), day + dt.timedelta(rng.randrange(4)))
        for _ in range(200)
    ] + [(None, "P", "1", "1", None, "1", "x", day)]
    first = {}
    for *row, at in rows:
        first[tuple(row)] = min(at, first.get(tuple(row), at))
    want, versions = set(), Counter()
    before = {}
    for row, at in sorted(first.items(), key=lambda r: (str(r[0][0]), r[1], [(v is not None, v or "") for v in r[0][1:]])):
        if row[0] is not None:
            versions[row[0]] += 1
            changed = ",".join(f for f, a, b in zip(FIELDS, before.get(row[0], row[1:]), row[1:]) if a != b)
            want.add((row[0], versions[row[0]], at, *row[1:], changed or None))
            before[row[0]] = row[1:]
    schema = "review_id string, " + ", ".join(f"{f} string" for f in FIELDS) + ", seen_at timestamp"
    got = review_edit_history(spark.createDataFrame(rows * 2, schema)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_predicted_ratings_beat_the_mean(spark, sf01):
    found = queries.customer_rating_prediction(spark, sf01).toPandas()
    older = queries.clean_for_serving(spark, sf01).where("review_date < '2024-01-01' and star_rating between 1 and 5 and customer_id is not null")
    mean = older.agg(F.avg("star_rating")).first()[0]
    error, plain = (math.sqrt(((found.star_rating - p) ** 2).mean()) for p in (found.predicted_rating, mean))
    assert len(found) > 10_000 and found.predicted_rating.between(1, 5).all() and error <= 0.99 * plain


def test_predictions_without_earlier_reviews(spark):
    rows = [("R1", 1, "P", 5, dt.date(2024, 2, 1)), ("R2", None, "P", 5, dt.date(2024, 2, 1)), ("R3", 1, "P", 6, dt.date(2024, 2, 1))]
    schema = "review_id string, customer_id long, product_id string, star_rating int, review_date date"
    assert [tuple(r) for r in customer_rating_prediction(spark.createDataFrame(rows, schema)).collect()] == [("R1", 1, "P", 5, 3.0)]
