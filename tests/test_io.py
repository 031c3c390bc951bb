"""CSV input, JSON export and the full refresh from a review file."""

from __future__ import annotations

import json

import pytest

from reviewlake import queries
from reviewlake.operators import cleaning, detail_tables
from reviewlake.plans import jobs
from reviewlake.plans.exports import export_reviews_json
from reviewlake.sources import specs
from reviewlake.sources.store import HadoopFiles, TableStore, fresh_folder
from reviewlake.sources.tables import csv_scan


def _write_text(spark, path, text):
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


def test_csv_with_quotes_and_line_breaks(spark):
    # Made-up review file: a doubled quote and a line break inside a body.
    text = (
        "review_id,product_id,customer_id,star_rating,review_date,verified_purchase,review_body\n"
        'R1,P1,1,5,2015-08-31,1,"said ""wow""\nthen left"\n'
        "R2,P1,2,1,08/31/15,0,plain\n"
    )
    path = fresh_folder(spark, "test-csv")
    _write_text(spark, path, text)
    raw = csv_scan(spark, path, escape='"', multiLine=True)
    assert dict(raw.dtypes)["star_rating"] == "string"
    rows = {r["review_id"]: r for r in cleaning.clean_for_serving(raw).collect()}
    assert rows["R1"]["review_body"] == 'said "wow"\nthen left'
    assert rows["R2"]["review_date"].isoformat() == "2015-08-31"


def test_inferred_types_read_the_same(spark):
    # Made-up all-ISO file: with inference, dates, flags and ratings arrive typed.
    text = (
        "review_id,product_id,customer_id,star_rating,review_date,verified_purchase,review_body\n"
        "R1,P1,3000000000,5.0,2015-08-31,1,ok\n"
        "R2,P1,7,4,2015-09-01,0,fine\n"
    )
    path = fresh_folder(spark, "test-csv")
    _write_text(spark, path, text)
    raw = csv_scan(spark, path, infer=True)
    assert dict(raw.dtypes)["review_date"] == "date"
    got = sorted(tuple(r) for r in cleaning.clean_for_serving(raw).select("customer_id", "star_rating", "verified_purchase").collect())
    assert got == [(7, 4, False), (3000000000, 5, True)]
    rollup = cleaning.clean_for_rollups(raw).collect()
    assert [(r["customer_id"], r["star_rating"]) for r in rollup] == [(3000000000, 5.0)]


def test_full_refresh_from_csv(spark):
    text = (
        "review_id,product_id,customer_id,star_rating,review_date,verified_purchase,review_body\n"
        "R1,P1,1,5,2015-08-31,1,a\nR2,P1,2,1,2015-08-31,1,b\nR3,P2,,4,2015-09-01,0,c\n"
    )
    path = fresh_folder(spark, "test-csv")
    _write_text(spark, path, text)
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    counts = {r["table_name"]: r["row_count"] for r in jobs.full_refresh_from_csv(spark, path, store).collect()}
    assert counts["product_reviews"] == 1 and counts["reviews_by_product"] == 3
    assert counts["reviews_by_customer"] == 2 and counts["customer_backers_by_date"] == 1


def test_json_lines_round_trip(spark, sf0001):
    table = detail_tables.reviews_by_product(cleaning.clean_for_serving(queries.read_feed(spark, sf0001)))
    exported = export_reviews_json(spark, table, fresh_folder(spark, "test-json"))
    assert exported.count() == table.count()
    want = {
        (r["product_id"], r["star_rating"], r["review_id"]): r.asDict() for r in table.collect()
    }
    for r in exported.collect():
        obj = json.loads(r["json"])
        assert set(obj) == set(specs.REVIEWS_BY_PRODUCT.columns)
        row = want[(r["product_id"], r["star_rating"], r["review_id"])]
        assert obj["review_date"] == (row["review_date"].isoformat() if row["review_date"] else None)
        assert obj["review_body"] == row["review_body"]
        assert obj["customer_id"] == row["customer_id"]
        assert obj["verified_purchase"] is row["verified_purchase"]


def test_json_export_keeps_nulls(spark):
    from reviewlake.sources.store import json_export

    df = spark.createDataFrame([("P1", None, 5)], "product_id string, review_body string, star_rating int")
    path = fresh_folder(spark, "test-json")
    json_export(df, path)
    lines = [json.loads(r["value"]) for r in spark.read.text(path).collect()]
    assert lines == [{"product_id": "P1", "review_body": None, "star_rating": 5}]


def test_small_files_are_replaced_whole_or_not_at_all(spark):
    files, path = HadoopFiles(spark), f"{fresh_folder(spark, 'test-text')}/progress.json"
    files.write_text(path, "first")
    files.write_text(path, "second")
    assert files.read_text(path) == "second"
    with pytest.raises(UnicodeEncodeError):
        files.write_text(path, "a lone surrogate made up to break the write: \ud800")
    assert files.read_text(path) == "second"


@pytest.mark.parametrize(
    "query",
    [
        queries.top_reviewed_products,
        queries.top_verified_customers,
        queries.top_haters,
        queries.top_backers,
        queries.lookup_customer_reviews,
        queries.lookup_customer_total,
        queries.approx_top_products_period,
    ],
)
def test_an_empty_feed_gives_empty_answers(spark, sf0001, query):
    folder = fresh_folder(spark, "test-empty")
    spark.read.parquet(f"{sf0001}/review_feed.parquet").limit(0).write.parquet(f"{folder}/review_feed.parquet")
    assert query(spark, folder).count() == 0
