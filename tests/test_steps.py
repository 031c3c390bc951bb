"""The single cleaning steps and the stored layout of a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reviewlake.operators import aggregates, cleaning
from reviewlake.plans import jobs
from reviewlake.sources import specs
from reviewlake.sources.store import TableStore, fresh_folder
from reviewlake.sources.tables import read_feed

SCHEMA = "review_id string, product_id string, customer_id string, star_rating string, review_date string, verified_purchase string, review_body string"
# Made-up raw rows with nulls, junk and odd flags.
ROWS = [
    ("R1", "A", " 7 ", "4.5", "08/31/15", "1", "x"),
    ("R2", None, "8", "5", "2015-08-31", "Y", None),
    ("R3", "B", "n/a", "n/a", "junk", None, "y"),
    ("R4", "B", "9.0", "2", "2015-8-1", "0", "z"),
]


def test_single_steps(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    assert [r["review_id"] for r in cleaning.drop_incomplete(raw).collect()] == ["R1", "R3", "R4"]
    assert [r["review_id"] for r in cleaning.keep_verified(raw).collect()] == ["R1"]
    typed = raw.transform(cleaning.coerce_integers).transform(cleaning.normalize_verified).transform(cleaning.normalize_dates)
    got = {r["review_id"]: (r["customer_id"], r["star_rating"], r["verified_purchase"], r["review_date"]) for r in typed.collect()}
    assert got == {
        "R1": (7, 4, True, dt.date(2015, 8, 31)),
        "R2": (8, 5, False, dt.date(2015, 8, 31)),
        "R3": (None, None, False, None),
        "R4": (9, 2, False, dt.date(2015, 8, 1)),
    }
    assert [r["review_id"] for r in cleaning.keep_verified(typed).collect()] == ["R1"]
    assert [r["review_id"] for r in cleaning.keep_ratings(typed, (1, 2)).collect()] == ["R4"]
    iso = raw.transform(cleaning.parse_iso_dates).transform(cleaning.add_year_month)
    got = {r["review_id"]: (r["review_date"], r["year"], r["month"]) for r in iso.collect()}
    assert got["R2"] == (dt.date(2015, 8, 31), 2015, 8)
    assert got["R1"] == (None, None, None) and got["R4"] == (None, None, None)


def test_stored_table_is_laid_out_for_lookups(spark, sf0001):
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    jobs.serving_job(read_feed(spark, sf0001), store)
    rows = (
        store.read(specs.REVIEWS_BY_PRODUCT)
        .select(F.input_file_name().alias("f"), "product_id", "star_rating", "review_id")
        .collect()
    )
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r["f"], []).append((r["product_id"].encode(), r["star_rating"], r["review_id"].encode()))
    ranges = []
    for file, keys in by_file.items():
        bucket = file.split("bucket=")[1][:5]
        order = [(p, s, bytes(255 - b for b in rid)) for p, s, rid in keys]
        assert order == sorted(order), "rows in a file follow product, rating ascending, review id descending"
        ranges.append((bucket, keys[0][0], keys[-1][0]))
    ranges.sort()
    for (a, _, hi), (b, lo, _) in zip(ranges, ranges[1:]):
        assert a < b or hi <= lo, "the files of a bucket hold disjoint product ranges"


def test_month_folders_keep_the_layout_order(spark, sf0001):
    """Every file of a month-foldered table is in layout order, by one sort."""
    store = TableStore(spark, fresh_folder(spark, "month-layout"))
    spec = specs.PRODUCT_REVIEW_COUNTS_BY_DATE
    counts = aggregates.daily_product_counts(cleaning.clean_for_serving(read_feed(spark, sf0001)))
    store.replace(counts.repartition(3), spec)
    rows = store.read(spec).select("*", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_at"))
    order = [F.col(c) for c in ("_file", "_at")]
    files = {}
    for r in rows.orderBy(*order).collect():
        files.setdefault(r["_file"], []).append(r)
    key = [c for c in spec.cluster_by] + [c for c, _ in spec.order]
    falling = {c for c, asc in spec.order if not asc}
    for found in files.values():
        for a, b in zip(found, found[1:]):
            differing = next((c for c in key if a[c] != b[c]), None)
            assert differing is None or (a[differing] > b[differing]) == (differing in falling)
