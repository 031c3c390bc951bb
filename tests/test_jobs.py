"""Load jobs: stored tables equal their queries, reloads change nothing, snapshots replace."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from reviewlake import queries
from reviewlake.operators import aggregates, cleaning, detail_tables
from reviewlake.plans import jobs
from reviewlake.plans.resends import apply_resends
from reviewlake.sources import specs
from reviewlake.sources.store import TableStore, fresh_folder
from reviewlake.sources.tables import REVIEW_RESENDS, read_feed, read_table
from tests.compare import spark_rows


def test_full_refresh_tables_equal_queries(spark, sf0001):
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    raw = read_feed(spark, sf0001)
    counts = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(raw, store).collect()}
    expected = {
        "product_reviews": queries.product_rating_stats(spark, sf0001),
        "customer_reviews": queries.customer_verified_totals(spark, sf0001),
        "monthly_product_trends": queries.monthly_product_trends(spark, sf0001),
        "reviews_by_product": queries.reviews_by_product(spark, sf0001),
        "reviews_by_customer": queries.reviews_by_customer(spark, sf0001),
        "product_review_counts_by_date": queries.daily_product_counts(spark, sf0001),
        "customer_verified_review_counts_by_date": queries.daily_verified_counts(spark, sf0001),
        "customer_haters_by_date": queries.daily_hater_counts(spark, sf0001),
        "customer_backers_by_date": queries.daily_backer_counts(spark, sf0001),
    }
    assert set(counts) == set(expected)
    for spec in specs.ALL_TABLES:
        stored = store.read(spec)
        assert counts[spec.name] == stored.count()
        assert spark_rows(stored) == spark_rows(expected[spec.name].select(*stored.columns)), spec.name
    assert store.read(specs.REVIEWS_BY_CUSTOMER).where(F.col("customer_id").isNull()).count() == 0
    before = {spec.name: spark_rows(store.read(spec)) for spec in specs.ALL_TABLES}
    jobs.full_refresh(raw, store)
    after = {spec.name: spark_rows(store.read(spec)) for spec in specs.ALL_TABLES}
    assert before == after


def test_snapshot_replaces_and_upsert_keeps(spark):
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    spec = specs.PRODUCT_REVIEW_COUNTS_BY_DATE
    first = spark.createDataFrame(
        [("2024-01-01", "A", 3), ("2024-01-01", "B", 1), ("2024-02-01", "A", 2)],
        "review_date string, product_id string, review_count long",
    ).withColumn("review_date", F.to_date("review_date"))
    store.upsert(first, spec)
    reload = spark.createDataFrame([("2024-01-01", "A", 5)], "review_date string, product_id string, review_count long").withColumn(
        "review_date", F.to_date("review_date")
    )
    store.upsert(reload, spec)
    got = sorted((str(r[0]), r[1], r[2]) for r in store.read(spec).collect())
    assert got == [("2024-01-01", "A", 5), ("2024-01-01", "B", 1), ("2024-02-01", "A", 2)]
    store.replace(reload, spec)
    assert [(str(r[0]), r[1], r[2]) for r in store.read(spec).collect()] == [("2024-01-01", "A", 5)]


def test_resend_replay_changes_nothing(spark, sf001):
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    spec = specs.REVIEWS_BY_PRODUCT
    store.upsert(detail_tables.reviews_by_product(cleaning.clean_for_serving(read_feed(spark, sf001))), spec)
    resends = read_table(spark, sf001, REVIEW_RESENDS)
    batches = sorted(r[0] for r in resends.select("batch_id").distinct().collect())
    early = resends.where(F.col("batch_id").isin(batches[: len(batches) // 2]))
    assert apply_resends(store, spec, early, detail_tables.PRODUCT_TABLE_PAYLOAD) > 0
    assert apply_resends(store, spec, resends, detail_tables.PRODUCT_TABLE_PAYLOAD) > 0
    once = spark_rows(store.read(spec))
    assert apply_resends(store, spec, resends, detail_tables.PRODUCT_TABLE_PAYLOAD) == 0
    assert spark_rows(store.read(spec)) == once
    assert once == spark_rows(queries.resend_merge_by_product(spark, sf001))


def test_incremental_refresh_any_cutoffs(spark, sf0001):
    import datetime as dt

    from reviewlake.plans.incremental import BOARD_COUNTS, refresh_by_cutoffs

    feed = read_feed(spark, sf0001)
    want = spark_rows(aggregates.all_board_counts(cleaning.clean_for_serving(feed)).select(*BOARD_COUNTS.columns))
    cuts = [dt.datetime(2023, 1, 1), dt.datetime(2024, 3, 1)]
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    assert spark_rows(refresh_by_cutoffs(store, feed, cuts)) == want
    # A rerun resumes after the recorded cut-off and changes nothing.
    assert spark_rows(refresh_by_cutoffs(store, feed, cuts)) == want


def test_day_reads_prune_month_folders(spark, sf0001):
    import datetime as dt

    store = TableStore(spark, fresh_folder(spark, "test-store"))
    jobs.daily_tables_job(read_feed(spark, sf0001), store)
    spec = specs.PRODUCT_REVIEW_COUNTS_BY_DATE
    day = dt.date(2024, 1, 17)
    span = store.read_span(spec, day, day)
    plan = span._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "review_month" in pruned and pruned.count("2024-01") == 2
    want = store.read(spec).where(F.col("review_date") == F.lit(day))
    assert spark_rows(span) == spark_rows(want)


def test_month_tables_rewrite_only_touched_months(spark):
    import datetime as dt

    store = TableStore(spark, fresh_folder(spark, "test-store"))
    spec = specs.PRODUCT_REVIEW_COUNTS_BY_DATE
    schema = "review_date date, product_id string, review_count long"
    d = dt.date
    store.upsert(spark.createDataFrame([(d(2024, 1, 1), "A", 1), (d(2024, 2, 1), "A", 2)], schema), spec)

    def files(month):
        return {r[0] for r in store.read_months(spec, [month]).select(F.input_file_name()).collect()}

    january, february = files("2024-01"), files("2024-02")
    store.upsert(spark.createDataFrame([(d(2024, 2, 1), "A", 5), (d(2024, 2, 2), "B", 1)], schema), spec)
    assert january == files("2024-01") and not february & files("2024-02")
    got = sorted((str(r[0]), r[1], r[2]) for r in store.read(spec).collect())
    assert got == [("2024-01-01", "A", 1), ("2024-02-01", "A", 5), ("2024-02-02", "B", 1)]
    touched = spark.createDataFrame([(d(2024, 1, 1),)], "review_date date")
    store.replace_groups(spark.createDataFrame([(d(2024, 1, 1), "C", 7)], schema), spec, touched)
    got = sorted((str(r[0]), r[1], r[2]) for r in store.read(spec).collect())
    assert got == [("2024-01-01", "C", 7), ("2024-02-01", "A", 5), ("2024-02-02", "B", 1)]
    store.replace(spark.createDataFrame([(d(2024, 3, 1), "Z", 9)], schema), spec)
    assert [(str(r[0]), r[1], r[2]) for r in store.read(spec).collect()] == [("2024-03-01", "Z", 9)]


def test_a_correction_rewrites_only_its_buckets(spark, sf0001):
    store, spec = TableStore(spark, fresh_folder(spark, "test-store")), specs.REVIEWS_BY_PRODUCT
    store.upsert(detail_tables.reviews_by_product(cleaning.clean_for_serving(read_feed(spark, sf0001))), spec)
    before, rows = set(store.read(spec).inputFiles()), store.row_count(spec)
    one = store.read(spec).limit(1).withColumn("review_body", F.lit("corrected"))
    one = spark.createDataFrame(one.collect(), one.schema)
    store.upsert(one, spec)
    after = set(store.read(spec).inputFiles())
    assert len({f.split("bucket=")[1][:5] for f in before ^ after}) == 1 and len(before & after) > len(before) / 2
    assert store.row_count(spec) == rows and store.read(spec).where("review_body = 'corrected'").count() == 1


def test_a_late_older_correction_loses(spark):
    store, spec = TableStore(spark, fresh_folder(spark, "test-store")), specs.REVIEWS_BY_PRODUCT
    schema = "batch_id long, sent_at timestamp, review_id string, product_id string, customer_id string, star_rating string, review_date string, verified_purchase string, review_body string"

    def batch(number, body):
        at = datetime.datetime(2024, 7, number)
        return spark.createDataFrame([(number, at, "R1", "P1", "1", "5", "2024-01-01", "1", body)], schema)

    for number, body in ((2, "newer"), (1, "older")):
        assert apply_resends(store, spec, batch(number, body), detail_tables.PRODUCT_TABLE_PAYLOAD) == 1
    assert [r.review_body for r in store.read(spec).collect()] == ["newer"]
