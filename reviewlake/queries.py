"""Named queries over a data folder.

Each function takes ``(spark, data_dir)``, reads the input tables of that
folder and returns a lazy DataFrame; the caller decides the action.  Queries
with parameters take them as keyword arguments; when a parameter is left
out, the busiest key of the data is used (the product or customer with the
most reviews, the day with the most reviews, the whole span of review
days), so every query can run unattended over any data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import (
    aggregates,
    cleaning,
    complaints,
    detail_tables,
    edit_history,
    feed_quality,
    lookups,
    rankings,
    rejects,
    related_products,
    taste_model,
)
from reviewlake.operators.rating_model import star_rating_from_text as predict
from reviewlake.operators.sketches import approx_distinct_reviewers, approx_top_products
from reviewlake.plans import jobs
from reviewlake.plans.erasure import erase_customers
from reviewlake.plans.exports import export_reviews_json
from reviewlake.plans.incremental import BOARD_COUNTS, quarter_cutoffs, refresh_by_cutoffs
from reviewlake.plans.quarantine import quarantine
from reviewlake.plans.resends import apply_resends
from reviewlake.plans.upload_ingest import UploadIngest
from reviewlake.sources import specs
from reviewlake.sources.store import TableStore, fresh_folder
from reviewlake.sources.tables import (
    API_REQUESTS,
    REVIEW_FEED,
    REVIEW_RESENDS,
    REVIEW_UPLOADS,
    read_feed,
    read_table,
    table_path,
)
from reviewlake.streaming.daily_counts import (
    DAILY_TOP_PRODUCTS,
    start_daily_counts_stream,
    start_daily_top_products_stream,
)
from reviewlake.streaming.requests import answers, start_ranking_request_stream, stored_boards
from reviewlake.streaming.review_table import customer_table, start_customer_table_stream
from reviewlake.streaming.rollups import start_rollup_stream
from reviewlake.streaming.sources import parquet_stream, run_to_end


def _serving(spark, data_dir) -> DataFrame:
    return cleaning.clean_for_serving(read_feed(spark, data_dir))


def _rollup(spark, data_dir) -> DataFrame:
    return cleaning.clean_for_rollups(read_feed(spark, data_dir))


def _busiest(df: DataFrame, column: str):
    """The value of ``column`` on the most rows (ties: the smallest), or None."""
    row = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(column).asc())
        .select(column)
        .first()
    )
    return None if row is None else row[0]


def _day_span(rows: DataFrame):
    """The first and last review day of ``rows`` (None, None when empty)."""
    row = rows.agg(F.min("review_date"), F.max("review_date")).first()
    return row[0], row[1]


# -- cleaning and quarantine --------------------------------------------------
def clean_for_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows under the serving rules: typed, flag and date normalized, incomplete rows dropped."""
    return _serving(spark, data_dir)


def clean_for_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows under the rollup rules: verified and complete rows, ratings as doubles, ISO dates."""
    return _rollup(spark, data_dir)


def review_date_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw review date text with the serving and rollup readings."""
    return feed_quality.review_date_normalization(read_feed(spark, data_dir))


def serving_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows the serving rules drop, with the first failing reason."""
    return quarantine(spark, rejects.serving_rejects(read_feed(spark, data_dir)), "serving_rejects")


def rollup_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows the rollup rules drop: a missing required field, else unverified."""
    return quarantine(spark, rejects.rollup_rejects(read_feed(spark, data_dir)), "rollup_rejects")


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load metrics: rows read, kept and rejected per rule set, repeated rows and ids."""
    return feed_quality.load_quality_report(read_feed(spark, data_dir))


def repeated_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows delivered more than once, with their number of copies."""
    return feed_quality.repeated_feed_rows(read_feed(spark, data_dir))


def conflicting_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids that arrived with more than one distinct payload."""
    return feed_quality.conflicting_review_versions(read_feed(spark, data_dir))


def rollup_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, whether the monthly counts add up to the verified total."""
    return feed_quality.rollup_consistency_check(read_feed(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per arrival delay in days, with the cumulative share."""
    return feed_quality.late_arrival_profile(read_feed(spark, data_dir))


# -- rollups --------------------------------------------------------------------
def product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: verified review count and mean rating."""
    return aggregates.product_rating_stats(_rollup(spark, data_dir))


def customer_verified_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: verified review count; unreadable customers form one null group."""
    return aggregates.customer_verified_totals(_rollup(spark, data_dir))


def monthly_product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and month: verified review count; unreadable dates form a null month."""
    return aggregates.monthly_product_trends(_rollup(spark, data_dir))


# -- serving tables -------------------------------------------------------------
def reviews_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product review table: one row per product, rating and review id."""
    return detail_tables.reviews_by_product(_serving(spark, data_dir))


def reviews_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer review table: one row per known customer, review day and review id."""
    return detail_tables.reviews_by_customer(_serving(spark, data_dir))


def daily_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review day and product: serving-cleaned reviews."""
    return aggregates.daily_product_counts(_serving(spark, data_dir))


def marketplace_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review day and marketplace: serving-cleaned reviews, to compare marketplaces."""
    return aggregates.marketplace_daily_counts(cleaning.clean_for_serving(read_feed(spark, data_dir), keep=["marketplace"]))


def daily_verified_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review day and customer: verified serving-cleaned reviews."""
    return aggregates.daily_verified_counts(_serving(spark, data_dir))


def daily_hater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review day and customer: one- and two-star reviews."""
    return aggregates.daily_hater_counts(_serving(spark, data_dir))


def daily_backer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review day and customer: four- and five-star reviews."""
    return aggregates.daily_backer_counts(_serving(spark, data_dir))


# -- lookups ----------------------------------------------------------------------
def lookup_product_reviews(spark: SparkSession, data_dir: str, product_id: str | None = None) -> DataFrame:
    """All reviews of one product (default: the product with the most serving-cleaned reviews)."""
    clean = _serving(spark, data_dir)
    if product_id is None:
        product_id = _busiest(clean, "product_id")
    return lookups.lookup_product_reviews(detail_tables.reviews_by_product(clean), product_id)


def lookup_product_reviews_by_star(
    spark: SparkSession, data_dir: str, product_id: str | None = None, star_rating: int = 5
) -> DataFrame:
    """A product's reviews with one rating (default: the busiest product, five stars)."""
    clean = _serving(spark, data_dir)
    if product_id is None:
        product_id = _busiest(clean, "product_id")
    return lookups.lookup_product_reviews_by_star(detail_tables.reviews_by_product(clean), product_id, star_rating)


def lookup_customer_reviews(spark: SparkSession, data_dir: str, customer_id: int | None = None) -> DataFrame:
    """All reviews of one customer, newest first (default: the customer with the most serving-cleaned reviews)."""
    clean = _serving(spark, data_dir)
    if customer_id is None:
        customer_id = _busiest(clean, "customer_id")
    return lookups.lookup_customer_reviews(detail_tables.reviews_by_customer(clean), customer_id)


def lookup_product_stats(spark: SparkSession, data_dir: str, product_id: str | None = None) -> DataFrame:
    """One product's verified count and mean rating (default: the product with the most verified reviews)."""
    clean = _rollup(spark, data_dir)
    if product_id is None:
        product_id = _busiest(clean, "product_id")
    return lookups.lookup_product_stats(aggregates.product_rating_stats(clean), product_id)


def lookup_customer_total(spark: SparkSession, data_dir: str, customer_id: int | None = None) -> DataFrame:
    """One customer's verified review count (default: the customer with the most verified reviews)."""
    clean = _rollup(spark, data_dir)
    if customer_id is None:
        customer_id = _busiest(clean, "customer_id")
    return lookups.lookup_customer_total(aggregates.customer_verified_totals(clean), customer_id)


def lookup_product_trend(spark: SparkSession, data_dir: str, product_id: str | None = None) -> DataFrame:
    """One product's monthly verified counts in calendar order (default: busiest product)."""
    clean = _rollup(spark, data_dir)
    if product_id is None:
        product_id = _busiest(clean, "product_id")
    return lookups.lookup_product_trend(aggregates.monthly_product_trends(clean), product_id)


# -- rankings -----------------------------------------------------------------------
def _day_ranking(spark, data_dir, builder, id_column, review_date, limit):
    clean = _serving(spark, data_dir)
    if review_date is None:
        review_date = _busiest(clean, "review_date")
    if review_date is None:  # no reviews, so any day has an empty ranking
        review_date = "1970-01-01"
    return rankings.top_for_day(builder(clean), review_date, id_column, limit)


def top_reviewed_products(spark: SparkSession, data_dir: str, review_date=None, limit: int = 10) -> DataFrame:
    """Most reviewed products of one day (default: the day with the most reviews)."""
    return _day_ranking(spark, data_dir, aggregates.daily_product_counts, "product_id", review_date, limit)


def top_verified_customers(spark: SparkSession, data_dir: str, review_date=None, limit: int = 10) -> DataFrame:
    """Customers with the most verified reviews on one day."""
    return _day_ranking(spark, data_dir, aggregates.daily_verified_counts, "customer_id", review_date, limit)


def top_haters(spark: SparkSession, data_dir: str, review_date=None, limit: int = 10) -> DataFrame:
    """Customers with the most one- and two-star reviews on one day."""
    return _day_ranking(spark, data_dir, aggregates.daily_hater_counts, "customer_id", review_date, limit)


def top_backers(spark: SparkSession, data_dir: str, review_date=None, limit: int = 10) -> DataFrame:
    """Customers with the most four- and five-star reviews on one day."""
    return _day_ranking(spark, data_dir, aggregates.daily_backer_counts, "customer_id", review_date, limit)


def _span(clean: DataFrame, first_day, last_day) -> tuple:
    """The given days; the first and last review day stand in for missing ones."""
    if first_day is None or last_day is None:
        lo, hi = _day_span(clean)
        if lo is None:
            lo = hi = "1970-01-01"
        first_day = lo if first_day is None else first_day
        last_day = hi if last_day is None else last_day
    return first_day, last_day


def _period_ranking(spark, data_dir, builder, id_column, first_day, last_day, limit):
    clean = _serving(spark, data_dir)
    return rankings.top_for_period(builder(clean), *_span(clean, first_day, last_day), id_column, limit)


def top_products_period(spark: SparkSession, data_dir: str, first_day=None, last_day=None, limit: int = 10) -> DataFrame:
    """Most reviewed products over a span of days (default: every review day)."""
    return _period_ranking(spark, data_dir, aggregates.daily_product_counts, "product_id", first_day, last_day, limit)


def top_products_period_by_marketplace(
    spark: SparkSession, data_dir: str, first_day=None, last_day=None, limit: int = 10
) -> DataFrame:
    """Most reviewed products of each marketplace over a span of days (default: every review day)."""
    clean = cleaning.clean_for_serving(read_feed(spark, data_dir), keep=["marketplace"])
    return rankings.top_for_period_by_marketplace(clean, *_span(clean, first_day, last_day), limit)


def top_verified_customers_period(spark: SparkSession, data_dir: str, first_day=None, last_day=None, limit: int = 10) -> DataFrame:
    """Customers with the most verified reviews over a span of days."""
    return _period_ranking(spark, data_dir, aggregates.daily_verified_counts, "customer_id", first_day, last_day, limit)


def top_haters_period(spark: SparkSession, data_dir: str, first_day=None, last_day=None, limit: int = 10) -> DataFrame:
    """Customers with the most one- and two-star reviews over a span of days."""
    return _period_ranking(spark, data_dir, aggregates.daily_hater_counts, "customer_id", first_day, last_day, limit)


def top_backers_period(spark: SparkSession, data_dir: str, first_day=None, last_day=None, limit: int = 10) -> DataFrame:
    """Customers with the most four- and five-star reviews over a span of days."""
    return _period_ranking(spark, data_dir, aggregates.daily_backer_counts, "customer_id", first_day, last_day, limit)


def daily_top_products_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reviewed products of every review day."""
    daily = aggregates.daily_product_counts(_serving(spark, data_dir))
    return rankings.top_per_day(daily, "product_id", 10)


def daily_top_customers_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten top verified reviewers, haters and backers of every review day."""
    boards = aggregates.all_board_counts(_serving(spark, data_dir)).where(F.col("board") != "products")
    return rankings.top_per_day(
        boards.select("board", "review_date", "customer_id", "review_count"), "customer_id", 10,
        partition_extra=("board",),
    )


# -- load jobs ------------------------------------------------------------------
def _new_store(spark: SparkSession):

    return TableStore(spark, fresh_folder(spark, "store"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load into a fresh store: nine tables, one row count each."""
    return jobs.full_refresh(read_feed(spark, data_dir), _new_store(spark))


def rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three rollups replaced in a fresh store, one row count each."""
    return jobs.rollup_job(read_feed(spark, data_dir), _new_store(spark))


def serving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six serving tables upserted into a fresh store, one row count each."""
    return jobs.serving_job(read_feed(spark, data_dir), _new_store(spark))


def reviews_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product review table exported as JSON lines, read back with its key columns."""
    table = detail_tables.reviews_by_product(_serving(spark, data_dir))
    return export_reviews_json(spark, table, fresh_folder(spark, "reviews-json"))


# -- request log ----------------------------------------------------------------
def _requests(spark, data_dir):

    return read_table(spark, data_dir, API_REQUESTS)


# -- uploaded files ---------------------------------------------------------------
def _ingested(spark, data_dir):

    ingest = UploadIngest(spark, fresh_folder(spark, "uploads"))
    ingest.run(read_table(spark, data_dir, REVIEW_UPLOADS))
    return ingest


def upload_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records of every uploaded CSV file, parsed by header name."""
    return _ingested(spark, data_dir).records()


def upload_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed records of uploaded CSV files, with position and reason."""
    return _ingested(spark, data_dir).quarantine()


def upload_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load run on the parsed records of the uploaded files, into a fresh store."""
    records = _ingested(spark, data_dir).records()
    return jobs.full_refresh(records, _new_store(spark))


# -- corrections and incremental refresh ------------------------------------------
def _resend_merge(spark, data_dir, spec, table_builder, payload, known_only):

    store = _new_store(spark)
    store.upsert(table_builder(_serving(spark, data_dir)), spec, payload)
    apply_resends(store, spec, read_table(spark, data_dir, REVIEW_RESENDS), payload, known_only)
    return store.read(spec)


def resend_merge_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product review table after applying every correction batch, oldest first."""
    return _resend_merge(spark, data_dir, specs.REVIEWS_BY_PRODUCT, detail_tables.reviews_by_product,
                         detail_tables.PRODUCT_TABLE_PAYLOAD, False)


def resend_merge_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer review table after applying every correction batch, oldest first."""
    return _resend_merge(spark, data_dir, specs.REVIEWS_BY_CUSTOMER, detail_tables.reviews_by_customer,
                         detail_tables.CUSTOMER_TABLE_PAYLOAD, True)


def incremental_daily_counts_refresh(spark: SparkSession, data_dir: str, cutoffs=None) -> DataFrame:
    """The four daily boards refreshed load by load (default: one load per arrival quarter)."""
    feed = read_feed(spark, data_dir)
    if cutoffs is None:
        cutoffs = quarter_cutoffs(feed)
    return refresh_by_cutoffs(_new_store(spark), feed, cutoffs)


# -- streams ------------------------------------------------------------------------
def _stream_run(spark, label):

    root = fresh_folder(spark, label)
    return TableStore(spark, f"{root}/store"), f"{root}/checkpoint", root


def review_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer review table kept current while the feed is read as a stream."""
    store, checkpoint, _ = _stream_run(spark, "stream-reviews")
    run_to_end(start_customer_table_stream(parquet_stream(spark, table_path(data_dir, REVIEW_FEED)), store, checkpoint))
    return customer_table(store)


def daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four daily count boards kept current while the feed is read as a stream."""
    store, checkpoint, _ = _stream_run(spark, "stream-counts")
    run_to_end(start_daily_counts_stream(parquet_stream(spark, table_path(data_dir, REVIEW_FEED)), store, checkpoint))
    return store.read(BOARD_COUNTS)


def rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product verified totals and mean ratings kept current from the feed stream."""
    store, checkpoint, _ = _stream_run(spark, "stream-rollups")
    run_to_end(start_rollup_stream(parquet_stream(spark, table_path(data_dir, REVIEW_FEED)), store, checkpoint))
    return store.read(specs.PRODUCT_REVIEWS)


def daily_top_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's ten most reviewed products kept current from the feed stream."""
    store, checkpoint, _ = _stream_run(spark, "stream-top-products")
    run_to_end(
        start_daily_top_products_stream(parquet_stream(spark, table_path(data_dir, REVIEW_FEED)), store, checkpoint)
    )
    return store.read(DAILY_TOP_PRODUCTS)


# -- sketches and the rating model ------------------------------------------------
def approx_top_products_period(
    spark: SparkSession, data_dir: str, first_day=None, last_day=None, k: int = 10, epsilon: float = 0.001
) -> DataFrame:
    """Approximate most reviewed products over a span (default: every review day), error at most epsilon times the rows."""
    clean = _serving(spark, data_dir)
    if first_day is None or last_day is None:
        lo, hi = _day_span(clean)
        if lo is None:  # no reviews, so any span has an empty ranking
            return approx_top_products(clean, k, epsilon)
        first_day = lo if first_day is None else first_day
        last_day = hi if last_day is None else last_day
    d1, d2 = rankings.check_span(first_day, last_day)
    return approx_top_products(clean.where(F.col("review_date").between(F.lit(d1), F.lit(d2))), k, epsilon)


def approx_distinct_reviewers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per product, exact for small counts."""
    return approx_distinct_reviewers(_serving(spark, data_dir))


def star_rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings predicted from review text for reviews of 2024 on, learned from older reviews."""
    return predict(_serving(spark, data_dir))


# -- what reviews tell about products and customers --------------------------------
def also_reviewed_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each product, the others that most of its reviewers also reviewed."""
    return related_products.also_reviewed_products(_serving(spark, data_dir), n)


def complaint_words_by_product(spark: SparkSession, data_dir: str, n: int = 10, factor: float = 2) -> DataFrame:
    """For each product, words that its unhappy reviewers use and its happy ones rarely do."""
    return complaints.complaint_words_by_product(detail_tables.reviews_by_product(_serving(spark, data_dir)), n, factor)


def customer_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stars each customer gives in newer reviews, predicted from older ones of theirs and of the product."""
    return taste_model.customer_rating_prediction(_serving(spark, data_dir))


def review_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every different payload of each review in the feed and its corrections, with what changed."""
    feed = read_feed(spark, data_dir).withColumnRenamed("arrived_at", "seen_at")
    resends = read_table(spark, data_dir, REVIEW_RESENDS).withColumnRenamed("sent_at", "seen_at")
    columns = ["review_id", *edit_history.FIELDS, "seen_at"]
    return edit_history.review_edit_history(feed.select(columns).unionByName(resends.select(columns)))


def customer_erasure(spark: SparkSession, data_dir: str, customers: list[int] | None = None) -> DataFrame:
    """Load all nine tables, erase the given customers (the busiest by default) and say what changed in each."""
    raw, store = read_feed(spark, data_dir), _new_store(spark)
    jobs.full_refresh(raw, store)
    if customers is None:
        busiest = _busiest(store.read(specs.REVIEWS_BY_CUSTOMER), "customer_id")
        customers = [] if busiest is None else [busiest]
    return erase_customers(raw, store, spark.createDataFrame([(c,) for c in customers], "customer_id long"))
