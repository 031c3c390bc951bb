"""Feed quality: how each load of raw review rows fares under the two rule sets.

These are the checks a data team runs on every load: what the date rules read
from each raw text, how many rows each rule set keeps or rejects and why,
which files were delivered twice, which reviews came back edited, whether the
rollups agree with each other, and how late rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import iso_date, serving_date, serving_date_format, utc_day
from reviewlake.operators import aggregates
from reviewlake.operators.cleaning import (
    clean_for_rollups,
    rollup_kept,
    serving_kept,
    serving_typed,
)
from reviewlake.operators.rejects import SERVING_REJECT_REASONS

PAYLOAD_COLUMNS = (
    "product_id",
    "customer_id",
    "star_rating",
    "review_date",
    "verified_purchase",
    "review_body",
)


def review_date_normalization(feed: DataFrame) -> DataFrame:
    """Every distinct raw date text with what each rule set reads from it.

    The raw texts are counted first, so the date rules run once per distinct
    text rather than once per row.
    """
    texts = (
        feed.where(F.col("review_date").isNotNull())
        .groupBy(F.col("review_date").alias("raw"))
        .agg(F.count(F.lit(1)).alias("feed_rows"))
    )
    return texts.select(
        "raw",
        serving_date(F.col("raw")).alias("serving_date"),
        serving_date_format(F.col("raw")).alias("matched_format"),
        iso_date(F.col("raw")).alias("rollup_date"),
        "feed_rows",
    )


def repeated_feed_rows(feed: DataFrame) -> DataFrame:
    """Rows delivered more than once verbatim: src_file, src_line and the number of copies.

    Rows equal in (src_file, src_line) are equal in every column, so the pair
    identifies a group and review texts never need to be shuffled.
    """
    return (
        feed.groupBy("src_file", "src_line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def payload_digest(columns=PAYLOAD_COLUMNS):
    """SHA-256 of the payload fields in an unambiguous text encoding.

    Each field is written as its length, a colon and its text, or ``-`` when
    null, so field boundaries and nulls cannot run together; two payloads
    share a digest only if they are equal, up to a 2^-128 chance of
    collision.  Grouping by the digest shuffles 32 bytes per row instead of
    whole review bodies.
    """
    def encoded(name):
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat_ws("|", *[encoded(c) for c in columns]), 256)


def conflicting_review_versions(feed: DataFrame) -> DataFrame:
    """Review ids that arrived with two or more distinct payloads.

    Two aggregation steps: first per (review_id, payload digest), which
    collapses exact repeats, then per review_id.
    """
    per_payload = (
        feed.where(F.col("review_id").isNotNull())
        .groupBy("review_id", payload_digest().alias("_payload"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    return (
        per_payload.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("rows").cast("bigint").alias("feed_rows"),
            F.min("first_arrived_at").alias("first_arrived_at"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("versions") >= 2)
    )


def _metric_rows(one_row: DataFrame, names) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as (metric, value)")


def load_quality_report(feed: DataFrame) -> DataFrame:
    """One row per load metric: rows read, kept and rejected by each rule set, repeats.

    The row-level metrics come from one pass with conditional counts; the two
    repeat metrics need one grouping each.  Every metric is present, 0 when
    nothing counts.
    """
    typed = serving_typed(feed.withColumn("_rollup_kept", rollup_kept(feed)).withColumn(
        "_rollup_date", iso_date(F.col("review_date"))
    ))
    kept = serving_kept(typed)
    reason = (
        F.when(F.col("review_id").isNull(), F.lit("missing_review_id"))
        .when(F.col("product_id").isNull(), F.lit("missing_product_id"))
        .when(F.col("star_rating").isNull(), F.lit("bad_star_rating"))
        .when(F.col("review_date").isNull(), F.lit("bad_review_date"))
    )
    counts = {
        "rows_read": F.lit(True),
        "rollup_kept": F.col("_rollup_kept"),
        "rollup_null_date": F.col("_rollup_kept") & F.col("_rollup_date").isNull(),
        "serving_kept": kept,
        "serving_null_customer": kept & F.col("customer_id").isNull(),
    }
    for r in SERVING_REJECT_REASONS:
        counts[f"serving_rejected_{r}"] = F.coalesce(reason == F.lit(r), F.lit(False))
    row_metrics = typed.agg(
        *[F.count_if(cond).cast("bigint").alias(name) for name, cond in counts.items()]
    )
    # Rows equal in (src_file, src_line) are copies of each other, so rows
    # minus distinct rows is rows minus (src_file, src_line) groups.
    exact_repeats = (
        feed.groupBy("src_file", "src_line")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("exact_repeat_rows"))
    )
    repeated_ids = (
        feed.where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .agg(F.count(F.lit(1)).cast("bigint").alias("repeated_review_ids"))
    )
    return (
        _metric_rows(row_metrics, list(counts))
        .unionByName(_metric_rows(exact_repeats, ["exact_repeat_rows"]))
        .unionByName(_metric_rows(repeated_ids, ["repeated_review_ids"]))
    )


def rollup_consistency_check(raw: DataFrame) -> DataFrame:
    """Per product: total verified reviews, the sum of its monthly counts, and whether they match.

    Both sides come from one rollup-cleaned frame and have one row per product,
    so the join on product_id is one-to-one and never skewed.
    """
    clean = clean_for_rollups(raw)
    stats = aggregates.product_rating_stats(clean).select("product_id", "total_reviews")
    monthly = (
        aggregates.monthly_product_trends(clean)
        .groupBy("product_id")
        .agg(F.sum("monthly_review_count").cast("bigint").alias("monthly_sum"))
    )
    return (
        stats.join(monthly, on=stats["product_id"].eqNullSafe(monthly["product_id"]), how="left")
        .select(
            stats["product_id"],
            "total_reviews",
            F.coalesce(F.col("monthly_sum"), F.lit(0)).cast("bigint").alias("monthly_sum"),
        )
        .withColumn("matches", F.col("total_reviews") == F.col("monthly_sum"))
    )


def late_arrival_profile(feed: DataFrame) -> DataFrame:
    """Rows per arrival delay in days, with the cumulative share up to each delay.

    Rows are first counted per delay (a handful of distinct values); the
    running share is a window over those few aggregated rows only.
    """
    day = serving_date(F.col("review_date"))
    delays = (
        feed.select(F.datediff(utc_day(F.col("arrived_at")), day).alias("delay_days"))
        .where(F.col("delay_days").isNotNull())
        .groupBy("delay_days")
        .agg(F.count(F.lit(1)).alias("feed_rows"))
    )
    running = Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    return delays.select(
        F.col("delay_days").cast("int").alias("delay_days"),
        "feed_rows",
        (F.sum("feed_rows").over(running) / F.sum("feed_rows").over(everything)).alias("cumulative_share"),
    )
