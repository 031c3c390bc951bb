"""Top-N rankings over the daily count tables.

* one day (:func:`top_for_day`): filter the day, sort, limit; Spark plans it as
  ``TakeOrderedAndProject``, a per-task top-N merged once, never a full sort;
* a span of days (:func:`top_for_period`): sum counts per id over the span
  (partial aggregation), then the same top-N;
* every day at once (:func:`top_per_day`): ``row_number()`` per day, which
  Spark plans as ``WindowGroupLimit`` so each task keeps only its top rows of
  a day before the shuffle, even for a day holding most of the rows.

Ties on the count break on the id ascending: byte order for product ids,
numeric order for customer ids.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LIMIT = 10
_ISO_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_day(day) -> _dt.date:
    """A real calendar day from a ``date`` or exact ``yyyy-MM-dd`` text; ValueError otherwise."""
    if isinstance(day, _dt.datetime):
        raise ValueError(f"expected a day, got a timestamp: {day!r}")
    if isinstance(day, _dt.date):
        return day
    if not isinstance(day, str) or not _ISO_DAY.fullmatch(day):
        raise ValueError(f"day must be yyyy-MM-dd, got {day!r}")
    try:
        return _dt.date.fromisoformat(day)
    except ValueError as exc:
        raise ValueError(f"no such day: {day!r}") from exc


def check_limit(limit) -> int:
    """A limit of at least 1; ValueError otherwise."""
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 1:
        raise ValueError(f"limit must be an integer of at least 1, got {limit!r}")
    return limit


def _order(id_column: str):
    return [F.col("review_count").desc(), F.col(id_column).asc()]


def top_for_day(daily: DataFrame, day, id_column: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` ids with the most reviews on ``day``: review_date, id, review_count."""
    d = parse_day(day)
    n = check_limit(limit)
    return (
        daily.where(F.col("review_date") == F.lit(d))
        .select("review_date", id_column, "review_count")
        .orderBy(*_order(id_column))
        .limit(n)
    )


def check_span(first_day, last_day) -> tuple[_dt.date, _dt.date]:
    d1, d2 = parse_day(first_day), parse_day(last_day)
    if d1 > d2:
        raise ValueError(f"first day {d1} is after last day {d2}")
    return d1, d2


def period_totals(daily: DataFrame, first_day, last_day, id_column: str) -> DataFrame:
    """Per id, the summed ``review_count`` over the inclusive span of days."""
    d1, d2 = check_span(first_day, last_day)
    return (
        daily.where(F.col("review_date").between(F.lit(d1), F.lit(d2)))
        .groupBy(id_column)
        .agg(F.sum("review_count").cast("bigint").alias("review_count"))
    )


def rank_top(totals: DataFrame, id_column: str, limit: int, count_column: str = "review_count") -> DataFrame:
    """The first ``limit`` rows by count descending, id ascending, with a 1-based rank.

    The top-N is taken first (a bounded ``TakeOrderedAndProject``); the rank is
    numbered over those ``limit`` rows only.
    """
    n = check_limit(limit)
    order = [F.col(count_column).desc(), F.col(id_column).asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), id_column, count_column
    )


def top_for_period(
    daily: DataFrame, first_day, last_day, id_column: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """The ``limit`` ids with the most reviews over a span: rank, id, review_count."""
    return rank_top(period_totals(daily, first_day, last_day, id_column), id_column, limit)


def top_for_period_by_marketplace(serving_clean: DataFrame, first_day, last_day, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Within each marketplace, the ``limit`` products with the most reviews over a span: marketplace, rank, id, review_count."""
    n, (d1, d2) = check_limit(limit), check_span(first_day, last_day)
    rows = serving_clean.where(F.col("review_date").between(F.lit(d1), F.lit(d2)))
    totals = rows.groupBy("marketplace", "product_id").agg(F.count(F.lit(1)).alias("review_count"))
    rank = F.row_number().over(Window.partitionBy("marketplace").orderBy(*_order("product_id"))).cast("int")
    return totals.withColumn("rank", rank).where(F.col("rank") <= n).select("marketplace", "rank", "product_id", "review_count")


def top_per_day(daily: DataFrame, id_column: str, limit: int = DEFAULT_LIMIT, partition_extra=()) -> DataFrame:
    """The top ``limit`` ids of every review day: review_date, rank, id, review_count."""
    n = check_limit(limit)
    w = Window.partitionBy(*partition_extra, "review_date").orderBy(*_order(id_column))
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(*partition_extra, "review_date", "rank", id_column, "review_count")
    )


def top_reviewed_products(daily_product_counts: DataFrame, review_date, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Most reviewed products of one day: review_date, product_id, review_count."""
    return top_for_day(daily_product_counts, review_date, "product_id", limit)


def top_verified_customers(daily_verified_counts: DataFrame, review_date, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Customers with the most verified reviews on one day."""
    return top_for_day(daily_verified_counts, review_date, "customer_id", limit)


def top_haters(daily_hater_counts: DataFrame, review_date, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Customers with the most one- and two-star reviews on one day."""
    return top_for_day(daily_hater_counts, review_date, "customer_id", limit)


def top_backers(daily_backer_counts: DataFrame, review_date, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Customers with the most four- and five-star reviews on one day."""
    return top_for_day(daily_backer_counts, review_date, "customer_id", limit)
