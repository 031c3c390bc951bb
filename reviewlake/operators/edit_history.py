"""What changed in a review each time it came again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.positions import with_group_positions

FIELDS = ("product_id", "customer_id", "star_rating", "review_date", "verified_purchase", "review_body")


def review_edit_history(deliveries: DataFrame) -> DataFrame:
    """Each different payload of each review, numbered as they first came, and the fields that differ from the one before.

    ``deliveries`` has a ``review_id``, the payload fields as raw text and the time ``seen_at`` of each delivery.  Rows without a
    review id are left out.  Payloads that came at the same time are ordered by their fields, null first.
    ``changed_fields`` is null for the first version.

    Versions are numbered by one sort over all reviews, and each meets the one before by review and number, so a
    review id that comes in very many rows is spread over tasks.
    """
    seen = deliveries.where("review_id is not null").groupBy("review_id", *FIELDS).agg(F.min("seen_at").alias("first_seen_at"))
    order = [F.col("first_seen_at").asc(), *[F.col(f).asc_nulls_first() for f in FIELDS]]
    versions = with_group_positions(seen, [(["review_id"], "version")], order)
    # Digests stand for the fields of the version before, so that no text is moved twice.
    digests = F.array(*[F.coalesce(F.md5(f), F.lit("")) for f in FIELDS])
    before = versions.select("review_id", (F.col("version") + 1).alias("version"), digests.alias("before"))
    changes = F.array_compact(F.array(*[F.when(digests[i] != F.col("before")[i], F.lit(f)) for i, f in enumerate(FIELDS)]))
    changed = F.when(F.col("before").isNotNull(), F.array_join(changes, ","))
    versions = versions.join(before, ["review_id", "version"], "left")
    return versions.select("review_id", "version", "first_seen_at", *FIELDS, changed.alias("changed_fields"))
