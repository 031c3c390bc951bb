"""One function per job over the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (
    decontamination,
    language,
    near_duplicates,
    near_vectors,
    neighbours,
    packing,
    quality,
    sharding,
    substring_dedup,
    vector_codes,
    warc,
)
from reviewlake.llm.frames import stored
from reviewlake.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and a digest of those items."""
    found = decontamination.find_overlaps(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages of 50 words that an earlier one has, and a digest of the rest."""
    kept = substring_dedup.drop_repeats(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 1,024 tokens."""
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents"), 1024, keep=["doc_id"])
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 1024).withColumn(
        "length", F.col("length").cast("long")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards whose counts differ by one at most, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        F.unhex(F.md5("text")).alias("same_text"),
    )
    dealt = sharding.deal_linked(docs, 24, "same_text", ["doc_id", "text_crc32"])
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document among all whose sets of 5-word shingles are similar by 0.8 or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), 5, 80)


def _remainder(divisor: int):
    """The CRC-32 of a document's id as text, modulo ``divisor``; it decides which documents are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(-1))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from labels of four fifths of them."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.learn(docs, labels.where(_remainder(5) != 0))
    return quality.score(docs, model, ["doc_id"]).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= quality.CUT).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those whose language is known."""
    docs = read_table(spark, data_dir, "documents")
    model = language.learn(docs.where(_remainder(4) != 2))
    return language.predict(docs, model, ["doc_id"]).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner products for every twentieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", 20)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each embedding among those of its label with a cosine of 0.98 or more, and its number of links."""
    return near_vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.98)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four bytes for each embedding, what they lose, also by label, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress(read_table(spark, data_dir, "embeddings"), keep=["label"])
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()).alias("codebooks_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, payloads that several share once, and read the archives back."""
    records = warc.read_archives(spark, warc.write_archives(read_table(spark, data_dir, "pages")))
    page_id, refers_to = (F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long").alias(n) for c, n in (("record_id", "page_id"), ("refers_to", "refers_to")))
    return records.where("gap is null").select(
        page_id, "payload_bytes", F.col("payload_sha1").alias("payload_digest"), F.col("type").alias("record_type"), refers_to
    )
