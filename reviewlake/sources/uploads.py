"""Uploaded CSV review files, parsed inside Spark.

Each row of the uploads table is one whole file (``file_name``,
``uploaded_at``, ``content``).  Files differ in column order and line ends,
may start with a byte-order mark, and may be cut off mid-record, so each file
is parsed on its own by header name.  The parse is a chain of DataFrame
steps, with no Python per row:

1. one regular expression cuts a file into records: a quote opens a quoted
   field only at the field's start, and such a field may hold commas, line
   breaks and doubled quotes; elsewhere quotes are text (``posexplode``);
2. another cuts a record into fields, which are mapped to columns through the
   file's header.

A record whose field count differs from the header's, or whose quote never
closes, is malformed and goes to quarantine with its position.  Every file
is read with an all-text schema: no type inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPLOAD_FIELDS = (
    "review_id",
    "product_id",
    "customer_id",
    "star_rating",
    "review_date",
    "verified_purchase",
    "review_body",
    "marketplace",
)
# A field: quoted, with whatever follows its closing quote, or plain text.  Loops
# are possessive, so the matcher neither backtracks nor recurses on long fields.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_CLOSED = rf'(?:{_QUOTED}"[^,\n]*+|(?!")[^,\n]*+)'
_ANY = rf'(?:{_QUOTED}(?:"[^,\n]*+|\z)|(?!")[^,\n]*+)'
_RECORD = rf"{_ANY}(?:,{_ANY})*+(?:\n|\z)"
_WHOLE_RECORD = rf"\A{_CLOSED}(?:,{_CLOSED})*+\z"
_UNQUOTE = rf'(?s)\A"([^"]*+(?:""[^"]*+)*+)"(.*)\z'


def _unquoted(f):
    """Field text as written in the file: quoted text unescaped, unquoted empty text null."""
    return (
        F.when(f.startswith('"'), F.concat(F.replace(F.regexp_extract(f, _UNQUOTE, 1), F.lit('""'), F.lit('"')), F.regexp_extract(f, _UNQUOTE, 2)))
        .when(f == "", F.lit(None).cast("string"))
        .otherwise(f)
    )


def split_records(uploads: DataFrame) -> DataFrame:
    """Records of every file: file_name, record_no (0 = header), text, closed, header.

    ``closed`` is false for a file's last record when a quote is still open
    at the end of the file.  ``header`` is the file's first record, carried on
    every record so no join back to the header is needed.
    """
    body = F.regexp_replace(F.col("content"), r"^\uFEFF", "")
    # The end of a file matches once more, as an empty record.
    found = F.regexp_extract_all(body, F.lit(_RECORD), F.lit(0))
    files = uploads.select("file_name", F.slice(found, F.lit(1), F.size(found) - 1).alias("_records"))
    records = files.select("file_name", F.get("_records", F.lit(0)).alias("_header"), F.posexplode("_records").alias("_no", "_text"))
    return records.select(
        "file_name",
        F.col("_no").cast("bigint").alias("record_no"),
        _without_line_end(F.col("_text")).alias("text"),
        _without_line_end(F.col("_text")).rlike(_WHOLE_RECORD).alias("closed"),
        _without_line_end(F.col("_header")).alias("header"),
    )


def _without_line_end(text):
    return F.regexp_replace(text, r"\r?\n\z", "")


def _fields(text):
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(rf"\G,({_ANY})"), F.lit(1))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Every record after each file's header, parsed: one row per record.

    Columns: file_name, record_no (1-based after the header), field_count,
    closed, well_formed, and the eight review text fields (null for a
    malformed record or a column the file lacks).
    """
    records = (
        split_records(uploads)
        .where(F.col("record_no") > 0)
        .withColumn("fields", _fields(F.col("text")))
        .withColumn("_header", F.transform(_fields(F.col("header")), _unquoted))
    )
    field_count = F.size("fields")
    well_formed = F.col("closed") & (field_count == F.size("_header"))
    cols = []
    for name in UPLOAD_FIELDS:
        pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.element_at(F.col("fields"), F.greatest(pos, F.lit(1))))
        cols.append(F.when(well_formed, _unquoted(raw)).alias(name))
    return records.select(
        "file_name",
        "record_no",
        field_count.cast("int").alias("field_count"),
        "closed",
        well_formed.alias("well_formed"),
        *cols,
    )


def upload_records(parsed: DataFrame) -> DataFrame:
    """Well-formed records: file_name, record_no and the eight review text fields."""
    return parsed.where(F.col("well_formed")).select("file_name", "record_no", *UPLOAD_FIELDS)


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Malformed records: file_name, record_no, reason and the field count found."""
    return parsed.where(~F.col("well_formed")).select(
        "file_name",
        "record_no",
        F.when(~F.col("closed"), F.lit("open_quote")).otherwise(F.lit("field_count")).alias("reason"),
        F.when(F.col("closed"), F.col("field_count")).cast("int").alias("field_count"),
    )
