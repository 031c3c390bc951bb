"""Upload parsing matches a plain Python CSV state machine, file by file."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewlake.plans.upload_ingest import UploadIngest
from reviewlake.sources.store import fresh_folder
from reviewlake.sources.tables import REVIEW_UPLOADS, read_table
from reviewlake.sources.uploads import UPLOAD_FIELDS, malformed_records, parse_uploads, upload_records


def brute_force(content: str):
    """(records, open_at_end): records are lists of (text, quoted) fields; text only after the header."""
    body = content[1:] if content.startswith("﻿") else content
    records, fields, cur = [], [], []
    quoted = in_quotes = False
    at_start = True
    i = 0
    while i < len(body):
        ch = body[i]
        if in_quotes:
            if ch == '"' and i + 1 < len(body) and body[i + 1] == '"':
                cur.append('"')
                i += 2
                continue
            if ch == '"':
                in_quotes = False
            else:
                cur.append(ch)
        elif at_start and ch == '"':
            in_quotes = quoted = True
            at_start = False
        elif ch == ",":
            fields.append(("".join(cur), quoted))
            cur, quoted, at_start = [], False, True
        elif ch == "\n" or (ch == "\r" and body[i + 1 : i + 2] == "\n"):
            fields.append(("".join(cur), quoted))
            records.append(fields)
            fields, cur, quoted, at_start = [], [], False, True
            i += 2 if ch == "\r" else 1
            continue
        else:
            cur.append(ch)
            at_start = False
        i += 1
    open_at_end = in_quotes
    if cur or fields or quoted or in_quotes:
        fields.append(("".join(cur), quoted))
        records.append(fields)
    return records, open_at_end


def expected(files):
    good, bad = [], []
    for name, content in files:
        records, open_at_end = brute_force(content)
        if not records:
            continue
        header = [t for t, _ in records[0]]
        for no, rec in enumerate(records[1:], start=1):
            last = no == len(records) - 1
            if last and open_at_end:
                bad.append((name, no, "open_quote", None))
            elif len(rec) != len(header):
                bad.append((name, no, "field_count", len(rec)))
            else:
                values = {h: (t if (q or t != "") else None) for h, (t, q) in zip(header, rec)}
                good.append((name, no, *[values.get(c) for c in UPLOAD_FIELDS]))
    return sorted(good, key=str), sorted(bad, key=str)


def check(spark, uploads):
    files = [(r["file_name"], r["content"]) for r in uploads.select("file_name", "content").collect()]
    want_good, want_bad = expected(files)
    parsed = parse_uploads(uploads).cache()
    got_good = sorted((tuple(r) for r in upload_records(parsed).collect()), key=str)
    got_bad = sorted((tuple(r) for r in malformed_records(parsed).collect()), key=str)
    assert got_good == want_good
    assert got_bad == want_bad


# Made-up upload files exercising byte-order marks, line ends, quoting and cut-off records.
HEADER = "marketplace,customer_id,review_id,product_id,star_rating,review_date,verified_purchase,review_headline,review_body"
HAND_MADE = [
    ("bom.csv", "﻿" + HEADER + "\nUS,1,R1,P1,5,2024-01-01,1,h,plain body\n"),
    ("crlf.csv", HEADER + "\r\nUS,2,R2,P2,4,2024-01-02,0,\"a, b\",\"line one\r\nline two\"\r\n"),
    ("header_only.csv", HEADER + "\r\n"),
    ("quotes.csv", HEADER + '\nUS,3,R3,P3,3,2024-01-03,1,"say ""hi""","  padded  "\nUS,,R4,P4,,,,,""\n'),
    ("cut_open.csv", HEADER + '\nUS,5,R5,P5,5,2024-01-05,1,h,"never closed\nstill open'),
    ("cut_short.csv", HEADER + "\nUS,6,R6,P6,5,2024-01-06,1,h,b\nUS,7,R7"),
    ("extra.csv", "review_id,marketplace,product_id,star_rating,helpful_votes,review_body,customer_id,review_date,verified_purchase,review_headline\n"
     "R8,UK,P8,2,7,body,8,2024-01-08,1,h\nR9,UK,P9,2,7,body,9,2024-01-09,1,h,too many\n"),
    ("blank_inside.csv", HEADER + '\nJP,10,R10,P10,1,2024-01-10,1,h,"a\n\nEDIT: b"\n'),
]


def test_hand_made_files(spark):
    stamp = dt.datetime(2024, 7, 1)
    uploads = spark.createDataFrame([(n, stamp, c) for n, c in HAND_MADE], "file_name string, uploaded_at timestamp, content string")
    check(spark, uploads)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_data_files(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    check(spark, read_table(spark, data_dir, REVIEW_UPLOADS))


def test_ingest_runs_each_file_once(spark, sf001):
    uploads = read_table(spark, sf001, REVIEW_UPLOADS)
    ingest = UploadIngest(spark, fresh_folder(spark, "test-uploads"))
    first_half = uploads.orderBy("file_name").limit(5)
    assert ingest.run(first_half) is not None
    n_first = ingest.records().count()
    assert ingest.run(first_half) is None
    assert ingest.records().count() == n_first
    ingest.run(uploads)
    assert ingest.records().count() == upload_records(parse_uploads(uploads)).count()
    assert ingest.ledger().count() == uploads.count()


def test_stray_quotes_and_long_fields(spark):
    """Quotes inside unquoted fields are text; made-up bodies of 100,000 characters parse."""
    header = "review_id,review_body,star_rating\n"
    long = "so long, " * 11_000 + '""quoted"" ' * 1_000
    content = header + 'R1,my 6" pan,5\nR2,6" by 8" pan,4\r\n,"a, ""b""\nc",3\nR4,"' + long + '",2\nR5,"open, "" till the end\n'
    files = spark.createDataFrame([("a.csv", content), ("b.csv", ""), ("c.csv", header)], "file_name string, content string")
    parsed = parse_uploads(files).cache()
    good = {r.record_no: (r.review_id, r.review_body, r.star_rating) for r in upload_records(parsed).collect()}
    assert good == {
        1: ("R1", 'my 6" pan', "5"),
        2: ("R2", '6" by 8" pan', "4"),
        3: (None, 'a, "b"\nc', "3"),
        4: ("R4", long.replace('""', '"'), "2"),
    }
    assert [(r.record_no, r.reason) for r in malformed_records(parsed).collect()] == [(5, "open_quote")]
