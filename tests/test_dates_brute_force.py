"""The serving date rule agrees with a plain strptime reading of the same rule on generated texts."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from reviewlake.functions import iso_date, serving_date, serving_date_format

# The serving formats in order, with the shape each accepts (ASCII digits,
# one or two for month and day, four or exactly two for the year).
FORMATS = [
    ("yyyy-M-d", "%Y-%m-%d", r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"),
    ("M-d-yy", "%m-%d-%y", r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}"),
    ("M/d/yy", "%m/%d/%y", r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}"),
    ("yyyy/M/d", "%Y/%m/%d", r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"),
    ("d-M-yy", "%d-%m-%y", r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}"),
    ("d/M/yy", "%d/%m/%y", r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}"),
]


def reference(text):
    if text is None:
        return None, None
    s = text.strip(" \t\n\r\f\v")
    for name, fmt, shape in FORMATS:
        if re.fullmatch(shape, s):
            try:
                return dt.datetime.strptime(s, fmt).date(), name
            except ValueError:
                continue
    return None, None


def iso_reference(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def generated(n=4000, seed=11):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y = rng.choice([rng.randint(0, 99), rng.randint(1900, 2100), 0, rng.randint(0, 9999)])
        m, d = rng.randint(0, 13), rng.randint(0, 32)
        sep = rng.choice(["-", "/", "-", "/", "."])
        sep2 = sep if rng.random() < 0.9 else rng.choice(["-", "/"])

        def num(v, width):
            return str(v).zfill(width) if rng.random() < 0.6 else str(v)

        pieces = rng.choice([
            (num(y, 4), num(m, 2), num(d, 2)),
            (num(m, 2), num(d, 2), str(y % 100).zfill(2)),
            (num(d, 2), num(m, 2), str(y % 100).zfill(2)),
            (num(m, 2), num(d, 2), str(y)),
        ])
        text = pieces[0] + sep + pieces[1] + sep2 + pieces[2]
        text = rng.choice(["", "", " ", "\t"]) + text + rng.choice(["", "", " ", "\t", " 10:00"])
        out.append(text)
    return out


def test_serving_and_iso_dates_match_reference(spark):
    texts = generated()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        "t",
        serving_date(F.col("t")).alias("d"),
        serving_date_format(F.col("t")).alias("f"),
        iso_date(F.col("t")).alias("iso"),
    ).collect()
    mismatches = []
    for r in rows:
        want_d, want_f = reference(r["t"])
        if (r["d"], r["f"], r["iso"]) != (want_d, want_f, iso_reference(r["t"])):
            mismatches.append((r["t"], r["d"], r["f"], r["iso"], want_d, want_f))
    assert not mismatches, mismatches[:10]
    assert sum(1 for r in rows if r["d"] is not None) > len(rows) // 4
