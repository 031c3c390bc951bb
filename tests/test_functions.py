"""Column readings: dates under both rule sets, numbers and the purchase flag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reviewlake.functions import iso_date, serving_date, serving_date_format, text_to_double, text_to_int, text_to_long, verified_flag

D = dt.date
DATE_CASES = [
    ("2015-08-31", D(2015, 8, 31)),
    ("2015/08/31", D(2015, 8, 31)),
    ("08-31-15", D(2015, 8, 31)),
    ("31-08-15", D(2015, 8, 31)),
    ("31/08/15", D(2015, 8, 31)),
    ("2015-8-3", D(2015, 8, 3)),
    ("8/3/15", D(2015, 8, 3)),
    ("\t2015-08-31 ", D(2015, 8, 31)),
    ("01-02-03", D(2003, 1, 2)),
    ("13/02/03", D(2003, 2, 13)),
    ("15-08-31", D(2031, 8, 15)),
    ("12/31/68", D(2068, 12, 31)),
    ("01/01/69", D(1969, 1, 1)),
    ("02/29/96", D(1996, 2, 29)),
    ("02/29/00", D(2000, 2, 29)),
    ("02/29/15", None),
    ("2015-02-30", None),
    ("0000-01-01", None),
    ("0000-00-00", None),
    ("08/31/2015", None),
    ("2015-08/31", None),
    ("2015-008-31", None),
    ("2015-08-31 10:00:00", None),
    ("", None),
    ("junk", None),
    (None, None),
]


def test_serving_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", serving_date(F.col("t")).alias("d")).collect()}
    for text, want in DATE_CASES:
        assert got[text] == want, text


def test_serving_format_is_first_that_reads(spark):
    df = spark.createDataFrame([("01-02-03",), ("13/02/03",), (" 2015/8/3",), ("x",)], "t string")
    got = {r["t"]: r["f"] for r in df.select("t", serving_date_format(F.col("t")).alias("f")).collect()}
    assert got == {"01-02-03": "M-d-yy", "13/02/03": "d/M/yy", " 2015/8/3": "yyyy/M/d", "x": None}


def test_iso_dates_are_strict(spark):
    cases = [("2015-08-31", D(2015, 8, 31)), ("2015-8-31", None), (" 2015-08-31", None),
             ("2015/08/31", None), ("2015-02-29", None), ("2016-02-29", D(2016, 2, 29)), ("0000-01-01", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", iso_date(F.col("t")).alias("d")).collect()}
    assert got == dict(cases)


def test_number_readings(spark):
    cases = ["5", " 5", "4.5", "5.0", "-1", "n/a", "five", "123.0", " 42 ", "9000000000", "-4.7", ".5", "1e1", "NaN", "", None]
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    rows = df.select(
        "t", text_to_int(F.col("t")).alias("i"), text_to_long(F.col("t")).alias("l"), text_to_double(F.col("t")).alias("d")
    ).collect()
    got = {r["t"]: (r["i"], r["l"], r["d"]) for r in rows}
    assert got["5"] == (5, 5, 5.0)
    assert got[" 5"] == (5, 5, 5.0)
    assert got["4.5"] == (4, 4, 4.5)
    assert got["5.0"] == (5, 5, 5.0)
    assert got["-4.7"] == (-4, -4, -4.7)
    assert got["123.0"] == (123, 123, 123.0)
    assert got[" 42 "] == (42, 42, 42.0)
    assert got["9000000000"] == (None, 9000000000, 9e9)
    assert got[".5"] == (0, 0, 0.5)
    assert got["1e1"] == (10, 10, 10.0)
    for junk in ("n/a", "five", "NaN", "", None):
        assert got[junk] == (None, None, None), junk


def test_verified_flag(spark):
    df = spark.createDataFrame([("1",), ("0",), ("Y",), ("true",), (" 1",), (None,)], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", verified_flag(F.col("t")).alias("v")).collect()}
    assert got == {"1": True, "0": False, "Y": False, "true": False, " 1": False, None: False}
