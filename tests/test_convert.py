"""Conversion vectors and properties: bad values become NULL, never errors."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rawlake.functions import convert as cv


def one(spark, column_fn, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"x {kind}")
    return df.select(column_fn(F.col("x")).alias("y")).collect()[0].y


VECTORS = [
    (lambda c: cv.cast_integer(c, "integer"), "+5", 5),
    (lambda c: cv.cast_integer(c, "integer"), "1.5", None),
    (lambda c: cv.cast_integer(c, "integer"), "", None),
    (lambda c: cv.cast_integer(c, "tinyint"), "128", None),
    (lambda c: cv.cast_integer(c, "smallint"), "32767", 32767),
    (lambda c: cv.cast_integer(c, "smallint"), "40000", None),
    (lambda c: cv.cast_integer(c, "bigint"), "001000007921", 1000007921),
    (lambda c: cv.cast_integer(c, "bigint"), "1e3", None),
    (lambda c: cv.cast_float(c, True), "1e3", 1000.0),
    (lambda c: cv.cast_float(c, False), "1,5", None),
    (lambda c: cv.cast_float(c, True), "1.5d", None),
    (lambda c: cv.cast_decimal(c, 5, 2), "-1.005", Decimal("-1.01")),
    (lambda c: cv.cast_decimal(c, 5, 2), "999.995", None),
    (lambda c: cv.cast_decimal(c, 12, 2), "1,5", None),
    (lambda c: cv.cast_decimal(c, 12, 2), "12345678901", None),
    (lambda c: cv.cast_decimal_sap(c, 18, 2), "1.234,56-", Decimal("-1234.56")),
    (lambda c: cv.cast_decimal_sap(c, 18, 2), " 12,5 -", Decimal("-12.50")),
    (lambda c: cv.cast_decimal_sap(c, 18, 2), "12,5- ", None),
    (lambda c: cv.cast_decimal_sap(c, 18, 2), "12.50", Decimal("1250.00")),
    (lambda c: cv.cast_decimal_sap(c, 18, 2), "-3,1-", None),
    (lambda c: cv.cast_decimal_sap(c, 18, 2), "", None),
    (cv.cast_boolean, "T", True),
    (cv.cast_boolean, "0", False),
    (cv.cast_boolean, "yes", None),
    (cv.cast_boolean, "X", None),
    (lambda c: cv.cast_varchar(c, 3), "abcdef", "abc"),
    (lambda c: cv.cast_varchar(c, 4), "naïve倉庫", "naïv"),
    (lambda c: cv.cast_char(c, 4), "ab", "ab  "),
    (lambda c: cv.cast_char(c, 4), "abcdef", "abcd"),
    (lambda c: cv.cast_char(c, 3), "", "   "),
    (lambda c: cv.cast_array(cv.parse_array(c), 2), '["abc",null]', ["ab", None]),
    (lambda c: cv.cast_array(cv.parse_array(c), 2), "[]", None),
    (lambda c: cv.cast_array(cv.parse_array(c), 2), '"abc"', None),
    (lambda c: cv.parse_timestamp(c, "YYYYMMdd HH.mm.ss"), "20211231 23.59.58",
     dt.datetime(2021, 12, 31, 23, 59, 58)),
    (lambda c: cv.parse_timestamp(c, "YYYYMMdd HH.mm.ss"), "20210230 00.00.00", None),
    (lambda c: cv.parse_timestamp(c, "YYYYMMdd HH.mm.ss"), "20240105 9.5.3", None),
    (lambda c: cv.parse_timestamp(c, "YYYYMMdd HH.mm.ss"), "+120240105 09.05.03", None),
    (lambda c: cv.parse_date(c, "YYYYMMdd"), "+120240105", None),
    (lambda c: cv.parse_date(c, "YYYYMMdd"), "-20240105", None),
    (cv.parse_array, '["a"] x', None),
    (cv.parse_array, '["a"],"x":1', None),
    (cv.parse_array, '["a"],["b"]', None),
    (cv.parse_array, '["a"]],[["b"]', None),
    (cv.parse_array, "['a']", None),
    (cv.parse_array, '["a", null]', ["a", None]),
    (lambda c: cv.parse_timestamp(c, "YYYYMMdd HH.mm.ss"), "2024-01-05T10:00:00", None),
    (lambda c: cv.parse_timestamp(c, "YYYY-MM-dd'T'HH:mm:ssZZ"), "2021-06-01T00:30:00+02:00",
     dt.datetime(2021, 5, 31, 22, 30, 0)),
    (lambda c: cv.parse_timestamp(c, "YYYYMMddHHmmssSSS"), "20210601003000123",
     dt.datetime(2021, 6, 1, 0, 30, 0, 123000)),
    (lambda c: cv.parse_date(c, "YYYYMMdd"), "00000000", None),
    (lambda c: cv.parse_date(c, "YYYYMMdd"), "99991231", dt.date(9999, 12, 31)),
    (lambda c: cv.parse_date(c, "YYYYMMdd"), "20240431", None),
    (lambda c: cv.parse_date(c, "dd/MM/YYYY"), "1/2/2021", dt.date(2021, 2, 1)),
    (lambda c: cv.parse_date(c, "d/M/YYYY"), "28/04/2016", dt.date(2016, 4, 28)),
    (cv.parse_epoch_seconds, "1609459200.5", dt.datetime(2021, 1, 1, 0, 0, 0, 500000)),
    (cv.parse_epoch_seconds, "1e30", None),
    (cv.parse_epoch_seconds, "abc", None),
    (cv.parse_epoch_millis, "1609459200999", dt.datetime(2021, 1, 1, 0, 0, 0)),
    (cv.parse_epoch_millis, "-1500", dt.datetime(1969, 12, 31, 23, 59, 59)),
    (cv.parse_epoch_millis, "9223372036854775807", None),
    (cv.parse_epoch_millis, "1682451536571.0", None),
    (cv.parse_epoch_millis, "x", None),
]


@pytest.mark.parametrize("fn,value,expected", VECTORS)
def test_vector(spark, fn, value, expected):
    assert one(spark, fn, value) == expected


def test_null_gives_null(spark):
    for fn, _, _ in VECTORS:
        assert one(spark, fn, None) is None


CONVERSIONS = [
    lambda c: cv.cast_integer(c, "smallint"), lambda c: cv.cast_float(c, True),
    lambda c: cv.cast_decimal(c, 12, 2), lambda c: cv.cast_decimal_sap(c, 18, 2),
    cv.cast_boolean, lambda c: cv.parse_date(c, "YYYYMMdd"),
    lambda c: cv.parse_timestamp(c, "YYYYMMdd HH.mm.ss"), cv.parse_epoch_seconds,
    cv.parse_epoch_millis, lambda c: cv.cast_array(cv.parse_array(c), 3),
]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_arbitrary_text_never_raises(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    df.select(*[fn(F.col("x")).alias(f"c{i}") for i, fn in enumerate(CONVERSIONS)]).collect()


@settings(max_examples=20, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("-9999999999.99"), max_value=Decimal("9999999999.99"),
                            places=2, allow_nan=False), min_size=1, max_size=20))
def test_sap_text_round_trip(spark, values):
    def sap(d):
        sign = "-" if d < 0 else ""
        whole, frac = f"{abs(d):.2f}".split(".")
        groups = []
        while whole:
            groups.insert(0, whole[-3:])
            whole = whole[:-3]
        return ".".join(groups) + "," + frac + sign

    df = spark.createDataFrame([(sap(v), v) for v in values], "x string, v decimal(18,2)")
    got = df.select(cv.cast_decimal_sap(F.col("x"), 18, 2).alias("y"), "v").collect()
    assert all(r.y == r.v for r in got)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)),
                min_size=1, max_size=20))
def test_compact_date_round_trip(spark, dates):
    df = spark.createDataFrame([(d.strftime("%Y%m%d").zfill(8), d) for d in dates], "x string, d date")
    got = df.select(cv.parse_date(F.col("x"), "YYYYMMdd").alias("y"), "d").collect()
    assert all(r.y == r.d for r in got)
