import datetime as dt

from pyspark.sql import functions as F

from tagtrends.functions.text import date_key, day_or_null, decimal_or_null, whole_or_null


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_decimal_accepts_plain_numbers_only(spark):
    values = ["7.2", " 7.2 ", "+3", "-1.5", ".5", "5.", "N/A", "nan", "NaN", "7,4", "1.2k", "-", "", None, "1e3", "Infinity"]
    assert _one(spark, values, decimal_or_null) == [
        7.2, 7.2, 3.0, -1.5, 0.5, 5.0, None, None, None, None, None, None, None, None, None, None
    ]


def test_whole_rejects_fractions_and_overflow(spark):
    values = ["12", " 12\t", "-4", "12.0", "1.2k", "99999999999999999999", "unknown", None]
    assert _one(spark, values, whole_or_null) == [12, 12, -4, None, None, None, None, None]


def test_day_allows_unpadded_and_rejects_impossible(spark):
    values = ["2011-3-7", " 2020-01-02 ", "2023-02-30", "0000-00-00", "12/03/2011", "TBA", "unknown", "", None, "2020-01-01T00"]
    assert _one(spark, values, day_or_null) == [
        dt.date(2011, 3, 7), dt.date(2020, 1, 2), None, None, None, None, None, None, None, None
    ]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2019, 12, 31),), (dt.date(1916, 1, 2),)], "d date")
    assert [r[0] for r in df.select(date_key("d")).collect()] == [20191231, 19160102]
