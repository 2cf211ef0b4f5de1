"""Stay lengths, ages and text tidying on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions import dates, text

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_elapsed_and_calendar_days(spark):
    rows = [
        (ts("2150-01-01 23:00"), ts("2150-01-02 01:00"), 0, 1),
        (ts("2150-01-01 08:00"), ts("2150-01-03 08:00"), 2, 2),
        (ts("2150-01-01 12:00"), ts("2150-01-01 10:00"), -1, 0),
        (ts("2150-01-01 12:00"), None, None, None),
        (ts("2150-01-01 00:00"), ts("2150-01-01 23:59:59.999999"), 0, 0),
    ]
    df = spark.createDataFrame(rows, "a timestamp, d timestamp, e int, c int")
    got = df.select(dates.elapsed_days("a", "d").alias("e"), dates.calendar_days("a", "d").alias("c"),
                    "e", "c").collect()
    for r in got:
        assert (r[0], r[1]) == (r[2], r[3])


def test_calendar_days_ignore_session_zone(spark):
    df = spark.createDataFrame([(ts("2150-01-01 23:00"), ts("2150-01-02 01:00"))], "a timestamp, d timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(dates.calendar_days("a", "d")).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_age_completed(spark):
    rows = [
        (ts("2080-06-15 00:00"), ts("2150-06-14 00:00"), 69),
        (ts("2080-06-15 00:00"), ts("2150-06-15 00:00"), 70),
        (ts("2096-02-29 00:00"), ts("2097-02-28 00:00"), 0),
        (ts("2096-02-29 00:00"), ts("2097-03-01 00:00"), 1),
        (ts("1850-01-01 00:00"), ts("2150-01-01 00:00"), 300),
        (ts("2150-01-02 00:00"), ts("2150-01-01 00:00"), -1),
    ]
    df = spark.createDataFrame(rows, "b timestamp, e timestamp, want int")
    for r in df.select(dates.age_completed("b", "e").alias("got"), "want").collect():
        assert r.got == r.want


def test_age_julian_and_at_admission(spark):
    df = spark.createDataFrame([(ts("2100-01-01 00:00"), ts("2150-01-01 00:00"))], "b timestamp, e timestamp")
    r = df.select(dates.age_julian("b", "e").alias("j"), dates.age_at_admission("b", "e").alias("a")).first()
    seconds = (ts("2150-01-01 00:00") - ts("2100-01-01 00:00")).total_seconds()
    assert r.j == int(seconds / 31_557_600)
    assert abs(r.a - (ts("2150-01-01 00:00") - ts("2100-01-01 00:00")).days / 365) < 1e-12


def test_message_times(spark):
    values = ["2150-01-14 13:07:07", "2150-01-14T13:07:07.000Z", "2150-01-14T13:07:07Z",
              "2150-01-14T13:07:07.123456789Z", "2150-01-14", "14/01/2150 13:07", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(dates.parse_message_time("t")).collect()]
    base = dt.datetime(2150, 1, 14, 13, 7, 7)
    assert got[:3] == [base, base, base]
    assert got[3] == base.replace(microsecond=123456)
    assert got[4:] == [None, None, None]


def test_tidy_and_normalize(spark):
    values = ["  emergency\t", " Urgent　", "élective", None, "a b"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(text.tidy_text("s").alias("t"), text.normalize_label("s").alias("n")).collect()
    assert [r.t for r in got] == [v.strip().upper() if v is not None else "" for v in values]
    assert [r.n for r in got] == ["EMERGENCY\t", " URGENT　", "ÉLECTIVE", None, "A B"]


def test_indicator(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "x int")
    assert [r[0] for r in df.select(text.indicator(F.col("x") == 1)).collect()] == [1, 0, 0]


def test_coerce_columns(spark):
    df = spark.createDataFrame([("12", "0389", "37.5"), ("x", "V3000", "NaN")], "a string, b string, c string")
    got = text.coerce_columns(df, {"a": "bigint", "c": "float"}).collect()
    assert got[0].a == 12 and got[1].a is None and got[0].b == "0389" and abs(got[0].c - 37.5) < 1e-6


def test_flatten_payload(spark):
    from carelake.functions.messages import flatten_payload

    df = spark.createDataFrame([(1, (2, "x"))], "k int, data struct<a:int, b:string>")
    assert flatten_payload(df).columns == ["k", "a", "b"]
