"""Scalar rules: dates, hours, names, patterns and rounding."""

import datetime as dt

from pyspark.sql import functions as F

from loadclock.functions import expressions as X
from loadclock.settings import previous_month, period_label


def one(spark, expr, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def ts(s):
    return F.lit(s).cast("timestamp_ntz")


def test_previous_month():
    assert previous_month(dt.date(2024, 3, 15)) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert previous_month(dt.date(2025, 1, 1)) == (dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    assert period_label(dt.date(2025, 2, 10)) == "January 2025"


def test_join_path_null(spark):
    assert one(spark, X.join_path(F.lit("a"), F.lit(None).cast("string"))) is None
    assert one(spark, X.join_path(F.lit("a"), F.lit("b"))) == "a\\b"


def test_longer_name(spark):
    s = "a string, b string"
    df = spark.createDataFrame([("ab", "cd"), (None, "cd"), ("ab", None), ("abc  ", "ab")], s)
    got = [r[0] for r in df.select(X.longer_name("a", "b")).collect()]
    assert got == ["cd", "cd", None, "abc  "]


def test_landed_at_counts_midnights(spark):
    v = one(spark, X.landed_at(ts("2025-01-10 00:01:00"), ts("2025-01-05 23:59:00")))
    assert v == dt.datetime(2025, 1, 10, 0, 1)
    v = one(spark, X.landed_at(ts("2025-01-10 12:00:00"), ts("2025-01-09 12:00:00")))
    assert v == dt.datetime(2025, 1, 9, 12, 0)
    v = one(spark, X.landed_at(ts("2025-01-10 12:00:00"), F.lit(None).cast("timestamp_ntz")))
    assert v == dt.datetime(2025, 1, 10, 12, 0)


def test_map_keys(spark):
    assert one(spark, X.map_key(F.lit("pkg\\m3.Map.xml"))) == "m3"
    assert one(spark, X.map_key(F.lit("pkg\\m3.Map.xml"), load_side=True)) == "m3.map.xml"
    assert one(spark, X.map_key(F.lit("pkg\\m3.Map.xml"), load_side=True, symmetric=True)) == "m3"
    assert one(spark, X.map_key(F.lit("D:\\etl\\Load_A.tf.xml"), load_side=True)) == "load_a"
    assert one(spark, X.map_key(F.lit("LOAD_A.MAP.XML"), load_side=True)) == "load_a"


def test_file_stem(spark):
    assert one(spark, X.file_stem(F.lit("d\\x.csv"), F.lit("csv"))) == "x"
    assert one(spark, X.file_stem(F.lit("x.csv"), F.lit("csv"))) == "x.csv"
    assert one(spark, X.file_stem(F.lit("d\\x.csv"), F.lit(None).cast("string"))) is None


def test_like_patterns(spark):
    cases = [
        ("axb", "a_b", True), ("a1", "a[0-9]", True), ("ABC", "a%", True), ("abc", "a[^b]c", False),
        ("a.c", "a.c", True), ("abc", "a.c", False), ("a\\b", "a\\b", True), ("x(1)", "x(1)", True),
        ("str5_d020_x", "STR[0-9]_D020_%", True), ("strx_d020_x", "STR[0-9]_D020_%", False),
        ("a[b", "a[b", True), ("a$b", "a$b", True),
    ]
    df = spark.createDataFrame(cases, "t string, p string, want boolean")
    rows = df.select("t", "p", "want", X.matches_like("t", "p").alias("got")).collect()
    assert [(r.t, r.p, r.got) for r in rows] == [(r.t, r.p, r.want) for r in rows]


def test_hours_between_boundaries(spark):
    assert one(spark, X.hours_between(ts("2025-01-06 10:59:00"), ts("2025-01-06 11:01:00"))) == 1
    assert one(spark, X.hours_between(ts("2025-01-06 10:00:00"), ts("2025-01-06 10:59:00"))) == 0
    assert one(spark, X.hours_between(ts("2025-01-06 11:00:00"), ts("2025-01-06 10:00:00"))) == -1


def test_hours_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, X.hours_between(ts("2025-03-09 01:30:00"), ts("2025-03-09 02:30:00"))) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_weekend_roll(spark):
    start = X.roll_weekend(ts("2025-01-04 15:00:00"))
    assert one(spark, X.hours_between(start, ts("2025-01-05 10:00:00"))) == -14
    fri = X.roll_weekend(ts("2025-01-03 12:00:00"))
    assert one(spark, X.hours_between(fri, ts("2025-01-06 12:00:00"))) == 72
    assert one(spark, X.roll_weekend(ts("2025-01-05 23:00:00"))) == dt.datetime(2025, 1, 6)


def test_ola_met_and_percent(spark):
    df = spark.createDataFrame([(143,), (144,), (-30,)], "h long")
    got = [r[0] for r in df.select(X.int_div("h", F.lit(24)) <= 5).collect()]
    assert got == [True, False, True]
    assert one(spark, X.percent(F.lit(57), F.lit(800))) == 7.13


def test_days_rounding(spark):
    df = spark.createDataFrame([(-1,), (12,), (143,)], "h long")
    got = [float(r[0]) for r in df.select(X.hours_to_days("h")).collect()]
    assert got == [-0.0417, 0.5, 5.9583]
    assert one(spark, X.int_div(F.lit(-3), F.lit(2))) == -1


def test_round_half_even(spark):
    df = spark.createDataFrame([(125, 1000), (375, 1000), (1015, 1000), (-125, 1000)], "n long, d long")
    got = [r[0] for r in df.select(X.round_half_even_ratio("n", "d", 2)).collect()]
    assert got == [0.12, 0.38, 1.02, -0.12]


def test_frequency_label(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("Weekly ",), ("Adhoc",)], "f string")
    assert [r[0] for r in df.select(X.frequency_label("f")).collect()] == [
        "Adhoc", "Adhoc", "Adhoc", "Weekly", "Adhoc"
    ]
