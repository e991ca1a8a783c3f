"""Time helpers: bucket floors, labels and their parsing, UTC dates."""

import datetime as dt

from pyspark.sql import functions as F

from satpulse.functions.timecols import bucket_label, floor_to, label_start, parse_sample_time, utc_date, utc_text


def _one(spark, text, *cols):
    df = spark.createDataFrame([(text,)], "s string").select(parse_sample_time(F.col("s")).alias("ts"))
    return df.select(*cols).first()


def test_floor_and_label(spark):
    row = _one(
        spark,
        "2026-03-04T23:59:59.999999Z",
        bucket_label(floor_to(F.col("ts"), 900), 900).alias("label"),
        utc_date(F.col("ts")).alias("day"),
        utc_text(F.col("ts")).alias("text"),
    )
    assert row.label == "2026-03-04 23:45:00:2026-03-05 00:00:00"
    assert row.day == dt.date(2026, 3, 4)
    assert row.text == "2026-03-04 23:59:59"


def test_floor_before_1970_rounds_down(spark):
    row = _one(spark, "1969-12-31T23:59:30Z", utc_text(floor_to(F.col("ts"), 3600)).alias("hour"))
    assert row.hour == "1969-12-31 23:00:00"


def test_offset_changes_the_utc_day(spark):
    row = _one(spark, "2026-03-05T01:30:00+02:00", utc_date(F.col("ts")).alias("day"))
    assert row.day == dt.date(2026, 3, 4)


def test_label_start_round_trip(spark):
    df = spark.createDataFrame([("2026-03-04 23:45:00:2026-03-05 00:00:00",), ("bad label",)], "interval string")
    got = [r.s for r in df.select(utc_text(label_start(F.col("interval"))).alias("s")).collect()]
    assert got == ["2026-03-04 23:45:00", None]


def test_last_microsecond_stays_in_its_bucket_in_any_year(spark):
    for text, start in [
        ("2300-01-01T00:14:59.999999Z", "2300-01-01 00:00:00"),
        ("9999-12-31T23:59:59.999999Z", "9999-12-31 23:45:00"),
        ("1969-12-31T23:59:59.999999Z", "1969-12-31 23:45:00"),
        ("0001-01-01T00:15:00Z", "0001-01-01 00:15:00"),
    ]:
        assert _one(spark, text, utc_text(floor_to(F.col("ts"), 900)).alias("start")).start == start
