"""Rows that are easily lost or counted twice: null and repeated hours, empty marts, long ids."""

import datetime as dt

from pyspark.sql import functions as F

from satpulse.functions import schema
from satpulse.operators import learning, marts, validation
from satpulse.plans import refresh

HOUR = dt.datetime(2026, 2, 1, 5)


def test_upsert_keeps_rows_without_an_hour(spark):
    stored = spark.createDataFrame(
        [("a", None, 1.0, None), ("a", HOUR, 2.0, None), (None, HOUR, 3.0, None)], schema.TEMPERATURE_MART
    )
    fresh = stored.where("satellite_id = 'a' and interval_60_min is not null").withColumn("temperature_c", F.lit(9.0))
    got = {(r.satellite_id, r.interval_60_min is None, r.temperature_c) for r in marts.upsert_hours(stored, fresh).collect()}
    assert got == {("a", True, 1.0), ("a", False, 9.0), (None, False, 3.0)}


def test_a_repeated_hour_has_no_bad_change(spark):
    later = HOUR + dt.timedelta(hours=1)
    rows = [("a", HOUR, 1.0, None), ("a", later, 3.0, 2.0), ("a", later, 3.0, 2.0)]
    found = validation.check_temperature_mart(spark.createDataFrame(rows, schema.TEMPERATURE_MART)).collect()
    assert {r.reason for r in found} == {"key_repeat"}


def test_empty_marts_report_no_rows(spark, out_dir):
    spark.createDataFrame([], schema.RAW).write.parquet(f"{out_dir}/telemetry_raw.parquet")
    counts = refresh.telemetry_marts_calculation(spark, out_dir, f"{out_dir}/marts").collect()
    assert {r.mart: r["rows"] for r in counts} == {"altitude": 0, "speed": 0, "temperature": 0}


def test_ids_longer_than_a_number(spark):
    reading = ", ".join(f"1d AS {n}" for n in schema.METRIC_FIELDS)
    rows = spark.sql(
        f"SELECT 'SAT-12345678901234567890' AS satellite_id, timestamp'2026-03-01' AS ts, (SELECT struct({reading})) AS metrics, 'WARNING' AS status"
    )
    names = [n for n in dir(learning) if n.endswith("_rows")]
    assert getattr(learning, names[0])(rows).first().held_out
