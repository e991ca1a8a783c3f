"""Episodes of violations and what surrounds them, computed by hand on made-up telemetry."""

import datetime as dt
import os

import pytest

from satpulse.functions import schema
from satpulse.operators import context, marts, rules
from satpulse.operators.canonical import to_canonical
from satpulse.plans import incidents
from tests.oracle import assert_rows_close, duckdb_rows, normalized, sql_for

NAN = float("nan")


def telemetry(spark, rows):
    """Canonical telemetry from (satellite, time, temperature, speed, battery, flux, altitude, status)."""
    made = [(sat, ts, None if t is s is b is f is a is None else (a, s, b, t, f), st) for sat, ts, t, s, b, f, a, st in rows]
    return to_canonical(spark.createDataFrame(made, schema.RAW))


def hour(h, minute=0):
    return dt.datetime(2026, 3, 4, h, minute)


def at(text):
    return f"2026-03-04T{text}Z"


def test_episodes(spark):
    def sample(time, temperature, speed=7.6, sat="A"):
        return sat, at(time), temperature, speed, 16.0, 1.0, 500.0, "NOMINAL"

    canonical = telemetry(spark, [
        sample("00:10:00", 50.0), sample("01:00:00", 56.0),  # 02:00 has no samples: the episode goes on
        sample("03:59:59", 60.0), sample("04:00:00", None), sample("05:00:00", 57.0), sample("06:00:00", NAN),
        sample("07:00:00", 55.0), sample("08:00:00", 55.5, 8.1), sample("08:15:00", 1.0, 7.3), sample("08:40:00", 1.0, 7.4),
        sample("09:00:00", 90.0, sat=None), sample("09:00:00", 20.0, sat="calm"),
    ])
    got = rules.episodes(marts.temperature_mart(canonical), marts.speed_mart(canonical))
    assert normalized(got.collect()) == normalized([
        ("high_temperature", "A", hour(1), hour(3), 2, 56.0, 60.0, hour(4)),
        ("high_temperature", "A", hour(5), hour(6), 2, 57.0, NAN, hour(7)),
        ("high_temperature", "A", hour(8), hour(8), 1, 55.5, 55.5, None),
        ("high_temperature", None, hour(9), hour(9), 1, 90.0, 90.0, None),
        ("rapid_temperature_change", "A", hour(6), hour(7), 2, NAN, NAN, hour(8)),
        ("speed_out_of_band", "A", hour(8), hour(8, 15), 2, 7.3, 8.1, hour(8, 30)),
    ])


def test_last_episode_ends_at_the_reported_violation(spark, sf_small):
    canonical = incidents._canonical(spark, sf_small)
    report = rules.report_alerts(rules.anomaly_report(marts.temperature_mart(canonical), marts.speed_mart(canonical)))
    latest = {}
    for row in incidents.anomaly_episodes(spark, sf_small).collect():
        key = row.rule, row.satellite_id
        latest[key] = max(row.last_bucket, latest.get(key, row.last_bucket))
    assert latest == {(row.rule, row.satellite_id): row.bucket_start for row in report.collect()}


def test_context_windows(spark):
    canonical = telemetry(spark, [
        ("A", at("01:59:59.999999"), 20.0, 7.5, 1.0, 1.0, 1.0, "WARNING"),  # just too early
        ("A", at("02:00:00"), 20.0, 7.5, 14.0, 100.0, 500.0, "WARNING"),
        ("A", at("03:10:00"), 56.0, 7.5, 15.0, NAN, None, "warning"),
        ("A", at("03:10:00"), 56.0, 7.5, 15.0, NAN, None, "warning"),
        ("A", at("03:59:59.999999"), 56.0, 8.5, None, None, 700.0, None),
        ("A", at("04:00:00"), 56.0, 7.5, 2.0, 2.0, 2.0, "WARNING"),
        ("A", at("00:00:00"), None, None, None, None, None, "NOMINAL"),
        (None, at("03:30:00"), 99.0, 7.5, NAN, 5.0, None, "WARNING"),
    ])
    violations = rules.rule_violations(marts.temperature_mart(canonical), marts.speed_mart(canonical))
    got = context.violation_context(violations, canonical).where("bucket_start < '2026-03-04 04:00:00'")
    assert normalized(got.collect()) == normalized([
        ("high_temperature", "A", hour(3), 56.0, 4, 1, 14.0, NAN, 600.0),
        ("rapid_temperature_change", "A", hour(3), 36.0, 4, 1, 14.0, NAN, 600.0),
        ("speed_out_of_band", "A", hour(3, 45), 8.5, 3, 0, 15.0, NAN, 700.0),
        ("high_temperature", None, hour(3), 99.0, 1, 1, NAN, 5.0, None),
    ])
    short = context.violation_context(violations, canonical, 7 * 60).where("rule = 'speed_out_of_band'").collect()
    assert [tuple(row[3:7]) for row in short] == [(8.5, 1, 0, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_context_matches_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    got = incidents.violation_context(spark, tables_dir)
    columns, want = duckdb_rows(sql_for("violation_context"), tables_dir)
    assert got.columns == columns
    assert_rows_close(got.collect(), want)
