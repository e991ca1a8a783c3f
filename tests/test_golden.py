"""Hand-computed edge cases: bucket edges, gaps, NULLs, limits, ties, NaN and
time zones, plus checks on the physical plans."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from satpulse.functions.schema import RAW
from satpulse.operators import marts, rules, validation
from satpulse.operators.canonical import to_canonical

# Made-up telemetry for the test; readings other than these three are NULL.
EDGE_ROWS = [
    ("A", "2025-10-01T00:00:00Z", 550.0, 7.5, 50.0),
    ("A", "2025-10-01T00:14:59Z", 552.0, 7.75, 70.0),
    ("A", "2025-10-01T00:15:00Z", 548.0, 7.5, 51.0),
    ("A", "2025-10-01T01:00:00Z", 554.0, 7.25, 57.0),
    ("A", "2025-10-01T04:30:00Z", 546.0, 7.25, 49.0),
    ("A", "2025-10-01T23:59:59Z", 550.0, 8.0, 55.0),
    ("B", "2025-10-01T00:10:00Z", None, None, None),
    ("B", "2025-10-01T00:20:00Z", 540.0, 8.25, 60.0),
    ("B", "2025-10-01T01:05:00Z", 560.0, 7.4, 58.0),
    ("C", "2025-10-01T00:00:00Z", 530.0, 7.7, 20.0),
]


def _raw(spark, rows):
    data = [
        (sat, ts, None if alt is None and spd is None and tmp is None else (alt, spd, None, tmp, None), "NOMINAL")
        for sat, ts, alt, spd, tmp in rows
    ]
    return spark.createDataFrame(data, RAW)


def _t(h, m=0, s=0, day=1):
    return dt.datetime(2025, 10, day, h, m, s)


@pytest.fixture()
def edge(spark):
    return _raw(spark, EDGE_ROWS)


def test_altitude_mart(edge):
    got = {r.satellite_id: tuple(r)[1:] for r in marts.altitude_mart(edge).collect()}
    assert got == {"A": (550.0, 554.0, 546.0, 6), "B": (550.0, 560.0, 540.0, 3), "C": (530.0, 530.0, 530.0, 1)}


def test_speed_mart(edge):
    got = sorted(tuple(r) for r in marts.speed_mart(to_canonical(edge)).collect())
    assert got == [
        ("A", "2025-10-01 00:00:00:2025-10-01 00:15:00", 7.625, 7.75, 7.5),
        ("A", "2025-10-01 00:15:00:2025-10-01 00:30:00", 7.5, 7.5, 7.5),
        ("A", "2025-10-01 01:00:00:2025-10-01 01:15:00", 7.25, 7.25, 7.25),
        ("A", "2025-10-01 04:30:00:2025-10-01 04:45:00", 7.25, 7.25, 7.25),
        ("A", "2025-10-01 23:45:00:2025-10-02 00:00:00", 8.0, 8.0, 8.0),
        ("B", "2025-10-01 00:00:00:2025-10-01 00:15:00", None, None, None),
        ("B", "2025-10-01 00:15:00:2025-10-01 00:30:00", 8.25, 8.25, 8.25),
        ("B", "2025-10-01 01:00:00:2025-10-01 01:15:00", 7.4, 7.4, 7.4),
        ("C", "2025-10-01 00:00:00:2025-10-01 00:15:00", 7.7, 7.7, 7.7),
    ]


EXPECTED_TEMPERATURE = [
    ("A", _t(0), 50.0, None),
    ("A", _t(1), 57.0, 7.0),
    ("A", _t(4), 49.0, -8.0),
    ("A", _t(23), 55.0, 6.0),
    ("B", _t(0), None, None),
    ("B", _t(1), 58.0, None),
    ("C", _t(0), 20.0, None),
]


def test_temperature_mart_in_any_session_zone(spark, edge):
    for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = marts.temperature_mart(to_canonical(edge)).select(
                "satellite_id", F.unix_micros("interval_60_min").alias("us"), "temperature_c", "grad"
            )
            got = sorted(rows.collect(), key=lambda r: (r.satellite_id, r.us))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        epoch = dt.datetime(1970, 1, 1)
        want = [(s, int((h - epoch).total_seconds()) * 10**6, t, g) for s, h, t, g in EXPECTED_TEMPERATURE]
        assert [tuple(r) for r in got] == want, zone


def test_rules_on_edge_marts(edge):
    canonical = to_canonical(edge)
    report = rules.anomaly_report(marts.temperature_mart(canonical), marts.speed_mart(canonical))
    got = sorted((r.rule, r.satellite_id, r.interval_60_min or r.interval) for r in report.collect())
    assert got == [
        ("high_temperature", "A", _t(1)),
        ("high_temperature", "B", _t(1)),
        ("rapid_temperature_change", "A", _t(4)),
        ("speed_out_of_band", "A", "2025-10-01 04:30:00:2025-10-01 04:45:00"),
        ("speed_out_of_band", "B", "2025-10-01 00:15:00:2025-10-01 00:30:00"),
    ]
    assert {r.row_number for r in report.collect()} == {1}


def test_documented_limits_move_alerts(edge):
    canonical = to_canonical(edge)
    report = rules.anomaly_report(marts.temperature_mart(canonical), marts.speed_mart(canonical), rules.DOCUMENTED_LIMITS)
    got = {(r.rule, r.satellite_id): r.interval_60_min or r.interval for r in report.collect()}
    assert got[("rapid_temperature_change", "A")] == _t(23)
    assert got[("speed_out_of_band", "A")] == "2025-10-01 23:45:00:2025-10-02 00:00:00"


def test_no_alerts_for_a_calm_satellite(spark):
    canonical = to_canonical(_raw(spark, [r for r in EDGE_ROWS if r[0] == "C"]))
    report = rules.anomaly_report(marts.temperature_mart(canonical), marts.speed_mart(canonical))
    assert report.count() == 0


def test_time_text_forms(spark):
    rows = [
        ("D", " 2025-10-01T03:00:00+03:00\t", 1.0, 7.7, 10.0),
        ("D", "2025-10-01 00:30:00", 1.0, 7.7, 11.0),
        ("D", "2025-10-01T00:00:00.500000Z", 1.0, 7.7, 12.0),
        ("D", "2025-10-01T00:00:00.500Z", 1.0, 7.7, 9.0),
        ("D", "2025-02-30T00:00:00Z", 1.0, 7.7, 99.0),
        ("D", "1759276800", 1.0, 7.7, 99.0),
        ("D", "", 1.0, 7.7, 99.0),
        ("D", None, 1.0, 7.7, 99.0),
        ("D", "2025-10-01T24:00:00Z", 1.0, 7.7, 99.0),
    ]
    canonical = to_canonical(_raw(spark, rows))
    got = [r.ts for r in canonical.collect()]
    half = dt.datetime(2025, 10, 1, 0, 0, 0, 500000)
    assert got == [_t(0), _t(0, 30), half, half, None, None, None, None, None]
    # Ties on the earliest time go to the lowest value; the 03:00+03:00 row is midnight UTC.
    (hour,) = marts.temperature_mart(canonical).collect()
    assert hour.temperature_c == 10.0


def test_rounding_and_nan(spark):
    rows = [
        ("E", "2025-10-01T00:00:00Z", 1.0, 7.7, 50.0),
        ("E", "2025-10-01T01:00:00Z", 1.0, 7.7, 56.004),
        ("F", "2025-10-01T00:00:00Z", 1.0, float("nan"), float("nan")),
    ]
    canonical = to_canonical(_raw(spark, rows))
    temperature = marts.temperature_mart(canonical)
    grads = {(r.satellite_id, r.interval_60_min): r.grad for r in temperature.collect()}
    assert grads[("E", _t(1))] == 6.0
    report = {(r.rule, r.satellite_id) for r in rules.anomaly_report(temperature, marts.speed_mart(canonical)).collect()}
    assert ("rapid_temperature_change", "E") not in report
    assert ("high_temperature", "F") in report and ("speed_out_of_band", "F") in report
    (speed_f,) = marts.speed_mart(canonical).where("satellite_id = 'F'").collect()
    assert math.isnan(speed_f.avg_speed)


def test_empty_input(spark):
    canonical = to_canonical(spark.createDataFrame([], RAW))
    assert rules.anomaly_report(marts.temperature_mart(canonical), marts.speed_mart(canonical)).count() == 0
    assert marts.altitude_mart(canonical).count() == 0


def test_validation_flags_each_reason(spark):
    # Made-up stored mart rows, each breaking one invariant.
    speed = spark.createDataFrame(
        [
            ("S", "2025-10-01 00:00:00:2025-10-01 00:15:00", 7.5, 7.6, 7.4),
            ("S", "2025-10-01 00:10:00:2025-10-01 00:25:00", 7.5, 7.6, 7.4),
            ("S", "2025-10-01 00:30:00:2025-10-01 00:45:00", 7.9, 7.6, 7.4),
            ("S", "2025-10-01 00:45:00:2025-10-01 01:00:00", None, 7.6, None),
            ("S", "2025-10-01 01:00:00:2025-10-01 01:15:00", 7.5, 7.6, 7.4),
            ("S", "2025-10-01 01:00:00:2025-10-01 01:15:00", 7.5, 7.6, 7.4),
        ],
        "satellite_id string, interval string, avg_speed double, max_speed double, min_speed double",
    )
    temperature = spark.createDataFrame(
        [
            ("T", _t(0), 50.0, None),
            ("T", _t(1), 52.0, 2.0),
            ("T", _t(2), 55.0, 1.0),
            ("T", _t(3, 30), 55.0, 0.0),
        ],
        "satellite_id string, interval_60_min timestamp, temperature_c double, grad double",
    )
    got = {(r.mart, r.bucket, r.reason) for r in validation.validate_marts(temperature, speed).collect()}
    assert got == {
        ("speed", "2025-10-01 00:10:00:2025-10-01 00:25:00", "bad_label"),
        ("speed", "2025-10-01 00:30:00:2025-10-01 00:45:00", "bad_order"),
        ("speed", "2025-10-01 00:45:00:2025-10-01 01:00:00", "partial_null"),
        ("speed", "2025-10-01 01:00:00:2025-10-01 01:15:00", "key_repeat"),
        ("temperature", "2025-10-01 02:00:00", "bad_grad"),
        ("temperature", "2025-10-01 03:30:00", "off_hour"),
    }


def test_stored_marts_are_valid(spark, sf_mid):
    from satpulse.plans import analysis

    assert analysis.stored_mart_validation(spark, sf_mid).count() == 0
    assert analysis.validated_anomaly_detection(spark, sf_mid).count() > 0


def _plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_marts_read_only_needed_leaves(spark, sf_mid):
    from satpulse.sources import tables

    raw = tables.read_raw(spark, tables.table_path(sf_mid, tables.RAW_TABLE))
    plan = _plan(marts.speed_mart(to_canonical(raw)))
    assert "ReadSchema: struct<satellite_id:string,timestamp:string,metrics:struct<speed_km_s:double>>" in plan


def test_rule_filters_reach_the_scan(spark, sf_mid):
    from satpulse.plans import refresh

    plan = _plan(refresh.rapid_temperature_change(spark, sf_mid))
    assert "PushedFilters: [Or(GreaterThan(grad,6.0),LessThan(grad,-6.0))]" in plan
    plan = _plan(refresh.speed_out_of_band(spark, sf_mid))
    assert "Or(LessThan(min_speed,7.4),GreaterThan(max_speed,8.0))" in plan


@pytest.mark.parametrize(
    "build, leaves",
    [
        (lambda c: marts.speed_mart(c), "speed_km_s:double"),
        (lambda c: marts.temperature_mart(c), "temperature_c:double"),
        (lambda c: marts.quarter_hour_state(c), "altitude_km:double,speed_km_s:double,temperature_c:double"),
    ],
)
def test_nested_pruning_reaches_the_scan(spark, sf_mid, build, leaves):
    from satpulse.sources import tables

    raw = tables.read_raw(spark, tables.table_path(sf_mid, tables.RAW_TABLE))
    plan = _plan(build(to_canonical(raw)))
    assert f"metrics:struct<{leaves}>>" in plan


def test_rules_refuse_invalid_marts(spark, data_root):
    import os

    from satpulse.plans import analysis

    odd = os.path.join(data_root, "odd")
    assert analysis.stored_mart_validation(spark, odd).count() > 0
    with pytest.raises(analysis.InvalidMartError):
        analysis.validated_anomaly_detection(spark, odd)
