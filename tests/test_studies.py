"""Minute grid, alert limits and similar satellites, computed by hand on made-up telemetry."""

import datetime as dt
from decimal import Decimal

from satpulse.functions import schema
from satpulse.operators import grid, limits, peers

NAN = float("nan")


def at(hour, minute=0, second=0):
    return dt.datetime(2026, 3, 4, hour, minute, second)


def sample(satellite, ts, altitude=None, speed=None, temperature=None, status=None):
    return satellite, ts, (altitude, speed, None, temperature, None), status


def canonical(spark, rows):
    return spark.createDataFrame(rows, schema.CANONICAL)


def test_minutes(spark):
    rows = canonical(spark, [
        sample("A", at(1, 58, 30), 10.0, 1.0), sample("A", at(1, 58, 30), 10.0, 1.0), sample("A", at(1, 58, 30), 30.0, NAN),  # mean 20
        sample("A", at(1, 59, 30), None, 2.0),  # the altitude goes on past it, and past the hour
        sample("A", at(2, 0, 30), 40.0), sample("A", at(2, 2), 7.0),
        sample("A", at(2, 7), 8.0), sample("A", at(2, 12, 1), 9.0),  # 5 minutes are filled, a second more isn't
        sample(None, at(3), 1.0), sample("A", None, 1.0), sample("B", at(3, 0, 1), 1.0), ("B", at(4), None, None),
    ])
    got = {(r.satellite_id, r.minute): (r.altitude_km, r.speed_km_s) for r in grid.on_minutes(rows).collect()}
    assert got == {
        ("A", at(1, 59)): (25.0, 1.5), ("A", at(2, 0)): (35.0, None), ("A", at(2, 1)): (29.0, None), ("A", at(2, 2)): (7.0, None),
        ("A", at(2, 3)): (7.2, None), ("A", at(2, 4)): (7.4, None), ("A", at(2, 5)): (7.6, None), ("A", at(2, 6)): (7.8, None),
        ("A", at(2, 7)): (8.0, None),
    }
    assert grid.on_minutes(rows.limit(0)).collect() == []


def test_limits(spark):
    rows = canonical(spark, [
        sample("A", at(1), speed=7.1, temperature=51.5, status="WARNING"), sample("A", at(1, 20), speed=7.6, status="WARNING"),
        sample("A", at(2), speed=NAN, temperature=55.0), sample(None, at(1), temperature=52.0), sample("B", None, temperature=99.0),
    ])
    got = {(r.rule, r.alert_limit): tuple(r)[2:] for r in limits.limit_report(rows).collect()}
    assert len(got) == 21 + 10 + 6 + 6
    assert got["high_temperature", Decimal(51)] == (3, 2, 4, 2, 0, 0)
    assert got["high_temperature", Decimal(52)] == (1, 1, 1, 0, 3, 2)
    assert got["high_temperature", Decimal(55)] == (0, 0, 0, 0, 4, 2)
    assert got["rapid_temperature_change", Decimal(3)] == (1, 1, 1, 0, 3, 2)
    assert got["speed_too_low", Decimal("7.1")] == (0, 0, 0, 0, 4, 2)
    assert got["speed_too_low", Decimal("7.2")] == (1, 1, 1, 1, 3, 1)
    assert got["speed_too_high", Decimal("8.3")] == (1, 1, 1, 0, 3, 2)  # NaN is larger than any number
    assert {tuple(r)[2:] for r in limits.limit_report(rows.limit(0)).collect()} == {(0,) * 6}


def test_similar_satellites_in_any_blocks(spark):
    def curve(satellite, values, start=0):
        return [sample(satellite, at(0) + dt.timedelta(hours=start + i), temperature=x) for i, x in enumerate(values)]

    wave = [float(i * i % 11) for i in range(30)]
    rows = canonical(spark, [
        *curve("A", wave), *curve("B", [2 * x + 1 for x in wave]), *curve("C", [3 - x for x in wave]), *curve("D", wave),
        *curve("flat", [0.1] * 30), *curve("short", wave[:23]), *curve("late", wave[:24], start=5000), *curve(None, wave),
        *curve("late too", [NAN, *wave[1:25]], start=5000),
    ])
    for block in (1, 3, 200):
        got = peers.similar_series(rows, peers=2, block=block).collect()
        assert sorted((r.satellite_id, r.place, r.peer_id, r.similarity, r.shared_hours) for r in got) == [
            ("A", 1, "B", 1.0, 30), ("A", 2, "D", 1.0, 30), ("B", 1, "A", 1.0, 30), ("B", 2, "D", 1.0, 30),
            ("C", 1, "A", -1.0, 30), ("C", 2, "B", -1.0, 30), ("D", 1, "A", 1.0, 30), ("D", 2, "B", 1.0, 30),
        ]
    assert peers.similar_series(rows.limit(0)).collect() == []
