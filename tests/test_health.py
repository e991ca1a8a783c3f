"""Battery levels and orbital periods against plain searches."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from satpulse.functions import schema
from satpulse.operators import levels, periodogram
from satpulse.plans import health


def plain_levels(values, cost):
    """Starts of levels with the least cost, by trying all cuts."""
    best = None
    for k in range(len(values)):
        for cuts in combinations(range(1, len(values)), k):
            parts = np.split(np.array(values), cuts)
            total = round(sum(((p - p.mean()) ** 2).sum() for p in parts) + cost * k, 9)
            best = min(best or (total, k, cuts), (total, k, cuts))
    return [0, *best[2]]


def test_levels_equal_all_cuts():
    rng = random.Random(4)
    for _ in range(150):
        values = [15 + rng.choice([0, 0, 0.5, 1]) + rng.choice([0, 0.1]) for _ in range(rng.randint(1, 9))]
        assert levels.cut_levels(np.array(values), 0.2) == plain_levels(values, 0.2), values


def test_battery_levels(spark):
    volts = [(1, 16.0), (2, 16.2), (5, 16.1), (6, 14.0), (7, 14.0), (7, math.nan), (8, None)]
    rows = [("A", dt.datetime(2026, 3, day, 5), (1.0, 1.0, v, 1.0, 1.0), None) for day, v in volts * 2]
    rows += [("A", dt.datetime(1970, 1, 1), rows[0][2], None), (None, *rows[0][1:]), ("B", *rows[3][1:]), ("C", rows[0][1], None, None)]
    got = sorted(levels.battery_levels(spark.createDataFrame(rows, schema.CANONICAL)).collect())
    assert [(r.satellite_id, r.first_day.day, r.last_day.day, r.days) for r in got] == [("A", 1, 5, 3), ("A", 6, 7, 2), ("B", 6, 6, 1)]
    assert [round(r.mean_voltage, 9) for r in got] == [16.1, 14.0, 14.0]
    assert got[0].shift is got[2].shift is None and math.isclose(got[1].shift, -2.1)


def share(minutes, flux, period):
    """Variance explained by a least-squares fit of a constant, a sine and a cosine."""
    turn = 2 * np.pi * minutes / period
    terms = np.stack([np.ones_like(turn), np.cos(turn), np.sin(turn)], 1)
    left = flux - terms @ np.linalg.lstsq(terms, flux, rcond=None)[0]
    return 1 - (left**2).sum() / ((flux - flux.mean()) ** 2).sum()


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_periods_explain_nearly_as_much_as_any(spark, data_root, table):
    canonical = health._canonical(spark, f"{data_root}/{table}")
    series = defaultdict(list)
    for r in canonical.select("satellite_id", "ts", "metrics.solar_flux").where("satellite_id is not null and ts >= '2000-01-01'").collect():
        if r.solar_flux is not None and not math.isnan(r.solar_flux):
            series[r.satellite_id].append((r.ts.timestamp() / 60, r.solar_flux))
    got = {r.satellite_id: r for r in periodogram.orbit_periods(canonical).collect()}
    assert {k: r.samples for k, r in got.items()} == {k: len(v) for k, v in series.items()}
    found = [k for k in sorted(got) if got[k].period_minutes]
    assert len(found) > 10
    for satellite in found[:9]:
        minutes, flux = np.array(series[satellite]).T
        minutes = minutes - minutes[0]
        row = got[satellite]
        assert 80 <= row.period_minutes <= 130
        assert math.isclose(row.explained, share(minutes, flux, row.period_minutes), abs_tol=1e-6)
        tried = 1 / np.linspace(1 / 130, 1 / 80, 2500)
        assert row.explained >= 0.98 * max(share(minutes, flux, period) for period in tried)


def test_satellites_without_a_rhythm(spark):
    def sample(name, hour, flux):
        return name, dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour), (1.0, 1.0, 1.0, 1.0, flux), None

    rows = [sample("few", i, float(i % 2)) for i in range(99)] + [sample("short", i / 100, float(i % 2)) for i in range(200)]
    rows += [sample("flat", i, 5.0) for i in range(200)] + [sample("fine", i, float(i % 3)) for i in range(200)]
    got = {r[0]: tuple(r[1:]) for r in periodogram.orbit_periods(spark.createDataFrame(rows, schema.CANONICAL)).collect()}
    assert got["few"] == (99, None, None) and got["short"] == got["flat"] == (200, None, None)
    assert got["fine"][0] == 200 and 0 <= got["fine"][2] <= 1
