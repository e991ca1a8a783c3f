"""Comparing two landings, computed by hand on made-up telemetry."""

import datetime as dt

from satpulse.functions import schema
from satpulse.operators import landings
from tests.oracle import normalized

NAN = float("nan")


def at(hour, minute=0, second=0, day=4):
    return dt.datetime(2026, 3, day, hour, minute, second)


def canonical(spark, rows):
    return spark.createDataFrame(rows, schema.CANONICAL)


def test_reconciliation(spark):
    full, nothing = (1.0, 2.0, 3.0, NAN, None), (None,) * 5
    first = canonical(spark, [
        ("A", at(1), full, "NOMINAL"), ("A", at(1), full, "NOMINAL"),  # a repeat
        ("A", at(2), full, None), ("A", at(2), (9.0, *full[1:]), None),  # two versions, one in both
        ("A", at(3), None, "WARNING"), ("A", at(4), full, "NOMINAL"), ("a", at(1), full, "NOMINAL"),
        (None, at(1), full, "NOMINAL"), ("A", None, full, "NOMINAL"),
    ])
    second = canonical(spark, [
        ("A", at(1), full, "NOMINAL"), ("A", at(2), (9.0, *full[1:]), None), ("A", at(3), nothing, "WARNING"),
        ("A", at(4), full, "WARNING"), ("A", at(5), full, None), ("A", at(0, day=5), full, None), ("A ", at(1), full, None),
    ])
    got = landings.reconcile(first, second).collect()
    assert normalized(got) == normalized([
        ("A", at(0).date(), 4, 0, 1, 1), ("A", at(0, day=5).date(), 0, 0, 1, 0),
        ("a", at(0).date(), 0, 1, 0, 0), ("A ", at(0).date(), 0, 0, 1, 0),
    ])
    assert landings.reconcile(first.limit(0), second.limit(0)).collect() == []


def test_nearest_samples(spark):
    def reading(x):
        return x, None, None, None, None

    samples = landings.distinct_samples(canonical(spark, [
        ("A", at(1, 0, 10), reading(2.0), "b"), ("A", at(1, 0, 10), reading(2.0), "a"), ("A", at(1, 0, 10), reading(NAN), "a"),
        ("A", at(1, 0, 20), None, None), ("A", at(9), reading(5.0), "c"), ("B", at(9), reading(6.0), "c"),
    ]))
    asked = [
        ("A", at(1, 0, 10)), ("A", at(1, 0, 15)), ("A", at(1, 0, 16)), ("A", at(0)), ("A", at(5, 0, 10)), ("A", at(5, 0, 11)),
        ("A", at(20, day=9)), ("B", at(1)), ("C", at(1)),
    ]
    rows = landings.nearest_samples(spark.createDataFrame([*asked, asked[0]], "satellite_id string, ts timestamp"), samples)
    got = [(r.satellite_id, r.ts, *(r.nearest and (r.nearest.ts, r.nearest.altitude_km, r.nearest.status) or ())) for r in rows.collect()]
    early, later, last = (at(1, 0, 10), 2.0, "a"), (at(1, 0, 20), None, None), (at(9), 5.0, "c")
    nearest = [early, early, later, early, later, last, last, (at(9), 6.0, "c"), ()]
    assert normalized(got) == normalized([(*key, *found) for key, found in zip([*asked, asked[0]], [*nearest, early])])
