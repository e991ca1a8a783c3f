"""Properties: marts on generated telemetry equal a plain-Python computation,
and results do not depend on row order or partitioning."""

import datetime as dt
import decimal
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from satpulse.functions.schema import RAW
from satpulse.operators import marts, rules
from satpulse.operators.canonical import to_canonical
from satpulse.sources import tables
from tests.oracle import assert_rows_close, normalized

EPOCH = dt.datetime(2026, 3, 1)

# Generated telemetry for the tests: a few ids (one NULL, one with a trailing space),
# times within two days with some unparseable text, and readings with NULL and NaN.
sat_ids = st.sampled_from(["SAT-1", "SAT-2", "SAT-2 ", None])
seconds = st.integers(min_value=0, max_value=2 * 86400)
time_text = st.one_of(
    seconds.map(lambda s: (EPOCH + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%SZ")),
    seconds.map(lambda s: (EPOCH + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")),
    st.sampled_from(["", "NaT", "2026-02-30T00:00:00Z", None]),
)
reading = st.one_of(st.none(), st.just(float("nan")), st.integers(-400, 400).map(lambda x: 7.5 + x / 64))
rows = st.lists(st.tuples(sat_ids, time_text, reading, reading), min_size=0, max_size=40)


def _parse(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def _order_key(v):
    return (0, 0.0) if v is None else (2, 0.0) if math.isnan(v) else (1, v)


def _round2(x):
    return float(decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP))


def python_marts(data):
    speed, first = defaultdict(list), {}
    for sat, text, spd, temp in data:
        ts = _parse(text)
        if ts is None:
            continue
        quarter = ts.replace(minute=ts.minute - ts.minute % 15, second=0)
        speed[(sat, quarter)].append(spd)
        hour = ts.replace(minute=0, second=0)
        key = (ts, _order_key(temp))
        if (sat, hour) not in first or key < first[(sat, hour)][0]:
            first[(sat, hour)] = (key, temp)
    speed_rows = []
    for (sat, quarter), values in speed.items():
        present = [v for v in values if v is not None]
        label = f"{quarter:%Y-%m-%d %H:%M:%S}:{quarter + dt.timedelta(minutes=15):%Y-%m-%d %H:%M:%S}"
        if not present:
            speed_rows.append((sat, label, None, None, None))
        else:
            nan = any(math.isnan(v) for v in present)
            finite = [v for v in present if not math.isnan(v)]
            avg = float("nan") if nan else sum(present) / len(present)
            speed_rows.append((sat, label, avg, float("nan") if nan else max(finite), min(finite) if finite else float("nan")))
    temp_rows = []
    by_sat = defaultdict(list)
    for (sat, hour), (_, temp) in first.items():
        by_sat[sat].append((hour, temp))
    for sat, hours in by_sat.items():
        previous = None
        for i, (hour, temp) in enumerate(sorted(hours)):
            grad = None
            if i > 0 and temp is not None and previous is not None:
                diff = temp - previous
                grad = diff if math.isnan(diff) else _round2(diff)
            temp_rows.append((sat, hour, temp, grad))
            previous = temp
    return speed_rows, temp_rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_marts_match_python(spark, data):
    raw = spark.createDataFrame(
        [(sat, text, None if s is None and t is None else (None, s, None, t, None), "NOMINAL") for sat, text, s, t in data],
        RAW,
    )
    canonical = to_canonical(raw)
    want_speed, want_temp = python_marts(data)
    assert normalized(marts.speed_mart(canonical).collect()) == normalized(want_speed)
    assert normalized(marts.temperature_mart(canonical).collect()) == normalized(want_temp)
    state = marts.quarter_hour_state(canonical)
    assert normalized(marts.speed_mart_from_state(state).collect()) == normalized(want_speed)
    assert normalized(marts.temperature_mart_from_state(state).collect()) == normalized(want_temp)


def test_row_order_and_partitioning_do_not_matter(spark, sf_small):
    raw = tables.read_raw(spark, tables.table_path(sf_small, tables.RAW_TABLE))
    shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    for build in (marts.altitude_mart, lambda r: marts.speed_mart(to_canonical(r)), lambda r: marts.temperature_mart(to_canonical(r))):
        assert_rows_close(build(shuffled).collect(), build(raw).collect())


def test_laws_of_marts_and_rules(spark, sf_mid):
    raw = tables.read_raw(spark, tables.table_path(sf_mid, tables.RAW_TABLE))
    assert marts.altitude_mart(raw).agg(F.sum("records")).first()[0] == raw.count()
    canonical = to_canonical(raw)
    report = rules.anomaly_report(marts.temperature_mart(canonical), marts.speed_mart(canonical))
    assert report.groupBy("rule", "satellite_id").count().where("count > 1").count() == 0
    assert report.where("row_number <> 1").count() == 0
