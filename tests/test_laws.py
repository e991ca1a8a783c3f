"""Laws and round trips of the ingest jobs, and anomaly scores by brute force."""

import math
import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from satpulse.functions.schema import CANONICAL
from satpulse.operators import learning, marts
from satpulse.operators.canonical import to_canonical
from satpulse.plans import analysis, ingest
from satpulse.sources import landing, tables
from tests.oracle import normalized


def _raw(spark, folder):
    return tables.read_raw(spark, tables.table_path(folder, tables.RAW_TABLE))


def test_quarantine_splits_every_row(spark, sf_mid, out_dir):
    rejected = ingest.telemetry_quarantine(spark, sf_mid, out_dir)
    clean = tables.read_canonical(spark, os.path.join(out_dir, "clean"))
    assert rejected.count() + clean.count() == _raw(spark, sf_mid).count()
    assert clean.where(F.col("ts").isNull() | F.col("metrics").isNull() | F.col("satellite_id").isNull()).count() == 0
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "missing_satellite",
        "bad_timestamp",
        "missing_metrics",
    }


def test_landing_reads_back_unchanged(spark, sf_mid, out_dir):
    counts = ingest.raw_telemetry_landing(spark, sf_mid, out_dir)
    landed = landing.read_landed(spark, os.path.join(out_dir, "telemetry")).select(*CANONICAL.fieldNames())
    canonical = to_canonical(_raw(spark, sf_mid))
    assert counts.agg(F.sum("rows")).first()[0] == canonical.count()
    assert landed.exceptAll(canonical).count() == 0 and canonical.exceptAll(landed).count() == 0
    assert counts.where(F.col("date").isNull()).count() == 1


def test_json_export_round_trip(spark, sf_mid):
    back = ingest.telemetry_json_export(spark, sf_mid)
    canonical = to_canonical(_raw(spark, sf_mid))
    assert back.exceptAll(canonical).count() == 0 and canonical.exceptAll(back).count() == 0


def test_dedup_keeps_one_of_each_row(spark, sf_mid):
    deduped = ingest.telemetry_dedup(spark, sf_mid)
    raw = _raw(spark, sf_mid)
    assert deduped.count() == raw.distinct().count() == deduped.distinct().count()


def test_marts_written_by_uri(spark, sf_small, out_dir):
    got = {r.mart: r for r in analysis.telemetry_object_store_io(spark, sf_small, f"file://{out_dir}").collect()}
    assert set(got) == {"altitude", "speed", "temperature"}
    assert all(r.uri.startswith("file:") for r in got.values())
    canonical = to_canonical(_raw(spark, sf_small))
    speed = tables.read_speed_mart(spark, got["speed"].uri)
    assert normalized(speed.collect()) == normalized(marts.speed_mart(canonical).collect())
    assert got["altitude"].rows == marts.altitude_mart(canonical).count()


def test_anomaly_scores_match_numpy(spark, sf_small):
    canonical = to_canonical(_raw(spark, sf_small))
    # Accuracy high enough that the percentile sketches are exact on these groups.
    got = learning.anomaly_scores(canonical, accuracy=10**7).collect()
    assert len(got) == canonical.where("metrics is not null").count()
    rows = canonical.where(F.col("satellite_id").isNotNull() & F.col("metrics").isNotNull()).select(
        "satellite_id", "ts", *[F.col(f"metrics.{n}").alias(n) for n in learning.SCORED_READINGS]
    ).collect()
    by_sat = defaultdict(list)
    for r in rows:
        by_sat[r.satellite_id].append(r)

    def clean(v):
        return None if v is None or math.isnan(v) else v

    baseline = {}
    for sat, members in by_sat.items():
        stats = {}
        for n in learning.SCORED_READINGS:
            values = np.array([clean(getattr(m, n)) for m in members if clean(getattr(m, n)) is not None])
            if len(values):
                stats[n] = np.quantile(values, [0.25, 0.5, 0.75], method="inverted_cdf")
        baseline[sat] = (len(members), stats)
    baseline[None] = 0, {}  # samples without an id are compared with the fleet
    for n in learning.SCORED_READINGS:
        known = {sat: (s[n][1], ((s[n][2] - s[n][0]) / 1.349) ** 2) for sat, (_, s) in baseline.items() if n in s}
        medians, variances = np.array(list(known.values())).T
        typical = np.array([medians.mean(), variances.mean() + medians.var()])
        for sat, (n_rows, stats) in baseline.items():
            own = n_rows / (n_rows + 30)
            median, variance = own * np.array(known[sat]) + (1 - own) * typical if sat in known else typical
            stats[n] = (median, max(math.sqrt(variance), abs(median) * 1e-3, 1e-9))
    checked = 0
    for r in got:
        n_rows, stats = baseline[r.satellite_id]
        zs = [
            (clean(getattr(r, n)) - stats[n][0]) / stats[n][1]
            for n in learning.SCORED_READINGS
            if clean(getattr(r, n)) is not None and n in stats
        ]
        want = math.sqrt(sum(z * z for z in zs) / len(zs)) if zs else None
        if want is None:
            assert r.anomaly_score is None
        else:
            assert math.isclose(r.anomaly_score, want, rel_tol=1e-9, abs_tol=1e-9)
            checked += 1
    assert checked > 0
