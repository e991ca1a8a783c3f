"""Time-series and approximate queries checked against brute force."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from satpulse.functions import schema
from satpulse.operators import learning, series
from satpulse.operators.canonical import to_canonical
from satpulse.plans import analysis
from satpulse.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_rows_match_a_scan_in_arrival_order(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    raw = tables.read_raw(spark, tables.table_path(tables_dir, tables.RAW_TABLE))
    rows = (
        to_canonical(raw)
        .select(F.col("_metadata.row_index").alias("i"), "satellite_id", F.unix_micros("ts").alias("t"))
        .orderBy("i")
        .collect()
    )
    newest, want = {}, {}
    for r in rows:
        if r.t is None or r.satellite_id is None:
            continue
        best = newest.get(r.satellite_id)
        if best is not None and best - r.t > 3600 * 10**6:
            want[r.i] = (best - r.t) / 60e6
        newest[r.satellite_id] = r.t if best is None else max(best, r.t)
    got = {r.row_index: r.lateness_minutes for r in analysis.late_telemetry_rows(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k]) for k in want)


def test_late_rows_blocks_do_not_change_the_answer(spark, sf_mid):
    raw = tables.read_raw(spark, tables.table_path(sf_mid, tables.RAW_TABLE))
    arrivals = to_canonical(raw).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.row_index").alias("row_index"),
        "satellite_id",
        "ts",
    )
    small_blocks = series.late_rows(arrivals, block_rows=97, blocks_per_group=5).collect()
    one_block = series.late_rows(arrivals, block_rows=1 << 30).collect()
    assert sorted(small_blocks) == sorted(one_block)
    assert len(one_block) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_speed_quantiles_ranks_within_tolerance(spark, data_root, folder):
    sf_mid = os.path.join(data_root, folder)
    canonical = to_canonical(tables.read_raw(spark, tables.table_path(sf_mid, tables.RAW_TABLE)))
    speed = F.col("metrics.speed_km_s")
    usable = canonical.where(F.col("ts").isNotNull() & speed.isNotNull() & ~F.isnan(speed))
    groups = defaultdict(list)
    for r in usable.select("satellite_id", F.to_date(F.col("ts")).alias("day"), speed.alias("s")).collect():
        groups[(r.satellite_id, r.day)].append(r.s)
    got = analysis.speed_quantiles_approx(spark, sf_mid).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.satellite_id, r.day)])
        n = len(values)
        assert r.samples == n and r.p05 <= r.p50 <= r.p95
        tol = max(1, 0.01 * n)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_satellites_within_five_percent(spark, data_root, folder):
    sf_mid = os.path.join(data_root, folder)
    canonical = to_canonical(tables.read_raw(spark, tables.table_path(sf_mid, tables.RAW_TABLE)))
    hour = F.date_trunc("hour", F.col("ts"))
    exact = {
        r.hour: (r.rows, r.sats)
        for r in canonical.where(F.col("ts").isNotNull())
        .groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("satellite_id").alias("sats"))
        .collect()
    }
    got = analysis.active_satellites_hourly_approx(spark, sf_mid).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, sats = exact[r.hour]
        assert r.rows == rows
        assert abs(r.satellites_est - sats) <= 0.05 * sats


def test_passes_cover_every_timed_row(spark, sf_mid):
    canonical = to_canonical(tables.read_raw(spark, tables.table_path(sf_mid, tables.RAW_TABLE)))
    passes = analysis.contact_passes(spark, sf_mid)
    timed = canonical.where(F.col("ts").isNotNull() & F.col("satellite_id").isNotNull())
    assert passes.agg(F.sum("samples")).first()[0] == timed.count()
    assert passes.agg(F.sum("distinct_times")).first()[0] == timed.select("satellite_id", "ts").distinct().count()


def test_classifier_separates_warnings_on_held_out_satellites(spark, sf_mid):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = analysis.warning_status_classifier(spark, sf_mid)
    assert scored.where((F.col("p_warning") < 0) | (F.col("p_warning") > 1)).count() == 0
    held_out = scored.select(F.regexp_extract("satellite_id", r"(\d+)$", 1).cast("int").alias("n")).distinct()
    assert held_out.where(F.col("n") % 5 != 0).count() == 0
    labelled = scored.select((F.col("status") == "WARNING").cast("double").alias("label"), "p_warning")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_warning", labelCol="label").evaluate(labelled)
    assert auc >= 0.75, auc


def test_clusters_assign_every_satellite(spark, sf_mid):
    clusters = analysis.satellite_profile_clusters(spark, sf_mid)
    canonical = to_canonical(tables.read_raw(spark, tables.table_path(sf_mid, tables.RAW_TABLE)))
    assert clusters.count() == canonical.where(F.col("satellite_id").isNotNull()).select("satellite_id").distinct().count()
    assert clusters.where(F.col("cluster").isNull()).count() == 0
    # Groups must be real structure: positive silhouette on the scaled profile features.
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    features = [c for c in clusters.columns if c.startswith(("mean_", "std_"))]
    filled = Imputer(inputCols=features, outputCols=[f"{c}_f" for c in features]).fit(clusters).transform(clusters)
    vectors = VectorAssembler(inputCols=[f"{c}_f" for c in features], outputCol="raw").transform(filled)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vectors).transform(vectors)
    silhouette = ClusteringEvaluator(predictionCol="cluster", featuresCol="features").evaluate(scaled)
    assert silhouette > 0.1, silhouette


def test_anomaly_scores_flag_glitches(spark, sf_mid):
    scores = analysis.metric_anomaly_scores(spark, sf_mid)
    flagged = scores.where("is_anomaly")
    assert flagged.count() > 0
    # Zero speed and temperatures far above the normal range are sensor glitches.
    glitches = flagged.where((F.col("speed_km_s") == 0) | (F.col("temperature_c") > 90)).count()
    assert glitches >= flagged.count() // 2


def test_classifier_trains_on_every_row_in_tasks_of_limited_length(spark, out_dir, monkeypatch):
    # Readings made up for the test: warm samples carry the flag.
    made = [
        (f"SAT-{i % 10}", f"2024-01-01T00:{i // 60 % 60:02d}:{i % 60:02d}", (500.0 + i % 7, 7.6, 28.0, float(i % 90), 1.0), status)
        for i in range(2000)
        for status in ["WARNING" if i % 90 > 60 else "NOMINAL"]
    ]
    spark.createDataFrame(made, schema.RAW).coalesce(1).write.parquet(f"{out_dir}/telemetry_raw.parquet")
    given = []
    train, estimator = learning.train_warning_model, learning.warning_estimator
    monkeypatch.setattr(learning, "warning_estimator", lambda: estimator(max_iter=2))
    monkeypatch.setattr(learning, "train_warning_model", lambda rows: given.append(rows) or train(rows))
    scored = analysis.warning_status_classifier(spark, out_dir, rows_per_task=40)
    assert scored.count() == 400
    tasks = [r["count"] for r in given[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 2000 and max(tasks) <= 40
