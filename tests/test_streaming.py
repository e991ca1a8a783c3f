"""Streaming jobs: files land in rounds, the job restarts from its checkpoint,
and the final stored result equals the batch computation over all rows."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from satpulse.operators import marts, rules
from satpulse.operators.canonical import to_canonical
from satpulse.plans import streams
from satpulse.sources import json_lines, tables
from satpulse.streaming import marts as stream_marts
from tests.oracle import normalized


def _land(df, folder, name, parts, helper):
    """Write the rows of ``df`` matching each part as one file named like a landed file."""
    paths = []
    for i, part in enumerate(parts):
        tmp = os.path.join(tempfile.mkdtemp(prefix="land-part-"), "part")
        df.where(part).drop(helper).coalesce(1).write.parquet(tmp)
        (data,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        target = os.path.join(folder, f"{name}_{i:03d}.parquet")
        os.link(os.path.join(tmp, data), target)
        paths.append(target)
    return paths


@pytest.fixture()
def raw_rounds(spark, sf_small):
    raw = tables.read_raw(spark, tables.table_path(sf_small, tables.RAW_TABLE))
    ordered = raw.withColumn("_i", F.col("_metadata.row_index"))
    cut = ordered.approxQuantile("_i", [0.5], 0.0)[0]
    later, earlier = F.col("_i") > cut, F.col("_i") <= cut
    staging = tempfile.mkdtemp(prefix="raw-rounds-")
    # The second half of the rows lands first, so the second round brings late rows.
    first = _land(ordered, staging, "first", [later], "_i")
    second = _land(ordered, staging, "second", [earlier], "_i")
    return raw, first, second


def _run_in_rounds(job, spark, first, second):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    for path in first:
        os.link(path, os.path.join(landing, f"telemetry_raw_a{os.path.basename(path)}"))
    job(spark, landing, out)
    for path in second:
        os.link(path, os.path.join(landing, f"telemetry_raw_b{os.path.basename(path)}"))
    return job(spark, landing, out)


def test_speed_mart_stream_restarts(spark, raw_rounds):
    raw, first, second = raw_rounds
    got = _run_in_rounds(streams.speed_mart_stream, spark, first, second)
    want = marts.speed_mart(to_canonical(raw))
    assert normalized(got.collect()) == normalized(want.collect())


def test_temperature_mart_stream_late_rows(spark, raw_rounds):
    raw, first, second = raw_rounds
    got = _run_in_rounds(streams.temperature_mart_stream, spark, first, second)
    want = marts.temperature_mart(to_canonical(raw))
    assert normalized(got.collect()) == normalized(want.collect())


@pytest.mark.parametrize("job, mart", [
    (streams.speed_mart_stream, marts.speed_mart),
    (streams.temperature_mart_stream, marts.temperature_mart),
])
def test_a_batch_that_fails_while_it_writes_is_finished_later(spark, raw_rounds, monkeypatch, job, mart):
    raw, first, second = raw_rounds
    whole_write, writes = stream_marts.write_days, []

    def write_half(rows, path):
        writes.append(path)
        if len(writes) == 2:  # the second round loses a part of each day and stops
            whole_write(rows.where(F.xxhash64("satellite_id") % 2 == 0), path)
            raise OSError("stopped in the middle")
        whole_write(rows, path)

    monkeypatch.setattr(stream_marts, "write_days", write_half)
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    os.link(first[0], os.path.join(landing, "telemetry_raw_a.parquet"))
    job(spark, landing, out)
    os.link(second[0], os.path.join(landing, "telemetry_raw_b.parquet"))
    with pytest.raises(StreamingQueryException):
        job(spark, landing, out)
    got = job(spark, landing, out)
    assert normalized(got.collect()) == normalized(mart(to_canonical(raw)).collect())


def test_second_batch_publishes_only_changed_satellites(spark, out_dir):
    def land(name, *rows):
        sample = "named_struct('altitude_km', 500D, 'speed_km_s', 7.6D, 'battery_voltage', 28D, 'temperature_c', {}D, 'solar_flux', 1D)"
        made = [f"SELECT '{i}' satellite_id, '{at}' timestamp, {sample.format(t)} metrics, 'NOMINAL' status" for i, at, t in rows]
        spark.sql(" UNION ALL ".join(made)).coalesce(1).write.parquet(f"{out_dir}/landing/telemetry_raw_{name}.parquet")

    def published():
        streams.anomaly_alerting_stream(spark, f"{out_dir}/landing", f"{out_dir}/out")
        stored = spark.read.parquet(f"{out_dir}/out/outbox")
        return " ".join(row.message for row in stored.where(F.col("batch_id") == stored.agg(F.max("batch_id")).first()[0]).collect())

    land("a", ("SAT-1", "2026-03-01T00:10:00Z", 60), ("SAT-2", "2026-03-01T00:10:00Z", 60))
    assert "SAT-1" in (text := published()) and "SAT-2" in text
    land("b", ("SAT-2", "2026-03-01T05:10:00Z", 61))
    assert "SAT-2" in (text := published()) and "SAT-1" not in text


def test_alerting_stream_final_rules(spark, raw_rounds):
    raw, first, second = raw_rounds
    out = tempfile.mkdtemp(prefix="alerting-out-")
    got = _run_in_rounds(lambda s, landing, _: streams.anomaly_alerting_stream(s, landing, out), spark, first, second)
    batches = sorted(d for d in os.listdir(os.path.join(out, "outbox")) if d.startswith("batch_id="))
    assert batches, "no alert messages were published"
    first_batch = spark.read.parquet(os.path.join(out, "outbox", batches[0]))
    assert first_batch.count() >= 1 and first_batch.where(F.col("message").startswith(F.col("description"))).count() == first_batch.count()
    canonical = to_canonical(raw)
    want = rules.anomaly_report(marts.temperature_mart(canonical), marts.speed_mart(canonical))
    assert got.count() > 0
    assert normalized(got.select(*want.columns).collect()) == normalized(want.collect())


def test_streams_without_usable_times_give_empty_tables(spark, sf_small, out_dir):
    raw = tables.read_raw(spark, tables.table_path(sf_small, tables.RAW_TABLE)).limit(5)
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(raw.withColumn("timestamp", F.lit("NaT")).withColumn("_x", F.lit(1)), landing, "telemetry_raw", [F.lit(True)], "_x")
    for job in (streams.speed_mart_stream, streams.temperature_mart_stream, streams.anomaly_alerting_stream):
        assert job(spark, landing, f"{out_dir}/{job.__name__}").collect() == []


def test_json_ingest_loads_each_line_once(spark, sf_small):
    lines = tables.read_lines(spark, tables.table_path(sf_small, tables.LINES_TABLE))
    staging = tempfile.mkdtemp(prefix="lines-rounds-")
    with_no = lines.withColumn("_k", F.col("line_no") % 2)
    # Both rounds carry line 1 of every file, as a re-uploaded file would.
    first = _land(with_no, staging, "first", [(F.col("_k") == 1)], "_k")
    second = _land(with_no, staging, "second", [(F.col("_k") == 0) | (F.col("line_no") == 1)], "_k")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")

    def land(paths, tag):
        for path in paths:
            os.link(path, os.path.join(landing, f"telemetry_lines_{tag}{os.path.basename(path)}"))

    land(first, "a")
    streams.json_ingest_stream_restart(spark, landing, out)
    land(second, "b")
    got = streams.json_ingest_stream_restart(spark, landing, out)
    want = json_lines.parse_valid_lines(json_lines.tag_lines(lines))
    assert got.groupBy("source_file", "line_no").count().where("count > 1").count() == 0
    assert normalized(got.collect()) == normalized(want.collect())
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() == json_lines.rejected_lines(json_lines.tag_lines(lines)).count()


def test_watermark_stream_buckets_are_final(spark, sf_small):
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = streams.speed_stats_watermark_stream(spark, sf_small, out)
    raw = tables.read_raw(spark, tables.table_path(sf_small, tables.RAW_TABLE))
    full = marts.speed_mart(to_canonical(raw))
    # Every finalized bucket equals the batch statistics for that bucket.
    extra = got.select(*full.columns).exceptAll(full)
    assert got.count() > 0 and extra.count() == 0


def test_only_changed_days_are_rewritten(spark, sf_small):
    raw = tables.read_raw(spark, tables.table_path(sf_small, tables.RAW_TABLE))
    day = F.substring(F.trim(F.col("timestamp")), 1, 10)
    staging = tempfile.mkdtemp(prefix="day-rounds-")
    early = _land(raw.withColumn("_d", day), staging, "early", [F.col("_d") < "2026-03-20"], "_d")
    late = _land(raw.withColumn("_d", day), staging, "late", [F.col("_d") == "2026-03-25"], "_d")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    for path in early:
        os.link(path, os.path.join(landing, f"telemetry_raw_a{os.path.basename(path)}"))
    streams.speed_mart_stream(spark, landing, out)
    mart = os.path.join(out, "speed_mart")
    before = {d: sorted(os.listdir(os.path.join(mart, d))) for d in os.listdir(mart) if d.startswith("day=")}
    for path in late:
        os.link(path, os.path.join(landing, f"telemetry_raw_b{os.path.basename(path)}"))
    streams.speed_mart_stream(spark, landing, out)
    after = {d: sorted(os.listdir(os.path.join(mart, d))) for d in os.listdir(mart) if d.startswith("day=")}
    assert "day=2026-03-25" in after and "day=2026-03-25" not in before
    unchanged = [d for d in before if d != "day=2026-03-25" and before[d] == after[d]]
    # Every earlier day keeps its files, except days that the late rows' timestamps also reach.
    assert len(unchanged) >= len(before) - 2


def test_watermark_drops_rows_behind_it(spark, sf_small):
    raw = tables.read_raw(spark, tables.table_path(sf_small, tables.RAW_TABLE))
    day = F.substring(F.trim(F.col("timestamp")), 1, 10)
    staging = tempfile.mkdtemp(prefix="watermark-rounds-")
    recent = _land(raw.withColumn("_d", day), staging, "recent", [F.col("_d") >= "2026-03-15"], "_d")
    old = _land(raw.withColumn("_d", day), staging, "old", [F.col("_d") < "2026-03-10"], "_d")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    for path in recent:
        os.link(path, os.path.join(landing, f"telemetry_raw_a{os.path.basename(path)}"))
    first = streams.speed_stats_watermark_stream(spark, landing, out).count()
    for path in old:
        os.link(path, os.path.join(landing, f"telemetry_raw_b{os.path.basename(path)}"))
    after = streams.speed_stats_watermark_stream(spark, landing, out)
    # The old rows are behind the watermark: they are dropped, and nothing before it reopens.
    assert after.count() == first > 0
    assert after.where(F.col("bucket_start") < F.lit("2026-03-14").cast("timestamp")).count() == 0
