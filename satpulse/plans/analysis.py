"""Analysis jobs over raw telemetry and the stored marts.

Each job takes the session and the folder of input tables and returns a
DataFrame.  Jobs that maintain a mart also write it under ``out_dir`` (a
fresh folder under the shared checkpoint folder when not given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satpulse.operators import approx, freshness, learning, marts, rules, series, validation
from satpulse.operators.canonical import to_canonical
from satpulse.plans.refresh import write_marts
from satpulse.sources import json_lines, tables


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else tables.fresh_dir(spark, name)


def _raw_path(tables_dir: str) -> str:
    return tables.table_path(tables_dir, tables.RAW_TABLE)


def _canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_canonical(tables.read_raw(spark, _raw_path(tables_dir)))


def _stored_marts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    temperature = tables.read_temperature_mart(spark, tables.table_path(tables_dir, tables.TEMPERATURE_TABLE))
    speed = tables.read_speed_mart(spark, tables.table_path(tables_dir, tables.SPEED_TABLE))
    return temperature, speed


def telemetry_gaps(spark: SparkSession, tables_dir: str, min_gap_seconds: int = 900) -> DataFrame:
    """Silent periods: consecutive sample times of a satellite more than 15 minutes apart."""
    return series.gaps(_canonical(spark, tables_dir), min_gap_seconds)


def contact_passes(spark: SparkSession, tables_dir: str, max_silence_seconds: int = 300) -> DataFrame:
    """Contact passes split by more than 5 minutes of silence."""
    return series.contact_passes(_canonical(spark, tables_dir), max_silence_seconds)


def late_telemetry_rows(spark: SparkSession, tables_dir: str, allowed_seconds: int = 3600) -> DataFrame:
    """Rows that arrived more than an hour behind newer samples already received.

    Arrival order is the row order of each raw file (its Parquet row index).
    """
    raw = tables.read_raw(spark, _raw_path(tables_dir))
    arrivals = to_canonical(raw).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.row_index").alias("row_index"),
        "satellite_id",
        "ts",
    )
    late = series.late_rows(arrivals, allowed_seconds)
    return late.withColumn("source_file", F.substring_index("source_file", "/", -1))


def satellite_latest_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet status: each satellite's most recent sample."""
    return series.latest_sample(_canonical(spark, tables_dir))


def hourly_metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-satellite roll-up of all five readings."""
    return series.hourly_metric_summary(_canonical(spark, tables_dir))


def altitude_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Altitude statistics per satellite and UTC day."""
    return series.altitude_daily_summary(_canonical(spark, tables_dir))


def altitude_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orbit decay estimate: altitude slope in km per day per satellite."""
    return series.altitude_trend(_canonical(spark, tables_dir))


def speed_change_dynamics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-speed change between consecutive 15-minute buckets."""
    return series.speed_change_dynamics(_canonical(spark, tables_dir))


def temperature_rate_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperature change per elapsed hour."""
    return series.temperature_rate_per_hour(_canonical(spark, tables_dir))


def speed_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate speed percentiles per satellite and UTC day."""
    return approx.speed_quantiles(_canonical(spark, tables_dir))


def active_satellites_hourly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting satellites per UTC hour."""
    return approx.active_satellites_hourly(_canonical(spark, tables_dir))


def stored_mart_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored marts that break the marts' own invariants."""
    temperature, speed = _stored_marts(spark, tables_dir)
    return validation.validate_marts(temperature, speed)


def mart_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per satellite, how far the stored marts lag behind its newest raw sample."""
    return freshness.mart_freshness(*_stored_marts(spark, tables_dir), _canonical(spark, tables_dir))


def alert_outbox_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts still to be sent, one per rule and satellite; unchanged alerts are not sent again.

    Writes the outbox anew under ``out_dir``: the alerts sent so far, and the pending ones.
    """
    outbox = tables.read_alert_outbox(spark, tables.table_path(tables_dir, tables.OUTBOX_TABLE))
    alerts = rules.report_alerts(rules.anomaly_report(*_stored_marts(spark, tables_dir)))
    pending = tables.materialize(rules.pending_alerts(alerts, outbox), "pending-alerts")
    raised = pending.select(
        F.coalesce("first_raised", F.current_timestamp()).alias("run_at"),
        "rule", "satellite_id", "bucket_start", "value", F.lit(None).cast("timestamp").alias("sent_at"),
    )
    sent = outbox.where(F.col("sent_at").isNotNull())
    tables.overwrite(sent.unionByName(raised), f"{_out(spark, out_dir, 'alerts')}/{tables.OUTBOX_TABLE}.parquet")
    return pending


class InvalidMartError(RuntimeError):
    """Raised when stored marts break their invariants and rules must not run."""


def validated_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules on the stored marts, refused when the marts fail validation."""
    temperature, speed = _stored_marts(spark, tables_dir)
    problems = validation.validate_marts(temperature, speed)
    if not problems.isEmpty():
        raise InvalidMartError("stored marts failed validation; rules not evaluated")
    return rules.anomaly_report(temperature, speed)


def _extended_marts(spark: SparkSession, tables_dir: str, base: str) -> tuple[str, str]:
    """Upsert new telemetry into both stored marts; raw telemetry is scanned once.

    The quarter-hour state is written once as a Parquet table under the
    shared folder, so both upserts read it instead of the raw table.
    """
    temperature, speed = _stored_marts(spark, tables_dir)
    state = tables.materialize(marts.quarter_hour_state(_canonical(spark, tables_dir)), "quarter-state")
    temperature_path, speed_path = f"{base}/temperature_mart", f"{base}/speed_mart"
    tables.overwrite(marts.upsert_hours(temperature, marts.hourly_first_from_state(state)), temperature_path)
    tables.overwrite(marts.upsert_speed(speed, marts.speed_mart_from_state(state)), speed_path)
    return temperature_path, speed_path


def temperature_mart_incremental(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert hours from new raw telemetry into the stored temperature mart."""
    path = f"{_out(spark, out_dir, 'temperature-upsert')}/temperature_mart"
    temperature, _ = _stored_marts(spark, tables_dir)
    tables.overwrite(marts.temperature_mart_upsert(temperature, _canonical(spark, tables_dir)), path)
    return tables.read_temperature_mart(spark, path)


def speed_mart_incremental(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert 15-minute buckets from new raw telemetry into the stored speed mart."""
    path = f"{_out(spark, out_dir, 'speed-upsert')}/speed_mart"
    _, speed = _stored_marts(spark, tables_dir)
    tables.overwrite(marts.speed_mart_upsert(speed, _canonical(spark, tables_dir)), path)
    return tables.read_speed_mart(spark, path)


def anomaly_detection_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rules over the stored marts extended with new raw telemetry."""
    temperature_path, speed_path = _extended_marts(spark, tables_dir, _out(spark, out_dir, "history"))
    return rules.anomaly_report(
        tables.read_temperature_mart(spark, temperature_path), tables.read_speed_mart(spark, speed_path)
    )


def satellite_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Behaviour groups of satellites from their reading profiles (k-means)."""
    profiles = tables.materialize(learning.satellite_profiles(_canonical(spark, tables_dir)), "satellite-profiles")
    return learning.cluster_satellites(profiles, k=k)


def warning_status_classifier(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rows_per_task: int = 500_000
) -> DataFrame:
    """Train the WARNING model on most satellites, save it, score the held-out ones.

    All training rows are used.  Training keeps them in memory and passes over
    them for every level of every tree, so a task gets ``rows_per_task`` at most.
    """
    usable = learning.warning_training_rows(_canonical(spark, tables_dir))
    path = tables.fresh_dir(spark, "warning-rows")
    usable.write.option("maxRecordsPerFile", rows_per_task).parquet(path)
    model = learning.train_warning_model(tables.read_by_file(spark, path, usable.schema))
    model.write().overwrite().save(f"{_out(spark, out_dir, 'warning-model')}/model")
    return learning.score_warnings(model, spark.read.schema(usable.schema).parquet(path))


def metric_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sample anomaly score from the joint readings."""
    return learning.anomaly_scores(_canonical(spark, tables_dir))


def telemetry_object_store_io(spark: SparkSession, tables_dir: str, out_uri: str | None = None) -> DataFrame:
    """Read raw telemetry by URI and write the three marts to a URI.

    Any Hadoop file system works (``s3a://bucket/raw``, ``hdfs://...``);
    object-store credentials and endpoints come from the session's
    ``spark.hadoop.fs.*`` settings.  Returns each mart's URI and row count.
    """
    paths = write_marts(tables.read_raw(spark, _raw_path(tables_dir)), _out(spark, out_uri, "object-store"))
    counts = [
        spark.read.parquet(uri).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), F.lit(uri).alias("uri"), "rows")
        for name, uri in paths.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def battery_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily battery voltage statistics, sag samples and WARNING share per satellite."""
    return series.battery_health_daily(_canonical(spark, tables_dir))


def ground_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, files and satellites heard per ground station and UTC day, from the JSON landing."""
    lines = tables.read_lines(spark, tables.table_path(tables_dir, tables.LINES_TABLE))
    return json_lines.station_coverage_daily(json_lines.parse_valid_lines(json_lines.tag_lines(lines)))
