"""Batch jobs: mart refreshes, rule evaluation, alerting and the full refresh.

Each job takes the session and the folder holding the input tables, writes
its outputs under ``out_dir`` (a fresh folder under the session's shared
checkpoint folder when not given) and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satpulse.operators import alerts, marts, rules
from satpulse.operators.canonical import to_canonical
from satpulse.sources import tables


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else tables.fresh_dir(spark, name)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_raw(spark, tables.table_path(tables_dir, tables.RAW_TABLE))


def _stored_marts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    temperature = tables.read_temperature_mart(spark, tables.table_path(tables_dir, tables.TEMPERATURE_TABLE))
    speed = tables.read_speed_mart(spark, tables.table_path(tables_dir, tables.SPEED_TABLE))
    return temperature, speed


def write_marts(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Compute the three marts from raw telemetry and overwrite them under ``out_dir``.

    Raw telemetry is scanned and parsed once, into the quarter-hour state
    that every mart derives from; the state is written once as a Parquet
    table under the shared folder, so the three mart writes read only the
    state columns they need and never rescan the raw table.
    """
    state = tables.materialize(marts.quarter_hour_state(to_canonical(raw)), "quarter-state")
    paths = {name: f"{out_dir}/{name}_mart" for name in ("altitude", "speed", "temperature")}
    tables.overwrite(marts.altitude_mart_from_state(state), paths["altitude"])
    tables.overwrite(marts.speed_mart_from_state(state), paths["speed"])
    tables.overwrite(marts.temperature_mart_from_state(state), paths["temperature"])
    return paths


def altitude_mart_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the per-satellite altitude mart from all raw telemetry."""
    path = f"{_out(spark, out_dir, 'altitude')}/altitude_mart"
    tables.overwrite(marts.altitude_mart(_raw(spark, tables_dir)), path)
    return tables.read_altitude_mart(spark, path)


def speed_mart_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the 15-minute speed mart from all raw telemetry."""
    path = f"{_out(spark, out_dir, 'speed')}/speed_mart"
    tables.overwrite(marts.speed_mart(to_canonical(_raw(spark, tables_dir))), path)
    return tables.read_speed_mart(spark, path)


def temperature_mart_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the hourly temperature mart from all raw telemetry."""
    path = f"{_out(spark, out_dir, 'temperature')}/temperature_mart"
    tables.overwrite(marts.temperature_mart(to_canonical(_raw(spark, tables_dir))), path)
    return tables.read_temperature_mart(spark, path)


def telemetry_marts_calculation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh all three marts in one run and report the rows each now holds."""
    paths = write_marts(_raw(spark, tables_dir), _out(spark, out_dir, "marts"))
    stored = {
        "altitude": tables.read_altitude_mart(spark, paths["altitude"]),
        "speed": tables.read_speed_mart(spark, paths["speed"]),
        "temperature": tables.read_temperature_mart(spark, paths["temperature"]),
    }
    # Counted one by one, so that an empty mart reports 0.
    counts = [
        mart.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), "rows") for name, mart in stored.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def anomaly_detection(spark: SparkSession, tables_dir: str, limits: rules.Limits = rules.Limits()) -> DataFrame:
    """Latest violating bucket per rule and satellite on the stored marts."""
    temperature, speed = _stored_marts(spark, tables_dir)
    return rules.anomaly_report(temperature, speed, limits)


def anomaly_report_documented_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored-mart rules with the documented limits (change > 5, speed > 7.9)."""
    return anomaly_detection(spark, tables_dir, rules.DOCUMENTED_LIMITS)


def high_temperature(spark: SparkSession, tables_dir: str, limit: float = 55.0) -> DataFrame:
    """Latest stored hour per satellite whose temperature exceeds the limit (55)."""
    temperature, _ = _stored_marts(spark, tables_dir)
    return rules.high_temperature(temperature, limit)


def rapid_temperature_change(spark: SparkSession, tables_dir: str, limit: float = 6.0) -> DataFrame:
    """Latest stored hour per satellite whose hour-to-hour change exceeds the limit (6) in magnitude."""
    temperature, _ = _stored_marts(spark, tables_dir)
    return rules.rapid_temperature_change(temperature, limit)


def speed_out_of_band(spark: SparkSession, tables_dir: str, low: float = 7.4, high: float = 8.0) -> DataFrame:
    """Latest stored 15-minute bucket per satellite whose speed range leaves the band 7.4-8.0."""
    _, speed = _stored_marts(spark, tables_dir)
    return rules.speed_out_of_band(speed, low, high)


def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violating bucket of the three rules on the stored marts."""
    temperature, speed = _stored_marts(spark, tables_dir)
    return rules.rule_violations(temperature, speed)


def violation_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violating buckets per rule, satellite and UTC day, for trend dashboards."""
    temperature, speed = _stored_marts(spark, tables_dir)
    return rules.violation_counts_daily(rules.rule_violations(temperature, speed))


def publish_alerts(report: DataFrame, outbox: str) -> DataFrame:
    """Render alert messages from a report and append them to the outbox table.

    The report is small (one row per rule and satellite) and is read more
    than once, so it is checkpointed.  A rule has a message exactly when it
    has report rows, so nothing is written when the report is empty; write
    errors propagate.
    """
    tables.shared_dir(report.sparkSession)
    fired = report.checkpoint()
    messages = alerts.alert_messages(fired)
    if not fired.isEmpty():
        tables.append(messages, outbox)
    return messages


def anomaly_alerting(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert messages for the rules fired on the stored marts, appended to an outbox."""
    outbox = f"{_out(spark, out_dir, 'alerts')}/outbox"
    return publish_alerts(anomaly_detection(spark, tables_dir), outbox)


def run_refresh(
    spark: SparkSession,
    raw_path: str,
    out_dir: str,
    limits: rules.Limits = rules.Limits(),
) -> DataFrame:
    """End-to-end refresh: raw telemetry to three marts, rules on the fresh marts, alerts.

    Marts are overwritten under ``out_dir``; messages are appended to
    ``out_dir/outbox``.  Rerunning on the same input writes identical marts
    and the same messages.
    """
    paths = write_marts(tables.read_raw(spark, raw_path), out_dir.rstrip("/"))
    temperature = tables.read_temperature_mart(spark, paths["temperature"])
    speed = tables.read_speed_mart(spark, paths["speed"])
    report = rules.anomaly_report(temperature, speed, limits)
    return publish_alerts(report, f"{out_dir.rstrip('/')}/outbox")


def full_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end refresh of the folder's raw telemetry: marts, rules, alert messages in the outbox."""
    return run_refresh(spark, tables.table_path(tables_dir, tables.RAW_TABLE), _out(spark, out_dir, "refresh"))
