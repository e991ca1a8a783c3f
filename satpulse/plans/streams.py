"""Streaming jobs run to completion over a folder of landed tables.

Each job streams the folder's landed files (``telemetry_raw*.parquet`` or
``telemetry_lines*.parquet``), keeps its checkpoint and outputs under
``out_dir`` (a fresh folder under the shared checkpoint folder when not
given), processes everything available, and returns the stored result.
Run again with the same ``out_dir`` after more files land, and it resumes
from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from satpulse.functions import schema
from satpulse.operators import rules
from satpulse.sources import tables
from satpulse.streaming import json_ingest, replay
from satpulse.streaming import marts as stream_marts


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else tables.fresh_dir(spark, name)


def landed(tables_dir: str, table: str) -> str:
    """Glob of the landed files of one table inside a folder."""
    return f"{tables_dir.rstrip('/')}/{table}*.parquet"


def speed_mart_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the speed mart from streamed raw files; return the stored mart."""
    base = _out(spark, out_dir, "speed-stream")
    query = stream_marts.start_speed_mart_stream(
        spark, landed(tables_dir, tables.RAW_TABLE), f"{base}/speed_mart", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return stream_marts.read_stored(spark, f"{base}/speed_mart", schema.SPEED_MART)


def temperature_mart_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the hourly temperature mart from streamed raw files; return the stored mart."""
    base = _out(spark, out_dir, "temperature-stream")
    query = stream_marts.start_temperature_mart_stream(
        spark, landed(tables_dir, tables.RAW_TABLE), f"{base}/temperature_mart", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return stream_marts.read_stored(spark, f"{base}/temperature_mart", schema.TEMPERATURE_MART)


def anomaly_alerting_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rules evaluated as raw telemetry streams in; returns the final rule results."""
    base = _out(spark, out_dir, "alerting-stream")
    query = stream_marts.start_alerting_stream(
        spark, landed(tables_dir, tables.RAW_TABLE), base, f"{base}/checkpoint"
    )
    query.awaitTermination()
    none = [spark.createDataFrame([], mart) for mart in (schema.TEMPERATURE_MART, schema.SPEED_MART)]
    return stream_marts.read_stored(spark, f"{base}/rules", rules.anomaly_report(*none).schema)


def json_ingest_stream_restart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream landed JSON lines into canonical telemetry; returns the canonical table."""
    base = _out(spark, out_dir, "json-stream")
    for query in json_ingest.start_json_ingest(
        spark, landed(tables_dir, tables.LINES_TABLE), f"{base}/telemetry", f"{base}/rejects", f"{base}/checkpoint"
    ):
        query.awaitTermination()
    return spark.read.parquet(f"{base}/telemetry")


def speed_stats_watermark_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finalized 15-minute speed statistics under a one-hour watermark."""
    base = _out(spark, out_dir, "watermark-stream")
    query = stream_marts.start_watermarked_speed_stream(
        spark, landed(tables_dir, tables.RAW_TABLE), f"{base}/speed_final", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/speed_final")


def watermark_drop_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows that came too late for the streamed speed statistics, per satellite and day; kept for replay."""
    base = _out(spark, out_dir, "replay-stream")
    query = replay.start_replayable_stream(spark, landed(tables_dir, tables.RAW_TABLE), base, f"{base}/checkpoint")
    query.awaitTermination()
    return replay.drop_report(spark.read.parquet(f"{base}/counted"), tables.read_canonical(spark, f"{base}/replay"))
