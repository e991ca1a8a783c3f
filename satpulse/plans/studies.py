"""Jobs for studying the fleet: comparable series, and the effect of other alert limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from satpulse.operators import grid, limits, peers
from satpulse.operators.canonical import to_canonical
from satpulse.sources import tables


def _canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_canonical(tables.read_raw(spark, tables.table_path(tables_dir, tables.RAW_TABLE)))


def telemetry_resample(spark: SparkSession, tables_dir: str, max_gap: int = 300) -> DataFrame:
    """All satellites' readings on one-minute steps, so that they can be plotted and compared."""
    return grid.on_minutes(_canonical(spark, tables_dir), max_gap)


def alert_limit_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many buckets fire at each of many limits, and how well they agree with WARNING flags."""
    return limits.limit_report(_canonical(spark, tables_dir))


def similar_satellites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each satellite, the three whose temperatures move most like its own."""
    return peers.similar_series(_canonical(spark, tables_dir))
