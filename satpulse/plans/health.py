"""Jobs on the long-term health of satellites, from all raw telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from satpulse.operators import levels, periodogram
from satpulse.operators.canonical import to_canonical
from satpulse.sources import tables


def _canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_canonical(tables.read_raw(spark, tables.table_path(tables_dir, tables.RAW_TABLE)))


def battery_change_points(spark: SparkSession, tables_dir: str, cut_cost: float = 0.2) -> DataFrame:
    """Days on which a satellite's battery voltage shifted to a new lasting level."""
    return levels.battery_levels(_canonical(spark, tables_dir), cut_cost)


def orbit_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each satellite's orbital period, from the rhythm of its solar flux."""
    return periodogram.orbit_periods(_canonical(spark, tables_dir))
