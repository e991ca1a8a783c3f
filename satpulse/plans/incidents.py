"""Incident jobs: alert rules over marts that are formed from all raw telemetry.

Each job takes the session and the folder of input tables and returns a
DataFrame.  The quarter-hour state that the marts derive from is stored once
under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from satpulse.operators import context, marts, rules
from satpulse.operators.canonical import to_canonical
from satpulse.sources import tables


def _canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_canonical(tables.read_raw(spark, tables.table_path(tables_dir, tables.RAW_TABLE)))


def _fresh_marts(canonical: DataFrame) -> tuple[DataFrame, DataFrame]:
    state = tables.materialize(marts.quarter_hour_state(canonical), "quarter-state")
    return marts.temperature_mart_from_state(state), marts.speed_mart_from_state(state)


def anomaly_episodes(spark: SparkSession, tables_dir: str, limits: rules.Limits = rules.Limits()) -> DataFrame:
    """Incident history: consecutive violating buckets as one episode, with extremes and recovery."""
    return rules.episodes(*_fresh_marts(_canonical(spark, tables_dir)), limits)


def violation_context(spark: SparkSession, tables_dir: str, lookback_seconds: int = marts.HOUR) -> DataFrame:
    """Battery, sunlight, altitude and WARNING flags from an hour before each violating bucket to its end."""
    canonical = _canonical(spark, tables_dir)
    return context.violation_context(rules.rule_violations(*_fresh_marts(canonical)), canonical, lookback_seconds)
