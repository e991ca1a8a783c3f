"""Read-only queries over raw telemetry that write nothing.

Each takes the session and the folder of input tables and returns a
DataFrame; the operators live in :mod:`satpulse.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from satpulse.operators import canonical as canon
from satpulse.sources import tables


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_raw(spark, tables.table_path(tables_dir, tables.RAW_TABLE))


def telemetry_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with the five nested readings as top-level columns."""
    return canon.flatten(_raw(spark, tables_dir))


def telemetry_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five earliest samples by parsed time, in a fully defined order."""
    return canon.preview(canon.to_canonical(_raw(spark, tables_dir)))
