"""Jobs that compare the Parquet landing of telemetry with the JSON-lines landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satpulse.functions.schema import METRIC_FIELDS
from satpulse.functions.timecols import seconds_between
from satpulse.operators import landings
from satpulse.operators.canonical import to_canonical
from satpulse.sources import json_lines, tables


def _parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_canonical(tables.read_raw(spark, tables.table_path(tables_dir, tables.RAW_TABLE)))


def _tagged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_lines.tag_lines(tables.read_lines(spark, tables.table_path(tables_dir, tables.LINES_TABLE)))


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples found in both landings, in only one, or with conflicting readings, per satellite and day."""
    from_json = json_lines.convert_valid_lines(_tagged_lines(spark, tables_dir))
    compared = landings.reconcile(_parquet(spark, tables_dir), from_json)
    return compared.withColumnsRenamed({"only_first": "only_parquet", "only_second": "only_json"})


def nearest_landing_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each JSON-landed sample with the satellite's Parquet sample nearest in time."""
    lines = json_lines.parse_valid_lines(_tagged_lines(spark, tables_dir)).select("source_file", "line_no", "satellite_id", "ts")
    lines = tables.materialize(lines, "json-samples")
    samples = tables.materialize(landings.distinct_samples(_parquet(spark, tables_dir)), "parquet-samples")
    placed = F.col("satellite_id").isNotNull() & F.col("ts").isNotNull()
    found = landings.nearest_samples(lines.where(placed), samples)
    rows = found.unionByName(lines.where(~placed), allowMissingColumns=True)
    return rows.select(
        "source_file", "line_no", "satellite_id", "ts",
        F.col("nearest.ts").alias("nearest_ts"),
        seconds_between(F.col("nearest.ts"), F.col("ts")).alias("seconds_apart"),
        *[F.col(f"nearest.{name}").alias(name) for name in (*METRIC_FIELDS, "status")],
    )
