"""Ingest jobs: canonical loads from Parquet and JSON lines, validation,
de-duplication, date-partitioned landing and JSON export.

Each job takes the session and the folder of input tables, writes under
``out_dir`` (a fresh folder under the shared checkpoint folder when not
given) and returns its result read back from what it wrote.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satpulse.functions import schema
from satpulse.operators import canonical as canon
from satpulse.operators import quality
from satpulse.sources import json_lines, landing, tables


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else tables.fresh_dir(spark, name)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_raw(spark, tables.table_path(tables_dir, tables.RAW_TABLE))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_lines(spark, tables.table_path(tables_dir, tables.LINES_TABLE))


def raw_telemetry_load_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw telemetry once into the canonical table; every row is kept."""
    path = f"{_out(spark, out_dir, 'canonical')}/telemetry"
    tables.overwrite(canon.to_canonical(_raw(spark, tables_dir)), path)
    return tables.read_canonical(spark, path)


def telemetry_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-satellite counts of repeats, bad times and missing values."""
    return quality.quality_report(_raw(spark, tables_dir))


def telemetry_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean canonical rows and the quarantined rows; return the quarantine."""
    base = _out(spark, out_dir, "quarantine")
    tagged = quality.tag_quarantine(_raw(spark, tables_dir))
    tables.overwrite(quality.clean_rows(tagged), f"{base}/clean")
    tables.overwrite(quality.rejected_rows(tagged), f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def telemetry_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw telemetry with exact repeats removed."""
    path = f"{_out(spark, out_dir, 'dedup')}/telemetry_raw"
    tables.overwrite(canon.dedup(_raw(spark, tables_dir)), path)
    return tables.read_raw(spark, path)


def raw_telemetry_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land canonical telemetry partitioned by UTC date; rows landed per date."""
    path = f"{_out(spark, out_dir, 'landing')}/telemetry"
    landing.land_by_date(canon.to_canonical(_raw(spark, tables_dir)), path)
    return landing.read_landed(spark, path).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


def telemetry_json_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export canonical telemetry as JSON lines and read it back."""
    path = f"{_out(spark, out_dir, 'export')}/telemetry_json"
    landing.export_json(canon.to_canonical(_raw(spark, tables_dir)), path)
    return landing.read_json_export(spark, path)


def _load_lines(spark: SparkSession, tables_dir: str, base: str) -> tuple[str, str]:
    """Validate and parse each landed line once, then write both outputs from it.

    The tagged lines are persisted, not checkpointed: a lost executor's
    blocks are recomputed from the landing.  Only rejected lines keep their text.
    """
    tagged = json_lines.tag_lines(_lines(spark, tables_dir))
    tagged = tagged.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    canonical_path, rejects_path = f"{base}/telemetry", f"{base}/rejects"
    try:
        tables.overwrite(json_lines.parse_valid_lines(tagged), canonical_path)
        tables.overwrite(json_lines.rejected_lines(tagged), rejects_path)
    finally:
        tagged.unpersist()
    return canonical_path, rejects_path


def raw_telemetry_load_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert each valid landed line once into canonical telemetry; quarantine the rest."""
    canonical_path, _ = _load_lines(spark, tables_dir, _out(spark, out_dir, "json-load"))
    return spark.read.parquet(canonical_path)


def telemetry_lines_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines that are empty or not one JSON object, with the reason."""
    path = f"{_out(spark, out_dir, 'line-rejects')}/rejects"
    tables.overwrite(json_lines.rejected_lines(json_lines.tag_lines(_lines(spark, tables_dir))), path)
    return spark.read.parquet(path)


def telemetry_union_landings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Canonical telemetry from both landings, without exact repeats."""
    from_parquet = canon.to_canonical(_raw(spark, tables_dir))
    tagged = json_lines.tag_lines(_lines(spark, tables_dir))
    from_json = json_lines.convert_valid_lines(tagged).select(*schema.CANONICAL.fieldNames())
    combined = from_parquet.unionByName(from_json).dropDuplicates()
    path = f"{_out(spark, out_dir, 'union')}/telemetry"
    tables.overwrite(combined, path)
    return tables.read_canonical(spark, path)
