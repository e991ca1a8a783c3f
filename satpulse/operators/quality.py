"""Data-quality views of raw telemetry: counts and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satpulse.functions.schema import METRIC_FIELDS
from satpulse.functions.timecols import parse_sample_time
from satpulse.operators.canonical import to_canonical


def _missing_reading() -> Column:
    """Metrics present but at least one reading NULL or NaN."""
    missing = None
    for name in METRIC_FIELDS:
        c = F.col(f"metrics.{name}")
        one = c.isNull() | F.isnan(c)
        missing = one if missing is None else missing | one
    return F.col("metrics").isNotNull() & missing


def quality_report(raw: DataFrame) -> DataFrame:
    """Per-satellite counts of rows, exact repeats, unusable times and missing values.

    Rows are first grouped by every column (NULL equals NULL, NaN equals
    NaN), so each distinct row carries its copy count; repeats are copies
    beyond the first.  The flags depend only on the row's own values, so
    they are computed once per distinct row.  Both steps are hash
    aggregates: a satellite holding a large share of the rows is combined
    map-side before any shuffle.
    """
    distinct_rows = raw.groupBy("satellite_id", "timestamp", "metrics", "status").agg(
        F.count(F.lit(1)).alias("copies")
    )
    n = F.col("copies")

    def weighted(flag: Column) -> Column:
        return F.sum(F.when(flag, n).otherwise(F.lit(0)))

    return distinct_rows.groupBy("satellite_id").agg(
        F.sum(n).alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeat_rows"),
        weighted(parse_sample_time(F.col("timestamp")).isNull()).alias("bad_timestamp"),
        weighted(F.col("metrics").isNull()).alias("null_metrics"),
        weighted(_missing_reading()).alias("null_readings"),
        weighted(F.col("status").isNull()).alias("null_status"),
    )


def quarantine_reason(satellite_id: Column, ts: Column, metrics: Column) -> Column:
    """First reason a row cannot be keyed or placed in time; NULL for a clean row."""
    return (
        F.when(satellite_id.isNull() | (F.regexp_replace(satellite_id, r"\s", "") == ""), "missing_satellite")
        .when(ts.isNull(), "bad_timestamp")
        .when(metrics.isNull(), "missing_metrics")
    )


def tag_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows as sent plus ``reason`` (NULL when the row is clean)."""
    ts = parse_sample_time(F.col("timestamp"))
    return raw.select("*", quarantine_reason(F.col("satellite_id"), ts, F.col("metrics")).alias("reason"))


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull())


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Canonical telemetry of the rows that passed validation."""
    return to_canonical(tagged.where(F.col("reason").isNull()).drop("reason"))
