"""Canonical telemetry and row-level views of raw telemetry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satpulse.functions.schema import METRIC_FIELDS
from satpulse.functions.timecols import parse_sample_time


def to_canonical(raw: DataFrame) -> DataFrame:
    """Parse each raw row's sample time into ``ts``; nothing is dropped or changed.

    ``satellite_id``, ``metrics`` and ``status`` are copied exactly as sent.
    Unparseable or missing times give a NULL ``ts``.
    """
    return raw.select(
        "satellite_id",
        parse_sample_time(F.col("timestamp")).alias("ts"),
        "metrics",
        "status",
    )


def readings(prefix: str = "metrics") -> list[Column]:
    """The five readings as top-level columns named after their leaves."""
    return [F.col(f"{prefix}.{name}").alias(name) for name in METRIC_FIELDS]


def flatten(raw: DataFrame) -> DataFrame:
    """One row per raw row with the nested readings lifted to top-level columns."""
    return raw.select("satellite_id", "timestamp", *readings(), "status")


def preview(canonical: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest samples in a fully defined order, flattened and ranked.

    Order: ts, satellite_id, the five readings, status; each ascending with
    NULL first (and NaN last, as Spark orders doubles).
    """
    flat = canonical.where(F.col("ts").isNotNull()).select(
        "satellite_id", "ts", *readings(), "status"
    )
    order = [F.col(c).asc_nulls_first() for c in ["ts", "satellite_id", *METRIC_FIELDS, "status"]]
    # A global top-n: each partition keeps its own n first rows before the single merge.
    top = flat.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "satellite_id", "ts", *METRIC_FIELDS, "status")


def dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (NULL equals NULL, NaN equals NaN)."""
    return raw.dropDuplicates()
