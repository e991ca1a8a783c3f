"""Approximate fleet statistics with bounded error and exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satpulse.functions.timecols import HOUR_SECONDS, floor_to, utc_date

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def speed_quantiles(canonical: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """5th, 50th and 95th speed percentiles per satellite and UTC day, exact counts.

    Each percentile is a speed from the group whose rank is within
    ``n / accuracy`` of the exact rank; sketches merge map-side.
    """
    speed = F.col("metrics.speed_km_s")
    usable = canonical.where(F.col("ts").isNotNull() & speed.isNotNull() & ~F.isnan(speed)).select(
        "satellite_id", utc_date(F.col("ts")).alias("day"), speed.alias("speed")
    )
    grouped = usable.groupBy("satellite_id", "day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("speed", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return grouped.select(
        "satellite_id",
        "day",
        "samples",
        F.col("q")[0].alias("p05"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"),
    )


def active_satellites_hourly(canonical: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct reporting satellites per UTC hour, with the exact row count."""
    return (
        canonical.where(F.col("ts").isNotNull())
        .select("satellite_id", floor_to(F.col("ts"), HOUR_SECONDS).alias("hour"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("satellite_id", rsd).cast("double").alias("satellites_est"),
        )
    )
