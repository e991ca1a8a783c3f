"""What a satellite reported around the buckets that violated an alert rule."""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satpulse.functions.timecols import floor_to
from satpulse.operators.marts import HOUR, QUARTER_HOUR


def time_cells(canonical: DataFrame, seconds: int) -> DataFrame:
    """Mergeable counts, sums and minima of battery, sunlight, altitude and WARNING flags per
    satellite and cell of ``seconds``."""
    rows = canonical.where(F.col("ts").isNotNull()).select(
        "satellite_id",
        floor_to(F.col("ts"), seconds).alias("cell"),
        "status",
        *[F.col(f"metrics.{name}").alias(name) for name in ("battery_voltage", "solar_flux", "altitude_km")],
    )
    return rows.groupBy("satellite_id", "cell").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("status") == "WARNING").alias("warnings"),
        F.min("battery_voltage").alias("min_battery"),
        F.sum("solar_flux").alias("flux_sum"),
        F.count("solar_flux").alias("flux_n"),
        F.sum("altitude_km").alias("altitude_sum"),
        F.count("altitude_km").alias("altitude_n"),
    )


def violation_context(violations: DataFrame, canonical: DataFrame, lookback_seconds: int = HOUR) -> DataFrame:
    """Each violating bucket with a summary of the satellite's raw rows from ``lookback`` before its
    start up to its end.

    The windows of neighbouring buckets overlap, so raw rows are first
    summed into time cells that every window is made of, and a window looks
    up its few cells by satellite and time.  Raw rows are aggregated once,
    before any shuffle, whatever the number of violations or the share of
    one satellite.  ``violations`` are those of ``rules.rule_violations``; a
    NULL satellite id is one satellite.
    """
    step = gcd(lookback_seconds, QUARTER_HOUR)
    cells = time_cells(canonical, step).withColumnRenamed("satellite_id", "heard")
    bucket = F.when(F.col("rule") == "speed_out_of_band", QUARTER_HOUR).otherwise(HOUR)
    first = F.unix_seconds("bucket_start") - lookback_seconds
    last = F.unix_seconds("bucket_start") + bucket - step
    windows = violations.withColumn("at", F.explode(F.sequence(first, last, F.lit(step).cast("long"))))
    same = F.col("satellite_id").eqNullSafe(F.col("heard")) & (F.timestamp_seconds("at") == F.col("cell"))
    return windows.join(cells, same).groupBy("rule", "satellite_id", "bucket_start", "value").agg(
        F.sum("samples").alias("samples"),
        F.sum("warnings").alias("warnings"),
        F.min("min_battery").alias("min_battery"),
        F.try_divide(F.sum("flux_sum"), F.sum("flux_n")).alias("avg_solar_flux"),
        F.try_divide(F.sum("altitude_sum"), F.sum("altitude_n")).alias("avg_altitude"),
    )
