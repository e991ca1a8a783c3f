"""How far the stored marts lag behind raw telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satpulse.functions.timecols import HOUR_SECONDS, bucket_label, floor_to, label_start, seconds_between
from satpulse.operators.marts import QUARTER_HOUR


def mart_freshness(temperature: DataFrame, speed: DataFrame, canonical: DataFrame) -> DataFrame:
    """Each satellite's newest stored hour and speed bucket against its newest sample.

    Satellites of any of the three inputs have a row.  Each input is reduced to a row per
    satellite before they meet.  Labels that are no quarter-hour label are ignored.
    """
    start = floor_to(label_start(F.col("interval")), QUARTER_HOUR)
    buckets = speed.select("satellite_id", F.when(bucket_label(start, QUARTER_HOUR) == F.col("interval"), start).alias("start"))
    newest = [
        temperature.groupBy("satellite_id").agg(F.max("interval_60_min").alias("latest_hour")),
        buckets.groupBy("satellite_id").agg(F.max("start").alias("latest_bucket")),
        canonical.groupBy("satellite_id").agg(F.max("ts").alias("latest_sample")),
    ]
    hours, quarters, samples = newest
    both = hours.unionByName(quarters, allowMissingColumns=True).unionByName(samples, allowMissingColumns=True)
    latest = both.groupBy("satellite_id").agg(
        *[F.max(c).alias(c) for c in ("latest_hour", "latest_bucket", "latest_sample")]
    )
    sample = F.col("latest_sample")
    return latest.withColumns({
        "temperature_hours_behind": seconds_between(floor_to(sample, HOUR_SECONDS), F.col("latest_hour")) / 3600,
        "speed_minutes_behind": seconds_between(floor_to(sample, QUARTER_HOUR), F.col("latest_bucket")) / 60,
    })
