"""Readings on a common one-minute grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satpulse.functions.schema import METRIC_FIELDS
from satpulse.functions.timecols import HOUR_SECONDS, floor_to, plus_seconds

_MINUTE = 60_000_000


def _mean_of_distinct(value: Column) -> Column:
    values = F.array_sort(F.collect_set(F.when(~F.isnan(value), value + F.lit(0.0))))  # -0.0 becomes 0.0
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.nullif(F.size(values), F.lit(0))


def _whole_minute(micros: Column) -> Column:
    return micros - F.pmod(micros, F.lit(_MINUTE))


def _value_at(minute: Column, name: str) -> Column:
    """The reading at ``minute``, which lies after the previous value and not after this one."""
    value, before = F.col(name), F.col(f"before.{name}")
    at, start = F.col("at"), before["at"]
    between = before["value"] + (value - before["value"]) * ((minute - start) / (at - start))
    inside = F.least(F.greatest(between, F.least(before["value"], value)), F.greatest(before["value"], value))
    return F.when(minute == at, value).when(minute > start, inside)


def on_minutes(canonical: DataFrame, max_gap: int = 300) -> DataFrame:
    """Each satellite's five readings at whole UTC minutes.

    A reading is taken as it is at a whole minute, else interpolated between the values before and
    after it if these are at most ``max_gap`` seconds apart, else NULL.  Minutes without any reading
    have no row.  NULL and NaN readings are absent; the mean of distinct values stands for several
    at one instant.  Rows without a satellite or time are left out.

    Satellites are cut into hours, and the last samples of an hour are handed to the next one too,
    so that no task sorts a satellite's whole history.
    """
    cell = max(HOUR_SECONDS, max_gap)
    rows = canonical.where(F.col("ts").isNotNull() & F.col("satellite_id").isNotNull())
    leaves = rows.select("satellite_id", "ts", *[F.col(f"metrics.{x}").alias(x) for x in METRIC_FIELDS])
    samples = leaves.groupBy("satellite_id", "ts").agg(*[_mean_of_distinct(F.col(x)).alias(x) for x in METRIC_FIELDS])
    own = floor_to(F.col("ts"), cell)
    cells = F.array_distinct(F.array(own, floor_to(plus_seconds(F.col("ts"), max_gap), cell)))
    dealt = samples.select("*", F.unix_micros("ts").alias("at"), own.alias("own"), F.explode(cells).alias("cell"))

    earlier = Window.partitionBy("satellite_id", "cell").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str) -> Column:
        last = F.last(F.when(F.col(name).isNotNull(), F.struct("at", F.col(name).alias("value"))), ignorenulls=True)
        return last.over(earlier)

    paired = dealt.select("*", *[before(x).alias(f"_{x}") for x in METRIC_FIELDS]).where(F.col("cell") == F.col("own"))
    near = [
        F.when(F.col(x).isNotNull() & (F.col("at") - F.col(f"_{x}.at") <= max_gap * 1_000_000), F.col(f"_{x}")).alias(x)
        for x in METRIC_FIELDS
    ]
    paired = paired.select("satellite_id", "at", *METRIC_FIELDS, F.struct(*near).alias("before"))
    # Whole minutes after the earliest of the previous values, up to this sample.
    start = F.least(*[F.coalesce(F.col(f"before.{x}.at"), F.col("at") - 1) for x in METRIC_FIELDS])
    first, last = _whole_minute(start) + _MINUTE, _whole_minute(F.col("at"))
    minutes = F.when(first <= last, F.sequence(first, last, F.lit(_MINUTE).cast("long")))
    placed = paired.select("*", F.explode(minutes).alias("minute"))
    values = placed.select("satellite_id", "minute", *[_value_at(F.col("minute"), x).alias(x) for x in METRIC_FIELDS])
    # Readings that come at different times fill their minutes from different samples.
    filled = values.where(F.coalesce(*METRIC_FIELDS).isNotNull())
    merged = filled.groupBy("satellite_id", "minute").agg(*[F.max(x).alias(x) for x in METRIC_FIELDS])
    return merged.withColumn("minute", F.timestamp_micros("minute"))
