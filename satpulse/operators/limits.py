"""What alert rules would report at other limits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satpulse.functions.timecols import floor_to
from satpulse.operators.marts import HOUR, QUARTER_HOUR, with_grad
from satpulse.sources import tables


def _steps(first: str, last: str, step: str) -> list[Decimal]:
    n = int((Decimal(last) - Decimal(first)) / Decimal(step))
    return [Decimal(first) + i * Decimal(step) for i in range(n + 1)]


#: Limits of each rule, from the one that fires most often to the one that fires least.
LIMITS = {
    "high_temperature": _steps("50", "70", "1"),
    "rapid_temperature_change": _steps("3", "12", "1"),
    "speed_too_low": _steps("7.5", "7.0", "-0.1"),
    "speed_too_high": _steps("7.8", "8.3", "0.1"),
}
COUNTS = ["buckets", "samples", "warnings"]


def _level(rule: str, value: Column, limits: dict[str, list[Decimal]]) -> Column:
    """The rule with the number of its limits at which ``value`` fires; NULL never does."""
    fires = [(value < float(x)) if rule == "speed_too_low" else (value > float(x)) for x in limits[rule]]
    level = sum((F.coalesce(x.cast("int"), F.lit(0)) for x in fires), F.lit(0))
    return F.struct(F.lit(rule).alias("rule"), level.alias("level"))


def limit_report(canonical: DataFrame, limits: dict[str, list[Decimal]] = LIMITS) -> DataFrame:
    """One row per rule and limit: the mart ``buckets`` that would fire, their ``satellites``, raw
    ``samples`` and samples flagged WARNING, and the same counts for all other buckets.

    A bucket that fires at a limit fires at every easier one.  So each bucket is counted once, by
    the number of limits that it breaks, and the limits are told apart only in these few counts.
    """
    flat = canonical.where(F.col("ts").isNotNull()).select(
        "satellite_id", "ts", F.col("metrics.speed_km_s").alias("speed"), F.col("metrics.temperature_c").alias("v"), "status"
    )
    quarters = flat.groupBy("satellite_id", floor_to(F.col("ts"), QUARTER_HOUR).alias("start")).agg(
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.min(F.struct("ts", "v")).alias("first"),
        F.count("*").alias("samples"),
        F.count_if(F.col("status") == "WARNING").alias("warnings"),
    )
    quarters = tables.materialize(quarters, "quarter-hours")
    hours = quarters.groupBy("satellite_id", floor_to(F.col("start"), HOUR).alias("interval_60_min")).agg(
        F.min("first").alias("first"), F.sum("samples").alias("samples"), F.sum("warnings").alias("warnings")
    )
    hours = with_grad(hours.select("*", F.col("first.v").alias("temperature_c")))

    def levels(mart: DataFrame, **values: Column) -> DataFrame:
        found = F.inline(F.array(*[_level(rule, value, limits) for rule, value in values.items()]))
        return mart.select("satellite_id", "samples", "warnings", found)

    buckets = levels(
        hours, high_temperature=F.col("temperature_c"), rapid_temperature_change=F.abs("grad")
    ).unionByName(levels(quarters, speed_too_low=F.col("min_speed"), speed_too_high=F.col("max_speed")))
    counted = buckets.groupBy("rule", "satellite_id", "level").agg(
        F.count("*").alias("buckets"), F.sum("samples").alias("samples"), F.sum("warnings").alias("warnings")
    )
    steps = canonical.sparkSession.createDataFrame(
        [(rule, i, x) for rule, all_limits in limits.items() for i, x in enumerate(all_limits)],
        "rule string, place int, alert_limit decimal(4,1)",
    )
    fires = F.col("level") > F.col("place")
    by_satellite = counted.join(F.broadcast(steps), "rule").groupBy("rule", "place", "satellite_id").agg(
        F.max(fires.cast("int")).alias("satellites"),
        *[F.sum(F.when(fires, F.col(x))).alias(x) for x in COUNTS],
        *[F.sum(F.when(~fires, F.col(x))).alias(f"other_{x}") for x in COUNTS[1:]],
    )
    names = ["buckets", "satellites", "samples", "warnings", "other_samples", "other_warnings"]
    totals = by_satellite.groupBy("rule", "place").agg(*[F.sum(x).alias(x) for x in names])
    full = steps.join(totals, ["rule", "place"], "left")
    return full.select("rule", "alert_limit", *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in names])
