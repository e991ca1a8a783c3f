"""The three telemetry marts and their incremental upserts.

* altitude mart: per satellite over all history (every raw row counts);
* speed mart: per satellite and half-open 15-minute UTC bucket;
* temperature mart: per satellite and UTC hour, the hour's first reading
  and its rounded change from the satellite's previous hourly row.

Satellite ids are grouped exactly as sent; a NULL id is one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satpulse.functions.timecols import bucket_label, floor_to

QUARTER_HOUR = 15 * 60
HOUR = 60 * 60

SPEED_COLUMNS = ["satellite_id", "interval", "avg_speed", "max_speed", "min_speed"]
TEMPERATURE_COLUMNS = ["satellite_id", "interval_60_min", "temperature_c", "grad"]


def altitude_mart(raw: DataFrame) -> DataFrame:
    """Mean, max and min altitude and row count per satellite.

    Takes raw or canonical telemetry: rows with bad times still count.
    A plain hash aggregate, so a hot satellite is combined map-side.
    """
    rows = raw.select("satellite_id", F.col("metrics.altitude_km").alias("alt"))
    return rows.groupBy("satellite_id").agg(
        F.avg("alt").alias("mean_altitude"),
        F.max("alt").alias("max_altitude"),
        F.min("alt").alias("min_altitude"),
        F.count(F.lit(1)).alias("records"),
    )


def speed_buckets(canonical: DataFrame, seconds: int = QUARTER_HOUR) -> DataFrame:
    """Speed statistics per satellite and bucket start (rows without ts left out)."""
    rows = canonical.where(F.col("ts").isNotNull()).select(
        "satellite_id",
        floor_to(F.col("ts"), seconds).alias("bucket_start"),
        F.col("metrics.speed_km_s").alias("speed"),
    )
    return rows.groupBy("satellite_id", "bucket_start").agg(
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.min("speed").alias("min_speed"),
    )


def label_speed_buckets(buckets: DataFrame, seconds: int = QUARTER_HOUR) -> DataFrame:
    return buckets.select(
        "satellite_id",
        bucket_label(F.col("bucket_start"), seconds).alias("interval"),
        "avg_speed",
        "max_speed",
        "min_speed",
    )


def speed_mart(canonical: DataFrame, seconds: int = QUARTER_HOUR) -> DataFrame:
    """Avg, max and min speed per satellite and 15-minute bucket, labelled ``start:end``."""
    return label_speed_buckets(speed_buckets(canonical, seconds), seconds)


def first_reading_per_hour(canonical: DataFrame, value: str = "temperature_c") -> DataFrame:
    """Each satellite-hour's earliest reading of ``metrics.<value>``, even if NULL.

    Among rows tied on the earliest ts, the lowest value wins, NULL first and
    NaN last: exactly the order Spark gives ``min`` over a struct.
    """
    leaves = canonical.where(F.col("ts").isNotNull()).select(
        "satellite_id", "ts", F.col(f"metrics.{value}").alias("v")
    )
    rows = leaves.select(
        "satellite_id",
        floor_to(F.col("ts"), HOUR).alias("interval_60_min"),
        F.struct("ts", "v").alias("reading"),
    )
    return (
        rows.groupBy("satellite_id", "interval_60_min")
        .agg(F.min("reading").alias("first"))
        .select("satellite_id", "interval_60_min", F.col("first.v").alias(value))
    )


def with_grad(hourly: DataFrame) -> DataFrame:
    """Add ``grad``: change from the satellite's previous hourly row, to 2 decimals.

    Hourly rows per satellite are bounded by elapsed time (8,760 a year), so
    a window per satellite stays small however many raw rows there are.
    """
    by_sat = Window.partitionBy("satellite_id").orderBy("interval_60_min")
    previous = F.lag("temperature_c").over(by_sat)
    return hourly.select("*", F.round(F.col("temperature_c") - previous, 2).alias("grad"))


def temperature_mart(canonical: DataFrame) -> DataFrame:
    """First temperature of each UTC hour and its rounded change from the previous hour."""
    return with_grad(first_reading_per_hour(canonical))


def quarter_hour_state(canonical: DataFrame) -> DataFrame:
    """One aggregate per satellite and 15-minute bucket that all three marts derive from.

    Rows without a time form a NULL bucket, which only the altitude mart
    uses.  The state holds altitude partial sums, the speed statistics and
    the bucket's first temperature reading; it is a few percent of the raw
    volume, so one scan of raw telemetry refreshes every mart.
    """
    leaves = canonical.select(
        "satellite_id",
        "ts",
        F.col("metrics.altitude_km").alias("alt"),
        F.col("metrics.speed_km_s").alias("speed"),
        F.col("metrics.temperature_c").alias("v"),
    )
    rows = leaves.select(
        "satellite_id",
        floor_to(F.col("ts"), QUARTER_HOUR).alias("bucket_start"),
        "alt",
        "speed",
        F.struct("ts", "v").alias("reading"),
    )
    return rows.groupBy("satellite_id", "bucket_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("alt").alias("altitude_sum"),
        F.count("alt").alias("altitude_n"),
        F.max("alt").alias("max_altitude"),
        F.min("alt").alias("min_altitude"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.min("speed").alias("min_speed"),
        F.min("reading").alias("first"),
    )


def altitude_mart_from_state(state: DataFrame) -> DataFrame:
    return state.groupBy("satellite_id").agg(
        F.try_divide(F.sum("altitude_sum"), F.sum("altitude_n")).alias("mean_altitude"),
        F.max("max_altitude").alias("max_altitude"),
        F.min("min_altitude").alias("min_altitude"),
        F.sum("records").alias("records"),
    )


def speed_mart_from_state(state: DataFrame) -> DataFrame:
    timed = state.where(F.col("bucket_start").isNotNull())
    return label_speed_buckets(timed.select("satellite_id", "bucket_start", "avg_speed", "max_speed", "min_speed"))


def hourly_first_from_state(state: DataFrame) -> DataFrame:
    """Each satellite-hour's first temperature: the earliest of its quarters' first readings."""
    return (
        state.where(F.col("bucket_start").isNotNull())
        .groupBy("satellite_id", floor_to(F.col("bucket_start"), HOUR).alias("interval_60_min"))
        .agg(F.min("first").alias("first"))
        .select("satellite_id", "interval_60_min", F.col("first.v").alias("temperature_c"))
    )


def temperature_mart_from_state(state: DataFrame) -> DataFrame:
    """Hourly first temperature and ``grad`` from the quarter-hour state."""
    return with_grad(hourly_first_from_state(state))


def upsert(stored: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is absent from ``fresh``, plus every fresh row.

    Both sides are tagged and unioned, and each key keeps its fresh row if it
    has one: one shuffle by key, and ``fresh`` is computed once.  Keys
    compare NULL-safely, so a NULL satellite id is replaced like any other.
    Each key holds at most one stored and one fresh row, so the per-key
    window is tiny.
    """
    tagged = stored.select(*stored.columns, F.lit(0).alias("_fresh")).unionByName(
        fresh.select(*stored.columns, F.lit(1).alias("_fresh"))
    )
    newest = Window.partitionBy(*keys).orderBy(F.col("_fresh").desc())
    return (
        tagged.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank", "_fresh")
    )


def speed_mart_upsert(stored: DataFrame, canonical: DataFrame) -> DataFrame:
    """Replace stored speed buckets by those recomputed from new telemetry."""
    return upsert_speed(stored, speed_mart(canonical))


def upsert_speed(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace stored speed buckets by fresh ones with the same satellite and label."""
    return upsert(stored.select(*SPEED_COLUMNS), fresh, ["satellite_id", "interval"])


def temperature_mart_upsert(stored: DataFrame, canonical: DataFrame) -> DataFrame:
    """Replace stored hours by new ones, then recompute every ``grad`` across the seam."""
    return upsert_hours(stored, first_reading_per_hour(canonical))


def upsert_hours(stored: DataFrame, fresh_hours: DataFrame) -> DataFrame:
    """Replace stored hours by fresh first readings, then recompute ``grad`` over the result.

    Both steps are windows over one satellite's hours, ordered by hour, so
    they share one shuffle by satellite; hours per satellite are bounded by
    elapsed time.  Within an hour the fresh row sorts first and is kept.
    """
    columns = ["satellite_id", "interval_60_min", "temperature_c"]
    tagged = stored.select(*columns, F.lit(0).alias("_fresh")).unionByName(
        fresh_hours.select(*columns, F.lit(1).alias("_fresh"))
    )
    by_sat = Window.partitionBy("satellite_id").orderBy("interval_60_min", F.col("_fresh").desc())
    same_hour = F.lag("interval_60_min").over(by_sat).eqNullSafe(F.col("interval_60_min"))
    replaced = same_hour & F.lag("_fresh").over(by_sat).isNotNull()  # a first row follows nothing
    kept = tagged.withColumn("_repeat", replaced).where(~F.col("_repeat")).select(*columns)
    return with_grad(kept)
