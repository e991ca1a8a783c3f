"""Per-satellite time-series views of canonical telemetry.

Raw rows are never ordered per satellite inside one window: one satellite
can carry a large share of all samples.  Row-level work is done by hash
aggregates keyed on satellite and a time cell, and windows run over those
cells, whose count per satellite is bounded by elapsed time, not volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satpulse.functions.schema import METRIC_FIELDS
from satpulse.functions.timecols import HOUR_SECONDS, floor_to, seconds_between, utc_date
from satpulse.operators import marts

def _timed() -> Column:
    return F.col("ts").isNotNull()


def _keyed() -> Column:
    return F.col("satellite_id").isNotNull()


def _leaves() -> list[Column]:
    """The five readings as top-level columns (NULL when metrics is NULL)."""
    return [F.col(f"metrics.{n}").alias(n) for n in METRIC_FIELDS]


def _time_cells(canonical: DataFrame, seconds: int, distinct_times: bool = False) -> DataFrame:
    """Per satellite and cell of ``seconds``: first and last ts and rows.

    With ``distinct_times`` also the exact number of distinct times, which
    costs a shuffle of the distinct (satellite, ts) pairs.
    """
    aggs = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("samples")]
    if distinct_times:
        aggs.append(F.count_distinct("ts").alias("distinct_times"))
    return (
        canonical.where(_timed() & _keyed())
        .select("satellite_id", "ts", floor_to(F.col("ts"), seconds).alias("cell"))
        .groupBy("satellite_id", "cell")
        .agg(*aggs)
    )


def gaps(canonical: DataFrame, min_gap_seconds: int = 15 * 60) -> DataFrame:
    """Consecutive distinct sample times of a satellite more than ``min_gap`` apart.

    Cells are ``min_gap`` wide, so two times in one cell are never a gap;
    each gap runs from the last time of a non-empty cell to the first time
    of the satellite's next non-empty cell.
    """
    cells = _time_cells(canonical, min_gap_seconds).select("satellite_id", "cell", "first_ts", "last_ts")
    by_sat = Window.partitionBy("satellite_id").orderBy("cell")
    pairs = cells.select(
        "satellite_id",
        F.lag("last_ts").over(by_sat).alias("gap_start"),
        F.col("first_ts").alias("gap_end"),
    )
    seconds = seconds_between(F.col("gap_end"), F.col("gap_start"))
    return pairs.where(seconds > F.lit(float(min_gap_seconds))).select(
        "satellite_id", "gap_start", "gap_end", (seconds / F.lit(60.0)).alias("gap_minutes")
    )


def contact_passes(canonical: DataFrame, max_silence_seconds: int = 5 * 60) -> DataFrame:
    """Group each satellite's samples into passes split by more than ``max_silence``.

    Cells are ``max_silence`` wide, so a pass never splits inside a cell;
    a new pass starts at a cell whose first time is more than
    ``max_silence`` after the previous cell's last time.
    """
    cells = _time_cells(canonical, max_silence_seconds, distinct_times=True)
    by_sat = Window.partitionBy("satellite_id").orderBy("cell")
    silence = seconds_between(F.col("first_ts"), F.lag("last_ts").over(by_sat))
    starts = cells.withColumn(
        "starts_pass", F.when(silence.isNull() | (silence > F.lit(float(max_silence_seconds))), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "pass_no", F.sum("starts_pass").over(by_sat.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("satellite_id", "pass_no").agg(
        F.min("first_ts").alias("pass_start"),
        F.max("last_ts").alias("pass_end"),
        F.sum("samples").alias("samples"),
        F.sum("distinct_times").alias("distinct_times"),
    ).drop("pass_no")


def late_rows(
    arrivals: DataFrame, allowed_seconds: int = 3600, block_rows: int = 1 << 16, blocks_per_group: int = 1 << 12
) -> DataFrame:
    """Rows more than ``allowed`` behind the newest earlier sample of their file and satellite.

    ``arrivals`` carries ``source_file`` and ``row_index`` (arrival order
    within the file) besides canonical columns.  The running maximum of
    earlier times is built in three levels so that every window is bounded
    however large one file or satellite is: a running maximum inside blocks
    of ``block_rows`` consecutive rows, a running maximum of block maxima
    inside groups of ``blocks_per_group`` blocks, and a running maximum of
    group maxima (one row per group).
    """
    stream = ["source_file", "satellite_id"]
    rows = arrivals.where(_timed() & _keyed()).select(
        "source_file", "row_index", "satellite_id", "ts", F.floor(F.col("row_index") / block_rows).alias("block")
    )
    blocks = rows.groupBy(*stream, "block").agg(F.max("ts").alias("block_max")).withColumn(
        "block_group", F.floor(F.col("block") / blocks_per_group)
    )
    groups = blocks.groupBy(*stream, "block_group").agg(F.max("block_max").alias("group_max"))
    earlier_groups = Window.partitionBy(*stream).orderBy("block_group").rowsBetween(Window.unboundedPreceding, -1)
    groups_before = groups.select(
        *stream, "block_group", F.max("group_max").over(earlier_groups).alias("before_group")
    )
    earlier_blocks = (
        Window.partitionBy(*stream, "block_group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_before = blocks.select(
        *stream, "block", "block_group", F.max("block_max").over(earlier_blocks).alias("before_in_group")
    )
    prior = blocks_before.join(groups_before, [*stream, "block_group"], "left").select(
        *stream, "block", F.greatest("before_in_group", "before_group").alias("prior_max")
    )
    in_block = Window.partitionBy(*stream, "block").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    running = rows.withColumn("block_running", F.max("ts").over(in_block))
    joined = running.join(prior, [*stream, "block"], "left")
    newest_earlier = F.greatest(F.col("prior_max"), F.col("block_running"))
    behind = seconds_between(newest_earlier, F.col("ts"))
    return joined.where(behind > F.lit(float(allowed_seconds))).select(
        "source_file", "row_index", "satellite_id", "ts", (behind / F.lit(60.0)).alias("lateness_minutes")
    )


def latest_sample(canonical: DataFrame) -> DataFrame:
    """Each satellite's most recent sample by parsed time, with its readings and status.

    One aggregate per satellite takes the smallest row by (negated time,
    readings, status): the latest time first, then the smallest readings
    with NULL first and NaN last, then status.  It combines map-side, so no
    raw rows are shuffled.  The rows at each satellite's latest time are
    then counted through a semi-join on (satellite, time); the per-satellite
    side is one row per satellite, which adaptive execution broadcasts when
    small.
    """
    timed = canonical.where(_timed())
    ordered = timed.select(
        "satellite_id",
        F.struct((-F.unix_micros(F.col("ts"))).alias("neg_ts"), *_leaves(), F.col("status")).alias("row"),
    )
    latest = ordered.groupBy("satellite_id").agg(F.min("row").alias("best")).select(
        "satellite_id",
        F.timestamp_micros(-F.col("best.neg_ts")).alias("last_ts"),
        *[F.col(f"best.{n}").alias(n) for n in METRIC_FIELDS],
        F.col("best.status").alias("status"),
    )
    keys = latest.select(F.col("satellite_id").alias("key_id"), "last_ts")
    samples = timed.select("satellite_id", "ts")
    at_last = samples.join(
        keys, samples["satellite_id"].eqNullSafe(keys["key_id"]) & (samples["ts"] == keys["last_ts"]), "left_semi"
    )
    counts = at_last.groupBy(F.col("satellite_id").alias("key_id")).agg(F.count(F.lit(1)).alias("rows_at_last"))
    joined = latest.join(counts, latest["satellite_id"].eqNullSafe(counts["key_id"]))
    return joined.select("satellite_id", "last_ts", *METRIC_FIELDS, "status", "rows_at_last")


def hourly_metric_summary(canonical: DataFrame) -> DataFrame:
    """Samples, means of all five readings, lowest battery and highest temperature per hour."""
    m = {n: F.col(n) for n in METRIC_FIELDS}
    return (
        canonical.where(_timed())
        .select("satellite_id", floor_to(F.col("ts"), HOUR_SECONDS).alias("hour"), *_leaves())
        .groupBy("satellite_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg(m["altitude_km"]).alias("avg_altitude"),
            F.avg(m["speed_km_s"]).alias("avg_speed"),
            F.avg(m["battery_voltage"]).alias("avg_battery"),
            F.avg(m["temperature_c"]).alias("avg_temperature"),
            F.avg(m["solar_flux"]).alias("avg_solar_flux"),
            F.min(m["battery_voltage"]).alias("min_battery"),
            F.max(m["temperature_c"]).alias("max_temperature"),
        )
    )


def altitude_daily_summary(canonical: DataFrame) -> DataFrame:
    """Mean, max and min altitude and row count per satellite and UTC day."""
    rows = canonical.where(_timed()).select(
        "satellite_id", utc_date(F.col("ts")).alias("day"), F.col("metrics.altitude_km").alias("alt")
    )
    return rows.groupBy("satellite_id", "day").agg(
        F.avg("alt").alias("mean_altitude"),
        F.max("alt").alias("max_altitude"),
        F.min("alt").alias("min_altitude"),
        F.count(F.lit(1)).alias("records"),
    )


def altitude_trend(canonical: DataFrame) -> DataFrame:
    """Least-squares slope of altitude against time (km per day) per satellite.

    Spark's ``regr_slope`` merges central moments, so it stays accurate with
    large day numbers and many samples; it is NULL when all times are equal.
    """
    alt = F.col("metrics.altitude_km")
    days = F.unix_micros(F.col("ts")) / F.lit(86_400_000_000.0)
    usable = canonical.where(_timed() & _keyed() & alt.isNotNull() & ~F.isnan(alt)).select(
        "satellite_id", alt.alias("alt"), days.alias("days")
    )
    return usable.groupBy("satellite_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.regr_slope("alt", "days").alias("slope_km_per_day"),
        F.avg("alt").alias("mean_altitude"),
    )


def _previous(col: str, order: str) -> Column:
    return F.lag(col).over(Window.partitionBy("satellite_id").orderBy(order))


def speed_change_dynamics(canonical: DataFrame) -> DataFrame:
    """Change of mean speed between a satellite's consecutive 15-minute buckets."""
    buckets = marts.speed_buckets(canonical)
    gap = seconds_between(F.col("bucket_start"), _previous("bucket_start", "bucket_start"))
    return buckets.select(
        "satellite_id",
        "bucket_start",
        "avg_speed",
        (F.col("avg_speed") - _previous("avg_speed", "bucket_start")).alias("avg_change"),
        (gap / F.lit(60)).cast("long").alias("minutes_since_previous"),
    )


def temperature_rate_per_hour(canonical: DataFrame) -> DataFrame:
    """Hourly first temperature and its change per elapsed hour, to 2 decimals."""
    hourly = marts.first_reading_per_hour(canonical)
    hours = (seconds_between(F.col("interval_60_min"), _previous("interval_60_min", "interval_60_min")) / F.lit(3600)).cast(
        "long"
    )
    change = F.col("temperature_c") - _previous("temperature_c", "interval_60_min")
    return hourly.select(
        "satellite_id",
        "interval_60_min",
        "temperature_c",
        hours.alias("hours_since_previous"),
        F.round(change / hours, 2).alias("rate_per_hour"),
    )


def battery_health_daily(canonical: DataFrame, sag_volts: float = 15.0) -> DataFrame:
    """Daily power health per satellite: voltage statistics, sag samples and WARNING share.

    A sag sample has a battery voltage below ``sag_volts``; NaN and NULL
    voltages are not counted as readings.
    """
    volts = F.col("metrics.battery_voltage")
    rows = canonical.where(_timed()).select(
        "satellite_id",
        utc_date(F.col("ts")).alias("day"),
        F.when(~F.isnan(volts), volts).alias("volts"),
        (F.col("status") == "WARNING").alias("warning"),
    )
    return rows.groupBy("satellite_id", "day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("volts").alias("voltage_readings"),
        F.min("volts").alias("min_voltage"),
        F.avg("volts").alias("mean_voltage"),
        F.count(F.when(F.col("volts") < F.lit(sag_volts), 1)).alias("sag_samples"),
        F.avg(F.col("warning").cast("double")).alias("warning_share"),
    )
