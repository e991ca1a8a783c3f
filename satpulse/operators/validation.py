"""Checks of stored marts against their own invariants, run before the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satpulse.functions.timecols import label_start, parse_sample_time, seconds_between, utc_text

_LABEL = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}:\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
VALIDATION_COLUMNS = ["mart", "satellite_id", "bucket", "reason"]


def _flags(rows: DataFrame, mart: str, bucket: Column, reasons: dict[str, Column]) -> DataFrame:
    checks = F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons.items()])
    flagged = rows.select(
        F.lit(mart).alias("mart"), "satellite_id", bucket.alias("bucket"), F.explode(checks).alias("reason")
    )
    return flagged.where(F.col("reason").isNotNull())


def _repeat_count(keys: list[str]) -> Column:
    return F.count(F.lit(1)).over(Window.partitionBy(*keys))


def check_speed_mart(speed: DataFrame) -> DataFrame:
    """bad_label, bad_order, partial_null and key_repeat rows of a speed mart."""
    start = label_start(F.col("interval"))
    end = parse_sample_time(F.substring(F.col("interval"), 21, 19))
    on_quarter = F.unix_micros(start) % F.lit(15 * 60 * 1_000_000) == 0
    good_label = (
        F.col("interval").rlike(_LABEL)
        & start.isNotNull()
        & end.isNotNull()
        & (seconds_between(end, start) == F.lit(900.0))
        & on_quarter
    )
    speeds = [F.col("min_speed"), F.col("avg_speed"), F.col("max_speed")]
    present = [c.isNotNull() for c in speeds]
    all_present = present[0] & present[1] & present[2]
    none_present = ~(present[0] | present[1] | present[2])
    ordered = (F.col("min_speed") <= F.col("avg_speed")) & (F.col("avg_speed") <= F.col("max_speed"))
    rows = speed.withColumn("_copies", _repeat_count(["satellite_id", "interval"]))
    return _flags(
        rows,
        "speed",
        F.col("interval"),
        {
            "bad_label": ~F.coalesce(good_label, F.lit(False)),
            "bad_order": all_present & ~ordered,
            "partial_null": ~all_present & ~none_present,
            "key_repeat": F.col("_copies") > 1,
        },
    )


def check_temperature_mart(temperature: DataFrame) -> DataFrame:
    """off_hour, bad_grad and key_repeat rows of a temperature mart.

    The stored hours per satellite are bounded by elapsed time, so the
    previous-hour window per satellite stays small.
    """
    # The range ends before the row's own hour, so a repeated hour isn't compared with its copy.
    hour = F.unix_micros(F.col("interval_60_min"))
    earlier = Window.partitionBy("satellite_id").orderBy(hour).rangeBetween(Window.unboundedPreceding, -1)
    expected = F.round(F.col("temperature_c") - F.last("temperature_c").over(earlier), 2)
    off_hour = F.unix_micros(F.col("interval_60_min")) % F.lit(3600 * 1_000_000) != 0
    rows = temperature.withColumn("_copies", _repeat_count(["satellite_id", "interval_60_min"])).withColumn(
        "_expected", expected
    )
    return _flags(
        rows,
        "temperature",
        utc_text(F.col("interval_60_min")),
        {
            "off_hour": F.coalesce(off_hour, F.lit(False)),
            "bad_grad": ~F.col("grad").eqNullSafe(F.col("_expected")),
            "key_repeat": F.col("_copies") > 1,
        },
    )


def validate_marts(temperature: DataFrame, speed: DataFrame) -> DataFrame:
    """Every offending mart row and reason, one row per mart, satellite, bucket and reason."""
    return check_speed_mart(speed).unionByName(check_temperature_mart(temperature)).dropDuplicates(VALIDATION_COLUMNS)
