"""Alert rules on the temperature and speed marts.

Each rule filters the violating mart rows first and then keeps the latest
violating bucket per satellite over all history, so a satellite that has
recovered keeps its alert.  Comparisons are strict, NULL never fires, and
NaN counts as larger than any number (Spark's double ordering).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satpulse.functions.timecols import label_start, utc_date
from satpulse.operators.marts import SPEED_COLUMNS, TEMPERATURE_COLUMNS


@dataclass(frozen=True)
class Limits:
    """Rule limits; the defaults are the operational ones."""

    temperature: float = 55.0
    temperature_change: float = 6.0
    speed_low: float = 7.4
    speed_high: float = 8.0


# Limits as written in the product description (change above 5, speed above 7.9).
DOCUMENTED_LIMITS = Limits(temperature_change=5.0, speed_high=7.9)

# Alert descriptions, one fixed sentence per rule.
DESCRIPTIONS = {
    "high_temperature": "Overheating: hourly reading above the limit",
    "rapid_temperature_change": "Thermal swing: reading far from the hour before",
    "speed_out_of_band": "Orbital speed left its allowed band",
}
RULE_ORDER = {"high_temperature": 1, "rapid_temperature_change": 2, "speed_out_of_band": 3}

REPORT_COLUMNS = [
    "rule_order",
    "rule",
    "description",
    "satellite_id",
    "interval_60_min",
    "temperature_c",
    "grad",
    "interval",
    "avg_speed",
    "max_speed",
    "min_speed",
    "row_number",
]


def latest_per_key(violations: DataFrame, order: list[Column], keys: list[str] | None = None) -> DataFrame:
    """Keep each key's first row by ``order`` and number it 1.

    Planned as a window group limit, so each task keeps one row per
    satellite before the shuffle.
    """
    keys = keys or ["satellite_id"]
    ranked = violations.withColumn(
        "row_number", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int")
    )
    return ranked.where(F.col("row_number") == 1)


def _too_hot(limit: float) -> Column:
    return F.col("temperature_c") > F.lit(limit)


def _rapid_change(limit: float) -> Column:
    # Two comparisons rather than abs(): both push down to the Parquet scan.
    return (F.col("grad") > F.lit(limit)) | (F.col("grad") < F.lit(-limit))


def _out_of_band(low: float, high: float) -> Column:
    return (F.col("min_speed") < F.lit(low)) | (F.col("max_speed") > F.lit(high))


def _speed_extreme(low: float) -> Column:
    return F.when(F.col("min_speed") < F.lit(low), F.col("min_speed")).otherwise(F.col("max_speed"))


def _latest_hour() -> list[Column]:
    return [F.col("interval_60_min").desc(), F.col("temperature_c").desc(), F.col("grad").desc()]


def _latest_label() -> list[Column]:
    return [F.col("interval").desc(), F.col("max_speed").desc(), F.col("min_speed").asc()]


def high_temperature(temperature: DataFrame, limit: float = 55.0) -> DataFrame:
    """Latest hour per satellite whose temperature exceeds ``limit``."""
    hot = temperature.select(*TEMPERATURE_COLUMNS).where(_too_hot(limit))
    return latest_per_key(hot, _latest_hour())


def rapid_temperature_change(temperature: DataFrame, limit: float = 6.0) -> DataFrame:
    """Latest hour per satellite whose stored rounded ``grad`` exceeds ``limit`` in magnitude."""
    rapid = temperature.select(*TEMPERATURE_COLUMNS).where(_rapid_change(limit))
    return latest_per_key(rapid, _latest_hour())


def speed_out_of_band(speed: DataFrame, low: float = 7.4, high: float = 8.0) -> DataFrame:
    """Latest bucket per satellite whose speed range leaves the band [low, high].

    Labels are fixed-width ``start:end`` text, so the largest label is the
    latest bucket.
    """
    out = speed.select(*SPEED_COLUMNS).where(_out_of_band(low, high))
    return latest_per_key(out, _latest_label())


def _temperature_rule_rows(temperature: DataFrame, limits: Limits) -> DataFrame:
    """Each temperature-mart row once per temperature rule it breaks, tagged with the rule.

    Both temperature rules read the mart in one scan; the disjunction of
    their filters is pushed to the Parquet reader.
    """
    hot, rapid = _too_hot(limits.temperature), _rapid_change(limits.temperature_change)
    fired = F.array(
        F.when(hot, F.lit("high_temperature")), F.when(rapid, F.lit("rapid_temperature_change"))
    )
    rows = temperature.select(*TEMPERATURE_COLUMNS).where(hot | rapid)
    return rows.select(F.explode(fired).alias("rule"), *TEMPERATURE_COLUMNS).where(F.col("rule").isNotNull())


def anomaly_report(temperature: DataFrame, speed: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Every fired rule's latest violating bucket per satellite, in one table.

    Columns of the other mart are NULL.  A rule that never fires has no row.
    Each mart is scanned once.
    """
    temperature_rules = latest_per_key(_temperature_rule_rows(temperature, limits), _latest_hour(), ["rule", "satellite_id"])
    speed_rule = speed_out_of_band(speed, limits.speed_low, limits.speed_high).select(
        F.lit("speed_out_of_band").alias("rule"), *SPEED_COLUMNS, "row_number"
    )
    report = temperature_rules.unionByName(speed_rule, allowMissingColumns=True)
    order = F.create_map(*[x for rule, n in RULE_ORDER.items() for x in (F.lit(rule), F.lit(n))])
    descriptions = F.create_map(*[x for rule, d in DESCRIPTIONS.items() for x in (F.lit(rule), F.lit(d))])
    return report.select(
        order[F.col("rule")].cast("int").alias("rule_order"),
        "rule",
        descriptions[F.col("rule")].alias("description"),
        *REPORT_COLUMNS[3:],
    )


def rule_violations(temperature: DataFrame, speed: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Every violating bucket of every rule, before the latest-per-satellite step.

    ``value`` is the reading that fired: the temperature, the change, or the
    speed extreme (min_speed when below the band, else max_speed).
    """
    temperature_rows = _temperature_rule_rows(temperature, limits).select(
        "rule",
        "satellite_id",
        F.col("interval_60_min").alias("bucket_start"),
        F.when(F.col("rule") == "high_temperature", F.col("temperature_c")).otherwise(F.col("grad")).alias("value"),
    )
    band = speed.select(*SPEED_COLUMNS).where(_out_of_band(limits.speed_low, limits.speed_high)).select(
        F.lit("speed_out_of_band").alias("rule"),
        "satellite_id",
        label_start(F.col("interval")).alias("bucket_start"),
        _speed_extreme(limits.speed_low).alias("value"),
    )
    return temperature_rows.unionByName(band)


def episodes(temperature: DataFrame, speed: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Incidents: consecutive mart rows of a satellite that all violate a rule, joined into one row.

    Hours or quarter hours without samples don't end an incident; a row that
    doesn't violate the rule does, also one without a reading.
    ``recovered_at`` is the start of the row that ended it, NULL while it
    lasts.  Windows run over one satellite's mart rows, whose number is
    bounded by elapsed time.
    """

    def state(rule: str, low: str, high: str, fired: Column) -> Column:
        values = [F.lit(rule).alias("rule"), F.col(low).alias("low"), F.col(high).alias("high")]
        return F.struct(*values, F.coalesce(fired, F.lit(False)).alias("fired"))

    hot = state("high_temperature", "temperature_c", "temperature_c", _too_hot(limits.temperature))
    rapid = state("rapid_temperature_change", "grad", "grad", _rapid_change(limits.temperature_change))
    band = state("speed_out_of_band", "min_speed", "max_speed", _out_of_band(limits.speed_low, limits.speed_high))
    hours = temperature.select("satellite_id", F.col("interval_60_min").alias("bucket"), F.inline(F.array(hot, rapid)))
    quarters = speed.select("satellite_id", label_start(F.col("interval")).alias("bucket"), F.inline(F.array(band)))
    in_order = Window.partitionBy("rule", "satellite_id").orderBy("bucket")
    rows = hours.unionByName(quarters).select(
        "*", F.count_if(~F.col("fired")).over(in_order).alias("calm_before"), F.lead("bucket").over(in_order).alias("next")
    )
    return rows.where("fired").groupBy("rule", "satellite_id", "calm_before").agg(
        F.min("bucket").alias("first_bucket"),
        F.max("bucket").alias("last_bucket"),
        F.count(F.lit(1)).alias("buckets"),
        F.min("low").alias("lowest"),
        F.max("high").alias("highest"),
        F.max_by("next", "bucket").alias("recovered_at"),
    ).drop("calm_before")


def violation_counts_daily(violations: DataFrame) -> DataFrame:
    """Violating buckets per rule, satellite and UTC day of the bucket start."""
    return violations.groupBy("rule", "satellite_id", utc_date(F.col("bucket_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("violations")
    )


def report_alerts(report: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One alert per row of an anomaly report, with ``bucket_start`` and ``value`` as in ``rule_violations``."""
    value = (
        F.when(F.col("rule") == "high_temperature", F.col("temperature_c"))
        .when(F.col("rule") == "rapid_temperature_change", F.col("grad"))
        .otherwise(_speed_extreme(limits.speed_low))
    )
    start = F.coalesce("interval_60_min", label_start(F.col("interval")))
    return report.select("rule", "satellite_id", start.alias("bucket_start"), value.alias("value"))


def pending_alerts(alerts: DataFrame, outbox: DataFrame) -> DataFrame:
    """``alerts`` that were never sent, with the time they were first raised (NULL if new).

    An alert is known by its rule, satellite and bucket, NULL equal to NULL.
    """
    keys = ["rule", "satellite_id", "bucket_start"]
    known = outbox.groupBy(*[F.col(k).alias(f"known_{k}") for k in keys]).agg(
        F.min("run_at").alias("first_raised"), F.count("sent_at").alias("times_sent")
    )
    same = [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys]
    unsent = F.coalesce("times_sent", F.lit(0)) == 0
    return alerts.join(known, same, "left").where(unsent).select(*keys, "value", "first_raised")
