"""Declared schemas of the telemetry tables and marts."""

from pyspark.sql import types as T

# The five sensor readings carried in every telemetry record, in record order.
METRIC_FIELDS = ("altitude_km", "speed_km_s", "battery_voltage", "temperature_c", "solar_flux")

METRICS = T.StructType([T.StructField(name, T.DoubleType()) for name in METRIC_FIELDS])

# Raw record as landed: the sample time is still text.
RAW = T.StructType(
    [
        T.StructField("satellite_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("metrics", METRICS),
        T.StructField("status", T.StringType()),
    ]
)

# Canonical telemetry: the sample time parsed to an instant.
CANONICAL = T.StructType(
    [
        T.StructField("satellite_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("metrics", METRICS),
        T.StructField("status", T.StringType()),
    ]
)

# Landed JSON-lines files, one row per line.
LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Alerts appended for the notifier, which sets ``sent_at``.
ALERT_OUTBOX = T.StructType(
    [
        T.StructField("run_at", T.TimestampType()),
        T.StructField("rule", T.StringType()),
        T.StructField("satellite_id", T.StringType()),
        T.StructField("bucket_start", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

ALTITUDE_MART = T.StructType(
    [
        T.StructField("satellite_id", T.StringType()),
        T.StructField("mean_altitude", T.DoubleType()),
        T.StructField("max_altitude", T.DoubleType()),
        T.StructField("min_altitude", T.DoubleType()),
        T.StructField("records", T.LongType()),
    ]
)

SPEED_MART = T.StructType(
    [
        T.StructField("satellite_id", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("max_speed", T.DoubleType()),
        T.StructField("min_speed", T.DoubleType()),
    ]
)

TEMPERATURE_MART = T.StructType(
    [
        T.StructField("satellite_id", T.StringType()),
        T.StructField("interval_60_min", T.TimestampType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("grad", T.DoubleType()),
    ]
)
