"""Canonical telemetry landed as date-partitioned Parquet or as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from satpulse.functions import schema
from satpulse.functions.timecols import utc_date, utc_wall
from satpulse.operators.canonical import to_canonical
from satpulse.sources import tables

LANDED = T.StructType([*schema.CANONICAL.fields, T.StructField("date", T.DateType())])


def land_by_date(canonical: DataFrame, path: str) -> None:
    """Write canonical rows partitioned by the UTC date of ``ts``.

    Rows without a time land in the NULL-date partition.  Rows are gathered by
    date first, so a date has few files; adaptive execution splits large dates.
    """
    dated = canonical.withColumn("date", utc_date(F.col("ts"))).hint("rebalance", "date")
    tables.overwrite(dated, path, partition_by=["date"])


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED).parquet(path)


def iso_sample_time(ts) -> F.Column:
    """``yyyy-MM-ddTHH:mm:ss``, a fraction only when non-zero, then ``Z``."""
    return F.concat(F.replace(utc_wall(ts).cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def export_json(canonical: DataFrame, path: str) -> None:
    """Write canonical rows as JSON lines in the raw record layout.

    NULL fields are omitted and NaN readings are written as the string "NaN",
    which the declared-schema reader turns back into NaN.
    """
    records = canonical.select("satellite_id", iso_sample_time(F.col("ts")).alias("timestamp"), "metrics", "status")
    records.write.mode("overwrite").json(path)


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported JSON lines back with the declared raw schema, times reparsed."""
    return to_canonical(tables.read_raw_json(spark, path))
