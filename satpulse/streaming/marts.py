"""Streaming maintenance of the speed and temperature marts, and alerting.

Raw telemetry files are read as a file stream with the declared raw
schema.  Spark's state store keeps each bucket's running aggregate, so a
late row simply updates its bucket when it arrives; progress and state live
in the query's checkpoint, so a stopped and restarted job neither loses nor
double-counts a row.

A micro-batch hands on only the buckets it changed.  They are merged by key
into the day partitions that hold them, and only those partitions are
rewritten.  The merged rows are stored beside the checkpoint first, so a
batch that is replayed after a failure finishes the same write, whatever
state the mart was left in.  Marts are stored partitioned by ``day``, the
UTC date of the bucket start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructType

from satpulse.functions import schema
from satpulse.functions.timecols import HOUR_SECONDS, bucket_label, floor_to, utc_date
from satpulse.operators import alerts, marts, rules
from satpulse.operators.canonical import to_canonical
from satpulse.sources import tables

def raw_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Canonical telemetry from raw Parquet files arriving under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schema.RAW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return to_canonical(reader.parquet(source))


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stored(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """A streaming job's stored table with the given columns; empty if nothing was stored yet."""
    try:
        return spark.read.schema(columns).parquet(path).select(*columns.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


def _by_day(mart: StructType) -> StructType:
    return StructType([*mart.fields]).add("day", DateType())


def staged(
    spark: SparkSession, folder: str, batch_id: int, make: Callable[[], dict[str, DataFrame]]
) -> dict[str, DataFrame]:
    """The tables of ``make()``, stored under ``folder`` before the batch changes anything else.

    A batch that is replayed after this point gets the stored tables again:
    its first run may have left the marts half-written, so they can't be
    merged anew.
    """
    done = read_stored(spark, f"{folder}/done", StructType().add("batch_id", LongType()).add("name", "string"))
    names = [row.name for row in done.where(F.col("batch_id") == batch_id).collect()]
    if not names:
        made = make()
        for name, rows in made.items():
            tables.overwrite(rows, f"{folder}/{name}")
        names = [*made]
        finished = spark.createDataFrame([(batch_id, name) for name in names], done.schema)
        tables.overwrite(finished.coalesce(1), f"{folder}/done")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names}


def merged_days(stored: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of the days that ``changed`` touches, with the changed rows in place."""
    days = [row.day for row in changed.select("day").distinct().collect()]  # no more than the calendar has
    return marts.upsert(stored.where(F.col("day").isin(days)), changed, keys)


def write_days(rows: DataFrame, path: str) -> None:
    """Replace the day partitions of ``path`` that ``rows`` holds; large days get several files."""
    writer = rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


def speed_state(canonical: DataFrame) -> DataFrame:
    """Speed aggregates per satellite and 15-minute bucket."""
    rows = canonical.where(F.col("ts").isNotNull()).select(
        "satellite_id",
        floor_to(F.col("ts"), marts.QUARTER_HOUR).alias("bucket_start"),
        F.col("metrics.speed_km_s").alias("speed"),
    )
    return rows.groupBy("satellite_id", "bucket_start").agg(
        F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"), F.min("speed").alias("min_speed")
    )


def hourly_state(canonical: DataFrame) -> DataFrame:
    """Per satellite and hour, the first temperature reading and the speed aggregates of each quarter.

    One stateful aggregation feeds both marts.
    """
    rows = canonical.where(F.col("ts").isNotNull()).select(
        "satellite_id",
        floor_to(F.col("ts"), HOUR_SECONDS).alias("interval_60_min"),
        F.pmod(F.floor(F.unix_seconds("ts") / marts.QUARTER_HOUR), F.lit(4)).alias("quarter"),
        F.col("metrics.speed_km_s").alias("speed"),
        F.struct("ts", F.col("metrics.temperature_c").alias("v")).alias("reading"),
    )

    def quarter(i: int):
        inside = F.col("quarter") == i
        speed = F.when(inside, F.col("speed"))
        return F.struct(
            F.lit(i).alias("quarter"),
            F.count_if(inside).alias("samples"),
            F.avg(speed).alias("avg_speed"),
            F.max(speed).alias("max_speed"),
            F.min(speed).alias("min_speed"),
        )

    return rows.groupBy("satellite_id", "interval_60_min").agg(
        F.min("reading").alias("first"), F.array(*[quarter(i) for i in range(4)]).alias("quarters")
    )


def quarters_of(hours: DataFrame) -> DataFrame:
    """The 15-minute buckets with samples in ``hourly_state``, as ``speed_state`` has them."""
    start = F.unix_micros("interval_60_min") + F.col("q.quarter").cast("long") * F.lit(marts.QUARTER_HOUR * 1_000_000)
    quarters = hours.select("satellite_id", "interval_60_min", F.explode("quarters").alias("q")).where("q.samples > 0")
    return quarters.select(
        "satellite_id", F.timestamp_micros(start).alias("bucket_start"), "q.avg_speed", "q.max_speed", "q.min_speed"
    )


def merged_speed(spark: SparkSession, buckets: DataFrame, mart_path: str) -> DataFrame:
    """The days of the speed mart that ``buckets`` change, with these in place."""
    changed = buckets.select(
        "satellite_id",
        bucket_label(F.col("bucket_start"), marts.QUARTER_HOUR).alias("interval"),
        "avg_speed",
        "max_speed",
        "min_speed",
        utc_date(F.col("bucket_start")).alias("day"),
    )
    return merged_days(read_stored(spark, mart_path, _by_day(schema.SPEED_MART)), changed, ["satellite_id", "interval"])


def merged_temperature(spark: SparkSession, hours: DataFrame, mart_path: str) -> DataFrame:
    """The days of the temperature mart that new first readings change, with these in place.

    ``grad`` is computed anew for the satellites in ``hours``.  A late hour
    changes its successor too, which may lie days ahead.
    """
    stored = read_stored(spark, mart_path, _by_day(schema.TEMPERATURE_MART))
    fresh = hours.select("satellite_id", "interval_60_min", F.col("first.v").alias("temperature_c"))
    heard = fresh.select(F.col("satellite_id").alias("_heard")).distinct()
    own = stored.join(heard, F.col("satellite_id").eqNullSafe(F.col("_heard")), "left_semi").drop("day")
    changed = marts.upsert_hours(own, fresh).exceptAll(own).withColumn("day", utc_date(F.col("interval_60_min")))
    return merged_days(stored, changed, ["satellite_id", "interval_60_min"])


def _changes(spark: SparkSession, batch: DataFrame, folder: str) -> DataFrame:
    """The buckets a batch changed, read from the state store once.

    A replayed batch has to read them too, or Spark can't commit its state.
    """
    tables.overwrite(batch, f"{folder}/changes")
    return spark.read.schema(batch.schema).parquet(f"{folder}/changes")


def start_speed_mart_stream(
    spark: SparkSession, source: str, mart_path: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the day-partitioned speed mart at ``mart_path`` equal to the refresh over all rows seen."""
    state, folder = speed_state(raw_stream(spark, source, files_per_batch)), f"{checkpoint}/merge"

    def write(batch: DataFrame, batch_id: int) -> None:
        buckets = _changes(spark, batch, folder)
        ready = staged(spark, folder, batch_id, lambda: {"speed": merged_speed(spark, buckets, mart_path)})
        write_days(ready["speed"], mart_path)

    return _run(state.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def start_temperature_mart_stream(
    spark: SparkSession, source: str, mart_path: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the hourly temperature mart equal to the refresh over all rows seen.

    A late row that becomes its hour's first sample changes that hour and
    the satellite's next hour (its ``grad``); both days are rewritten.
    """
    state = hourly_state(raw_stream(spark, source, files_per_batch)).drop("quarters")
    folder = f"{checkpoint}/merge"

    def write(batch: DataFrame, batch_id: int) -> None:
        hours = _changes(spark, batch, folder)
        ready = staged(spark, folder, batch_id, lambda: {"temperature": merged_temperature(spark, hours, mart_path)})
        write_days(ready["temperature"], mart_path)

    return _run(state.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def start_alerting_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, limits: rules.Limits = rules.Limits(),
    available_now: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Update both marts after each batch, evaluate the rules and publish changes.

    The current rule results live in ``out_dir/rules``.  Rows that are new
    or changed since the previous batch are rendered as alert messages and
    written to ``out_dir/outbox/batch_id=<id>``; a replayed batch rewrites
    the same folder, so no message is published twice.
    """
    tables.shared_dir(spark)
    state, folder = hourly_state(raw_stream(spark, source, files_per_batch)), f"{checkpoint}/merge"
    speed_path, temperature_path = f"{out_dir}/speed_mart", f"{out_dir}/temperature_mart"
    rules_path, outbox = f"{out_dir}/rules", f"{out_dir}/outbox"

    def evaluated() -> DataFrame:
        temperature = read_stored(spark, temperature_path, schema.TEMPERATURE_MART)
        return rules.anomaly_report(temperature, read_stored(spark, speed_path, schema.SPEED_MART), limits)

    def write(batch: DataFrame, batch_id: int) -> None:
        hours = _changes(spark, batch, folder)

        def merge() -> dict[str, DataFrame]:
            return {
                "speed": merged_speed(spark, quarters_of(hours), speed_path),
                "temperature": merged_temperature(spark, hours, temperature_path),
                "published": read_stored(spark, rules_path, evaluated().schema),
            }

        ready = staged(spark, folder, batch_id, merge)
        write_days(ready["speed"], speed_path)
        write_days(ready["temperature"], temperature_path)
        report = evaluated().checkpoint()
        messages = alerts.alert_messages(report.exceptAll(ready["published"])).checkpoint()
        if not messages.isEmpty():
            tables.overwrite(messages, f"{outbox}/batch_id={batch_id}")
        tables.overwrite(report, rules_path)

    return _run(state.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def start_watermarked_speed_stream(
    spark: SparkSession, source: str, sink_path: str, checkpoint: str, lateness: str = "1 hour",
    available_now: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Final 15-minute speed statistics, emitted once event time passes a bucket by ``lateness``.

    Rows arriving after their bucket was finalized are dropped; state for a
    finalized bucket is released, so state stays bounded.  Output is
    appended to a Parquet sink exactly once.
    """
    canonical = raw_stream(spark, source, files_per_batch).where(F.col("ts").isNotNull())
    buckets = (
        canonical.withWatermark("ts", lateness)
        .groupBy("satellite_id", F.window("ts", "15 minutes").alias("w"))
        .agg(
            F.avg("metrics.speed_km_s").alias("avg_speed"),
            F.max("metrics.speed_km_s").alias("max_speed"),
            F.min("metrics.speed_km_s").alias("min_speed"),
        )
        .select(
            "satellite_id",
            F.col("w.start").alias("bucket_start"),
            bucket_label(F.col("w.start"), marts.QUARTER_HOUR).alias("interval"),
            "avg_speed",
            "max_speed",
            "min_speed",
        )
    )
    writer = buckets.writeStream.outputMode("append").format("parquet").option("path", sink_path)
    return _run(writer, checkpoint, available_now)
