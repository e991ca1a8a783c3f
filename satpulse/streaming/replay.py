"""A stream that keeps the rows it comes too late for, so that they can be replayed.

Speed statistics close a 15-minute bucket once the newest sample is an hour past its end.  Spark's own
watermark then drops later rows without a trace.  Here each micro-batch is split instead: a row goes
either into the statistics or, if its bucket was closed when it arrived, into a replay table.

The newest sample time is stored with each batch.  A batch that is repeated after a failure starts from
what the batch before it stored and replaces its own output, so no row is counted twice, or both
counted and kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType, TimestampType

from satpulse.functions import schema
from satpulse.functions.timecols import HOUR_SECONDS, floor_to, plus_seconds, utc_date
from satpulse.operators.canonical import to_canonical
from satpulse.operators.marts import QUARTER_HOUR
from satpulse.sources import tables
from satpulse.streaming.marts import read_stored

_NEWEST = StructType().add("batch_id", LongType()).add("newest", TimestampType())
_ARRIVAL = ["file_time", "file", "step"]


def _bucket() -> Column:
    return floor_to(F.col("ts"), QUARTER_HOUR)


def arrivals(spark: SparkSession, source: str, step_rows: int, files_per_batch: int | None = None) -> DataFrame:
    """Streamed raw telemetry in canonical form, with the file and the step of ``step_rows`` rows that
    it arrived in.  Rows without a usable time are left out."""
    reader = spark.readStream.schema(schema.RAW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = to_canonical(reader.parquet(source)).select(
        "*",
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file"),
        F.floor(F.col("_metadata.row_index") / step_rows).alias("step"),
    )
    return rows.where(F.col("ts").isNotNull())


def split_late(rows: DataFrame, newest: Column, lateness_seconds: int = HOUR_SECONDS) -> DataFrame:
    """``arrivals`` rows with ``late``: whether the row's bucket was closed when it arrived.

    ``newest`` is the newest sample time of earlier batches, or NULL.  Within the batch the time moves
    on after each step, in order of the files' times, then names.  There is one row per step, so the
    window over them stays small.
    """
    steps = rows.groupBy(*_ARRIVAL).agg(F.max("ts").alias("last"))
    earlier = Window.orderBy(*_ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    seen = steps.select(*_ARRIVAL, F.greatest(F.max("last").over(earlier), newest).alias("seen"))
    closed = plus_seconds(_bucket(), QUARTER_HOUR + lateness_seconds) <= F.col("seen")
    return rows.join(seen, _ARRIVAL).select(*schema.CANONICAL.names, F.coalesce(closed, F.lit(False)).alias("late"))


def start_replayable_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, lateness_seconds: int = HOUR_SECONDS,
    step_rows: int = 10_000, available_now: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Add speed statistics of arriving rows to ``out_dir/counted`` and late rows to ``out_dir/replay``."""
    newest_path = f"{checkpoint}/newest"

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = read_stored(spark, newest_path, _NEWEST).where(F.col("batch_id") < batch_id)
        before = stored.agg(F.max("newest")).first()[0]
        split = split_late(batch, F.lit(before).cast("timestamp"), lateness_seconds)
        tables.overwrite(split.where("late").drop("late"), f"{out_dir}/replay/batch_id={batch_id}")
        speed = F.col("metrics.speed_km_s")
        counted = split.where("not late").groupBy("satellite_id", _bucket().alias("bucket_start")).agg(
            F.count(F.lit(1)).alias("samples"), F.count(speed).alias("speeds"), F.sum(speed).alias("speed_sum"),
            F.max(speed).alias("max_speed"), F.min(speed).alias("min_speed"),
        )
        tables.overwrite(counted, f"{out_dir}/counted/batch_id={batch_id}")
        tables.overwrite(batch.agg(F.max("ts").alias("newest")), f"{newest_path}/batch_id={batch_id}")

    writer = arrivals(spark, source, step_rows, files_per_batch).writeStream.foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def speed_statistics(counted: DataFrame) -> DataFrame:
    """Speed per satellite and 15-minute bucket over all batches."""
    return counted.groupBy("satellite_id", "bucket_start").agg(
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"),
        F.max("max_speed").alias("max_speed"),
        F.min("min_speed").alias("min_speed"),
    )


def drop_report(counted: DataFrame, replay: DataFrame) -> DataFrame:
    """Rows received and rows that came too late, per satellite and UTC day."""
    kept = counted.select("satellite_id", utc_date(F.col("bucket_start")).alias("day"), "samples", F.lit(0).alias("late"))
    late = replay.select("satellite_id", utc_date(F.col("ts")).alias("day"), F.lit(1).alias("samples"), F.lit(1).alias("late"))
    return kept.unionByName(late).groupBy("satellite_id", "day").agg(
        F.sum("samples").alias("rows"), F.sum("late").alias("dropped")
    )
