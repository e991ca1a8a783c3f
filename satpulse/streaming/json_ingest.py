"""Streaming ingest of landed JSON-lines files into canonical telemetry.

Two queries read the same landing: one appends valid lines, converted to
canonical telemetry, and one appends rejected lines to a quarantine.  Each
drops repeated ``(source_file, line_no)`` keys with streaming state and
writes through Spark's file sink, which commits each batch exactly once;
with the checkpoint, a stopped or failed job restarts where it left off
and loads each line exactly once.  Long-running jobs should use the RocksDB
state store, since the key state grows with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from satpulse.functions import schema
from satpulse.sources import json_lines


def lines_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema.LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_json_ingest(
    spark: SparkSession,
    source: str,
    canonical_path: str,
    rejects_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the canonical and quarantine queries; returns both."""
    started = []
    for name, path, select in (
        ("canonical", canonical_path, json_lines.parse_valid_lines),
        ("rejects", rejects_path, json_lines.rejected_lines),
    ):
        tagged = json_lines.tag_lines(lines_stream(spark, source, files_per_batch))
        writer = (
            select(tagged)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        started.append(writer.start())
    return started[0], started[1]
