"""Token ids as Parquet tables that can be read selectively.

Documents are dealt out by ranges of their key, so the files follow one another in key order and
a reader of a few keys opens few row groups.  Each file holds a list column of ids and, beside
it, the counts needed to find a document in the stream; readers that want only those never touch
the ids.  Ids are dictionary-encoded, keys and counts delta-encoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from satpulse.llm import arrow_text
from satpulse.llm.token_encoding import encoder

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id") -> None:
    """Encode ``docs`` (``key``, ``text``) and write ``path`` in ascending order of ``key``.

    Columns: the key, ``part`` (number of the file's range), ``start_in_part`` (ids before the
    document within its range), ``n_tokens`` and ``tokens``.  ``end_id`` closes every document.
    A null text is empty, rows with a null key come first, rows with equal keys stay side by
    side, and other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, end = encoder(tokenizer_path).encode, np.uint32(end_id).tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for batch in arrow_text.slices(batches, "text", 2 << 20):
            ids = [encode_text(text or "") + end for text in batch.column(1).to_pylist()]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.cumsum(counts)
            tokens = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(batch), pa.int32()), pa.array(before + ends - counts),
                 pa.array(counts), tokens],
                names=[key, "part", "start_in_part", "n_tokens", "tokens"],
            )
            before += int(ends[-1])

    kept = docs.select(key, F.col("text").cast("string").alias("text"))
    ordered = kept.repartitionByRange(F.col(key).asc_nulls_first()).sortWithinPartitions(F.col(key).asc_nulls_first())
    schema = (
        f"`{key}` {docs.schema[key].dataType.simpleString()}, part int, start_in_part long, n_tokens long, "
        "tokens array<int>"
    )
    (
        ordered.mapInArrow(encode, schema)
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .option("parquet.dictionary.page.size", str(1 << 20))
        .option("parquet.block.size", str(ROW_GROUP_BYTES))
        .option("parquet.page.size", str(PAGE_BYTES))
        .parquet(path)
    )


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The written table with ``start``: the ids of all documents before this one."""
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    # One row for each written range, however many documents there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (
        table.join(F.broadcast(offsets), "part")
        .withColumn("start", F.col("_before") + F.col("start_in_part"))
        .drop("_before")
    )


def ids_crc32(tokens: str) -> Column:
    """Checksum of a list column of ids as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        values = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
        at = lists.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())

    return checksum(tokens)
