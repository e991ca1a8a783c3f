"""Late rows of a stream: split once, kept for replay, the same after restarts."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from satpulse.operators import marts
from satpulse.operators.canonical import to_canonical
from satpulse.plans import streams
from satpulse.sources import tables
from satpulse.streaming import replay
from tests.oracle import assert_rows_close

HOUR, QUARTER = 3600 * 10**6, 900 * 10**6


def in_order(spark, folder):
    raw = tables.read_raw(spark, tables.table_path(folder, tables.RAW_TABLE))
    rows = to_canonical(raw).select("satellite_id", F.unix_micros("ts").alias("t"), F.to_date("ts").alias("day"), F.col("_metadata.row_index").alias("i"))
    return rows.orderBy("i").collect()


def scan(files, step_rows):
    """Rows and late rows per satellite and day, by reading the files one after the other."""
    rows, late, seen = Counter(), Counter(), None
    for file in files:
        newest = seen
        for i, row in enumerate(file):
            if i % step_rows == 0:
                seen = newest
            if row.t is None:
                continue
            key = row.satellite_id, row.day
            rows[key] += 1
            late[key] += seen is not None and row.t // QUARTER * QUARTER + QUARTER + HOUR <= seen
            newest = row.t if newest is None else max(newest, row.t)
        seen = newest
    return {(*key, n, late[key]) for key, n in rows.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_a_scan_in_arrival_order(spark, data_root, folder, out_dir):
    tables_dir = os.path.join(data_root, folder)
    got = {tuple(row) for row in streams.watermark_drop_report(spark, tables_dir, out_dir).collect()}
    assert got == scan([in_order(spark, tables_dir)], 10_000)
    assert sum(row[3] for row in got) > 0


def test_restarts_neither_lose_nor_repeat_rows(spark, data_root, out_dir, monkeypatch):
    files, landing = [os.path.join(data_root, folder) for folder in ("sf0.01", "sf0.001")], tempfile.mkdtemp()
    os.symlink(f"{files[0]}/telemetry_raw.parquet", f"{landing}/telemetry_raw_1.parquet")
    streams.watermark_drop_report(spark, landing, out_dir)
    os.symlink(f"{files[1]}/telemetry_raw.parquet", f"{landing}/telemetry_raw_2.parquet")

    def fail(df, path):
        write(df, path)
        if "/counted/" in path:
            raise OSError("made-up failure between two tables of a batch")

    write = tables.overwrite
    with monkeypatch.context() as broken:
        broken.setattr(replay.tables, "overwrite", fail)
        with pytest.raises(StreamingQueryException):
            streams.watermark_drop_report(spark, landing, out_dir)
    got = {tuple(row) for row in streams.watermark_drop_report(spark, landing, out_dir).collect()}
    assert got == scan([in_order(spark, folder) for folder in files], 10_000)

    # What was counted and what was kept make up all rows, and replaying gives the whole mart.
    late = tables.read_canonical(spark, f"{out_dir}/replay").drop("batch_id")
    raw = [to_canonical(tables.read_raw(spark, tables.table_path(folder, tables.RAW_TABLE))) for folder in files]
    everything = raw[0].unionByName(raw[1]).where("ts is not null")
    counted = everything.exceptAll(late)
    assert counted.count() + late.count() == everything.count()
    got = replay.speed_statistics(spark.read.parquet(f"{out_dir}/counted"))
    assert_rows_close(got.collect(), marts.speed_buckets(counted).collect())
