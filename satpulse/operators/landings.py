"""Compare telemetry that reached two landings, sample by sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satpulse.functions.schema import METRIC_FIELDS
from satpulse.functions.timecols import HOUR_SECONDS, floor_to, seconds_between, utc_date
from satpulse.operators.canonical import readings


def _placed(canonical: DataFrame) -> DataFrame:
    """Rows with an id and a time, readings as top-level columns."""
    placed = canonical.where(F.col("satellite_id").isNotNull() & F.col("ts").isNotNull())
    return placed.select("satellite_id", "ts", *readings(), "status")


def reconcile(first: DataFrame, second: DataFrame) -> DataFrame:
    """Samples found in both landings, in only one, or with conflicting readings, per satellite and UTC day.

    A sample is a satellite and an instant; repeated rows change nothing.  It
    conflicts if no row of the one landing equals a row of the other in all
    readings and status, NULL equal to NULL and NaN to NaN.  Rows are dealt
    out by satellite and instant once, for both the comparison of readings
    and that of samples.
    """
    sides = _placed(first).withColumn("of_first", F.lit(True)).unionByName(_placed(second).withColumn("of_first", F.lit(False)))
    dealt = sides.repartition("satellite_id", "ts")
    versions = dealt.groupBy("satellite_id", "ts", *METRIC_FIELDS, "status").agg(
        F.bool_or("of_first").alias("in_first"), F.bool_or(~F.col("of_first")).alias("in_second")
    )
    samples = versions.groupBy("satellite_id", "ts").agg(
        F.bool_or("in_first").alias("in_first"),
        F.bool_or("in_second").alias("in_second"),
        F.bool_or(F.col("in_first") & F.col("in_second")).alias("agree"),
    )
    both = F.col("in_first") & F.col("in_second")
    return samples.groupBy("satellite_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count_if(both).alias("in_both"),
        F.count_if(~F.col("in_second")).alias("only_first"),
        F.count_if(~F.col("in_first")).alias("only_second"),
        F.count_if(both & ~F.col("agree")).alias("conflicting"),
    )


def distinct_samples(canonical: DataFrame) -> DataFrame:
    """One row per satellite and instant: the smallest by readings, then status (NULL first, NaN last)."""
    rows = _placed(canonical).select("satellite_id", "ts", F.struct(*METRIC_FIELDS, "status").alias("values"))
    return rows.groupBy("satellite_id", "ts").agg(F.min("values").alias("values")).select("satellite_id", "ts", "values.*")


def nearest_samples(rows: DataFrame, samples: DataFrame, cell_seconds: int = HOUR_SECONDS) -> DataFrame:
    """``rows`` with the satellite's sample nearest in time as ``nearest``, the earlier of two equally near.

    ``rows`` have a ``satellite_id`` and a ``ts``, neither NULL; ``samples``
    come from ``distinct_samples``.  Both are dealt out by satellite and time
    cell, where a running maximum gives the last sample up to each row and,
    backwards, the first one from it on.  Where a cell has none, the sample is
    carried over from the cells around it, however far away.  So no task
    orders all samples of one satellite.  ``nearest`` is NULL for satellites
    without samples.
    """
    cell = floor_to(F.col("ts"), cell_seconds).alias("cell")
    asked = rows.select("satellite_id", cell, "ts", F.struct("*").alias("row"))
    known = samples.select("satellite_id", cell, "ts", F.struct("ts", *METRIC_FIELDS, "status").alias("sample"))
    both = asked.unionByName(known, allowMissingColumns=True)

    # Rows at the same instant are in each other's window.
    in_cell = Window.partitionBy("satellite_id", "cell")
    placed = both.select(
        "satellite_id", "cell", "row",
        F.max("sample").over(in_cell.orderBy("ts")).alias("before"),
        F.min("sample").over(in_cell.orderBy(F.desc("ts"))).alias("after"),
    ).where(F.col("row").isNotNull())

    ends = both.groupBy("satellite_id", "cell").agg(F.min("sample").alias("first"), F.max("sample").alias("last"))
    cells = Window.partitionBy("satellite_id")
    others = (Window.unboundedPreceding, -1)
    around = ends.select(
        "satellite_id", "cell",
        F.max("last").over(cells.orderBy("cell").rowsBetween(*others)).alias("cells_before"),
        F.min("first").over(cells.orderBy(F.desc("cell")).rowsBetween(*others)).alias("cells_after"),
    )
    found = placed.join(around, ["satellite_id", "cell"]).select(
        "row", F.coalesce("before", "cells_before").alias("before"), F.coalesce("after", "cells_after").alias("after")
    )
    since, until = seconds_between(F.col("row.ts"), F.col("before.ts")), seconds_between(F.col("after.ts"), F.col("row.ts"))
    later = F.col("before").isNull() | (until < since)
    return found.select("row.*", F.when(later, F.col("after")).otherwise(F.col("before")).alias("nearest"))
