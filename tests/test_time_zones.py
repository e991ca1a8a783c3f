"""Buckets, labels and UTC days do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F

from satpulse.operators import marts, series
from satpulse.operators.canonical import to_canonical
from satpulse.sources import tables
from tests.oracle import normalized

ZONES = ["America/New_York", "Asia/Kolkata", "Australia/Lord_Howe"]


def _collect(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return normalized(df.select(*cols).collect())


@pytest.mark.parametrize("zone", ZONES)
def test_results_match_utc(spark, sf_small, zone):
    raw = tables.read_raw(spark, tables.table_path(sf_small, tables.RAW_TABLE))
    canonical = to_canonical(raw)
    builds = [
        marts.speed_mart,
        marts.temperature_mart,
        series.altitude_daily_summary,
        series.hourly_metric_summary,
        series.contact_passes,
    ]
    in_utc = [_collect(build(canonical)) for build in builds]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        in_zone = [_collect(build(canonical)) for build in builds]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for build, a, b in zip(builds, in_utc, in_zone):
        assert a == b, build.__name__
