import os

from satpulse import cli
from satpulse.plans import refresh


def test_every_registered_job_is_runnable_by_name():
    names = cli.jobs()
    assert "full_refresh" in names and "telemetry_gaps" in names and "speed_mart_stream" in names


def test_job_writes_its_result(spark, sf_small, out_dir):
    target = os.path.join(out_dir, "report")
    cli.main(["job", "anomaly_detection", "--tables", sf_small, "--out", target])
    assert spark.read.parquet(target).count() == refresh.anomaly_detection(spark, sf_small).count()


def test_refresh_writes_marts_and_outbox(spark, sf_small, out_dir):
    cli.main(["refresh", "--raw", os.path.join(sf_small, "telemetry_raw.parquet"), "--out", out_dir])
    for name in ("altitude_mart", "speed_mart", "temperature_mart", "outbox"):
        assert spark.read.parquet(os.path.join(out_dir, name)).count() > 0
