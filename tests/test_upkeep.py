"""Upkeep of marts and alerts, on hand-computed rows and on stored tables."""

from datetime import datetime, timezone

from satpulse.functions import schema
from satpulse.operators import freshness, rules
from satpulse.plans import analysis
from satpulse.sources import tables


def at(hour, minute=0, day=1):
    return datetime(2026, 3, day, hour, minute, tzinfo=timezone.utc)


def test_mart_freshness(spark):
    hours = spark.createDataFrame([("A", at(3), 1.0, None), ("A", at(4), None, None), (None, at(9), 1.0, None)], schema.TEMPERATURE_MART)
    labels = ["2026-03-01 05:15:00:2026-03-01 05:30:00", "2026-03-01 09:00:00", None]
    speeds = spark.createDataFrame([("A", x, 1.0, 1.0, 1.0) for x in labels] + [("B", "none", 1.0, 1.0, 1.0)], schema.SPEED_MART)
    samples = spark.createDataFrame([("A", at(6, 50)), ("A", None), (None, at(7, 5)), ("C", None)], "satellite_id string, ts timestamp")
    rows = freshness.mart_freshness(hours, speeds, samples).collect()
    assert {r.satellite_id: (r.temperature_hours_behind, r.speed_minutes_behind) for r in rows} == {
        "A": (2.0, 90.0), None: (-2.0, None), "B": (None, None), "C": (None, None)
    }
    assert len(rows) == 4


def test_pending_alerts(spark):
    alerts = [("hot", "A", at(3), 60.0), ("hot", "B", at(3), 61.0), ("hot", None, None, 62.0), ("hot", "D", at(5), 63.0)]
    outbox = [
        (at(4), "hot", "A", at(3), 60.0, None), (at(5), "hot", "A", at(3), 60.0, at(6)),  # sent once
        (at(5), "hot", "B", at(3), 1.0, None), (at(4), "hot", "B", at(3), 61.0, None), (at(4), "hot", "B", at(3), 61.0, None),
        (at(4), "hot", None, None, 62.0, at(5)), (at(4), "hot", "D", at(2), 63.0, at(5)),
    ]
    found = rules.pending_alerts(
        spark.createDataFrame(alerts, "rule string, satellite_id string, bucket_start timestamp, value double"),
        spark.createDataFrame(outbox, schema.ALERT_OUTBOX),
    )
    first = {r.satellite_id: r.first_raised and r.first_raised.astimezone(timezone.utc) for r in found.collect()}
    assert first == {"B": at(4), "D": None}


def test_a_second_run_returns_the_same_alerts(spark, sf_small, out_dir):
    keys = ["rule", "satellite_id", "bucket_start", "value"]
    pending = analysis.alert_outbox_dedup(spark, sf_small, out_dir)
    assert pending.count() == pending.select("rule", "satellite_id").distinct().count() > 0
    outbox = tables.read_alert_outbox(spark, tables.table_path(out_dir, tables.OUTBOX_TABLE))
    again = rules.pending_alerts(pending.select(*keys), outbox)
    assert sorted(map(str, again.select(*keys).collect())) == sorted(map(str, pending.select(*keys).collect()))
    assert outbox.where("sent_at is null").count() == pending.count()
    assert analysis.mart_freshness(spark, sf_small).where("latest_sample is not null").count() > 0
