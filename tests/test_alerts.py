"""Alert messages checked against a plain-Python rendering of the rule rows,
and the outbox behaviour of the alerting job."""

import datetime as dt
import decimal
import math
import os

from pyspark.sql import functions as F

from satpulse.operators import alerts, rules
from satpulse.plans import refresh
from satpulse.sources import tables

TEMPERATURE = ["satellite_id", "interval_60_min", "temperature_c", "grad", "row_number"]
SPEED = ["satellite_id", "interval", "avg_speed", "max_speed", "min_speed", "row_number"]


def _cell(name, v):
    if v is None:
        return "NULL"
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        places = "0.01" if name == "grad" else "0.000001"
        return str(decimal.Decimal(repr(v)).quantize(decimal.Decimal(places), rounding=decimal.ROUND_HALF_UP))
    if isinstance(v, int):
        return str(v)
    return v.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _render(rows, columns):
    cells = [[_cell(c, r[c]) for c in columns] for r in sorted(rows, key=lambda r: (r["satellite_id"] is not None, r["satellite_id"] or ""))]
    widths = [max([12, len(c)] + [len(line[i]) for line in cells]) for i, c in enumerate(columns)]
    lines = [" ".join(c.ljust(w) for c, w in zip(columns, widths))]
    lines += [" ".join(v.ljust(w) for v, w in zip(line, widths)) for line in cells]
    return "\n".join(["<pre>", *lines, "</pre>"])


def test_messages_match_python_rendering(spark, sf_mid):
    report = refresh.anomaly_detection(spark, sf_mid)
    rows = [r.asDict() for r in report.collect()]
    got = {r.rule: r for r in alerts.alert_messages(report).collect()}
    assert set(got) == {r["rule"] for r in rows}
    for rule, message in got.items():
        columns = SPEED if rule == "speed_out_of_band" else TEMPERATURE
        want = _render([r for r in rows if r["rule"] == rule], columns)
        assert message.data == want
        assert message.message == rules.DESCRIPTIONS[rule] + "\n" + want
        assert message.rule_order == rules.RULE_ORDER[rule]


def test_escaping_and_null_ids(spark):
    # Made-up mart rows for the test: an id with markup characters and a NULL id.
    temperature = spark.createDataFrame(
        [("<A&B>", dt.datetime(2025, 10, 1, 1), 57.0, 7.0), (None, dt.datetime(2025, 10, 1, 2), 60.123456789, None)],
        "satellite_id string, interval_60_min timestamp, temperature_c double, grad double",
    )
    speed = spark.createDataFrame([], "satellite_id string, interval string, avg_speed double, max_speed double, min_speed double")
    report = rules.anomaly_report(temperature, speed)
    messages = {m.rule: m for m in alerts.alert_messages(report).collect()}
    assert set(messages) == {"high_temperature", "rapid_temperature_change"}
    lines = messages["high_temperature"].data.split("\n")
    assert lines[0] == "<pre>" and lines[-1] == "</pre>"
    assert lines[2].startswith("NULL ") and "60.123457" in lines[2]
    assert lines[3].startswith("&lt;A&amp;B&gt; ") and " 7.00 " in lines[3]


def test_outbox_skipped_when_nothing_fires(spark, out_dir):
    quiet = spark.createDataFrame(
        [("C", dt.datetime(2025, 10, 1), 20.0, None)],
        "satellite_id string, interval_60_min timestamp, temperature_c double, grad double",
    )
    speed = spark.createDataFrame([("C", "2025-10-01 00:00:00:2025-10-01 00:15:00", 7.7, 7.7, 7.7)], "satellite_id string, interval string, avg_speed double, max_speed double, min_speed double")
    outbox = os.path.join(out_dir, "outbox")
    messages = refresh.publish_alerts(rules.anomaly_report(quiet, speed), outbox)
    assert messages.count() == 0
    assert not os.path.exists(outbox)


def test_alerting_appends(spark, sf_small, out_dir):
    refresh.anomaly_alerting(spark, sf_small, out_dir)
    refresh.anomaly_alerting(spark, sf_small, out_dir)
    outbox = spark.read.parquet(os.path.join(out_dir, "outbox"))
    fired = refresh.anomaly_detection(spark, sf_small).select("rule").distinct().count()
    assert outbox.count() == 2 * fired
    assert outbox.select("rule").distinct().count() == fired


def test_full_refresh_is_idempotent(spark, sf_small, out_dir):
    first = refresh.full_refresh(spark, sf_small, out_dir).collect()
    marts_first = {n: tables.read_speed_mart(spark, f"{out_dir}/speed_mart").collect() for n in ["speed"]}
    second = refresh.full_refresh(spark, sf_small, out_dir).collect()
    marts_second = {n: tables.read_speed_mart(spark, f"{out_dir}/speed_mart").collect() for n in ["speed"]}
    assert sorted(first, key=repr) == sorted(second, key=repr)
    assert sorted(marts_first["speed"], key=repr) == sorted(marts_second["speed"], key=repr)
    assert spark.read.parquet(f"{out_dir}/outbox").where(F.col("rule").isNotNull()).count() == 2 * len(first)
