"""JSON-lines landings checked line by line against Python's json module."""

import json
import math
import os

import pytest

from satpulse.functions.schema import METRIC_FIELDS
from satpulse.plans import ingest
from satpulse.sources import json_lines, tables

WS = " \t\n\r\f\v"


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip(WS))
        except ValueError:
            return None
    return None


def _expected(lines):
    """(valid records by key, rejects by key) computed in plain Python."""
    valid, rejected = {}, {}
    for source_file, line_no, line in lines:
        key = (source_file, line_no)
        if key in valid or key in rejected:
            continue
        text = (line or "").strip(WS)
        if not text:
            rejected[key] = "empty"
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            rejected[key] = "malformed"
            continue
        m = obj.get("metrics")
        metrics = tuple(_number(m.get(n)) for n in METRIC_FIELDS) if isinstance(m, dict) else None
        sat = obj.get("satellite_id")
        valid[key] = (sat if isinstance(sat, str) else None, metrics)
    return valid, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_and_rejects_match_python(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    raw_lines = tables.read_lines(spark, tables.table_path(tables_dir, tables.LINES_TABLE)).collect()
    valid, rejected = _expected([(r.source_file, r.line_no, r.line) for r in raw_lines])

    loaded = ingest.raw_telemetry_load_json(spark, tables_dir).collect()
    rejects = ingest.telemetry_lines_rejects(spark, tables_dir).collect()

    got_rejects = {(r.source_file, r.line_no): r.reason for r in rejects}
    assert got_rejects == rejected
    assert len(loaded) == len(valid)
    for r in loaded:
        sat, metrics = valid[(r.source_file, r.line_no)]
        assert r.satellite_id == sat
        got = None if r.metrics is None else tuple(r.metrics)
        if metrics is None or got is None:
            assert got == metrics
        else:
            for a, b in zip(got, metrics):
                assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b


def test_lines_partition_into_loaded_and_rejected(spark, sf_mid):
    lines = tables.read_lines(spark, tables.table_path(sf_mid, tables.LINES_TABLE))
    tagged = json_lines.tag_lines(lines)
    loaded = json_lines.parse_valid_lines(tagged).select("source_file", "line_no")
    rejected = json_lines.rejected_lines(tagged).select("source_file", "line_no")
    distinct = lines.select("source_file", "line_no").distinct()
    assert loaded.unionByName(rejected).exceptAll(distinct).count() == 0
    assert distinct.exceptAll(loaded.unionByName(rejected)).count() == 0


def test_union_has_no_exact_repeats(spark, sf_mid):
    combined = ingest.telemetry_union_landings(spark, sf_mid)
    assert combined.count() == combined.distinct().count()
    assert combined.count() >= combined.select("satellite_id", "ts").distinct().count()


def test_edge_lines(spark):
    # Made-up landed lines for the test, one per edge case.
    lines = [
        ('{"a": 1}', None),
        ("{'a': 1}", "malformed"),
        ('{"note": "it\'s fine"}', None),
        ('[1, 2]', "malformed"),
        ('{"a": 1,}', "malformed"),
        ('{"satellite_id": "SAT-1", "tim', "malformed"),
        (" \t ", "empty"),
        ('\t{"a": {"b": [1, 2]}}  ', None),
        ('{"a": 1}{"b": 2}', "malformed"),
        ('{"a": 1} trailing', "malformed"),
        ('{"note": "braces }{ inside a string"}', None),
    ]
    df = spark.createDataFrame([("f", i, text) for i, (text, _) in enumerate(lines)], "source_file string, line_no long, line string")
    got = {r.line_no: r.reason for r in json_lines.tag_lines(df).collect()}
    assert [got[i] for i in range(len(lines))] == [reason for _, reason in lines]


def test_lines_that_are_almost_one_object(spark):
    """Made-up lines that are almost one JSON object."""
    from satpulse.sources import json_lines

    good = ['{}', ' {"a": 1} ', '{"a": "it\'s"}', '{"a": {"b": [1, "]"]}}']
    bad = ['{"a":1}][{"b":2}', '{"a":1}{"b":2}', '{"a":"x\ty"}', "{'a': 1}", '{"a": NaN}', '[{"a":1}]', '"a"', '{"a":1} x', '{"a":']
    lines = spark.createDataFrame([(i, x) for i, x in enumerate(good + bad)], "line_no long, line string")
    got = {r.line_no: r.reason for r in lines.select("line_no", json_lines.line_reason(lines.line).alias("reason")).collect()}
    assert got == {i: None if i < len(good) else "malformed" for i in range(len(good + bad))}


def test_only_decimal_text_becomes_a_number(spark):
    from satpulse.sources import json_lines

    texts = ["12.5", " -3e2 ", ".5", "7.", "12.5f", "7d", "0x1p3", "NaN", "", None]
    rows = spark.createDataFrame([(x,) for x in texts], "t string")
    got = [r[0] for r in rows.select(json_lines._as_double(rows.t)).collect()]
    assert got == [12.5, -300.0, 0.5, 7.0] + [None] * 6
