"""JSON-lines landings: validate each line and convert valid ones to telemetry.

A landed line is identified by ``(source_file, line_no)``; rows repeating
one (a file uploaded twice) are a single line and are identical.  A line is valid when, with
surrounding white space removed, it is one JSON object.  Readings may be
JSON numbers or strings holding a number; anything unconvertible is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from satpulse.functions.schema import METRIC_FIELDS
from satpulse.functions.timecols import parse_sample_time, strip_ws, utc_date

# Record layout read from each line.  Readings are read as text so that a
# number sent as a string ("55.1") converts like a number.
LINE_RECORD = T.StructType(
    [
        T.StructField("satellite_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("metrics", T.StructType([T.StructField(n, T.StringType()) for n in METRIC_FIELDS])),
        T.StructField("status", T.StringType()),
    ]
)

CANONICAL_LINE_COLUMNS = ["source_file", "line_no", "satellite_id", "ts", "metrics", "status"]


LINE_KEY = ["source_file", "line_no"]


# Strict reading of a line as a JSON object: no single quotes, no NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRAPPED_OBJECT = "v map<string,string>"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def line_reason(line: Column) -> Column:
    """``empty``, ``malformed`` or NULL for a line holding one JSON object.

    Wrapped in brackets, the line must parse as an array of exactly one
    value, which rejects trailing text and several values on one line; the
    value must be an object.  As a member of an outer object the line must
    also read strictly, which rejects brackets that close early, raw control
    characters and single-quoted JSON.
    """
    text = strip_ws(line)
    one_value = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    wrapped = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), _WRAPPED_OBJECT, _STRICT)
    strict = wrapped["v"].isNotNull()
    is_object = one_value & text.startswith("{") & text.endswith("}") & strict
    return F.when(line.isNull() | (text == ""), "empty").when(~is_object, "malformed")


def tag_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with their rejection reason (NULL when valid) and parsed record ``r``.

    Copies of a line are identical, so repeated keys are dropped only after
    each line is converted: the shuffle then moves compact canonical rows
    rather than the landed text.
    """
    reason = line_reason(F.col("line"))
    record = F.when(reason.isNull(), F.from_json(strip_ws(F.col("line")), LINE_RECORD))
    return lines.select("source_file", "line_no", "line", reason.alias("reason"), record.alias("r"))


def rejected_lines(tagged: DataFrame) -> DataFrame:
    """One row per rejected line: its file, number, original text and reason."""
    rejected = tagged.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    return rejected.dropDuplicates(LINE_KEY)


def _as_double(text: Column) -> Column:
    number = strip_ws(text)
    return F.when(number.rlike(_DECIMAL), number.try_cast("double"))


def convert_valid_lines(tagged: DataFrame) -> DataFrame:
    """Canonical telemetry of the valid lines with their file and line number, copies included."""
    parsed = tagged.where(F.col("reason").isNull()).select("source_file", "line_no", "r")
    metrics = F.when(
        F.col("r.metrics").isNotNull(),
        F.struct(*[_as_double(F.col(f"r.metrics.{n}")).alias(n) for n in METRIC_FIELDS]),
    )
    return parsed.select(
        "source_file",
        "line_no",
        F.col("r.satellite_id").alias("satellite_id"),
        parse_sample_time(F.col("r.timestamp")).alias("ts"),
        metrics.alias("metrics"),
        F.col("r.status").alias("status"),
    )


def parse_valid_lines(tagged: DataFrame) -> DataFrame:
    """Canonical telemetry of the valid lines, keyed by file and line number."""
    return convert_valid_lines(tagged).dropDuplicates(LINE_KEY)


def ground_station(source_file: Column) -> Column:
    """Ground station of a landed file: the name part before the last dash (``gs2`` in ``.../gs2-0000123.jsonl``)."""
    return F.regexp_extract(source_file, r"([^/]+)-[^/]*$", 1)


def station_coverage_daily(loaded: DataFrame) -> DataFrame:
    """Per ground station and UTC day of the samples: lines loaded, files and satellites heard.

    Distinct satellites and files are exact counts; both are small per
    station and day, and the aggregation combines map-side.
    """
    rows = loaded.where(F.col("ts").isNotNull()).select(
        ground_station(F.col("source_file")).alias("station"),
        utc_date(F.col("ts")).alias("day"),
        "source_file",
        "satellite_id",
    )
    return rows.groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("satellite_id").alias("satellites"),
    )
