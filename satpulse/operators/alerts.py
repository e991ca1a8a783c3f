"""Alert messages: each fired rule's rows rendered as a fixed-width text table.

A message is the rule's description, a newline, then ``<pre>``, a header,
one line per row ordered by satellite id (NULL first) and ``</pre>``, each
on its own line.  Columns are padded on the right to
``max(12, longest cell or name)`` and joined by one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satpulse.functions.timecols import utc_text

MIN_WIDTH = 12
MESSAGE_COLUMNS = ["rule_order", "rule", "description", "data", "message"]

# Columns shown for each rule, in table order, with how each cell is printed.
_TEMPERATURE_TABLE = [
    ("satellite_id", "text"),
    ("interval_60_min", "time"),
    ("temperature_c", "fixed6"),
    ("grad", "fixed2"),
    ("row_number", "int"),
]
_SPEED_TABLE = [
    ("satellite_id", "text"),
    ("interval", "text"),
    ("avg_speed", "fixed6"),
    ("max_speed", "fixed6"),
    ("min_speed", "fixed6"),
    ("row_number", "int"),
]


def escape_html(text: Column) -> Column:
    return F.replace(
        F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
        F.lit(">"),
        F.lit("&gt;"),
    )


def fixed_decimals(value: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, as text; NaN and infinities spelled out."""
    as_decimal = value.try_cast(f"decimal(38,{places})").cast("string")
    return (
        F.when(F.isnan(value), F.lit("NaN"))
        .when(value == F.lit(float("inf")), F.lit("Infinity"))
        .when(value == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(as_decimal)
    )


def cell_text(col: str, kind: str) -> Column:
    c = F.col(col)
    if kind == "text":
        shown = escape_html(c)
    elif kind == "time":
        shown = utc_text(c)
    elif kind == "fixed6":
        shown = fixed_decimals(c, 6)
    elif kind == "fixed2":
        shown = fixed_decimals(c, 2)
    else:
        shown = c.cast("string")
    return F.coalesce(shown, F.lit("NULL"))


def _per_rule(speed: Column, temperature: Column) -> Column:
    return F.when(F.col("rule") == F.lit("speed_out_of_band"), speed).otherwise(temperature)


def alert_messages(report: DataFrame) -> DataFrame:
    """One message per fired rule of an anomaly report; no row for a silent rule.

    All rules render in one pass: each report row becomes an array of cell
    texts, column widths come from one aggregate per rule and position (at
    most a few dozen values, broadcast back), and one more aggregate gathers
    each rule's lines in satellite order.  A rule's table has one line per
    satellite that fired, so its size follows the fleet, not the telemetry
    volume.
    """
    cells = _per_rule(
        F.array(*[cell_text(name, kind) for name, kind in _SPEED_TABLE]),
        F.array(*[cell_text(name, kind) for name, kind in _TEMPERATURE_TABLE]),
    )
    names = _per_rule(
        F.array(*[F.lit(name) for name, _ in _SPEED_TABLE]),
        F.array(*[F.lit(name) for name, _ in _TEMPERATURE_TABLE]),
    )
    rows = report.select("rule_order", "rule", "description", "satellite_id", cells.alias("cells"), names.alias("names"))
    longest = (
        rows.select("rule", F.posexplode("cells").alias("pos", "cell"))
        .groupBy("rule", "pos")
        .agg(F.max(F.length("cell")).alias("longest"))
        .groupBy("rule")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "longest"))).alias("longest"))
    )
    sized = rows.join(F.broadcast(longest), "rule").withColumn(
        "widths",
        F.transform(
            "names",
            lambda name, i: F.greatest(F.lit(MIN_WIDTH), F.length(name), F.col("longest")[i]["longest"]),
        ),
    )

    def padded(values: str) -> Column:
        return F.array_join(F.zip_with(values, "widths", lambda v, w: F.rpad(v, w, " ")), " ")

    lines = sized.select(
        "rule_order",
        "rule",
        "description",
        padded("names").alias("header"),
        F.struct("satellite_id", padded("cells").alias("line")).alias("row"),
    )
    gathered = lines.groupBy("rule_order", "rule", "description").agg(
        F.first("header").alias("header"), F.sort_array(F.collect_list("row")).alias("rows")
    )
    body = F.array_join(F.transform(F.col("rows"), lambda r: r["line"]), "\n")
    data = F.concat_ws("\n", F.lit("<pre>"), F.col("header"), body, F.lit("</pre>"))
    return gathered.select(
        "rule_order",
        "rule",
        "description",
        data.alias("data"),
        F.concat_ws("\n", F.col("description"), data).alias("message"),
    )
