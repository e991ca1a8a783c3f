"""Column expressions for sample times.

Sample times are stored as Spark ``timestamp`` instants.  Every bucket and
every text rendering here is computed from epoch microseconds, so results
are in UTC whatever the session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sample-time text: date, 'T' or one space, a time of day, an
# optional fraction of up to 6 digits, then 'Z', a +HH:MM / -HH:MM offset,
# or nothing.  Field ranges (month 13, hour 25, February 30th) are checked
# by the cast that follows.
SAMPLE_TIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?$"
# White space stripped from both ends of sample-time text.
_WHITE_SPACE = " \t\n\r\f\u000b"

_MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3600
_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.trim(col, F.lit(_WHITE_SPACE))


def parse_sample_time(text: Column) -> Column:
    """Parse sample-time text to an instant; anything else gives NULL.

    Text without a zone is read as UTC.  Impossible dates and times
    (February 30th, hour 25) give NULL rather than an error.  Once the
    pattern matched, a zone is present exactly when the text ends in ``Z``
    or has a sign six characters from its end.
    """
    s = strip_ws(text)
    has_zone = s.endswith(F.lit("Z")) | F.substring(s, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(SAMPLE_TIME_PATTERN), zoned).try_cast("timestamp")


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` that holds ``ts``.

    ``ts`` is referenced once, so an upstream parse is never duplicated and
    nested-column pruning still reaches the scan.  Buckets are whole seconds,
    and a double holds every timestamp's whole seconds exactly.
    """
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(float(seconds))) * F.lit(seconds))


def utc_wall(ts: Column) -> Column:
    """The instant as a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_NTZ_EPOCH))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC (any fraction of a second is cut off)."""
    return F.substring(utc_wall(ts).cast("string"), 1, 19)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of the instant."""
    return utc_wall(ts).cast("date")


def plus_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * _MICROS_PER_SECOND))


def bucket_label(start: Column, seconds: int) -> Column:
    """Bucket label ``start:end`` with both ends as ``yyyy-MM-dd HH:mm:ss`` UTC."""
    return F.concat(utc_text(start), F.lit(":"), utc_text(plus_seconds(start, seconds)))


def label_start(label: Column) -> Column:
    """Start instant of a ``start:end`` bucket label, read as UTC."""
    return parse_sample_time(F.substring(label, 1, 19))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two instants in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_SECOND))
