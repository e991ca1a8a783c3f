"""Drop lines that many documents repeat, such as menus, notices and copied passages.

Normalised lines are exploded and hashed, and the documents of each hash are counted.  Where a line
is found in several documents, only the first of them keeps it.  What stays is put together again
by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satpulse.llm.hot_keys import join_counted
from satpulse.sources import tables

_WHITE_SPACE = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    bare = F.trim(line, F.lit(_WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _CAPITALS, _CAPITALS.lower()))


def _digest(prefix: str, *columns: str | Column) -> list[Column]:
    """128 bits of hash as two columns; the second hash starts from another seed."""
    return [F.xxhash64(*columns).alias(f"{prefix}1"), F.xxhash64(F.lit(prefix), *columns).alias(f"{prefix}2")]


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """``docs`` with ``text`` cut down, and ``n_lines`` (before) and ``n_dropped`` added.

    A line of at least ``min_chars`` characters that is found in at least ``min_docs`` documents
    stays only in the one with the smallest ``doc_id``, as often as it stands there.  White space at
    its ends and the case of A-Z make no difference.

    A null or empty text is one empty line.  Rows with equal ids count as one document.  Rows
    without an id don't count, but lose the lines that ``min_docs`` others have.  Columns called
    ``n_lines`` or ``n_dropped`` are replaced, all others are kept as they are.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
                         F.col("doc_id"), text.alias("text"))
    source = source.select("row", "doc_id", *_digest("doc", "doc_id", "text"), F.split("text", "\n", -1).alias("lines"))
    exploded = source.select("doc_id", "doc1", "doc2", F.posexplode("lines").alias("at", "line"))
    keyed = exploded.select("doc_id", "doc1", "doc2", "at", _line_key(F.col("line")).alias("key"))
    lines = tables.materialize(
        keyed.where(F.length("key") >= min_chars).select("doc_id", "doc1", "doc2", "at", *_digest("line", "key")), "lines"
    )
    counts = lines.groupBy("line1", "line2").agg(
        F.count_distinct("doc_id").alias("docs"), F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("held")
    )
    repeated = tables.materialize(counts.where(F.col("docs") >= min_docs).drop("docs"), "repeated-lines")
    found = join_counted(lines, repeated, ["line1", "line2"], "held")
    dropped = found.where(~F.col("doc_id").eqNullSafe(F.col("first"))).groupBy("doc1", "doc2").agg(
        F.collect_set("at").alias("dropped")
    )
    joined = source.drop("doc_id").join(dropped, ["doc1", "doc2"], "left")
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.array_except(places, F.coalesce("dropped", F.array().cast("array<int>")))
    counted = {"n_lines": F.size("lines").cast("long"), "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")}
    columns = {c: F.col("row")[c] for c in docs.columns if c not in counted}
    columns["text"] = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return joined.select(*[value.alias(name) for name, value in (columns | counted).items()])


def line_report(docs: DataFrame) -> DataFrame:
    """Each document's lines, how many of them were dropped, and a digest of the text that stays."""
    cut = drop_repeated_lines(docs.select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
