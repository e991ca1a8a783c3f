"""Mix document sources to target weights, cutting each source at its exact word budget.

Within a source, documents stand in a random but repeatable order.  Running totals of their
sizes, computed range by range, show where the budget ends; a budget above the source's size
repeats whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satpulse.sources import tables

#: Documents of a source in one range of the random order, on average.
RANGE_DOCS = 20_000


def source_sizes(sized: DataFrame) -> DataFrame:
    """``source``, ``docs`` and ``source_size`` of rows with ``source`` and ``size``."""
    return sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))


def ranked_weights(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``sizes`` with ``weight``: the given weights in turn over the sources by name, null last."""
    # One row for each source, however many documents there are.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[rank % len(weights)])


def budgets(weighted: DataFrame, most_epochs: float = 3.0) -> DataFrame:
    """``weighted`` with ``target``: the total size shared by ``weight``.

    No source gets more than ``most_epochs`` times its size; the excess goes to the others by
    weight until none is above.  Sources of size 0 get nothing.
    """
    weighted = tables.materialize(weighted, "source-weights")
    limit, level, full = F.col("source_size") * most_epochs, 0.0, -1
    while True:  # each pass fills at least one more source, or is the last
        capped = limit <= F.lit(level) * F.col("weight")
        row = weighted.agg(
            F.sum("source_size"), F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)
        ).first()
        if row[3] == full or not row[2]:
            break
        full, level = row[3], ((row[0] or 0) - (row[1] or 0)) / row[2]
    return weighted.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")).cast("double"))


def take_to_budget(sized: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """``taken`` words for each row of ``sized`` (``doc_id``, ``source``, ``size``), repeats counted.

    The rows of a source add up to its target rounded to whole words, so one document may be
    taken in part.  Runs with the same ``seed`` agree.  Null is a source of its own, and rows
    that repeat a document are taken one by one.
    """
    random = F.xxhash64(F.lit(seed), "doc_id")
    ranges = F.ceil(F.col("docs") / RANGE_DOCS)
    placed = tables.materialize(
        sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("_key", random)
        .withColumn("_range", F.floor((F.shiftrightunsigned("_key", 11) / F.lit(float(1 << 53))) * ranges)),
        "mixture",
    )
    totals = placed.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col("source").alias("_source"), F.col("_range").alias("_at"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_base")
    )
    within = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_base") + F.col("_before")
    epochs = F.floor(F.round("target") / F.col("source_size"))
    rest = F.round("target") - epochs * F.col("source_size") - before
    taken = F.when(F.col("source_size") > 0, epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
    return (
        placed.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(tables.materialize(totals, "mixture-ranges"), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_at")))
        .withColumn("taken", F.coalesce(taken, F.lit(0)).cast("long"))
        .drop("_source", "_at", "_range", "_key", "_base", "_before", "docs", "weight")
    )


def n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mixture(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each document, sources weighing 5, 2, 1 in turn by name.

    A null text has no words and null is a source of its own, after all others."""
    sized = tables.materialize(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "document-sizes")
    mixed = take_to_budget(sized, budgets(ranked_weights(source_sizes(sized))))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as many times as it is taken.

    Texts stay whole: a document taken in part counts if at least half of it is taken.
    Documents without words are left out."""
    taken = mixture(docs).select(F.col("doc_id").alias("_id"), F.round(F.try_divide("taken", "size")).cast("int").alias("_n"))
    times = taken.where("_n > 0").groupBy("_id").agg(F.max("_n").alias("_n"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    repeated = rows.join(times, F.col("doc_id").eqNullSafe(F.col("_id")))
    return repeated.select("row", F.explode(F.sequence(F.lit(1), "_n"))).select("row.*")
