"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys in the broadcast part of a join, at most.
MOST_HOT = 100_000


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], held: str) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has one row for each key and in ``held`` the number
    of ``rows`` with that key.

    Keys with more than 1 in MOST_HOT of these rows are broadcast, and there can't be more than
    MOST_HOT of them, however large the tables are.  All others are shuffled; none of them is
    large.  Both tables are read more than once, so they should be stored.
    """
    total = keys.agg(F.sum(held)).first()[0] or 0
    is_hot = F.col(held) > F.lit(total / MOST_HOT)
    hot = keys.where(is_hot).drop(held)
    others = rows.join(F.broadcast(hot.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(hot), on).unionByName(others.join(keys.where(~is_hot).drop(held), on))
