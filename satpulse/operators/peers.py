"""Satellites whose temperatures rise and fall alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satpulse.functions.timecols import HOUR_SECONDS
from satpulse.operators.marts import first_reading_per_hour
from satpulse.sources import tables

PEERS = "satellite_id string, peer_id string, similarity double, shared_hours long"
NAMES = ["satellite_id", "peer_id", "similarity", "shared_hours"]
#: Hours that are held as a full matrix at a time.
_HOURS = 4096


def _long(series: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hour and value of all temperatures by hour, as differences from each satellite's mean."""
    rows = np.repeat(np.arange(len(series)), [len(x) for x in series["hours"]])
    values = np.concatenate([np.asarray(x) - np.mean(x) for x in series["temperatures"]])
    hours = np.concatenate(list(series["hours"]))
    order = np.argsort(hours, kind="stable")
    return rows[order], hours[order], values[order]


def _pair(a: pd.Series, b: pd.Series) -> float:
    """Correlation of two series over their shared hours, NaN if either is constant there."""
    _, i, j = np.intersect1d(a["hours"], b["hours"], return_indices=True)
    x, y = np.asarray(a["temperatures"])[i], np.asarray(b["temperatures"])[j]
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float((x @ y) / np.sqrt((x @ x) * (y @ y)))


def correlations(a: pd.DataFrame, b: pd.DataFrame, least_hours: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of shared hours of every series in ``a`` with every one in ``b``."""
    sums = np.zeros((6, len(a), len(b)))
    sides = [_long(a), _long(b)]
    first = min(hours[0] for _, hours, _ in sides)
    last = max(hours[-1] for _, hours, _ in sides)
    for start in range(first, last + 1, _HOURS):
        full = []
        for (rows, hours, values), n in zip(sides, (len(a), len(b))):
            part = slice(*np.searchsorted(hours, [start, start + _HOURS]))
            there, value = np.zeros((n, _HOURS)), np.zeros((n, _HOURS))
            there[rows[part], hours[part] - start] = 1
            value[rows[part], hours[part] - start] = values[part]
            full += [there, value]
        m, x, k, y = full
        sums += [m @ k.T, x @ k.T, m @ y.T, (x * x) @ k.T, m @ (y * y).T, x @ y.T]
    n, sx, sy, sxx, syy, sxy = sums
    vx, vy = n * sxx - sx * sx, n * syy - sy * sy
    with np.errstate(all="ignore"):
        found = (n * sxy - sx * sy) / np.sqrt(vx * vy)
    # Sums can't tell hardly any change from none.
    flat = (n >= least_hours) & ~((vx > 1e-6 * n * sxx) & (vy > 1e-6 * n * syy))
    for i, j in np.argwhere(flat):
        found[i, j] = _pair(a.iloc[i], b.iloc[j])
    return np.where(n >= least_hours, found.clip(-1, 1).round(12), np.nan), n.astype(np.int64)


def _best(a: pd.DataFrame, b: pd.DataFrame, found: np.ndarray, hours: np.ndarray, peers: int) -> list[np.ndarray]:
    """The columns of the result for the satellites in ``a``, with peers from ``b``."""
    order = np.argsort(-found, axis=1, kind="stable")[:, :peers]  # NaN last; equal ones stay in order of their ids
    i, j = np.repeat(np.arange(len(a)), order.shape[1]), order.ravel()
    known = ~np.isnan(found[i, j])
    i, j = i[known], j[known]
    ids = [x["satellite_id"].to_numpy(object) for x in (a, b)]
    return [ids[0][i], ids[1][j], found[i, j], hours[i, j]]


def similar_series(canonical: DataFrame, peers: int = 3, least_hours: int = 24, block: int = 200) -> DataFrame:
    """The ``peers`` satellites whose hourly temperatures correlate most with each satellite's.

    Only pairs with ``least_hours`` shared hours count, and only if both change in them; NULL and
    NaN temperatures are absent.  Similarities are rounded to 12 decimals, and the smaller id wins
    a tie.

    Every satellite is compared with all others, as matrix products of blocks of about ``block``
    satellites.  A task holds two blocks and hands on only the best of them.
    """
    hourly = first_reading_per_hour(canonical.where(F.col("satellite_id").isNotNull()))
    hourly = hourly.where(F.col("temperature_c").isNotNull() & ~F.isnan("temperature_c"))
    hour = F.floor(F.unix_seconds("interval_60_min") / F.lit(float(HOUR_SECONDS)))
    lists = hourly.groupBy("satellite_id").agg(F.array_sort(F.collect_list(F.struct(hour.alias("h"), "temperature_c"))).alias("all"))
    series = lists.select("satellite_id", F.col("all.h").alias("hours"), F.col("all.temperature_c").alias("temperatures"))
    series = tables.materialize(series, "hourly-temperatures")
    n_blocks = 1 + series.count() // block
    own = F.pmod(F.xxhash64("satellite_id"), F.lit(n_blocks))
    dealt = series.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other"))
    dealt = dealt.select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("satellite_id")
        a, b = rows[rows["own"] == key[0]], rows[rows["own"] == key[1]]
        parts = [[np.array([], object)] * 2 + [np.array([]), np.array([], np.int64)]]
        if len(a) and len(b):
            found, hours = correlations(a, b, least_hours)
            if key[0] == key[1]:
                found = np.triu(found, 1) + np.triu(found, 1).T
                np.fill_diagonal(found, np.nan)
            else:
                parts.append(_best(b, a, found.T, hours.T, peers))
            parts.append(_best(a, b, found, hours, peers))
        return pd.DataFrame(dict(zip(NAMES, map(np.concatenate, zip(*parts)))))

    best = dealt.groupBy("low", "high").applyInPandas(compare, PEERS)
    order = Window.partitionBy("satellite_id").orderBy(F.col("similarity").desc(), "peer_id")
    placed = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= peers)
    return placed.select("satellite_id", "place", "peer_id", "similarity", "shared_hours")
