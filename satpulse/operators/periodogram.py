"""Orbital periods from unevenly timed sunlight readings.

A period is judged by the share of the readings' variance that a constant, a sine and a cosine of
that period explain.  Turned back by the middle of the searched frequencies, readings vary slowly,
so their sums over two minutes are all that the search needs.  These sums merge across tasks; a
Fourier transform of one satellite's sums then gives the shares of all periods at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satpulse.operators.levels import present

SHORTEST, LONGEST = 80.0, 130.0  # minutes
CELL_MINUTES = 2
# Tried frequencies lie this much closer than the time span tells apart, so that no peak is missed.
_FINER = 16
_MIDDLE = (1 / SHORTEST + 1 / LONGEST) / 2


def _minutes() -> Column:
    return F.unix_micros("ts") / F.lit(60e6)


def _turn(minutes: Column, frequency: float | Column) -> Column:
    return minutes * frequency * (-2 * math.pi)


def explained_share(n, y, yy, c, s, cc, cs, yc, ys):
    """Share of the variance explained, from the sums of 1, y, y*y, cos, sin, cos*cos, cos*sin, y*cos and y*sin."""
    var_c, var_s, cov = cc - c * c / n, (n - cc) - s * s / n, cs - c * s / n
    by_c, by_s, total = yc - y * c / n, ys - y * s / n, yy - y * y / n
    return (var_s * by_c * by_c + var_c * by_s * by_s - 2 * cov * by_c * by_s) / ((var_c * var_s - cov * cov) * total)


def best_period(cells: pd.DataFrame) -> float:
    """The period in minutes that explains most, from one satellite's sums per cell of CELL_MINUTES."""
    at = (cells["cell"] - cells["cell"].min()).to_numpy()
    offset = float(cells["cell"].min()) * CELL_MINUTES + CELL_MINUTES / 2
    size = 1 << int(np.ceil(np.log2((at.max() + 1) * _FINER)))
    ones = cells["c1"].to_numpy() + 1j * cells["s1"].to_numpy()
    twice = cells["c2"].to_numpy() + 1j * cells["s2"].to_numpy()
    flux = cells["yc"].to_numpy() + 1j * cells["ys"].to_numpy()
    steps = np.arange(-size // 2, size // 2)
    shift = steps / (size * CELL_MINUTES)
    inside = (_MIDDLE + shift >= 1 / LONGEST) & (_MIDDLE + shift <= 1 / SHORTEST)
    steps, shift = steps[inside], shift[inside]

    def transform(values: np.ndarray, times: int) -> np.ndarray:
        """Sums of ``values`` turned by each shift, and by the ends of the range."""
        grid = np.bincount(at, values.real, size) + 1j * np.bincount(at, values.imag, size)
        found = np.fft.fft(grid)[times * steps % size]
        ends = np.array([1 / LONGEST - _MIDDLE, 1 / SHORTEST - _MIDDLE])
        exact = np.exp(-2j * np.pi * times * np.outer(ends, at * CELL_MINUTES)) @ values
        return np.append(found, exact) * np.exp(-2j * np.pi * times * np.append(shift, ends) * offset)

    one, two, y = transform(ones, 1), transform(twice, 2), transform(flux, 1)
    n, total, squares = (cells[name].sum() for name in ("n", "y", "yy"))
    share = explained_share(n, total, squares, one.real, one.imag, (n + two.real) / 2, two.imag / 2, y.real, y.imag)
    return float(np.append(1 / (_MIDDLE + shift), [LONGEST, SHORTEST])[np.argmax(share)])


def orbit_periods(canonical: DataFrame, least_samples: int = 100, least_hours: int = 24) -> DataFrame:
    """Per satellite its samples with solar flux, the period from 80 to 130 minutes that explains
    most of the flux, and the share it explains.

    Both are NULL with too few samples, too short a time or a flux that never changes.  A satellite's
    cells are bounded by elapsed time and go to one task: 263,000 a year, which
    take about 250 MB there.
    """
    flux = canonical.select("satellite_id", "ts", _minutes().alias("minutes"), present("solar_flux").alias("y"))
    flux = flux.where(F.col("y").isNotNull())
    spans = flux.groupBy("satellite_id").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("y").alias("mean"),
        ((F.max("minutes") - F.min("minutes") >= least_hours * 60) & (F.min("y") < F.max("y"))).alias("varied"),
    )
    enough = (F.col("samples") >= least_samples) & F.col("varied")
    known = spans.where(enough).select(F.col("satellite_id").alias("known"), "mean")
    rows = flux.join(known, F.col("satellite_id") == F.col("known")).withColumn("y", F.col("y") - F.col("mean"))

    def sums(turn: Column, **more: Column) -> list[Column]:
        found = {"n": F.lit(1), "y": F.col("y"), "yy": F.col("y") * F.col("y"), **more}
        found |= {"yc": F.col("y") * F.cos(turn), "ys": F.col("y") * F.sin(turn)}
        return [F.sum(value).alias(name) for name, value in found.items()]

    turn = _turn(F.col("minutes"), _MIDDLE)
    cells = rows.groupBy("satellite_id", F.floor(F.col("minutes") / CELL_MINUTES).alias("cell")).agg(
        *sums(turn, c1=F.cos(turn), s1=F.sin(turn), c2=F.cos(2 * turn), s2=F.sin(2 * turn))
    )

    def search(own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"found": [own["satellite_id"].iloc[0]], "period_minutes": [best_period(own)]})

    periods = cells.groupBy("satellite_id").applyInPandas(search, "found string, period_minutes double")
    # The share of the chosen period comes from the raw readings.
    turn = _turn(F.col("minutes"), 1 / F.col("period_minutes"))
    exact = rows.join(periods, F.col("satellite_id") == F.col("found")).groupBy("found", "period_minutes").agg(
        *sums(turn, c=F.cos(turn), s=F.sin(turn), cc=F.cos(turn) * F.cos(turn), cs=F.cos(turn) * F.sin(turn))
    )
    names = ("n", "y", "yy", "c", "s", "cc", "cs", "yc", "ys")
    explained = exact.select("found", "period_minutes", explained_share(*map(F.col, names)).alias("explained"))
    joined = spans.join(explained, F.col("satellite_id") == F.col("found"), "left")
    return joined.select("satellite_id", "samples", "period_minutes", "explained")
