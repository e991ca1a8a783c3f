"""Lasting shifts in a satellite's daily battery voltage."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satpulse.functions.timecols import utc_date

# Earlier sample times come from clock resets.
FIRST_DAY = "2000-01-01"
# Costs closer than this are equal: sums of squares carry rounding errors.
_EQUAL = 1e-9


def present(name: str) -> Column:
    """The reading where it is neither NULL nor NaN and belongs to a satellite and a real time."""
    value = F.col(f"metrics.{name}")
    placed = F.col("satellite_id").isNotNull() & (utc_date(F.col("ts")) >= F.lit(FIRST_DAY).cast("date"))
    return F.when(placed & ~F.isnan(value), value)


def cut_levels(values: np.ndarray, cut_cost: float) -> list[int]:
    """Where each level starts, so that squared distances from the levels' means plus ``cut_cost``
    for each cut are least; if equal, with fewer, then earlier cuts.

    Prefix sums give the cost of any stretch of days at once, so each day
    takes one pass over the days after it.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred * centred))
    best, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n, n)
    for start in range(n - 1, -1, -1):
        stops = np.arange(start + 1, n + 1)
        level = squares[stops] - squares[start] - (sums[stops] - sums[start]) ** 2 / (stops - start)
        total = level + best[stops] + np.where(stops < n, cut_cost, 0.0)
        equal = np.flatnonzero(total <= total.min() + _EQUAL)
        more = cuts[stops[equal]] + (stops[equal] < n)
        stop = stops[equal[np.argmin(more)]]
        best[start], cuts[start], following[start] = total[stop - start - 1], more.min(), stop
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def battery_levels(canonical: DataFrame, cut_cost: float = 0.2) -> DataFrame:
    """The levels that a satellite's daily mean battery voltage stayed at, with the shift from the level before.

    Raw rows are averaged per satellite and UTC day first.  One task then
    holds a satellite's days, whose number is bounded by elapsed time.
    """
    readings = canonical.select("satellite_id", utc_date(F.col("ts")).alias("day"), present("battery_voltage").alias("volts"))
    daily = readings.where(F.col("volts").isNotNull()).groupBy("satellite_id", "day").agg(F.avg("volts").alias("volts"))

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        volts = days["volts"].to_numpy()
        starts = cut_levels(volts, cut_cost)
        stops = [*starts[1:], len(days)]
        means = np.array([volts[a:b].mean() for a, b in zip(starts, stops)])
        return pd.DataFrame(
            {
                "satellite_id": days["satellite_id"].iloc[0],
                "first_day": days["day"].iloc[starts].to_numpy(),
                "last_day": days["day"].iloc[[b - 1 for b in stops]].to_numpy(),
                "days": np.diff([*starts, len(days)]),
                "mean_voltage": means,
                "shift": [None, *np.diff(means)],
            }
        )

    schema = "satellite_id string, first_day date, last_day date, days long, mean_voltage double, shift double"
    return daily.groupBy("satellite_id").applyInPandas(levels, schema)
