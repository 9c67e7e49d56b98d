"""Dates on which daily revenue moved to a new level.

Each territory group's series has one value per sales date, so its length is
bounded by the calendar; the groups are worked on side by side.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 7
SEGMENT = "territory_group string, segment_start date, segment_end date, sales_days bigint, mean_revenue double, previous_mean double"


def best_cuts(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the cheapest segments of a series begin.

    A segment of at least ``least`` values costs its squared differences from
    its mean plus 2 ln(n) times the noise, half the mean squared difference
    between neighbours. Of equally cheap segmentations, the one with the fewest
    segments and then the earliest cuts is taken.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    values = values - values.mean()
    penalty = 2 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    total, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values ** 2))
    same = 1e-12 * squares[-1]
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0
    for end in range(least, n + 1):
        start = np.arange(0, end - least + 1)
        spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        whole = cost[start] + np.maximum(spread, 0) + penalty
        cost[end] = whole.min()
        ties = start[whole <= cost[end] + same]
        cuts[end] = min((cuts[s] + (int(s),) for s in ties), key=lambda c: (len(c), c))
    return list(cuts[n])


def segments(series: pd.DataFrame) -> pd.DataFrame:
    """The segments of one group's series."""
    series = series.sort_values("order_date")
    revenue = series["revenue"].to_numpy(float)
    starts = best_cuts(revenue)
    ends = [*starts[1:], len(revenue)]
    means = [float(np.mean(revenue[a:b])) for a, b in zip(starts, ends)]
    dates = series["order_date"].to_numpy()
    return pd.DataFrame({
        "territory_group": series["territory_group"].iloc[0], "segment_start": dates[starts], "segment_end": dates[np.array(ends) - 1],
        "sales_days": np.subtract(ends, starts), "mean_revenue": means, "previous_mean": [None, *means[:-1]]})


def revenue_change_points(fact: DataFrame) -> DataFrame:
    """Segments of steady daily revenue per territory group, with the level before each."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of this package
    daily = fact.groupBy("territory_group", "order_date").agg(F.sum("revenue").cast("double").alias("revenue"))
    return daily.groupBy("territory_group").applyInPandas(segments, SEGMENT)
