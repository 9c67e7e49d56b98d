"""Join helpers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (products, territories, categories) are broadcast only when
# a bounded count proves them at most this many rows; larger lookups are
# left to the planner's shuffle joins.
LOOKUP_BROADCAST_ROWS = 200_000

# Rows of the larger side that one task of a dealt join gets at most, on average.
TASK_ROWS = 1_000_000
# Up to so many rows the planner deals the join itself: the smaller side may then fit a broadcast.
PLANNED_ROWS = 8_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a
    large table, and a table above the bound keeps a shuffle join.
    """
    size = df.limit(max_rows + 1).count()
    return F.broadcast(df) if size <= max_rows else df


def broadcast_all_if_bounded(frames: list[DataFrame],
                             max_rows: int = LOOKUP_BROADCAST_ROWS) -> list[DataFrame]:
    """``broadcast_if_bounded`` for several lookups, proving every bound in one Spark job."""
    counts = None
    for i, df in enumerate(frames):
        part = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(i).alias("i"), "n")
        counts = part if counts is None else counts.unionByName(part)
    sizes = {row["i"]: row["n"] for row in counts.collect()}
    return [F.broadcast(df) if sizes[i] <= max_rows else df for i, df in enumerate(frames)]


def dealt_by_rows(df: DataFrame, key: str, rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` with equal ``key`` values in one task, and a task for every ``task_rows`` of ``rows``.

    For steps that make far more rows than are shuffled to them: tasks sized by
    shuffled bytes would hold more of these the larger the input is.
    """
    return df.repartition(max(1, math.ceil(rows / task_rows)), key)


def join_dealt_by_rows(large: DataFrame, small: DataFrame, key: str, rows: int) -> DataFrame:
    """Inner join on ``key`` whose tasks stay the same size however many ``rows`` ``large`` has.

    Shuffled tasks are otherwise sized by compressed bytes. Narrow rows compress
    to a few bytes but take ten times as much or more once they are sorted and grouped,
    and groupings that include ``key`` run in the same tasks as the join.
    """
    if rows > PLANNED_ROWS:
        tasks = math.ceil(rows / TASK_ROWS)
        large, small = large.repartition(tasks, key), small.repartition(tasks, key)
    return large.join(small, key)
