"""Exact quantiles without gathering a column in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one task's memory, which does not survive a very large fact. Here the
k-th smallest value is found by histogram refinement: one aggregation
counts values per equal-width bucket (with each bucket's min and max), the
bucket holding rank k is located from the counts, and the search repeats
inside that bucket until it holds one distinct value or few enough values
to bring back. Every step is a distributed aggregation; the driver only
sees bucket counts and, at the end, at most ``max_collect`` values.
"""

from __future__ import annotations

import math
from typing import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 8192
MAX_COLLECT = 50_000
MAX_PASSES = 64


def _bucket_of(x, lo: float, hi: float, buckets: int):
    width = hi - lo
    raw = F.floor((x - F.lit(lo)) * F.lit(float(buckets)) / F.lit(width))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int")


def column_stats(data: DataFrame) -> dict:
    """Count, min and max of column ``x`` in one aggregation."""
    row = data.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
                   F.max("x").alias("hi")).first()
    return row.asDict()


def order_statistics(values: DataFrame, col: str, ranks: Iterable[int],
                     buckets: int = BUCKETS, max_collect: int = MAX_COLLECT,
                     stats: dict | None = None) -> dict[int, float]:
    """The k-th smallest non-NULL value of ``col`` (0-based k) for each requested rank."""
    x = F.col(col)
    data = values.select(x.cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = stats or column_stats(data)
    wanted = sorted(set(ranks))
    if not wanted:
        return {}
    if stats["n"] == 0 or wanted[0] < 0 or wanted[-1] >= stats["n"]:
        raise ValueError(f"ranks {wanted} outside 0..{stats['n'] - 1}")
    found: dict[int, float] = {}
    # Each open search: (lo, hi, rank offset of lo within the column, ranks inside).
    open_searches = [(stats["lo"], stats["hi"], 0, wanted)]
    passes = 0
    while open_searches:
        passes += 1
        if passes > MAX_PASSES:
            raise RuntimeError("quantile search did not converge")
        next_searches = []
        for lo, hi, offset, inside in open_searches:
            if lo == hi:
                found.update({k: lo for k in inside})
                continue
            window = data.filter((F.col("x") >= lo) & (F.col("x") <= hi))
            # At most ``buckets`` rows: sorted on the driver, no range-sort job.
            hist = sorted(window.groupBy(_bucket_of(F.col("x"), lo, hi, buckets).alias("b"))
                          .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("mn"),
                               F.max("x").alias("mx"))
                          .collect(), key=lambda r: r["b"])
            start = offset
            spans = []
            for row in hist:
                spans.append((start, start + row["c"], row))
                start += row["c"]
            small: list[tuple[int, list[int]]] = []
            for first, end, row in spans:
                here = [k for k in inside if first <= k < end]
                if not here:
                    continue
                if row["mn"] == row["mx"]:
                    found.update({k: row["mn"] for k in here})
                elif row["c"] <= max_collect:
                    small.append((row["b"], here, first))
                else:
                    next_searches.append((row["mn"], row["mx"], first, here))
            if small:
                chosen = [b for b, _, _ in small]
                # At most ``max_collect`` values per chosen bucket, sorted on the driver.
                counted = sorted(window.filter(_bucket_of(F.col("x"), lo, hi, buckets)
                                               .isin(chosen))
                                 .groupBy("x").agg(F.count(F.lit(1)).alias("c"))
                                 .collect(), key=lambda r: r["x"])
                for b, here, first in small:
                    lo_b = next(r["mn"] for _, _, r in spans if r["b"] == b)
                    hi_b = next(r["mx"] for _, _, r in spans if r["b"] == b)
                    position = first
                    for row in counted:
                        if row["x"] < lo_b or row["x"] > hi_b:
                            continue
                        for k in here:
                            if position <= k < position + row["c"]:
                                found[k] = row["x"]
                        position += row["c"]
        open_searches = next_searches
    return found


def exact_quantiles(values: DataFrame, col: str, probs: list[float],
                    persist: bool = True) -> dict[float, float | None]:
    """Linearly interpolated quantiles (position p(n-1)); None on no values.

    The values are persisted for the few passes the search takes, so the
    input plan runs once.
    """
    data = values.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = column_stats(data)
        n = stats["n"]
        if n == 0:
            return {p: None for p in probs}
        ranks = {}
        for p in probs:
            pos = p * (n - 1)
            ranks[p] = (pos, math.floor(pos), math.ceil(pos))
        found = order_statistics(data, "x", {r for _, lo, hi in ranks.values() for r in (lo, hi)},
                                 stats=stats)
        out = {}
        for p, (pos, lo, hi) in ranks.items():
            a, b = found[lo], found[hi]
            out[p] = a if lo == hi else a + (pos - lo) * (b - a)
        return out
    finally:
        if persist:
            data.unpersist()
