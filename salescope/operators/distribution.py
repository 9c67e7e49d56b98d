"""Distributions and outliers of line revenue and quantity.

Histograms bin with bounds taken from one min/max aggregation. Quartiles
are exact and linearly interpolated (position p(n-1)), found by the
distributed search in ``salescope.functions.quantiles``; the approximate
variants use Spark's bounded-memory sketches (Greenwald-Khanna quantiles,
HyperLogLog++ distinct counts) for facts where even that is too costly.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.quantiles import exact_quantiles
from salescope.operators.marts import over_fact
from salescope.schemas import FACT_COLUMNS

BINS = 50
IQR_FACTOR = 1.5
MEASURES = ["revenue", "order_qty"]
APPROX_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _measure_values(fact: DataFrame, measures: list[str]) -> DataFrame:
    """Long form (measure, value) of the non-NULL values, one scan for all measures."""
    stacked = fact.select(*[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        [], measures, "measure", "value")
    return stacked.filter(F.col("value").isNotNull())


def histogram(fact: DataFrame, measures: list[str] = MEASURES, bins: int = BINS) -> DataFrame:
    """Equal-width bin counts per measure; every bin present, empty ones with 0.

    Bins span min to max (widened by 0.5 each way for a constant column),
    are left-closed, and the last is closed at both ends. One aggregation
    finds the bounds, one more counts every measure's bins.
    """
    spark = fact.sparkSession
    values = _measure_values(fact, measures)
    bounds = {}
    for r in values.groupBy("measure").agg(F.min("value").alias("lo"),
                                           F.max("value").alias("hi")).collect():
        lo, hi = r["lo"], r["hi"]
        bounds[r["measure"]] = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    present = [m for m in measures if m in bounds]
    if not present:
        return spark.createDataFrame(
            [], "measure string, bin int, bin_start double, bin_end double, count bigint")
    lo_col = F.lit(None).cast("double")
    hi_col = F.lit(None).cast("double")
    for m in present:
        lo_col = F.when(F.col("measure") == m, F.lit(bounds[m][0])).otherwise(lo_col)
        hi_col = F.when(F.col("measure") == m, F.lit(bounds[m][1])).otherwise(hi_col)
    idx = F.least(F.floor((F.col("value") - lo_col) * F.lit(float(bins)) / (hi_col - lo_col)),
                  F.lit(bins - 1)).cast("int")
    counts = values.groupBy("measure", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    # Bin edges: (measures x bins) rows computed from the collected bounds.
    edge_rows = [(m, i, bounds[m][0] + i * (bounds[m][1] - bounds[m][0]) / float(bins),
                  bounds[m][0] + (i + 1) * (bounds[m][1] - bounds[m][0]) / float(bins))
                 for m in present for i in range(bins)]
    edges = spark.createDataFrame(
        edge_rows, "measure string, bin int, bin_start double, bin_end double")
    return (edges.join(counts, ["measure", "bin"], "left")
            .select("measure", "bin", "bin_start", "bin_end",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("measure", "bin"))


def iqr_fences(fact: DataFrame, col: str = "revenue", k: float = IQR_FACTOR) -> DataFrame:
    """First and third quartile, their range and the fences at k ranges beyond them."""
    q = exact_quantiles(fact, col, [0.25, 0.75])
    q1, q3 = q[0.25], q[0.75]
    row = (None, None, None, None, None) if q1 is None else (
        q1, q3, q3 - q1, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return fact.sparkSession.createDataFrame(
        [row], "q1 double, q3 double, iqr double, lower_fence double, upper_fence double")


def _fences(fact: DataFrame, col: str, k: float) -> tuple[float | None, float | None]:
    q = exact_quantiles(fact, col, [0.25, 0.75])
    if q[0.25] is None:
        return None, None
    spread = q[0.75] - q[0.25]
    return q[0.25] - k * spread, q[0.75] + k * spread


def iqr_outliers(fact: DataFrame, col: str = "revenue", k: float = IQR_FACTOR) -> DataFrame:
    """Rows strictly outside the interquartile fences (on a fence is not an outlier)."""
    lower, upper = _fences(fact, col, k)
    if lower is None:
        return fact.limit(0)
    value = F.col(col).cast("double")
    return fact.filter((value < F.lit(lower)) | (value > F.lit(upper)))


def top_outliers(fact: DataFrame, col: str = "revenue", n: int = 10,
                 k: float = IQR_FACTOR) -> DataFrame:
    """The n outliers with the highest value, ranked; ties broken by every column.

    A distributed top-n (each task keeps its best n); the rank window then
    runs over those n rows only.
    """
    order = [F.desc(col)] + [F.asc_nulls_first(c) for c in fact.columns if c != col]
    top = iqr_outliers(fact, col, k).orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("revenue_rank"), *fact.columns)


def boxplot_stats(fact: DataFrame, measures: list[str] = MEASURES,
                  k: float = IQR_FACTOR) -> DataFrame:
    """Quartiles, whiskers and flier count per measure.

    Whiskers end at the most extreme values inside the fences; fliers lie
    strictly outside them. The long-form values are persisted once and
    shared by every measure's quantile search and the whisker pass.
    """
    spark = fact.sparkSession
    values = _measure_values(fact, measures).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = []
        for measure in measures:
            q = exact_quantiles(values.filter(F.col("measure") == measure), "value",
                                [0.25, 0.5, 0.75], persist=False)
            if q[0.25] is None:
                continue
            q1, med, q3 = q[0.25], q[0.5], q[0.75]
            rows.append((measure, q1, med, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1)))
        schema = ("measure string, q1 double, median double, q3 double, "
                  "lower_fence double, upper_fence double")
        fences = spark.createDataFrame(rows, schema)
        inside = ((F.col("value") >= F.col("lower_fence"))
                  & (F.col("value") <= F.col("upper_fence")))
        whiskers = values.join(F.broadcast(fences), "measure").groupBy("measure").agg(
            F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
            F.count_if(~inside).cast("bigint").alias("flier_count"))
        # The result is small; materialise it so the cached values can be released.
        result = (fences.join(whiskers, "measure")
                  .select("measure", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                          "flier_count").orderBy("measure").collect())
    finally:
        values.unpersist()
    return spark.createDataFrame(result, "measure string, q1 double, median double, q3 double, "
                                 "lower_whisker double, upper_whisker double, flier_count bigint")


def approx_quantiles(fact: DataFrame, col: str = "revenue", probs: list[float] = APPROX_PROBS,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with rank error at most n / accuracy; values from the data."""
    sketch = fact.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("v"))
    return (sketch.filter(F.col("q").isNotNull())
            .select(F.explode(pairs).alias("e"))
            .select(F.col("e.p").alias("p"), F.col("e.v").alias(col)))


def approx_distinct_by_category(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and orders per category (HyperLogLog++)."""
    return fact.groupBy("product_category").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.approx_count_distinct("order_id", rsd).alias("approx_orders"))


LINE_HISTOGRAMS_SQL = over_fact("""
, v AS (
  SELECT 'revenue' AS measure, CAST(revenue AS DOUBLE) AS value FROM fact_sales
  UNION ALL SELECT 'order_qty', CAST(order_qty AS DOUBLE) FROM fact_sales),
b AS (
  SELECT measure,
         CASE WHEN MIN(value) = MAX(value) THEN MIN(value) - 0.5 ELSE MIN(value) END AS lo,
         CASE WHEN MIN(value) = MAX(value) THEN MAX(value) + 0.5 ELSE MAX(value) END AS hi
  FROM v WHERE value IS NOT NULL GROUP BY measure),
c AS (
  SELECT v.measure,
         CAST(LEAST(FLOOR((v.value - b.lo) * 50.0 / (b.hi - b.lo)), 49) AS INTEGER) AS bin,
         COUNT(*) AS n
  FROM v JOIN b ON v.measure = b.measure WHERE v.value IS NOT NULL GROUP BY 1, 2)
SELECT b.measure, CAST(i.i AS INTEGER) AS bin,
       b.lo + i.i * (b.hi - b.lo) / 50.0 AS bin_start,
       b.lo + (i.i + 1) * (b.hi - b.lo) / 50.0 AS bin_end,
       COALESCE(c.n, 0) AS count
FROM b CROSS JOIN range(50) i(i)
LEFT JOIN c ON c.measure = b.measure AND c.bin = i.i
ORDER BY 1, 2
""")

IQR_FENCES_SQL = over_fact("""
, q AS (
  SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS q3 FROM fact_sales)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
""")

IQR_OUTLIERS_SQL = over_fact("""
, q AS (
  SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS q3 FROM fact_sales)
SELECT f.* FROM fact_sales f, q
WHERE CAST(f.revenue AS DOUBLE) < q.q1 - 1.5 * (q.q3 - q.q1)
   OR CAST(f.revenue AS DOUBLE) > q.q3 + 1.5 * (q.q3 - q.q1)
""")

TOP_REVENUE_OUTLIERS_SQL = over_fact("""
, q AS (
  SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS q3 FROM fact_sales),
o AS (
  SELECT f.* FROM fact_sales f, q
  WHERE CAST(f.revenue AS DOUBLE) < q.q1 - 1.5 * (q.q3 - q.q1)
     OR CAST(f.revenue AS DOUBLE) > q.q3 + 1.5 * (q.q3 - q.q1))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, ORDER_REST) AS INTEGER) AS revenue_rank, *
FROM o ORDER BY revenue DESC, ORDER_REST LIMIT 10
""".replace("ORDER_REST", ", ".join(f"{c} ASC NULLS FIRST" for c in FACT_COLUMNS
                                    if c != "revenue")))

BOXPLOT_STATS_SQL = over_fact("""
, v AS (
  SELECT 'revenue' AS measure, CAST(revenue AS DOUBLE) AS value FROM fact_sales
  UNION ALL SELECT 'order_qty', CAST(order_qty AS DOUBLE) FROM fact_sales),
q AS (
  SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM v WHERE value IS NOT NULL GROUP BY measure)
SELECT q.measure, q.q1, q.median, q.q3,
       MIN(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS flier_count
FROM q JOIN v ON v.measure = q.measure AND v.value IS NOT NULL
GROUP BY q.measure, q.q1, q.median, q.q3 ORDER BY 1
""")
