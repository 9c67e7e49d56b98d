"""Whole-fact KPIs, the latest-day revenue check and the daily validation gates.

Date-level steps (daily revenue, its trailing mean, the backfill's running
sums) run over one row per sales date: their size is bounded by the
calendar, not by the number of lines, so their unpartitioned windows are
safe at any data volume. Everything line-level is a partial aggregation.
"""

from __future__ import annotations

import logging
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.measures import MONEY_TOTAL, as_double, money_total, ratio
from salescope.operators.marts import over_fact
from salescope.session import stored_copy

log = logging.getLogger(__name__)

TRAILING_DAYS = 7
DROP_THRESHOLD = 0.5
MAX_AGE_DAYS = 2


def _count_where(condition: Column) -> Column:
    return F.coalesce(F.count_if(condition), F.lit(0)).cast("bigint")


def base_kpi(fact: DataFrame) -> DataFrame:
    """Rows, NULL-revenue rows, distinct orders, revenue, customers, AOV, latest date.

    Lines are first combined per (order, customer), so the two distinct
    counts run over orders, not lines.
    """
    per_order = fact.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("revenue").isNull()).alias("null_lines"),
        F.sum("revenue").alias("revenue"),
        F.max("order_date").alias("latest"))
    kpi = per_order.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("null_lines"), F.lit(0)).cast("bigint").alias("null_revenue_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        money_total("revenue").alias("total_revenue"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.max("latest").alias("latest_order_date"))
    return kpi.select("total_rows", "null_revenue_rows", "distinct_orders", "total_revenue",
                      "customer_count", ratio("total_revenue", "distinct_orders").alias("aov"),
                      "latest_order_date")


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per sales date (dates without sales are absent)."""
    return fact.groupBy("order_date").agg(F.sum("revenue").alias("daily_revenue"))


def _trailing_frame() -> Window:
    return Window.orderBy("order_date").rowsBetween(-TRAILING_DAYS, -1)


def trailing_revenue(fact: DataFrame) -> DataFrame:
    """Each sales date's revenue beside the mean of the seven preceding sales dates.

    The frame counts sales dates, not calendar days; the first date has NULL.
    The mean is the window's decimal sum divided, in double, by its count.
    """
    frame = _trailing_frame()
    return (daily_revenue(fact)
            .withColumn("prev_7day_avg", ratio(F.sum("daily_revenue").over(frame),
                                               F.count("daily_revenue").over(frame)))
            .select("order_date", "daily_revenue", "prev_7day_avg")
            .orderBy("order_date"))


def _drop_flag(revenue: Column, window_sum: Column, window_count: Column,
               threshold: float) -> Column:
    """1 when revenue < mean * threshold, compared exactly in decimal; else 0."""
    limit = window_sum * F.lit(Decimal(str(threshold)))
    below = (window_count > 0) & (revenue * window_count < limit)
    return F.when(below, 1).otherwise(0).cast("int")


def _with_trailing_parts(daily: DataFrame) -> DataFrame:
    frame = _trailing_frame()
    return (daily.withColumn("w_sum", F.sum("daily_revenue").over(frame))
            .withColumn("w_count", F.count("daily_revenue").over(frame)))


def latest_revenue_check(fact: DataFrame, threshold: float = DROP_THRESHOLD) -> DataFrame:
    """The latest sales date, its ratio to the trailing mean and a drop flag.

    The trailing mean is evaluated over all history before the latest row is
    taken. No row on an empty fact.
    """
    latest = (_with_trailing_parts(daily_revenue(fact))
              .orderBy(F.desc("order_date")).limit(1))
    mean = ratio("w_sum", "w_count")
    return latest.select(
        F.col("order_date").alias("latest_revenue_date"),
        as_double("daily_revenue").alias("daily_revenue"),
        mean.alias("prev_7day_avg"),
        F.try_divide(as_double("daily_revenue"), mean).alias("revenue_ratio"),
        _drop_flag(F.col("daily_revenue"), F.col("w_sum"), F.col("w_count"), threshold)
        .alias("revenue_drop_flag"))


def zero_revenue_categories(fact: DataFrame) -> DataFrame:
    """Categories (NULL included) whose all-time revenue sums to exactly zero."""
    totals = fact.groupBy("product_category").agg(F.sum("revenue").alias("total"))
    return totals.agg(_count_where(F.col("total") == 0).alias("zero_revenue_category_count")) \
        .withColumn("zero_revenue_category_flag",
                    F.when(F.col("zero_revenue_category_count") > 0, 1).otherwise(0).cast("int"))


LATEST_COLUMNS = ["latest_revenue_date", "daily_revenue", "prev_7day_avg", "revenue_ratio",
                  "revenue_drop_flag"]


def kpi_snapshot(fact: DataFrame, threshold: float = DROP_THRESHOLD) -> DataFrame:
    """The 14-column KPI snapshot: exactly one row, also on an empty fact.

    The latest-day check and the category check enter as scalar subqueries
    of the base KPI row, each evaluated once.
    """
    latest = latest_revenue_check(fact, threshold).select(
        F.struct(*LATEST_COLUMNS).alias("v")).scalar()
    zero = zero_revenue_categories(fact).select(
        F.struct("zero_revenue_category_count", "zero_revenue_category_flag").alias("v")).scalar()
    base = base_kpi(fact)
    return base.select(
        "total_rows", "null_revenue_rows", "distinct_orders",
        as_double("total_revenue").alias("total_revenue"), "customer_count", "aov",
        "latest_order_date",
        latest["latest_revenue_date"].alias("latest_revenue_date"),
        latest["daily_revenue"].alias("daily_revenue"),
        latest["prev_7day_avg"].alias("prev_7day_avg"),
        latest["revenue_ratio"].alias("revenue_ratio"),
        F.coalesce(latest["revenue_drop_flag"], F.lit(0)).alias("revenue_drop_flag"),
        F.coalesce(zero["zero_revenue_category_count"], F.lit(0)).cast("bigint")
        .alias("zero_revenue_category_count"),
        F.coalesce(zero["zero_revenue_category_flag"], F.lit(0)).cast("int")
        .alias("zero_revenue_category_flag"))


# The four hard gates, in the order a run tests them.
GATES = [
    (1, "no_data", "No data in fact table"),
    (2, "null_revenue", "Revenue contains NULLs"),
    (3, "revenue_drop", "Revenue dropped significantly vs previous 7-day average"),
    (4, "zero_revenue_category", "One or more product categories have zero revenue"),
]


class GateFailure(RuntimeError):
    """A hard validation gate failed; the message names the gate."""


def validation_gates(snapshot: DataFrame) -> DataFrame:
    """The four ordered gates on a KPI snapshot, one row each.

    ``first_failure`` marks the failed gate with the lowest order: the gate
    at which a run stops.
    """
    failed = [
        F.coalesce(F.col("total_rows") == 0, F.lit(False)),
        F.coalesce(F.col("null_revenue_rows") > 0, F.lit(False)),
        F.coalesce(F.col("revenue_drop_flag") == 1, F.lit(False)),
        F.coalesce(F.col("zero_revenue_category_flag") == 1, F.lit(False)),
    ]
    first = F.least(*[F.when(cond, F.lit(order)) for (order, _, _), cond in zip(GATES, failed)])
    rows = F.array(*[
        F.struct(F.lit(order).alias("gate_order"), F.lit(name).alias("gate"),
                 cond.alias("failed"), F.lit(message).alias("message"))
        for (order, name, message), cond in zip(GATES, failed)])
    exploded = snapshot.select(first.alias("first_failed"), F.explode(rows).alias("g"))
    return exploded.select(
        "g.gate_order", "g.gate", "g.failed",
        F.coalesce(F.col("g.gate_order") == F.col("first_failed"), F.lit(False))
        .alias("first_failure"),
        "g.message").orderBy("gate_order")


def check_gates(gates: DataFrame) -> None:
    """Raise GateFailure for the first failed gate (four rows reach the driver)."""
    for row in gates.orderBy("gate_order").collect():
        if row["failed"]:
            raise GateFailure(row["message"])


def freshness_check(fact: DataFrame, as_of: date | None = None,
                    max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Latest order date, its age in days at ``as_of`` and a staleness flag.

    ``as_of`` defaults to the current date. Exactly ``max_age_days`` old is
    fresh. Staleness is a warning (see ``warn_if_stale``), never a failure.
    """
    as_of_col = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    latest = fact.agg(F.max("order_date").alias("latest_order_date"))
    age = F.datediff(F.col("as_of"), F.col("latest_order_date"))
    return latest.select("latest_order_date", as_of_col.alias("as_of")).select(
        "latest_order_date", "as_of", age.cast("int").alias("age_days"),
        (age > max_age_days).alias("stale"))


def warn_if_stale(freshness: DataFrame) -> bool:
    """Log a warning when the freshness row is stale; return the flag."""
    row = freshness.first()
    stale = bool(row and row["stale"])
    if stale:
        log.warning("Data is stale. Latest order date is %s", row["latest_order_date"])
    return stale


def _orders_by_category(fact: DataFrame) -> DataFrame:
    """The fact reduced to one row per order and category, stored once for several sums over time."""
    return stored_copy(fact.groupBy("order_id", "customer_id", "order_date", "product_category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")))


def _daily_increments(orders: DataFrame) -> DataFrame:
    """What each sales date adds: lines, revenue, and orders and customers never seen before."""
    def first_seen(key: str, name: str) -> DataFrame:
        return (orders.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("order_date").alias("order_date"))
                .groupBy("order_date").agg(F.count(F.lit(1)).alias(name)))

    daily = orders.groupBy("order_date").agg(
        F.sum("lines").alias("lines"), money_total("revenue").alias("daily_revenue"))
    return (daily.join(first_seen("order_id", "new_orders"), "order_date", "left")
            .join(first_seen("customer_id", "new_customers"), "order_date", "left")
            .fillna(0, ["new_orders", "new_customers"]))


def kpi_backfill(fact: DataFrame, threshold: float = DROP_THRESHOLD) -> DataFrame:
    """The KPI snapshot as of the end of each past sales date.

    Cumulative distinct orders and customers are running sums of the number
    whose first sales date is each date; cumulative zero-revenue categories
    are a running sum of the days each category's cumulative revenue turns
    zero or non-zero. All running sums run over date-level rows.
    """
    orders = _orders_by_category(fact)
    by_category = orders.groupBy("product_category", "order_date").agg(
        F.sum("revenue").alias("revenue"))
    cat_window = Window.partitionBy("product_category").orderBy("order_date")
    zero_now = F.coalesce(
        F.sum("revenue").over(cat_window.rowsBetween(Window.unboundedPreceding, 0)) == 0,
        F.lit(False)).cast("int")
    turns = (by_category.withColumn("is_zero", zero_now)
             .withColumn("delta", F.col("is_zero")
                         - F.lag("is_zero", 1, 0).over(cat_window))
             .groupBy("order_date").agg(F.sum("delta").alias("zero_delta")))

    running = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    days = (_with_trailing_parts(_daily_increments(orders))
            .join(turns, "order_date", "left")
            .withColumn("total_rows", F.sum("lines").over(running).cast("bigint"))
            .withColumn("distinct_orders",
                        F.sum("new_orders").over(running).cast("bigint"))
            .withColumn("customer_count",
                        F.sum("new_customers").over(running).cast("bigint"))
            .withColumn("cum_revenue", F.sum("daily_revenue").over(running))
            .withColumn("zero_revenue_category_count",
                        F.sum(F.coalesce("zero_delta", F.lit(0))).over(running).cast("bigint")))
    mean = ratio("w_sum", "w_count")
    return days.select(
        F.col("order_date").alias("as_of_date"), "total_rows", "distinct_orders",
        as_double("cum_revenue").alias("total_revenue"), "customer_count",
        ratio("cum_revenue", "distinct_orders").alias("aov"),
        as_double("daily_revenue").alias("daily_revenue"),
        mean.alias("prev_7day_avg"),
        F.try_divide(as_double("daily_revenue"), mean).alias("revenue_ratio"),
        _drop_flag(F.col("daily_revenue"), F.col("w_sum"), F.col("w_count"), threshold)
        .alias("revenue_drop_flag"),
        "zero_revenue_category_count").orderBy("as_of_date")


DRIFTING_KPIS = ["total_rows", "distinct_orders", "total_revenue", "customer_count"]


def kpi_history_drift(history: DataFrame, fact: DataFrame, threshold: str = "0.5") -> DataFrame:
    """KPIs that moved between consecutive runs by more than the new sales days explain.

    ``history`` holds one row per earlier run. What new days explain is the
    difference of the KPI's running total at the two runs' latest sales dates,
    found by an as-of join: each run takes the totals of the last sales date up
    to its own. A KPI has drifted if the rest of its change exceeds
    ``threshold`` times that; without new sales days, any movement is drift.
    """
    money = lambda column: F.col(column).cast(MONEY_TOTAL).alias(column)
    adds = _daily_increments(_orders_by_category(fact)).select(
        F.col("order_date").alias("at"), F.col("lines").alias("total_rows"), F.col("new_orders").alias("distinct_orders"),
        F.col("daily_revenue").alias("total_revenue"), F.col("new_customers").alias("customer_count"))
    runs = history.select(F.col("latest_order_date").alias("at"), "run_ts", F.struct(*map(money, DRIFTING_KPIS)).alias("recorded"))
    # Dates and runs in one order: a few thousand rows. A run stands after its date's sales.
    up_to = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.struct(*(F.coalesce(F.sum(k).over(up_to), F.lit(0)).cast(MONEY_TOTAL).alias(k) for k in DRIFTING_KPIS))
    known = adds.unionByName(runs, allowMissingColumns=True).select("run_ts", "recorded", running.alias("running")) \
        .filter(F.col("run_ts").isNotNull())
    before = {c: F.lag(c).over(Window.orderBy("run_ts")).alias(f"previous_{c}") for c in known.columns}
    paired = known.select("*", *before.values()).filter(F.col("previous_run_ts").isNotNull())
    values = paired.select("run_ts", "previous_run_ts", F.explode(F.array(*(
        F.struct(F.lit(k).alias("kpi"), F.col("previous_recorded")[k].alias("previous_value"), F.col("recorded")[k].alias("current_value"),
                 (F.col("running")[k] - F.col("previous_running")[k]).cast(MONEY_TOTAL).alias("explained_change"))
        for k in DRIFTING_KPIS))).alias("k"))
    change = (F.col("current_value") - F.col("previous_value")).cast(MONEY_TOTAL)
    return (values.select("run_ts", "previous_run_ts", "k.*").withColumn("change", change)
            .withColumn("unexplained_change", (F.col("change") - F.col("explained_change")).cast(MONEY_TOTAL))
            .select("run_ts", "previous_run_ts", "kpi", "previous_value", "current_value", "change", "explained_change",
                    "unexplained_change", (F.abs("unexplained_change") > F.abs("explained_change")
                                           * F.lit(threshold).cast("decimal(8,4)")).alias("drifted")))


BASE_KPI_SQL = over_fact("""
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE revenue IS NULL) AS null_revenue_rows,
       COUNT(DISTINCT order_id) AS distinct_orders, SUM(revenue) AS total_revenue,
       COUNT(DISTINCT customer_id) AS customer_count,
       CAST(SUM(revenue) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0) AS aov,
       MAX(order_date) AS latest_order_date
FROM fact_sales
""")

DAILY_REVENUE_SQL = over_fact("""
SELECT order_date, SUM(revenue) AS daily_revenue FROM fact_sales GROUP BY order_date
""")

TRAILING_REVENUE_SQL = over_fact("""
, d AS (SELECT order_date, SUM(revenue) AS daily_revenue FROM fact_sales GROUP BY order_date)
SELECT order_date, daily_revenue,
       AVG(CAST(daily_revenue AS DOUBLE)) OVER (
         ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prev_7day_avg
FROM d ORDER BY order_date
""")

LATEST_REVENUE_CHECK_SQL = over_fact("""
, d AS (SELECT order_date, SUM(revenue) AS daily_revenue FROM fact_sales GROUP BY order_date),
t AS (
  SELECT order_date, daily_revenue,
         SUM(daily_revenue) OVER w AS w_sum, COUNT(daily_revenue) OVER w AS w_count
  FROM d WINDOW w AS (ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
  ORDER BY order_date DESC LIMIT 1)
SELECT order_date AS latest_revenue_date, CAST(daily_revenue AS DOUBLE) AS daily_revenue,
       CAST(w_sum AS DOUBLE) / NULLIF(w_count, 0) AS prev_7day_avg,
       CAST(daily_revenue AS DOUBLE) / NULLIF(CAST(w_sum AS DOUBLE) / NULLIF(w_count, 0), 0)
         AS revenue_ratio,
       CASE WHEN w_count > 0 AND daily_revenue * w_count < w_sum * 0.5 THEN 1 ELSE 0 END
         AS revenue_drop_flag
FROM t
""")

ZERO_REVENUE_CATEGORIES_SQL = over_fact("""
SELECT COUNT(*) AS zero_revenue_category_count,
       CASE WHEN COUNT(*) > 0 THEN 1 ELSE 0 END AS zero_revenue_category_flag
FROM (SELECT product_category FROM fact_sales GROUP BY product_category
      HAVING SUM(revenue) = 0) z
""")

KPI_SNAPSHOT_SQL = over_fact("""
, b AS (
  SELECT COUNT(*) AS total_rows,
         COUNT(*) FILTER (WHERE revenue IS NULL) AS null_revenue_rows,
         COUNT(DISTINCT order_id) AS distinct_orders,
         CAST(SUM(revenue) AS DOUBLE) AS total_revenue,
         COUNT(DISTINCT customer_id) AS customer_count,
         CAST(SUM(revenue) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0) AS aov,
         MAX(order_date) AS latest_order_date
  FROM fact_sales),
d AS (SELECT order_date, SUM(revenue) AS daily_revenue FROM fact_sales GROUP BY order_date),
t AS (
  SELECT order_date, daily_revenue,
         SUM(daily_revenue) OVER w AS w_sum, COUNT(daily_revenue) OVER w AS w_count
  FROM d WINDOW w AS (ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
  ORDER BY order_date DESC LIMIT 1),
z AS (
  SELECT COUNT(*) AS n FROM (SELECT product_category FROM fact_sales
                             GROUP BY product_category HAVING SUM(revenue) = 0) q)
SELECT b.*, t.order_date AS latest_revenue_date,
       CAST(t.daily_revenue AS DOUBLE) AS daily_revenue,
       CAST(t.w_sum AS DOUBLE) / NULLIF(t.w_count, 0) AS prev_7day_avg,
       CAST(t.daily_revenue AS DOUBLE)
         / NULLIF(CAST(t.w_sum AS DOUBLE) / NULLIF(t.w_count, 0), 0) AS revenue_ratio,
       CASE WHEN t.w_count > 0 AND t.daily_revenue * t.w_count < t.w_sum * 0.5
            THEN 1 ELSE 0 END AS revenue_drop_flag,
       z.n AS zero_revenue_category_count,
       CASE WHEN z.n > 0 THEN 1 ELSE 0 END AS zero_revenue_category_flag
FROM b LEFT JOIN t ON TRUE CROSS JOIN z
""")

VALIDATION_GATES_SQL = KPI_SNAPSHOT_SQL.replace(
    "SELECT b.*, t.order_date AS latest_revenue_date", ", s AS (\nSELECT b.*, t.order_date AS latest_revenue_date", 1) + """)
SELECT g.gate_order, g.gate, g.failed,
       g.failed AND g.gate_order = (SELECT MIN(x.gate_order) FROM (
         SELECT 1 AS gate_order, total_rows = 0 AS failed FROM s
         UNION ALL SELECT 2, null_revenue_rows > 0 FROM s
         UNION ALL SELECT 3, revenue_drop_flag = 1 FROM s
         UNION ALL SELECT 4, zero_revenue_category_flag = 1 FROM s) x WHERE x.failed)
         IS TRUE AS first_failure,
       g.message
FROM (
  SELECT 1 AS gate_order, 'no_data' AS gate, total_rows = 0 AS failed,
         'No data in fact table' AS message FROM s
  UNION ALL SELECT 2, 'null_revenue', null_revenue_rows > 0, 'Revenue contains NULLs' FROM s
  UNION ALL SELECT 3, 'revenue_drop', revenue_drop_flag = 1,
         'Revenue dropped significantly vs previous 7-day average' FROM s
  UNION ALL SELECT 4, 'zero_revenue_category', zero_revenue_category_flag = 1,
         'One or more product categories have zero revenue' FROM s) g
ORDER BY g.gate_order
"""

FRESHNESS_CHECK_SQL = over_fact("""
SELECT MAX(order_date) AS latest_order_date, CURRENT_DATE AS as_of,
       CAST(CURRENT_DATE - MAX(order_date) AS INTEGER) AS age_days,
       CURRENT_DATE - MAX(order_date) > 2 AS stale
FROM fact_sales
""")

# Brute force: each date's snapshot recomputed over all fact rows up to it.
KPI_BACKFILL_SQL = over_fact("""
, dates AS (SELECT DISTINCT order_date AS d FROM fact_sales),
cum AS (
  SELECT dates.d, COUNT(*) AS total_rows, COUNT(DISTINCT f.order_id) AS distinct_orders,
         SUM(f.revenue) AS rev, COUNT(DISTINCT f.customer_id) AS customer_count
  FROM dates JOIN fact_sales f ON f.order_date <= dates.d GROUP BY dates.d),
daily AS (SELECT order_date, SUM(revenue) AS daily_revenue FROM fact_sales GROUP BY order_date),
tr AS (
  SELECT order_date, daily_revenue, SUM(daily_revenue) OVER w AS w_sum,
         COUNT(daily_revenue) OVER w AS w_count
  FROM daily WINDOW w AS (ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
zc AS (
  SELECT d, COUNT(*) FILTER (WHERE s = 0) AS n FROM (
    SELECT dates.d, f.product_category, SUM(f.revenue) AS s
    FROM dates JOIN fact_sales f ON f.order_date <= dates.d GROUP BY 1, 2) q GROUP BY d)
SELECT cum.d AS as_of_date, cum.total_rows, cum.distinct_orders,
       CAST(cum.rev AS DOUBLE) AS total_revenue, cum.customer_count,
       CAST(cum.rev AS DOUBLE) / NULLIF(cum.distinct_orders, 0) AS aov,
       CAST(tr.daily_revenue AS DOUBLE) AS daily_revenue,
       CAST(tr.w_sum AS DOUBLE) / NULLIF(tr.w_count, 0) AS prev_7day_avg,
       CAST(tr.daily_revenue AS DOUBLE)
         / NULLIF(CAST(tr.w_sum AS DOUBLE) / NULLIF(tr.w_count, 0), 0) AS revenue_ratio,
       CASE WHEN tr.w_count > 0 AND tr.daily_revenue * tr.w_count < tr.w_sum * 0.5
            THEN 1 ELSE 0 END AS revenue_drop_flag,
       zc.n AS zero_revenue_category_count
FROM cum JOIN tr ON tr.order_date = cum.d JOIN zc ON zc.d = cum.d
ORDER BY as_of_date
""")

KPI_HISTORY_DRIFT_SQL = over_fact("""
, r AS (
  SELECT run_ts, LAG(run_ts) OVER w AS previous_run_ts, h AS now, LAG(h) OVER w AS before
  FROM kpi_history h WINDOW w AS (ORDER BY run_ts)),
t AS (
  SELECT latest_order_date AS up_to, COUNT(f.order_id) AS total_rows, COUNT(DISTINCT f.order_id) AS distinct_orders,
         COALESCE(SUM(f.revenue), 0) AS total_revenue, COUNT(DISTINCT f.customer_id) AS customer_count
  FROM (SELECT DISTINCT latest_order_date FROM kpi_history) LEFT JOIN fact_sales f ON f.order_date <= latest_order_date
  GROUP BY 1),
k AS (
  SELECT run_ts, previous_run_ts, UNNEST(['total_rows', 'distinct_orders', 'total_revenue', 'customer_count']) AS kpi,
         UNNEST([before.total_rows, before.distinct_orders, before.total_revenue, before.customer_count]) AS previous_value,
         UNNEST([now.total_rows, now.distinct_orders, now.total_revenue, now.customer_count]) AS current_value,
         UNNEST([b.total_rows - a.total_rows, b.distinct_orders - a.distinct_orders, b.total_revenue - a.total_revenue,
                 b.customer_count - a.customer_count]) AS explained_change
  FROM r JOIN t a ON a.up_to = before.latest_order_date JOIN t b ON b.up_to = now.latest_order_date)
SELECT run_ts, previous_run_ts, kpi, previous_value, current_value, current_value - previous_value AS change, explained_change,
       current_value - previous_value - explained_change AS unexplained_change,
       ABS(current_value - previous_value - explained_change) > 0.5 * ABS(explained_change) AS drifted
FROM k
""")
