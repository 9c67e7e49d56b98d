"""Customer analytics: per-customer summaries, top spenders, repeat buying, cohorts.

All work runs at customer grain or customer-month grain after partial
aggregation; a hot customer (a store account with many orders) contributes
one row per month at most to any window, so no window partition grows with
the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.measures import money_total, ratio, year_month_index
from salescope.functions.quantiles import order_statistics
from salescope.operators.marts import over_fact
from salescope.session import stored_copy


def _known_customers(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("customer_id").isNotNull())


def customer_revenue_summary(fact: DataFrame) -> DataFrame:
    """Orders, lines, revenue, first and last order date and AOV per customer."""
    return (_known_customers(fact).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
        .withColumn("aov", ratio("revenue", "orders")))


def top_customers(fact: DataFrame, n: int = 100) -> DataFrame:
    """The n highest-spending customers, ranked, with AOV and share of all revenue.

    The share's denominator is the whole fact's revenue (NULL customers
    included), a scalar subquery evaluated once. The top n is a distributed
    top-k; the rank window runs over those n rows only.
    """
    whole = fact.agg(F.sum("revenue")).scalar()
    per_customer = _known_customers(fact).groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    order = [F.desc("revenue"), F.asc("customer_id")]
    top = per_customer.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("revenue_rank"),
        "customer_id", "revenue", "orders", ratio("revenue", "orders").alias("aov"),
        ratio("revenue", whole).alias("revenue_share"))


def repeat_purchases(fact: DataFrame) -> DataFrame:
    """Customers, revenue and customer share by number of orders placed."""
    per_customer = _known_customers(fact).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders_placed"), F.sum("revenue").alias("revenue"))
    by_count = per_customer.groupBy("orders_placed").agg(
        F.count(F.lit(1)).alias("customers"), money_total("revenue").alias("revenue"))
    # One row per distinct order count: a handful of rows, so a global window is cheap.
    all_customers = F.sum("customers").over(Window.partitionBy())
    return by_count.select(
        "orders_placed", "customers", "revenue",
        ratio("customers", all_customers).alias("customer_share"),
        (F.col("orders_placed") >= 2).alias("is_repeat")).orderBy("orders_placed")


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Monthly cohorts by first order month and their activity in later months.

    Lines are reduced to customer-month rows; the cohort is the minimum
    month over a customer's rows (a window over at most one row per month).
    """
    monthly = (_known_customers(fact)
               .groupBy("customer_id", year_month_index("order_date").alias("ym"))
               .agg(F.sum("revenue").alias("revenue")))
    cohort = F.min("ym").over(Window.partitionBy("customer_id"))
    tagged = monthly.withColumn("cohort_ym", cohort)
    activity = tagged.groupBy("cohort_ym", (F.col("ym") - F.col("cohort_ym")).alias("month_offset")) \
        .agg(F.count(F.lit(1)).alias("active_customers"), money_total("revenue").alias("revenue"))
    sizes = activity.filter(F.col("month_offset") == 0).select(
        "cohort_ym", F.col("active_customers").alias("cohort_customers"))
    return (activity.join(sizes, "cohort_ym")
            .select((F.floor(F.col("cohort_ym") / 12)).cast("int").alias("cohort_year"),
                    (F.col("cohort_ym") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("month_offset").cast("int").alias("month_offset"),
                    "cohort_customers", "active_customers", "revenue",
                    ratio("active_customers", "cohort_customers").alias("retention"))
            .orderBy("cohort_year", "cohort_month", "month_offset"))


def customer_rfm_scores(fact: DataFrame, groups: int = 5) -> DataFrame:
    """Recency, frequency and spend of every customer, each scored from 1 (worst fifth) to 5.

    A score is 1 plus the whole part of 5 times the share of customers who are
    strictly worse. It rises where the sorted customers pass a fifth, so the
    values at those four places decide all scores: they are searched for with
    counts per value range, and no ranking over all customers is needed. Equal
    values get equal scores. Revenue is compared with 15 digits.
    """
    known = _known_customers(fact)
    per_customer = known.groupBy("customer_id").agg(
        F.max("order_date").alias("last"), F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("revenue"))
    latest = known.agg(F.max("order_date")).scalar()
    scored = stored_copy(per_customer.select(
        "customer_id", F.datediff(latest, F.col("last")).alias("recency_days"), "orders", "revenue"))
    customers = scored.count()

    def score(measure: Column) -> Column:
        value = measure.cast("double")
        # The k-th worst customer, for the smallest k that is a fifth, two fifths, ... of all.
        places = [-(-step * customers // groups) - 1 for step in range(1, groups)] if customers else []
        worst_first = order_statistics(scored.select(value.alias("value")), "value", places)
        passed = [(value > worst_first[place]).cast("int") for place in places]
        return sum(passed, F.lit(1)).cast("int")

    return scored.select("*", score(-F.col("recency_days")).alias("recency_score"),
                         score(F.col("orders")).alias("frequency_score"), score(F.col("revenue")).alias("monetary_score"))


def repurchase_survival(fact: DataFrame) -> DataFrame:
    """Share of purchases not yet followed by another, by days since (the Kaplan-Meier estimate).

    A purchase is a customer's sales date. Those without a next one are
    censored at the last date of all, so customers who may still return count
    for as long as they were watched. First and later purchases are kept apart.
    """
    dates = _known_customers(fact).select("customer_id", "order_date").distinct()
    own = Window.partitionBy("customer_id").orderBy("order_date")
    ended = dates.select(
        F.lag("order_date").over(own).isNotNull().alias("repeat_buyer"), F.lead("order_date").over(own).alias("next"), "order_date") \
        .withColumn("days", F.datediff(F.coalesce("next", _known_customers(fact).agg(F.max("order_date")).scalar()), "order_date"))
    by_days = ended.groupBy("repeat_buyer", "days").agg(
        F.count("next").alias("returned"), F.count_if(F.col("next").isNull()).alias("censored"))
    # One row per number of days: the windows run over a few thousand rows.
    later = Window.partitionBy("repeat_buyer").orderBy(F.desc("days"))
    sooner = Window.partitionBy("repeat_buyer").orderBy("days")
    stay = 1 - ratio("returned", "at_risk")
    return by_days.withColumn("at_risk", F.sum(F.col("returned") + F.col("censored")).over(later)).select(
        "repeat_buyer", "days", "at_risk", "returned", "censored", F.product(stay).over(sooner).alias("not_returned_share")) \
        .orderBy("repeat_buyer", "days")


CUSTOMER_REVENUE_SUMMARY_SQL = over_fact("""
SELECT customer_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines,
       SUM(revenue) AS revenue, MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(DISTINCT order_id) AS aov
FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
""")

TOP_CUSTOMERS_SQL = over_fact("""
, c AS (
  SELECT customer_id, SUM(revenue) AS revenue, COUNT(DISTINCT order_id) AS orders
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
t AS (SELECT CAST(SUM(revenue) AS DOUBLE) AS total FROM fact_sales)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS revenue_rank,
       customer_id, revenue, orders, CAST(revenue AS DOUBLE) / orders AS aov,
       CAST(revenue AS DOUBLE) / NULLIF(t.total, 0) AS revenue_share
FROM c, t ORDER BY revenue DESC, customer_id LIMIT 100
""")

REPEAT_PURCHASES_SQL = over_fact("""
, c AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS orders_placed, SUM(revenue) AS revenue
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT orders_placed, COUNT(*) AS customers, SUM(revenue) AS revenue,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS customer_share,
       orders_placed >= 2 AS is_repeat
FROM c GROUP BY orders_placed ORDER BY orders_placed
""")

CUSTOMER_COHORT_RETENTION_SQL = over_fact("""
, m AS (
  SELECT customer_id, year(order_date) * 12 + month(order_date) - 1 AS ym,
         SUM(revenue) AS revenue
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT customer_id, MIN(ym) AS cym FROM m GROUP BY customer_id),
s AS (SELECT cym, COUNT(*) AS cohort_customers FROM c GROUP BY cym)
SELECT CAST(c.cym // 12 AS INTEGER) AS cohort_year, CAST(c.cym % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(m.ym - c.cym AS INTEGER) AS month_offset, s.cohort_customers,
       COUNT(*) AS active_customers, SUM(m.revenue) AS revenue,
       CAST(COUNT(*) AS DOUBLE) / s.cohort_customers AS retention
FROM m JOIN c ON m.customer_id = c.customer_id JOIN s ON s.cym = c.cym
GROUP BY c.cym, m.ym, s.cohort_customers ORDER BY 1, 2, 3
""")

CUSTOMER_RFM_SCORES_SQL = over_fact("""
, c AS (
  SELECT customer_id, MAX(order_date) AS last, COUNT(DISTINCT order_id) AS orders, SUM(revenue) AS revenue
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
d AS (SELECT *, CAST((SELECT MAX(last) FROM c) - last AS INTEGER) AS recency_days FROM c)
SELECT customer_id, recency_days, orders, revenue,
       CAST(1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // (SELECT COUNT(*) FROM c) AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // (SELECT COUNT(*) FROM c) AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY revenue) - 1) // (SELECT COUNT(*) FROM c) AS INTEGER) AS monetary_score
FROM d
""")

REPURCHASE_SURVIVAL_SQL = over_fact("""
, p AS (SELECT DISTINCT customer_id, order_date FROM fact_sales WHERE customer_id IS NOT NULL),
e AS (
  SELECT LAG(order_date) OVER w IS NOT NULL AS repeat_buyer, LEAD(order_date) OVER w AS next, order_date
  FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
d AS (
  SELECT repeat_buyer, CAST(COALESCE(next, (SELECT MAX(order_date) FROM p)) - order_date AS INTEGER) AS days,
         COUNT(next) AS returned, COUNT(*) - COUNT(next) AS censored
  FROM e GROUP BY 1, 2),
r AS (SELECT *, SUM(returned + censored) OVER (PARTITION BY repeat_buyer ORDER BY days DESC) AS at_risk FROM d)
SELECT repeat_buyer, days, CAST(at_risk AS BIGINT) AS at_risk, returned, censored,
       PRODUCT(1 - CAST(returned AS DOUBLE) / at_risk) OVER (PARTITION BY repeat_buyer ORDER BY days) AS not_returned_share
FROM r ORDER BY repeat_buyer, days
""")
