"""Revenue reports over the sales fact.

Every report first rolls lines up to one row per (report keys, order,
customer) with the revenue summed, which map-side combines lines into
orders, and then aggregates that order grain: distinct order and customer
counts run over orders rather than lines. Average order value is revenue per
distinct order, summed in decimal and divided in double. NULL keys form
their own groups; distinct counts skip NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.measures import as_double, money_total, ratio
from salescope.operators.marts import over_fact


def order_grain(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Fact rolled up to (keys, order_id, customer_id) with summed revenue."""
    return fact.groupBy(*keys, "order_id", "customer_id").agg(F.sum("revenue").alias("revenue"))


def revenue_by(fact: DataFrame, keys: list[str], revenue_name: str = "revenue",
               customers: bool = True) -> DataFrame:
    """Revenue, distinct orders and (optionally) distinct customers per key tuple."""
    aggs = [money_total("revenue").alias(revenue_name), F.count_distinct("order_id").alias("orders")]
    if customers:
        aggs.append(F.count_distinct("customer_id").alias("customers"))
    return order_grain(fact, keys).groupBy(*keys).agg(*aggs)


def with_calendar(fact: DataFrame) -> DataFrame:
    return fact.withColumn("order_year", F.year("order_date")).withColumn(
        "order_month", F.month("order_date"))


def category_performance(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders and customers per category, highest revenue first."""
    return (revenue_by(fact, ["product_category"], "total_revenue")
            .orderBy(F.desc("total_revenue"), F.asc_nulls_first("product_category")))


def revenue_trends(fact: DataFrame) -> DataFrame:
    """Monthly revenue, distinct orders and average order value, in time order."""
    monthly = revenue_by(with_calendar(fact), ["order_year", "order_month"], "monthly_revenue",
                         customers=False)
    return (monthly.withColumn("aov", ratio("monthly_revenue", "orders"))
            .orderBy("order_year", "order_month"))


def territory_performance(fact: DataFrame) -> DataFrame:
    """Revenue, orders and customers per territory group and territory; no subtotals."""
    return (revenue_by(fact, ["territory_group", "territory_name"], "total_revenue")
            .orderBy(F.desc("total_revenue"), F.asc_nulls_first("territory_group"),
                     F.asc_nulls_first("territory_name")))


def monthly_category_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, orders and customers per calendar month and category."""
    return (revenue_by(with_calendar(fact), ["order_year", "order_month", "product_category"])
            .orderBy("order_year", "order_month", F.asc_nulls_first("product_category")))


def territory_category_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, orders and customers per territory group and category pair."""
    return (revenue_by(fact, ["territory_group", "product_category"])
            .orderBy(F.asc_nulls_first("territory_group"), F.asc_nulls_first("product_category")))


def regional_trends(fact: DataFrame) -> DataFrame:
    """Monthly revenue, orders and average order value per territory group."""
    monthly = revenue_by(with_calendar(fact), ["territory_group", "order_year", "order_month"],
                         "monthly_revenue", customers=False)
    return (monthly.withColumn("aov", ratio("monthly_revenue", "orders"))
            .orderBy(F.asc_nulls_first("territory_group"), "order_year", "order_month"))


def category_share(fact: DataFrame) -> DataFrame:
    """Each category's share of total revenue, with customers, orders and AOV.

    The whole-fact total is a window sum over the per-category rows, of which
    there is one per catalogue category.
    """
    per_category = revenue_by(fact, ["product_category"], "total_revenue")
    whole = F.sum("total_revenue").over(Window.partitionBy())
    return (per_category
            .select("product_category", "total_revenue",
                    ratio("total_revenue", whole).alias("revenue_share"),
                    "customers", "orders", ratio("total_revenue", "orders").alias("aov"))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_first("product_category")))


def seasonality(fact: DataFrame, grain: str = "quarter") -> DataFrame:
    """Revenue and orders per quarter or month of the year, all years pooled, ranked."""
    part = {"quarter": F.quarter, "month": F.month}[grain]
    pooled = revenue_by(fact.withColumn(grain, part("order_date")), [grain], customers=False)
    rank = F.rank().over(Window.orderBy(F.desc("revenue")))
    return pooled.withColumn("revenue_rank", rank).orderBy("revenue_rank", grain)


def quarterly_seasonality(fact: DataFrame) -> DataFrame:
    return seasonality(fact, "quarter")


def monthly_seasonality(fact: DataFrame) -> DataFrame:
    return seasonality(fact, "month")


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year growth per sales month.

    The earlier months are found by calendar arithmetic on a month index
    (not by the previous row), so a month without sales gives NULL.
    """
    monthly = revenue_by(with_calendar(fact), ["order_year", "order_month"], "monthly_revenue",
                         customers=False).withColumn(
        "m", F.col("order_year") * 12 + F.col("order_month") - 1)
    earlier = monthly.select(F.col("m").alias("em"), F.col("monthly_revenue").alias("earlier"))
    prev_month = earlier.select((F.col("em") + 1).alias("m"),
                                F.col("earlier").alias("prev_month_revenue"))
    prev_year = earlier.select((F.col("em") + 12).alias("m"),
                               F.col("earlier").alias("prev_year_revenue"))

    def growth(prev: str) -> F.Column:
        return F.try_divide(as_double(F.col("monthly_revenue") - F.col(prev)), as_double(prev))

    return (monthly.join(prev_month, "m", "left").join(prev_year, "m", "left")
            .select("order_year", "order_month", "monthly_revenue", "prev_month_revenue",
                    "prev_year_revenue", growth("prev_month_revenue").alias("mom_growth"),
                    growth("prev_year_revenue").alias("yoy_growth"))
            .orderBy("order_year", "order_month"))


def _pearson(x: str, y: str) -> F.Column:
    spread = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when((F.count(F.lit(1)) >= 2) & (spread > 0), F.covar_pop(x, y) / spread)


def revenue_drivers(fact: DataFrame) -> DataFrame:
    """Volume versus value: correlation of monthly revenue with orders and with AOV."""
    monthly = revenue_trends(fact).select(
        as_double("monthly_revenue").alias("rev"), as_double("orders").alias("orders"),
        F.col("aov").alias("aov"))
    return monthly.agg(F.count(F.lit(1)).alias("months"),
                       _pearson("rev", "orders").alias("corr_revenue_orders"),
                       _pearson("rev", "aov").alias("corr_revenue_aov"))


def product_revenue_ranking(fact: DataFrame) -> DataFrame:
    """Revenue and units per product, ranked within its category (ties share a rank)."""
    # Name and category depend on the product; grouping by them too keeps the aggregation hash-based.
    per_product = fact.groupBy("product_id", "product_name", "product_category").agg(
        F.sum("order_qty").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").alias("revenue"))
    rank = F.rank().over(Window.partitionBy("product_category").orderBy(F.desc("revenue")))
    return per_product.withColumn("category_rank", rank)


def discount_effect(fact: DataFrame) -> DataFrame:
    """What each discount rate brings and costs in each calendar month, all years pooled.

    Every rate is a band of its own, as is an unknown (NULL) one. An order with
    several rates counts in each of their bands.
    """
    keys = [F.month("order_date").alias("order_month"), "unit_price_discount"]
    given = F.col("order_qty") * F.col("unit_price") * F.col("unit_price_discount")
    per_order = fact.groupBy(*keys, "order_id").agg(
        F.sum("order_qty").alias("units"), F.sum("revenue").alias("revenue"), F.sum(given).alias("given"))
    return per_order.groupBy("order_month", "unit_price_discount").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
        (F.sum("units") / F.count(F.lit(1))).cast("double").alias("units_per_order"),
        F.sum("given").cast("decimal(38,6)").alias("discount_given"))


DISCOUNT_EFFECT_SQL = over_fact("""
SELECT CAST(month(order_date) AS INTEGER) AS order_month, unit_price_discount,
       COUNT(DISTINCT order_id) AS orders, SUM(order_qty) AS units, SUM(revenue) AS revenue,
       CAST(SUM(order_qty) AS DOUBLE) / COUNT(DISTINCT order_id) AS units_per_order,
       SUM(order_qty * unit_price * unit_price_discount) AS discount_given
FROM fact_sales GROUP BY 1, 2
""")

CATEGORY_PERFORMANCE_SQL = over_fact("""
SELECT product_category, SUM(revenue) AS total_revenue, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers
FROM fact_sales GROUP BY product_category ORDER BY total_revenue DESC
""")

REVENUE_TRENDS_SQL = over_fact("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       SUM(revenue) AS monthly_revenue, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(DISTINCT order_id) AS aov
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2
""")

TERRITORY_PERFORMANCE_SQL = over_fact("""
SELECT territory_group, territory_name, SUM(revenue) AS total_revenue,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers
FROM fact_sales GROUP BY territory_group, territory_name ORDER BY total_revenue DESC
""")

MONTHLY_CATEGORY_REVENUE_SQL = over_fact("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month, product_category,
       SUM(revenue) AS revenue, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers
FROM fact_sales GROUP BY 1, 2, 3
""")

TERRITORY_CATEGORY_REVENUE_SQL = over_fact("""
SELECT territory_group, product_category, SUM(revenue) AS revenue,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers
FROM fact_sales GROUP BY 1, 2
""")

REGIONAL_TRENDS_SQL = over_fact("""
SELECT territory_group, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month, SUM(revenue) AS monthly_revenue,
       COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(DISTINCT order_id) AS aov
FROM fact_sales GROUP BY 1, 2, 3
""")

CATEGORY_SHARE_SQL = over_fact("""
SELECT product_category, SUM(revenue) AS total_revenue,
       CAST(SUM(revenue) AS DOUBLE)
         / NULLIF(CAST(SUM(SUM(revenue)) OVER () AS DOUBLE), 0) AS revenue_share,
       COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(DISTINCT order_id) AS aov
FROM fact_sales GROUP BY product_category ORDER BY total_revenue DESC
""")

QUARTERLY_SEASONALITY_SQL = over_fact("""
SELECT CAST(quarter(order_date) AS INTEGER) AS quarter, SUM(revenue) AS revenue,
       COUNT(DISTINCT order_id) AS orders,
       CAST(RANK() OVER (ORDER BY SUM(revenue) DESC) AS INTEGER) AS revenue_rank
FROM fact_sales GROUP BY 1 ORDER BY revenue_rank
""")

MONTHLY_SEASONALITY_SQL = over_fact("""
SELECT CAST(month(order_date) AS INTEGER) AS month, SUM(revenue) AS revenue,
       COUNT(DISTINCT order_id) AS orders,
       CAST(RANK() OVER (ORDER BY SUM(revenue) DESC) AS INTEGER) AS revenue_rank
FROM fact_sales GROUP BY 1 ORDER BY revenue_rank
""")

MONTHLY_GROWTH_SQL = over_fact("""
, m AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(month(order_date) AS INTEGER) AS order_month,
         year(order_date) * 12 + month(order_date) - 1 AS idx, SUM(revenue) AS monthly_revenue
  FROM fact_sales GROUP BY 1, 2, 3)
SELECT m.order_year, m.order_month, m.monthly_revenue,
       p.monthly_revenue AS prev_month_revenue, y.monthly_revenue AS prev_year_revenue,
       CAST(m.monthly_revenue - p.monthly_revenue AS DOUBLE)
         / NULLIF(CAST(p.monthly_revenue AS DOUBLE), 0) AS mom_growth,
       CAST(m.monthly_revenue - y.monthly_revenue AS DOUBLE)
         / NULLIF(CAST(y.monthly_revenue AS DOUBLE), 0) AS yoy_growth
FROM m LEFT JOIN m p ON p.idx = m.idx - 1 LEFT JOIN m y ON y.idx = m.idx - 12
ORDER BY 1, 2
""")

REVENUE_DRIVERS_SQL = over_fact("""
, m AS (
  SELECT CAST(SUM(revenue) AS DOUBLE) AS rev, CAST(COUNT(DISTINCT order_id) AS DOUBLE) AS orders,
         CAST(SUM(revenue) AS DOUBLE) / COUNT(DISTINCT order_id) AS aov
  FROM fact_sales GROUP BY year(order_date), month(order_date))
SELECT COUNT(*) AS months,
       CASE WHEN COUNT(*) >= 2 AND stddev_pop(rev) * stddev_pop(orders) > 0
            THEN covar_pop(rev, orders) / (stddev_pop(rev) * stddev_pop(orders)) END
         AS corr_revenue_orders,
       CASE WHEN COUNT(*) >= 2 AND stddev_pop(rev) * stddev_pop(aov) > 0
            THEN covar_pop(rev, aov) / (stddev_pop(rev) * stddev_pop(aov)) END
         AS corr_revenue_aov
FROM m
""")

PRODUCT_REVENUE_RANKING_SQL = over_fact("""
, p AS (
  SELECT product_id, MAX(product_name) AS product_name,
         MAX(product_category) AS product_category,
         CAST(SUM(order_qty) AS BIGINT) AS units, COUNT(*) AS lines, SUM(revenue) AS revenue
  FROM fact_sales GROUP BY product_id)
SELECT *, CAST(RANK() OVER (PARTITION BY product_category ORDER BY revenue DESC) AS INTEGER)
            AS category_rank
FROM p
""")


# List-price bands of a product: (label, lowest price, price the band stops below).
PRICE_BANDS = [
    ("under 25", None, 25),
    ("25-100", 25, 100),
    ("100-500", 100, 500),
    ("500-1500", 500, 1500),
    ("1500 and over", 1500, None),
]


def category_price_bands(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue, units, lines and products per category and list-price band.

    Shows which price points carry each category. The band comes from the
    catalogue's list price (the lowest, should a product id repeat), joined by
    product_id (a catalogue-sized lookup,
    broadcast behind a row-count check); lines of unknown products form a
    NULL band.
    """
    from salescope.functions.joins import broadcast_if_bounded

    band = None
    for order, (label, low, high) in enumerate(PRICE_BANDS):
        condition = F.lit(True)
        if low is not None:
            condition = condition & (F.col("list_price") >= low)
        if high is not None:
            condition = condition & (F.col("list_price") < high)
        expr = F.struct(F.lit(order).alias("band_order"), F.lit(label).alias("price_band"))
        band = F.when(condition, expr) if band is None else band.when(condition, expr)
    prices = broadcast_if_bounded(product.groupBy("product_id").agg(
        F.min("list_price").alias("list_price")))
    banded = fact.join(prices, "product_id", "left").withColumn("b", band)
    return (banded.groupBy("product_category", F.col("b.band_order").alias("band_order"),
                           F.col("b.price_band").alias("price_band"))
            .agg(F.count_distinct("product_id").alias("products"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("order_qty").cast("bigint").alias("units"),
                 F.sum("revenue").alias("revenue"))
            .select("product_category", F.col("band_order").cast("int").alias("band_order"),
                    "price_band", "products", "lines", "units", "revenue")
            .orderBy(F.asc_nulls_first("product_category"), F.asc_nulls_first("band_order")))


CATEGORY_PRICE_BANDS_SQL = over_fact("""
, p AS (SELECT product_id, MIN(list_price) AS list_price FROM product GROUP BY product_id),
b AS (
  SELECT f.*, CASE WHEN p.list_price < 25 THEN 0 WHEN p.list_price < 100 THEN 1
                   WHEN p.list_price < 500 THEN 2 WHEN p.list_price < 1500 THEN 3
                   WHEN p.list_price >= 1500 THEN 4 END AS band_order
  FROM fact_sales f LEFT JOIN p ON p.product_id = f.product_id)
SELECT product_category, CAST(band_order AS INTEGER) AS band_order,
       CASE band_order WHEN 0 THEN 'under 25' WHEN 1 THEN '25-100' WHEN 2 THEN '100-500'
                       WHEN 3 THEN '500-1500' WHEN 4 THEN '1500 and over' END AS price_band,
       COUNT(DISTINCT product_id) AS products, COUNT(*) AS lines,
       CAST(SUM(order_qty) AS BIGINT) AS units, SUM(revenue) AS revenue
FROM b GROUP BY 1, 2, 3
""")
