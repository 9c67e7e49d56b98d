"""Which product categories are bought together in the same order.

Each order is reduced to its sorted set of categories, and orders are counted
per distinct set. All further counts come from these few rows, in the same
pass: no order is ever joined with itself, and any number of categories works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.measures import ratio
from salescope.operators.marts import over_fact
from salescope.session import stored_copy


def category_bundle_pairs(fact: DataFrame) -> DataFrame:
    """Orders with both categories of each pair, with support and lift."""
    sets = (fact.groupBy("order_id").agg(F.array_sort(F.collect_set("product_category")).alias("held"))
            .groupBy("held").agg(F.count(F.lit(1)).alias("orders")))
    # Per set: every pair (a, b), every category alone (a, NULL), and the order itself (NULL, NULL).
    none = F.lit(None).cast("string")
    entry = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    pairs = F.flatten(F.transform("held", lambda a, i: F.transform(
        F.slice("held", i + 2, F.size("held")), lambda b: entry(a, b))))
    entries = F.concat(pairs, F.transform("held", lambda a: entry(a, none)), F.array(entry(none, none)))
    counts = (sets.select("orders", F.explode(entries).alias("e")).groupBy("e.a", "e.b")
              .agg(F.sum("orders").alias("n")))
    counts = stored_copy(counts)
    alone = counts.filter(F.col("a").isNotNull() & F.col("b").isNull()).select("a", F.col("n").alias("orders_alone"))
    named = lambda category, orders: alone.select(F.col("a").alias(category), F.col("orders_alone").alias(orders))
    long = (counts.filter(F.col("b").isNotNull())
            .select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("n").alias("orders_with_both"))
            .join(named("category_a", "orders_with_a"), "category_a").join(named("category_b", "orders_with_b"), "category_b")
            .withColumn("total", counts.filter(F.col("a").isNull()).agg(F.max("n")).scalar()))
    total = F.col("total")
    support = ratio("orders_with_both", total)
    lift = F.try_divide(support, ratio("orders_with_a", total) * ratio("orders_with_b", total))
    return long.select("category_a", "category_b", "orders_with_both", "orders_with_a",
                       "orders_with_b", support.alias("support"), lift.alias("lift")) \
        .orderBy("category_a", "category_b")


CATEGORY_BUNDLE_PAIRS_SQL = over_fact("""
, oc AS (SELECT DISTINCT order_id, product_category FROM fact_sales
         WHERE product_category IS NOT NULL),
single AS (SELECT product_category, COUNT(*) AS n FROM oc GROUP BY product_category),
total AS (SELECT COUNT(DISTINCT order_id) AS t FROM fact_sales),
pairs AS (
  SELECT a.product_category AS category_a, b.product_category AS category_b,
         COUNT(*) AS orders_with_both
  FROM oc a JOIN oc b ON a.order_id = b.order_id
   AND a.product_category COLLATE "binary" < b.product_category COLLATE "binary"
  GROUP BY 1, 2)
SELECT p.category_a, p.category_b, p.orders_with_both, sa.n AS orders_with_a,
       sb.n AS orders_with_b,
       CAST(p.orders_with_both AS DOUBLE) / total.t AS support,
       (CAST(p.orders_with_both AS DOUBLE) / total.t)
         / ((CAST(sa.n AS DOUBLE) / total.t) * (CAST(sb.n AS DOUBLE) / total.t)) AS lift
FROM pairs p JOIN single sa ON sa.product_category = p.category_a
JOIN single sb ON sb.product_category = p.category_b, total
ORDER BY 1, 2
""")
