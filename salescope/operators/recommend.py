"""Products to offer to each customer, learned from what all customers bought.

Products are neighbours if the same customers buy them. A customer's purchases
vote for their neighbours; the products found in most orders fill up the list
of those with few purchases. Every table grows with the purchases or with the
catalogue: customers are never paired with all products. Each purchase brings
the votes of many neighbours, so customers are dealt over more tasks the more
purchases there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.joins import dealt_by_rows
from salescope.functions.measures import ratio
from salescope.session import stored_copy

NEIGHBOURS = 20
# Customers added to a product's own when shares are taken, so that a few common buyers prove little.
PRIOR_CUSTOMERS = 20
# How much a product's general popularity counts beside the votes of the purchases.
POPULARITY = 0.3
# Purchases that one task scores, on average; each has up to NEIGHBOURS votes.
SCORED_PURCHASES = 100_000


def _neighbours(customers: DataFrame, buyers: DataFrame) -> DataFrame:
    """For each product, the products that the largest share of its buyers also bought."""
    common = (customers.select(F.explode("bought").alias("item"), "bought").select("item", F.explode("bought").alias("product_id"))
              .filter(F.col("item") != F.col("product_id")).groupBy("item", "product_id").agg(F.count(F.lit(1)).alias("common")))
    share = ratio("common", F.col("customers") + PRIOR_CUSTOMERS)
    best = Window.partitionBy("item").orderBy(F.desc("share"), "product_id")
    return (common.join(buyers.select(F.col("product_id").alias("item"), "customers"), "item").withColumn("share", share)
            .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= NEIGHBOURS)
            .select("item", "product_id", "share"))


def product_recommendations(fact: DataFrame, product: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products each customer is most likely to buy next among those never bought.

    Only products on sale after the last order date are offered. Customers get
    fewer than ``n`` only if nothing else is left.
    """
    lines = fact.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    orders = stored_copy(lines.groupBy("customer_id", "order_id").agg(
        F.collect_set("product_id").alias("products"), F.max("order_date").alias("order_date")))
    latest, purchases = orders.agg(F.max("order_date"), F.coalesce(F.sum(F.size("products")), F.lit(0))).first()
    pairs = (dealt_by_rows(orders.select("customer_id", "products"), "customer_id", purchases)
             .select("customer_id", F.explode("products").alias("product_id"))
             .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("orders")))
    histories = stored_copy(pairs.groupBy("customer_id").agg(F.collect_list(F.struct("product_id", "orders")).alias("bought")))
    customers = histories.select("customer_id", F.col("bought.product_id").alias("bought"))

    on_sale = product.filter(F.col("sell_end_date").isNull() | (F.col("sell_end_date").cast("date") > F.lit(latest))).select("product_id").distinct()
    buyers = histories.select(F.inline("bought")).groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"))
    offered = stored_copy(buyers.join(on_sale, "product_id").withColumn("share", ratio("orders", F.sum("orders").over(Window.partitionBy()))))
    # What a purchase says of the products offered: how much it speaks for its neighbours, and that it is bought itself.
    votes = stored_copy(_neighbours(customers, buyers).join(offered.select("product_id"), "product_id")
                        .select("item", "product_id", "share", F.lit(False).alias("owned"))
                        .unionByName(offered.select(F.col("product_id").alias("item"), "product_id", F.lit(0.0).alias("share"), F.lit(True).alias("owned"))))

    # The most ordered products, in one row as large as the catalogue; a customer with b purchases needs b + n at most.
    popular = offered.agg(F.array_sort(F.collect_list(F.struct((-F.col("share")).alias("less"), "product_id"))).alias("popular")) \
        .select(F.col("popular.product_id").alias("popular"))
    fill = F.slice(F.array_except(F.slice("popular", 1, F.size("bought") + n), "bought"), 1, n)
    entry = lambda item, filled: F.struct(item.alias("item"), filled.alias("filled"))
    none = F.lit(None).cast("bigint")
    entries = F.concat(F.transform("bought", lambda i: entry(i, none)), F.transform(fill, lambda p: entry(none, p)))
    voted = (dealt_by_rows(customers, "customer_id", purchases, SCORED_PURCHASES).crossJoin(F.broadcast(popular))
             .select("customer_id", F.size("bought").alias("purchases"), F.inline(entries))
             .join(votes, "item", "left")
             .withColumn("product_id", F.coalesce("filled", "product_id")).filter(F.col("product_id").isNotNull()))
    scored = voted.groupBy("customer_id", "product_id").agg(
        (F.coalesce(F.sum("share"), F.lit(0.0)) / F.max("purchases")).alias("votes"),
        F.coalesce(F.max("owned"), F.lit(False)).alias("owned")).filter(~F.col("owned"))
    scored = scored.join(offered.select("product_id", "share"), "product_id").withColumn(
        "score", F.col("votes") + POPULARITY * F.col("share"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (scored.withColumn("recommendation_rank", F.row_number().over(best)).filter(F.col("recommendation_rank") <= n)
            .select("customer_id", "recommendation_rank", "product_id", "score"))
