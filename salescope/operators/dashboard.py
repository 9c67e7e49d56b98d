"""The data behind the revenue dashboard: every combination of time, category and territory level.

Revenue adds up from level to level, distinct orders and customers do not. A
row per order, or per customer, therefore lists the different cells it counts
in at all levels; counting these entries needs no distinct count per level, and
what is shuffled stays the size of the orders, not twelve times that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.measures import money_total, ratio
from salescope.operators.marts import over_fact
from salescope.session import stored_copy


def _cells_at_all_levels(cell: Column) -> Column:
    """The twelve cells, one per combination of levels, that ``cell`` belongs to."""
    year, month, none = cell["order_year"], cell["order_month"], F.lit(None)
    return F.array(*(
        F.struct(y.cast("int").alias("order_year"), m.cast("int").alias("order_month"),
                 F.lit(every_category).alias("all_categories"),
                 (none if every_category else cell["product_category"]).cast("string").alias("product_category"),
                 F.lit(every_group).alias("all_groups"),
                 (none if every_group else cell["territory_group"]).cast("string").alias("territory_group"))
        for y, m in ((none, none), (year, none), (year, month))
        for every_category in (True, False) for every_group in (True, False)))


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """Revenue, orders, customers and average order value at every combination of levels.

    Time is all time, a year or a month; a category or territory group is
    single or the total, which its flag tells from a NULL value. An empty fact
    gives no rows. The fact is read once.
    """
    cell = F.struct(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
                    "product_category", "territory_group")
    orders = stored_copy(fact.groupBy("order_id", "customer_id", cell.alias("cell")).agg(F.sum("revenue").alias("revenue")))

    def counted(key: str, name: str) -> DataFrame:
        held = orders.filter(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("cell").alias("cells"))
        entries = F.array_distinct(F.flatten(F.transform("cells", _cells_at_all_levels)))
        return held.select(F.explode(entries).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias(name))

    revenue = (orders.groupBy("cell").agg(money_total("revenue").alias("revenue"))
               .select(F.explode(_cells_at_all_levels(F.col("cell"))).alias("cell"), "revenue")
               .groupBy("cell").agg(money_total("revenue").alias("revenue")))
    parts = revenue.unionByName(counted("order_id", "orders"), allowMissingColumns=True) \
        .unionByName(counted("customer_id", "customers"), allowMissingColumns=True)
    return parts.groupBy("cell").agg(
        money_total("revenue").alias("revenue"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("customers")).select(
        "cell.*", "revenue", "orders", "customers", ratio("revenue", "orders").alias("aov"))


DASHBOARD_CUBE_SQL = over_fact("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       GROUPING(product_category) = 1 AS all_categories, product_category,
       GROUPING(territory_group) = 1 AS all_groups, territory_group, SUM(revenue) AS revenue,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(DISTINCT order_id) AS aov
FROM fact_sales
GROUP BY GROUPING SETS ((), (year(order_date)), (year(order_date), month(order_date))),
         CUBE (product_category), CUBE (territory_group)
HAVING COUNT(*) > 0
""")
