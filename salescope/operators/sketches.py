"""Distinct customers of any period, from small daily summaries instead of the fact.

Each sales date has a HyperLogLog sketch of its customers. Sketches merge, so a
customer who is active on several days counts once, and a new day only adds its
own sketch to the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8 %.
LOG_REGISTERS = 14


def store_daily_sketches(fact: DataFrame, path: str) -> None:
    """Write one sketch of the distinct customers of each sales date, replacing those at ``path``."""
    (fact.filter(F.col("customer_id").isNotNull()).groupBy("order_date")
     .agg(F.hll_sketch_agg("customer_id", F.lit(LOG_REGISTERS)).alias("customers")).write.mode("overwrite").parquet(path))


def customers_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct customers from each month to each later one, from the stored sketches alone.

    The sketches are merged by month first. Then each start month merges one
    month after the other, so a period never goes back to its days.
    """
    months = spark.read.parquet(path).groupBy(F.trunc("order_date", "month").alias("to_month")).agg(
        F.hll_union_agg("customers").alias("customers"))
    first = months.agg(F.min("to_month")).scalar()
    growing = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers").over(growing)).alias("approx_customers")
    return (months.withColumn("from_month", F.explode(F.sequence(first, F.col("to_month"), F.expr("interval 1 month"))))
            .join(months.select(F.col("to_month").alias("from_month")), "from_month", "left_semi")
            .select("from_month", "to_month", merged))
