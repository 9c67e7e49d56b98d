"""Incremental maintenance of the fact: changed dates, quarantine, line-id upserts.

The upsert store appends each batch of lines and takes the latest version of
every line_id (greatest modified_date) when it is read. A merge that dies midway
can simply be rerun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators.marts import (
    ORDER_DETAIL_COLUMNS,
    accepted_lines,
    enrich_lines,
    header_keys,
)
from salescope.schemas import ORDER_DETAIL
from salescope.sources import Sources

REASONS = ["missing_header", "null_line_total", "null_order_qty", "nonpositive_order_qty"]


def changed_sales_dates(src: Sources, since: dt.datetime | None = None) -> DataFrame:
    """Order dates touched by lines written after ``since``, with the number of such lines.

    ``since`` defaults to the latest order timestamp among the headers: the
    cut-off of a run that saw every order, so lines written later are late
    arrivals or rewrites. Lines without a header are not counted.
    """
    header = src.order_header.select("order_id", "order_date")
    cutoff = F.lit(since).cast("timestamp_ntz") if since is not None else \
        src.order_header.agg(F.max("order_date")).scalar()
    changed = src.order_detail.select("order_id", "modified_date").filter(
        F.col("modified_date") > cutoff)
    return (changed.join(header, "order_id")
            .groupBy(F.col("order_date").cast("date").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("changed_lines"))
            .orderBy("order_date"))


def tag_lines(src: Sources) -> DataFrame:
    """Every order line with the first reason the fact rejects it (NULL when accepted)."""
    headers = src.order_header.select("order_id").distinct().withColumn("has_header", F.lit(True))
    reason = (F.when(F.col("has_header").isNull(), F.lit("missing_header"))
              .when(F.col("line_total").isNull(), F.lit("null_line_total"))
              .when(F.col("order_qty").isNull(), F.lit("null_order_qty"))
              .when(F.col("order_qty") <= 0, F.lit("nonpositive_order_qty")))
    return (src.order_detail.join(headers, "order_id", "left")
            .select(*ORDER_DETAIL_COLUMNS, reason.alias("reason")))


def quarantine_bad_lines(src: Sources, target: str) -> DataFrame:
    """Write accepted and quarantined lines in one pass; return the quarantine.

    Lines are tagged once and written as one table partitioned by outcome
    (``outcome=accepted`` and ``outcome=quarantined`` under ``target``), so
    the raw lines are read and joined to the headers a single time.
    """
    tagged = tag_lines(src).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined"))
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("outcome").parquet(target))
    spark = src.order_detail.sparkSession
    schema = T.StructType(ORDER_DETAIL.fields + [T.StructField("reason", T.StringType()),
                                                 T.StructField("outcome", T.StringType())])
    written = spark.read.schema(schema).parquet(target)
    return written.filter(F.col("outcome") == "quarantined").select(*ORDER_DETAIL_COLUMNS, "reason")


def accepted_from(target: str, spark: SparkSession) -> DataFrame:
    """The accepted lines written by ``quarantine_bad_lines``."""
    return spark.read.parquet(target).filter(F.col("outcome") == "accepted").select(
        *ORDER_DETAIL_COLUMNS)


class LineStore:
    """Order lines kept under ``path``; the latest version of each line counts.

    A merge appends its batch as Parquet, so it costs what the batch costs.
    Reading takes the latest version per line. One writer merges at a time (a
    daily job or one streaming query); readers may run alongside it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = f"{path.rstrip('/')}/lines"

    def versions(self) -> DataFrame:
        """The latest version of every line."""
        try:
            stored = self.spark.read.schema(ORDER_DETAIL).parquet(self.path)
        except AnalysisException:  # nothing merged yet
            stored = self.spark.createDataFrame([], ORDER_DETAIL)
        return _latest_versions(stored)

    def merge(self, batch: DataFrame) -> None:
        """Add a batch of order lines; the latest modified_date per line_id wins.

        Versions tied on modified_date are copies, so either may be kept;
        replaying a batch, whole or after a write that broke off, or sending an
        older version changes nothing.
        """
        batch.select(*ORDER_DETAIL_COLUMNS).write.mode("append").parquet(self.path)

    def fact(self, src: Sources) -> DataFrame:
        """The fact over the latest versions: fact columns plus the kept modified_date."""
        lines = accepted_lines(self.versions()).select(
            "order_id", "line_id", "product_id", "order_qty", "unit_price",
            "unit_price_discount", F.col("line_total").alias("revenue"), "modified_date")
        return enrich_lines(lines.join(header_keys(src.order_header), "order_id"), src,
                            extra=["modified_date"])


def upsert_fact_lines(src: Sources, store_path: str, batches: list[DataFrame] | None = None) -> DataFrame:
    """Merge order-line batches into the store at ``store_path``; return the fact.

    ``batches`` defaults to the whole of ``src.order_detail`` as one batch.
    """
    store = LineStore(src.order_detail.sparkSession, store_path)
    for batch in batches if batches is not None else [src.order_detail]:
        store.merge(batch)
    return store.fact(src)


CHANGED_SALES_DATES_SQL = """
SELECT CAST(h.order_date AS DATE) AS order_date, COUNT(*) AS changed_lines
FROM order_detail d JOIN order_header h ON h.order_id = d.order_id
WHERE d.modified_date > (SELECT MAX(order_date) FROM order_header)
GROUP BY 1 ORDER BY 1
"""

QUARANTINE_BAD_LINES_SQL = """
SELECT d.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = d.order_id)
      THEN 'missing_header'
    WHEN d.line_total IS NULL THEN 'null_line_total'
    WHEN d.order_qty IS NULL THEN 'null_order_qty'
    ELSE 'nonpositive_order_qty' END AS reason
FROM order_detail d
WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = d.order_id)
   OR d.line_total IS NULL OR d.order_qty IS NULL OR d.order_qty <= 0
"""

UPSERT_FACT_LINES_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT d.*, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY modified_date DESC) AS rn
    FROM order_detail d) x WHERE rn = 1)
SELECT h.order_id, v.line_id, h.customer_id, h.territory_id, v.product_id,
       CAST(h.order_date AS DATE) AS order_date, v.order_qty, v.unit_price,
       v.unit_price_discount, v.line_total AS revenue, p.name AS product_name,
       c.name AS product_category, t.name AS territory_name, t.territory_group,
       v.modified_date
FROM order_header h
JOIN v ON h.order_id = v.order_id
LEFT JOIN product p ON v.product_id = p.product_id
LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN product_category c ON s.category_id = c.category_id
LEFT JOIN sales_territory t ON h.territory_id = t.territory_id
WHERE v.line_total IS NOT NULL AND v.order_qty > 0
"""


# Lag buckets in days between an order's date and a line's last write:
# (label, lowest day, highest day), open-ended where None.
LAG_BUCKETS = [
    ("before order", None, -1),
    ("same day", 0, 0),
    ("1 day", 1, 1),
    ("2-7 days", 2, 7),
    ("8-30 days", 8, 30),
    ("31-90 days", 31, 90),
    ("91-365 days", 91, 365),
    ("over a year", 366, None),
]


def late_line_lag(src: Sources) -> DataFrame:
    """How long after its order date each line was last written, by lag bucket.

    Over order lines with a header: lines, their stored revenue, and the
    cumulative share of lines written within each bucket's upper bound. The
    daily run must restate at least as many days back as the share it wants
    to catch. Buckets without lines are absent.
    """
    lag = F.datediff(F.col("modified_date").cast("date"), F.col("order_date").cast("date"))
    bucket = None
    for order, (label, low, high) in enumerate(LAG_BUCKETS):
        condition = F.lit(True)
        if low is not None:
            condition = condition & (F.col("lag") >= low)
        if high is not None:
            condition = condition & (F.col("lag") <= high)
        expr = F.struct(F.lit(order).alias("bucket_order"), F.lit(label).alias("lag_bucket"),
                        F.lit(low).cast("int").alias("min_days"),
                        F.lit(high).cast("int").alias("max_days"))
        bucket = F.when(condition, expr) if bucket is None else bucket.when(condition, expr)
    lines = src.order_detail.select("order_id", "modified_date", "line_total").join(
        src.order_header.select("order_id", "order_date"), "order_id")
    grouped = (lines.withColumn("lag", lag).filter(F.col("lag").isNotNull())
               .groupBy(bucket.alias("b"))
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue"),
                    F.min("lag").alias("shortest"), F.max("lag").alias("longest")))
    # One row per lag bucket (eight at most): the running share window is tiny.
    running = F.sum("lines").over(Window.orderBy("b.bucket_order").rowsBetween(
        Window.unboundedPreceding, 0))
    whole = F.sum("lines").over(Window.partitionBy())
    return grouped.select(
        F.col("b.bucket_order").cast("int").alias("bucket_order"), "b.lag_bucket",
        "b.min_days", "b.max_days", "lines", "revenue",
        F.col("shortest").cast("int").alias("shortest_days"),
        F.col("longest").cast("int").alias("longest_days"),
        F.try_divide(running.cast("double"), whole.cast("double")).alias("cumulative_share"),
    ).orderBy("bucket_order")


LATE_LINE_LAG_SQL = """
WITH l AS (
  SELECT CAST(d.modified_date AS DATE) - CAST(h.order_date AS DATE) AS lag, d.line_total
  FROM order_detail d JOIN order_header h ON h.order_id = d.order_id),
b AS (
  SELECT CASE WHEN lag <= -1 THEN 0 WHEN lag = 0 THEN 1 WHEN lag = 1 THEN 2
              WHEN lag <= 7 THEN 3 WHEN lag <= 30 THEN 4 WHEN lag <= 90 THEN 5
              WHEN lag <= 365 THEN 6 ELSE 7 END AS bucket_order, lag, line_total
  FROM l WHERE lag IS NOT NULL),
g AS (
  SELECT bucket_order, COUNT(*) AS lines, SUM(line_total) AS revenue,
         CAST(MIN(lag) AS INTEGER) AS shortest_days, CAST(MAX(lag) AS INTEGER) AS longest_days
  FROM b GROUP BY bucket_order),
names(bucket_order, lag_bucket, min_days, max_days) AS (VALUES
  (0, 'before order', NULL, -1), (1, 'same day', 0, 0), (2, '1 day', 1, 1),
  (3, '2-7 days', 2, 7), (4, '8-30 days', 8, 30), (5, '31-90 days', 31, 90),
  (6, '91-365 days', 91, 365), (7, 'over a year', 366, NULL))
SELECT g.bucket_order, n.lag_bucket, CAST(n.min_days AS INTEGER) AS min_days,
       CAST(n.max_days AS INTEGER) AS max_days, g.lines, g.revenue, g.shortest_days,
       g.longest_days,
       CAST(SUM(g.lines) OVER (ORDER BY g.bucket_order) AS DOUBLE)
         / SUM(g.lines) OVER () AS cumulative_share
FROM g JOIN names n ON n.bucket_order = g.bucket_order ORDER BY g.bucket_order
"""


def _latest_versions(detail: DataFrame) -> DataFrame:
    """Latest version of each line_id (greatest modified_date), as line columns."""
    return (detail.groupBy("line_id")
            .agg(F.max_by(F.struct(*ORDER_DETAIL_COLUMNS), "modified_date").alias("v"))
            .select("v.*"))


def restatement_impact(src: Sources, since: dt.datetime | None = None) -> DataFrame:
    """How late rewrites moved each sales date's revenue since a cut-off.

    Keeps the latest version of every line (as the upsert store does) twice:
    among versions written up to ``since`` and among all versions. Each set
    passes the fact's filter and header join; revenue and accepted lines per
    order date are compared, and only dates whose figures differ are kept.
    ``since`` defaults to the latest order timestamp among the headers. One
    aggregation by line_id finds both versions (combined map-side, so a hot
    line id never lands whole in one task).
    """
    cutoff = F.lit(since).cast("timestamp_ntz") if since is not None else \
        src.order_header.agg(F.max("order_date")).scalar()
    header = header_keys(src.order_header).select("order_id", "order_date")
    version = F.struct("order_id", "order_qty", "line_total")
    written = F.col("modified_date")
    latest = src.order_detail.withColumn("early", F.when(written <= cutoff, written)).groupBy("line_id").agg(
        F.max_by(version, "early").alias("at_cutoff"), F.max_by(version, "modified_date").alias("now"))
    lines = accepted_lines(latest.select(F.expr(
        "inline(array(named_struct('is_now', false, 'v', at_cutoff), named_struct('is_now', true, 'v', now)))"))
        .select("is_now", "v.*"))
    figures = lambda suffix, which: (
        F.sum(F.when(which, F.col("line_total"))).alias(f"revenue_{suffix}"),
        F.count(F.when(which, 1)).alias(f"lines_{suffix}"))
    both = lines.join(header, "order_id").groupBy("order_date").agg(
        *figures("at_cutoff", ~F.col("is_now")), *figures("now", F.col("is_now")))
    change = F.coalesce("revenue_now", F.lit(0)) - F.coalesce("revenue_at_cutoff", F.lit(0))
    return (both.select(
        "order_date", "revenue_at_cutoff", "revenue_now",
        change.cast("decimal(28,4)").alias("revenue_change"),
        "lines_at_cutoff", "lines_now")
        .filter((F.col("revenue_change") != 0) | (F.col("lines_at_cutoff") != F.col("lines_now"))
                | (F.col("revenue_at_cutoff").isNull() != F.col("revenue_now").isNull()))
        .orderBy("order_date"))


RESTATEMENT_IMPACT_SQL = """
WITH cut AS (SELECT MAX(order_date) AS t FROM order_header),
h AS (SELECT order_id, CAST(order_date AS DATE) AS order_date FROM order_header),
v_now AS (
  SELECT * FROM (SELECT d.*, ROW_NUMBER() OVER (PARTITION BY line_id
                 ORDER BY modified_date DESC) AS rn FROM order_detail d) x WHERE rn = 1),
v_then AS (
  SELECT * FROM (SELECT d.*, ROW_NUMBER() OVER (PARTITION BY line_id
                 ORDER BY modified_date DESC) AS rn
                 FROM order_detail d, cut WHERE d.modified_date <= cut.t) x WHERE rn = 1),
r_now AS (
  SELECT h.order_date, SUM(v.line_total) AS revenue_now, COUNT(*) AS lines_now
  FROM v_now v JOIN h ON h.order_id = v.order_id
  WHERE v.line_total IS NOT NULL AND v.order_qty > 0 GROUP BY 1),
r_then AS (
  SELECT h.order_date, SUM(v.line_total) AS revenue_at_cutoff, COUNT(*) AS lines_at_cutoff
  FROM v_then v JOIN h ON h.order_id = v.order_id
  WHERE v.line_total IS NOT NULL AND v.order_qty > 0 GROUP BY 1),
b AS (
  SELECT COALESCE(t.order_date, n.order_date) AS order_date, t.revenue_at_cutoff,
         n.revenue_now,
         COALESCE(n.revenue_now, 0) - COALESCE(t.revenue_at_cutoff, 0) AS revenue_change,
         COALESCE(t.lines_at_cutoff, 0) AS lines_at_cutoff, COALESCE(n.lines_now, 0) AS lines_now
  FROM r_then t FULL JOIN r_now n ON t.order_date = n.order_date)
SELECT * FROM b
WHERE revenue_change <> 0 OR lines_at_cutoff <> lines_now
   OR (revenue_at_cutoff IS NULL) <> (revenue_now IS NULL)
ORDER BY order_date
"""
