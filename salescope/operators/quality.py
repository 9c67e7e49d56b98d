"""Data-quality profiling of the raw order tables and the fact.

All checks are single aggregations (map-side combined) or key groupings;
none gathers a group's rows in one place. Counts are 0, never NULL, on
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.joins import broadcast_if_bounded
from salescope.operators.marts import over_fact, product_category_lookup
from salescope.schemas import FACT_COLUMNS
from salescope.sources import Sources


def _count_where(condition) -> F.Column:
    return F.coalesce(F.count_if(condition), F.lit(0)).cast("bigint")


def null_profile(src: Sources) -> DataFrame:
    """Joined-line count and NULL counts of customer, product, total and quantity."""
    header = src.order_header.select("order_id", "customer_id")
    detail = src.order_detail.select("order_id", "product_id", "line_total", "order_qty")
    joined = detail.join(header, "order_id")
    return joined.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_where(F.col("customer_id").isNull()).alias("null_customer_id"),
        _count_where(F.col("product_id").isNull()).alias("null_product_id"),
        _count_where(F.col("line_total").isNull()).alias("null_line_total"),
        _count_where(F.col("order_qty").isNull()).alias("null_order_qty"),
    )


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "duplicate_count") -> DataFrame:
    """Key values found on two or more rows, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def duplicate_line_ids(src: Sources) -> DataFrame:
    return duplicate_keys(src.order_detail.select("line_id"), ["line_id"])


def invalid_quantity(src: Sources) -> DataFrame:
    """Raw lines with a zero or negative quantity (NULL is not invalid)."""
    return src.order_detail.agg(_count_where(F.col("order_qty") <= 0).alias("invalid_qty_rows"))


def invalid_revenue(src: Sources) -> DataFrame:
    """Raw lines with a non-positive total or a negative unit price."""
    bad = (F.col("line_total") <= 0) | (F.col("unit_price") < 0)
    return src.order_detail.agg(_count_where(bad).alias("invalid_revenue_rows"))


def _lines_with_category(src: Sources, columns: list[str]) -> DataFrame:
    """Raw order lines (the given columns) with their resolved category name or NULL."""
    lookup = broadcast_if_bounded(product_category_lookup(src).select("product_id", "product_category"))
    return src.order_detail.select("product_id", *columns).join(lookup, "product_id", "left")


def missing_category(src: Sources) -> DataFrame:
    """Raw lines whose category name does not resolve through product and subcategory.

    A break at any link counts, and so does a matched category with a NULL
    name, which an anti-join on the key would miss.
    """
    return _lines_with_category(src, []).agg(
        _count_where(F.col("product_category").isNull()).alias("missing_category_rows"))


def duplicate_row_count(fact: DataFrame) -> DataFrame:
    """Surplus copies of fully identical fact rows (NULL equals NULL; first copy not counted)."""
    groups = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint")
                      .alias("duplicate_rows"))


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row whose key tuple occurs on two or more rows (NULL keys equal).

    The repeated keys are found by a grouping (NULL-safe), then the rows are
    picked by a NULL-safe join, so no group is ever gathered whole.
    """
    repeated = duplicate_keys(df.select(*keys), keys, "_copies").select(
        *[F.col(k).alias(f"_k_{k}") for k in keys])
    condition = None
    for k in keys:
        part = df[k].eqNullSafe(repeated[f"_k_{k}"])
        condition = part if condition is None else condition & part
    return df.join(repeated, condition, "left_semi")


def duplicate_order_product_rows(fact: DataFrame) -> DataFrame:
    """Fact rows whose order and product pair occurs more than once, in one pass over the fact."""
    copies = F.count(F.lit(1)).over(Window.partitionBy("order_id", "product_id"))
    return fact.withColumn("copies", copies).filter(F.col("copies") > 1).select(*FACT_COLUMNS)


def category_line_counts(fact: DataFrame) -> DataFrame:
    """Fact lines per named category, most frequent first; NULL category dropped."""
    return (fact.filter(F.col("product_category").isNotNull())
            .groupBy("product_category").agg(F.count(F.lit(1)).alias("line_count"))
            .orderBy(F.desc("line_count"), "product_category"))


def unmapped_products(fact: DataFrame) -> DataFrame:
    """Products behind fact revenue that reaches no category, with lines and revenue.

    Lines are first combined per id and name, as a maximum over text would sort them all.
    """
    return (fact.filter(F.col("product_category").isNull())
            .groupBy("product_id", "product_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
            .groupBy("product_id")
            .agg(F.max("product_name").alias("product_name"),
                 F.sum("lines").alias("lines"),
                 F.sum("revenue").cast("decimal(28,4)").alias("revenue")))


def cleaning_checks(src: Sources) -> DataFrame:
    """All cleaning checks as (check, flagged) rows; reported, never gating.

    The five raw-line checks share one pass over the lines joined to the
    category lookup; the joined-line checks share one pass over the header
    join. Repeated line ids are counted from a grouping on line_id.
    """
    profile = null_profile(src)
    lines = _lines_with_category(src, ["order_qty", "line_total", "unit_price"]).agg(
        _count_where(F.col("order_qty") <= 0).alias("invalid_quantity"),
        _count_where((F.col("line_total") <= 0) | (F.col("unit_price") < 0)).alias("invalid_revenue"),
        _count_where(F.col("product_category").isNull()).alias("missing_category"),
    )
    dup = duplicate_line_ids(src).agg(F.count(F.lit(1)).alias("duplicate_line_ids"))
    parts = [part.unpivot([], part.columns, "check", "flagged") for part in (profile, dup, lines)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("check", F.col("flagged").cast("bigint").alias("flagged"))


NULL_PROFILE_SQL = """
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE h.customer_id IS NULL) AS null_customer_id,
       COUNT(*) FILTER (WHERE d.product_id IS NULL) AS null_product_id,
       COUNT(*) FILTER (WHERE d.line_total IS NULL) AS null_line_total,
       COUNT(*) FILTER (WHERE d.order_qty IS NULL) AS null_order_qty
FROM order_header h JOIN order_detail d ON h.order_id = d.order_id
"""

DUPLICATE_LINE_IDS_SQL = """
SELECT line_id, COUNT(*) AS duplicate_count FROM order_detail
GROUP BY line_id HAVING COUNT(*) > 1
"""

INVALID_QUANTITY_SQL = """
SELECT COUNT(*) FILTER (WHERE order_qty <= 0) AS invalid_qty_rows FROM order_detail
"""

INVALID_REVENUE_SQL = """
SELECT COUNT(*) FILTER (WHERE line_total <= 0 OR unit_price < 0) AS invalid_revenue_rows
FROM order_detail
"""

MISSING_CATEGORY_SQL = """
SELECT COUNT(*) FILTER (WHERE c.name IS NULL) AS missing_category_rows
FROM order_detail d
LEFT JOIN product p ON d.product_id = p.product_id
LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN product_category c ON s.category_id = c.category_id
"""

DUPLICATE_ROW_COUNT_SQL = over_fact("""
SELECT COALESCE(SUM(copies - 1), 0) AS duplicate_rows FROM (
  SELECT COUNT(*) AS copies FROM fact_sales GROUP BY ALL_COLUMNS
) g
""".replace("ALL_COLUMNS", ", ".join(FACT_COLUMNS)))

DUPLICATE_ORDER_PRODUCT_ROWS_SQL = over_fact("""
SELECT f.* FROM fact_sales f JOIN (
  SELECT order_id, product_id FROM fact_sales GROUP BY order_id, product_id HAVING COUNT(*) > 1
) r ON f.order_id = r.order_id AND f.product_id IS NOT DISTINCT FROM r.product_id
""")

CATEGORY_LINE_COUNTS_SQL = over_fact("""
SELECT product_category, COUNT(*) AS line_count FROM fact_sales
WHERE product_category IS NOT NULL GROUP BY product_category ORDER BY line_count DESC
""")

UNMAPPED_PRODUCTS_SQL = over_fact("""
SELECT product_id, MAX(product_name) AS product_name, COUNT(*) AS lines, SUM(revenue) AS revenue
FROM fact_sales WHERE product_category IS NULL GROUP BY product_id
""")

CLEANING_CHECKS_SQL = """
WITH j AS (
  SELECT COUNT(*) AS total_rows,
         COUNT(*) FILTER (WHERE h.customer_id IS NULL) AS null_customer_id,
         COUNT(*) FILTER (WHERE d.product_id IS NULL) AS null_product_id,
         COUNT(*) FILTER (WHERE d.line_total IS NULL) AS null_line_total,
         COUNT(*) FILTER (WHERE d.order_qty IS NULL) AS null_order_qty
  FROM order_header h JOIN order_detail d ON h.order_id = d.order_id),
r AS (
  SELECT COUNT(*) FILTER (WHERE d.order_qty <= 0) AS invalid_quantity,
         COUNT(*) FILTER (WHERE d.line_total <= 0 OR d.unit_price < 0) AS invalid_revenue,
         COUNT(*) FILTER (WHERE c.name IS NULL) AS missing_category
  FROM order_detail d
  LEFT JOIN product p ON d.product_id = p.product_id
  LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
  LEFT JOIN product_category c ON s.category_id = c.category_id),
u AS (
  SELECT COUNT(*) AS duplicate_line_ids FROM (
    SELECT line_id FROM order_detail GROUP BY line_id HAVING COUNT(*) > 1) x)
SELECT 'total_rows' AS "check", total_rows AS flagged FROM j
UNION ALL SELECT 'null_customer_id', null_customer_id FROM j
UNION ALL SELECT 'null_product_id', null_product_id FROM j
UNION ALL SELECT 'null_line_total', null_line_total FROM j
UNION ALL SELECT 'null_order_qty', null_order_qty FROM j
UNION ALL SELECT 'duplicate_line_ids', duplicate_line_ids FROM u
UNION ALL SELECT 'invalid_quantity', invalid_quantity FROM r
UNION ALL SELECT 'invalid_revenue', invalid_revenue FROM r
UNION ALL SELECT 'missing_category', missing_category FROM r
"""



def line_total_mismatches(fact: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Fact rows whose revenue differs from quantity, price and discount by more than ``tolerance``.

    A row with a NULL discount cannot be checked. The stored revenue is
    reported as it is, with what it should be.
    """
    expected = (F.col("order_qty") * F.col("unit_price") * (1 - F.col("unit_price_discount"))).cast("decimal(38,6)")
    difference = (F.col("revenue") - F.col("expected_revenue")).cast("decimal(38,6)")
    return fact.select("order_id", "line_id", "order_date", "product_id", "order_qty", "unit_price", "unit_price_discount",
                       "revenue", expected.alias("expected_revenue")) \
        .withColumn("difference", difference) \
        .filter(F.abs("difference") > F.lit(tolerance).cast("decimal(38,6)"))


def table_preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """The first n fact rows in a stated order, with the fact's row and column counts.

    Ordered by order_id, line_id, then the remaining columns, all ascending
    with NULLs first. A distributed top-n; the row count is a scalar
    subquery evaluated once.
    """
    order = [F.asc_nulls_first(c) for c in ["order_id", "line_id"]] + [
        F.asc_nulls_first(c) for c in fact.columns if c not in ("order_id", "line_id")]
    rows = fact.agg(F.count(F.lit(1))).scalar()
    return fact.orderBy(*order).limit(n).select(
        *fact.columns, rows.alias("n_rows"), F.lit(len(fact.columns)).cast("int").alias("n_columns"))


TABLE_PREVIEW_SQL = over_fact("""
SELECT *, (SELECT COUNT(*) FROM fact_sales) AS n_rows, 14 AS n_columns FROM fact_sales
ORDER BY order_id ASC NULLS FIRST, line_id ASC NULLS FIRST, ORDER_REST LIMIT 5
""".replace("ORDER_REST", ", ".join(f"{c} ASC NULLS FIRST" for c in FACT_COLUMNS
                                    if c not in ("order_id", "line_id"))))

LINE_TOTAL_MISMATCHES_SQL = over_fact("""
, e AS (
  SELECT *, CAST(order_qty * unit_price * (1 - unit_price_discount) AS DECIMAL(38, 6)) AS expected_revenue FROM fact_sales)
SELECT order_id, line_id, order_date, product_id, order_qty, unit_price, unit_price_discount, revenue,
       expected_revenue, revenue - expected_revenue AS difference
FROM e WHERE ABS(revenue - expected_revenue) > 0.01
""")
