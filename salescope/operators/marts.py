"""The sales star schema: the line-grain fact and its dimensions.

The fact joins every order line to its order header (an inner join on
``order_id``, dealt over more tasks the more lines there are) and then to two small
lookups, the flattened product-category chain and the territory table, which
are broadcast behind a row-count check. Revenue is the stored line total,
never recomputed. Text columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.joins import broadcast_all_if_bounded, broadcast_if_bounded, join_dealt_by_rows
from salescope.schemas import FACT_COLUMNS
from salescope.sources import Sources

ORDER_DETAIL_COLUMNS = [
    "order_id", "line_id", "carrier_tracking_number", "order_qty", "product_id",
    "unit_price", "unit_price_discount", "line_total", "modified_date",
]


def product_category_lookup(src: Sources) -> DataFrame:
    """product_id -> product name and category name through the subcategory.

    Small: one row per catalogue product. The category is NULL when any link
    of product -> subcategory -> category is missing or the name is NULL.
    """
    sub = src.product_subcategory.select("subcategory_id", "category_id")
    cat = src.product_category.select("category_id", F.col("name").alias("product_category"))
    return (src.product.select("product_id", F.col("name").alias("product_name"), "subcategory_id")
            .join(sub, "subcategory_id", "left")
            .join(cat, "category_id", "left")
            .select("product_id", "product_name", "product_category"))


def territory_lookup(src: Sources) -> DataFrame:
    return src.sales_territory.select(
        "territory_id", F.col("name").alias("territory_name"), "territory_group")


def accepted_lines(detail: DataFrame) -> DataFrame:
    """Lines the fact accepts on their own values: a stored total and a positive quantity."""
    return detail.filter(F.col("line_total").isNotNull() & (F.col("order_qty") > 0))


def header_keys(header: DataFrame) -> DataFrame:
    """The header attributes the fact carries, with the order date cut to a date."""
    return header.select("order_id", "customer_id", "territory_id",
                         F.col("order_date").cast("date").alias("order_date"))


def enrich_lines(lines: DataFrame, src: Sources, extra: list[str] | None = None) -> DataFrame:
    """Join header-joined lines to the product and territory lookups; fact column order."""
    products, territories = broadcast_all_if_bounded(
        [product_category_lookup(src), territory_lookup(src)])
    return (lines
            .join(products, "product_id", "left")
            .join(territories, "territory_id", "left")
            .select(*FACT_COLUMNS, *(extra or [])))


def fact_sales(src: Sources) -> DataFrame:
    """Sales fact: one row per accepted order line that has a header (14 columns)."""
    lines = accepted_lines(src.order_detail).select(
        "order_id", "line_id", "product_id", "order_qty", "unit_price",
        "unit_price_discount", F.col("line_total").alias("revenue"))
    joined = join_dealt_by_rows(lines, header_keys(src.order_header), "order_id", src.order_detail.count())
    return enrich_lines(joined, src)


def order_lines(src: Sources) -> DataFrame:
    """Header inner-joined to its lines, unfiltered, with the raw order timestamp."""
    header = src.order_header.select("order_id", "order_date", "customer_id")
    detail = src.order_detail.select("order_id", "product_id", "order_qty", "unit_price", "line_total")
    return detail.join(header, "order_id").select(
        "order_id", "order_date", "customer_id", "product_id", "order_qty", "unit_price",
        "line_total")


def product_lines(src: Sources) -> DataFrame:
    """Every order line with its product's descriptive attributes (left join)."""
    products = broadcast_if_bounded(src.product.select(
        "product_id", F.col("name").alias("product_name"), "product_number", "color",
        "product_class", "style"))
    return src.order_detail.select(
        "order_id", "line_id", "product_id", "order_qty", "unit_price", "unit_price_discount",
        "line_total", "modified_date",
    ).join(products, "product_id", "left").select(
        "order_id", "line_id", "product_id", "order_qty", "unit_price", "unit_price_discount",
        "line_total", "modified_date", "product_name", "product_number", "color",
        "product_class", "style")


def dim_product(src: Sources) -> DataFrame:
    """Product dimension with subcategory and category names; unmapped products kept."""
    sub = src.product_subcategory.select(
        "subcategory_id", F.col("name").alias("product_subcategory"), "category_id")
    cat = src.product_category.select("category_id", F.col("name").alias("product_category"))
    return (src.product
            .join(sub, "subcategory_id", "left")
            .join(cat, "category_id", "left")
            .select("product_id", F.col("name").alias("product_name"), "product_number",
                    "color", "list_price", "product_subcategory", "product_category"))


def dim_territory(src: Sources) -> DataFrame:
    """Territory dimension: id, name, country code and group."""
    return src.sales_territory.select(
        "territory_id", F.col("name").alias("territory_name"), "country_region_code",
        "territory_group")


def orphan_lines(src: Sources) -> DataFrame:
    """Order lines whose header never arrived (a left anti join on order_id)."""
    headers = src.order_header.select("order_id")
    return src.order_detail.join(headers, "order_id", "left_anti").select(*ORDER_DETAIL_COLUMNS)


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per order: date, customer, territory, line count, units and revenue."""
    return fact.groupBy("order_id", "order_date", "customer_id", "territory_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_qty").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


# DuckDB statement of the fact, shared by the SQL cross-checks of the
# operators that read it. Tables are visible under their source names.
FACT_SALES_SQL = """
SELECT h.order_id, d.line_id, h.customer_id, h.territory_id, d.product_id,
       CAST(h.order_date AS DATE) AS order_date, d.order_qty, d.unit_price,
       d.unit_price_discount, d.line_total AS revenue, p.name AS product_name,
       c.name AS product_category, t.name AS territory_name, t.territory_group
FROM order_header h
JOIN order_detail d ON h.order_id = d.order_id
LEFT JOIN product p ON d.product_id = p.product_id
LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN product_category c ON s.category_id = c.category_id
LEFT JOIN sales_territory t ON h.territory_id = t.territory_id
WHERE d.line_total IS NOT NULL AND d.order_qty > 0
"""


def over_fact(body: str) -> str:
    """Prefix a query over ``fact_sales`` with the fact's definition."""
    return f"WITH fact_sales AS ({FACT_SALES_SQL})\n{body}"


ORDER_LINES_SQL = """
SELECT h.order_id, h.order_date, h.customer_id, d.product_id, d.order_qty, d.unit_price,
       d.line_total
FROM order_header h JOIN order_detail d ON h.order_id = d.order_id
"""

PRODUCT_LINES_SQL = """
SELECT d.order_id, d.line_id, d.product_id, d.order_qty, d.unit_price, d.unit_price_discount,
       d.line_total, d.modified_date, p.name AS product_name, p.product_number, p.color,
       p.product_class, p.style
FROM order_detail d LEFT JOIN product p ON d.product_id = p.product_id
"""

DIM_PRODUCT_SQL = """
SELECT p.product_id, p.name AS product_name, p.product_number, p.color, p.list_price,
       s.name AS product_subcategory, c.name AS product_category
FROM product p
LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN product_category c ON s.category_id = c.category_id
"""

DIM_TERRITORY_SQL = """
SELECT territory_id, name AS territory_name, country_region_code, territory_group
FROM sales_territory
"""

ORPHAN_LINES_SQL = """
SELECT d.* FROM order_detail d
WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = d.order_id)
"""

ORDER_TOTALS_SQL = over_fact("""
SELECT order_id, order_date, customer_id, territory_id, COUNT(*) AS lines,
       CAST(SUM(order_qty) AS BIGINT) AS units, SUM(revenue) AS revenue
FROM fact_sales GROUP BY order_id, order_date, customer_id, territory_id
""")
