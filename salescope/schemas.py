"""Declared schemas of the source tables and of the published marts."""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
DATE = T.DateType()
MONEY = T.DecimalType(18, 4)
DISCOUNT = T.DecimalType(4, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADER = _schema(
    ("order_id", LONG), ("sales_order_number", STR), ("customer_id", LONG),
    ("territory_id", LONG), ("order_date", TS), ("due_date", TS), ("ship_date", TS),
    ("status", INT), ("online_order_flag", BOOL), ("purchase_order_number", STR),
    ("comment", STR), ("modified_date", TS),
)

ORDER_DETAIL = _schema(
    ("order_id", LONG), ("line_id", LONG), ("carrier_tracking_number", STR),
    ("order_qty", INT), ("product_id", LONG), ("unit_price", MONEY),
    ("unit_price_discount", DISCOUNT), ("line_total", MONEY), ("modified_date", TS),
)

PRODUCT = _schema(
    ("product_id", LONG), ("name", STR), ("product_number", STR), ("color", STR),
    ("list_price", MONEY), ("subcategory_id", LONG), ("product_class", STR),
    ("style", STR), ("sell_start_date", TS), ("sell_end_date", TS), ("modified_date", TS),
)

PRODUCT_SUBCATEGORY = _schema(("subcategory_id", LONG), ("name", STR), ("category_id", LONG))

PRODUCT_CATEGORY = _schema(("category_id", LONG), ("name", STR))

SALES_TERRITORY = _schema(
    ("territory_id", LONG), ("name", STR), ("country_region_code", STR),
    ("territory_group", STR),
)

CLASSIFY_REPLY = _schema(("content", STR), ("attempt", INT), ("http_status", INT), ("body", STR))

# Source tables in the order a daily run reads them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_header": ORDER_HEADER,
    "order_detail": ORDER_DETAIL,
    "product": PRODUCT,
    "product_subcategory": PRODUCT_SUBCATEGORY,
    "product_category": PRODUCT_CATEGORY,
    "sales_territory": SALES_TERRITORY,
    "classify_reply": CLASSIFY_REPLY,
}

FACT_SALES = _schema(
    ("order_id", LONG), ("line_id", LONG), ("customer_id", LONG), ("territory_id", LONG),
    ("product_id", LONG), ("order_date", DATE), ("order_qty", INT), ("unit_price", MONEY),
    ("unit_price_discount", DISCOUNT), ("revenue", MONEY), ("product_name", STR),
    ("product_category", STR), ("territory_name", STR), ("territory_group", STR),
)

FACT_COLUMNS: list[str] = FACT_SALES.fieldNames()

DIM_PRODUCT = _schema(
    ("product_id", LONG), ("product_name", STR), ("product_number", STR), ("color", STR),
    ("list_price", MONEY), ("product_subcategory", STR), ("product_category", STR),
)

DIM_TERRITORY = _schema(
    ("territory_id", LONG), ("territory_name", STR), ("country_region_code", STR),
    ("territory_group", STR),
)

KPI_SNAPSHOT = _schema(
    ("total_rows", LONG), ("null_revenue_rows", LONG), ("distinct_orders", LONG),
    ("total_revenue", T.DoubleType()), ("customer_count", LONG), ("aov", T.DoubleType()),
    ("latest_order_date", DATE), ("latest_revenue_date", DATE),
    ("daily_revenue", T.DoubleType()), ("prev_7day_avg", T.DoubleType()),
    ("revenue_ratio", T.DoubleType()), ("revenue_drop_flag", INT),
    ("zero_revenue_category_count", LONG), ("zero_revenue_category_flag", INT),
)

KPI_SUMMARY = T.StructType([T.StructField("run_ts", T.TimestampType(), True), *KPI_SNAPSHOT.fields])

# Columns of the KPI history that the drift check reads; money is exact there.
KPI_HISTORY = _schema(
    ("run_ts", TS), ("total_rows", LONG), ("distinct_orders", LONG), ("total_revenue", T.DecimalType(28, 4)),
    ("customer_count", LONG), ("latest_order_date", DATE),
)

RUN_LOG = _schema(
    ("run_ts", T.TimestampType()), ("pipeline_name", STR), ("status", STR), ("message", STR),
)
