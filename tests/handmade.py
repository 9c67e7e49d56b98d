"""A hand-sized star with one row for each rule the fact and reports must follow.

All names and numbers are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from salescope import schemas
from salescope.sources import Sources


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def header_rows():
    return [
        (1, "SO1", 7, 1, ts("2024-01-01 09:30"), ts("2024-01-08"), None, 1, True, None, None, ts("2024-01-01")),
        (2, "SO2", 7, 2, ts("2024-01-05 00:00"), ts("2024-01-12"), None, 1, True, None, None, ts("2024-01-05")),
        (3, "SO3", 8, None, ts("2024-02-01 00:00"), ts("2024-02-08"), None, 1, False, "PO3", None, ts("2024-02-01")),
        (4, "SO4", None, 1, ts("2024-02-01 23:59"), ts("2024-02-08"), None, 1, True, None, None, ts("2024-02-01")),
        (5, "SO5", 9, 1, ts("2024-02-02 00:00"), ts("2024-02-09"), None, 1, True, None, None, ts("2024-02-02")),
    ]


def detail_rows():
    m = ts("2024-03-01")
    return [
        (1, 11, None, 1, 100, D("1000"), D("0"), D("1000"), m),
        (1, 12, None, 2, 200, D("10"), D("0"), D("20"), m),
        (2, 21, None, 1, 100, D("1000"), D("0.10"), D("900"), m),
        (2, 22, None, 0, 200, D("10"), D("0"), D("0"), m),
        (3, 31, None, 1, 300, D("50"), D("0"), D("50"), m),
        (3, 31, None, 1, 300, D("50"), D("0"), D("50"), m),
        (4, 41, None, 1, 200, D("10"), D("0"), None, m),
        (4, 42, None, 1, 200, D("-10"), D("0"), D("-10"), m),
        (99, 991, None, 1, 100, D("1000"), D("0"), D("1000"), m),
    ]


def product_rows():
    t = ts("2020-01-01")
    return [
        (100, "Road Racer", "P-100", "Red", D("1000"), 10, None, None, t, None, t),
        (200, "Cable LOCK", "P-200", None, D("10"), 20, None, None, t, None, t),
        (300, None, "P-300", None, D("50"), None, None, None, t, None, t),
    ]


def star(spark, detail=None, header=None) -> Sources:
    df = lambda rows, schema: spark.createDataFrame(rows, schema)
    return Sources(
        order_header=df(header if header is not None else header_rows(), schemas.ORDER_HEADER),
        order_detail=df(detail if detail is not None else detail_rows(), schemas.ORDER_DETAIL),
        product=df(product_rows(), schemas.PRODUCT),
        product_subcategory=df([(10, "Road", 1), (20, "Locks", 2)], schemas.PRODUCT_SUBCATEGORY),
        product_category=df([(1, "Bikes"), (2, "Gear")], schemas.PRODUCT_CATEGORY),
        sales_territory=df([(1, "North", "N1", "Americas"), (2, "Coast", "C2", "Europe")],
                           schemas.SALES_TERRITORY),
        classify_reply=df([], schemas.CLASSIFY_REPLY),
    )


def daily_fact(spark, revenues, category="Bikes"):
    """A fact with one line per day, starting 2024-01-01, with the given revenues."""
    rows = []
    start = dt.date(2024, 1, 1)
    for i, value in enumerate(revenues):
        rows.append((i + 1, i + 1, 1, 1, 100, start + dt.timedelta(days=i), 1, D(str(value)),
                     D("0"), D(str(value)), "Road Racer", category, "North", "Americas"))
    return spark.createDataFrame(rows, schemas.FACT_SALES)
