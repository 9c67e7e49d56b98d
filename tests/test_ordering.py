"""Reports that promise an order return their rows in it."""

import pytest

from conftest import data
from salescope.plans import jobs


def _desc(rows, key):
    values = [r[key] for r in rows]
    return all(a >= b for a, b in zip(values, values[1:]))


def _asc(rows, *keys):
    values = [tuple(r[k] for k in keys) for r in rows]
    return values == sorted(values)


@pytest.mark.parametrize("query,check", [
    ("category_performance", lambda rows: _desc(rows, "total_revenue")),
    ("territory_performance", lambda rows: _desc(rows, "total_revenue")),
    ("category_share", lambda rows: _desc(rows, "total_revenue")),
    ("category_line_counts", lambda rows: _desc(rows, "line_count")),
    ("revenue_trends", lambda rows: _asc(rows, "order_year", "order_month")),
    ("monthly_growth", lambda rows: _asc(rows, "order_year", "order_month")),
    ("trailing_revenue", lambda rows: _asc(rows, "order_date")),
    ("kpi_backfill", lambda rows: _asc(rows, "as_of_date")),
    ("quarterly_seasonality", lambda rows: _asc(rows, "revenue_rank")),
    ("monthly_seasonality", lambda rows: _asc(rows, "revenue_rank")),
    ("top_customers", lambda rows: [r["revenue_rank"] for r in rows] == list(range(1, len(rows) + 1))
     and _desc(rows, "revenue")),
    ("validation_gates", lambda rows: [r["gate_order"] for r in rows] == [1, 2, 3, 4]),
])
def test_rows_come_in_the_promised_order(spark, query, check):
    rows = getattr(jobs, query)(spark, data("odd")).collect()
    assert rows and check(rows)
