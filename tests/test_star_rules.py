"""The fact, checks and reports on the hand-sized star."""

from decimal import Decimal as D

import pytest

from handmade import star
from salescope.operators import kpi, marts, quality, reports


@pytest.fixture(scope="module")
def src(spark):
    return star(spark)


def test_fact_keeps_and_drops_the_right_lines(src):
    fact = marts.fact_sales(src)
    rows = fact.collect()
    assert len(rows) == 6
    assert sorted(r["line_id"] for r in rows) == [11, 12, 21, 31, 31, 42]
    by_line = {r["line_id"]: r for r in rows}
    assert by_line[31]["product_category"] is None and by_line[31]["territory_name"] is None
    assert by_line[11]["order_date"].isoformat() == "2024-01-01"
    assert by_line[42]["revenue"] == D("-10")


def test_cleaning_checks(src):
    checks = {r["check"]: r["flagged"] for r in quality.cleaning_checks(src).collect()}
    assert checks == {
        "total_rows": 8, "null_customer_id": 2, "null_product_id": 0, "null_line_total": 1,
        "null_order_qty": 0, "duplicate_line_ids": 1, "invalid_quantity": 1,
        "invalid_revenue": 2, "missing_category": 2,
    }


def test_duplicates(src):
    fact = marts.fact_sales(src)
    assert quality.duplicate_row_count(fact).first()["duplicate_rows"] == 1
    assert quality.duplicate_order_product_rows(fact).count() == 2


def test_base_kpi(src):
    row = kpi.base_kpi(marts.fact_sales(src)).first()
    assert (row["total_rows"], row["distinct_orders"], row["customer_count"]) == (6, 4, 2)
    assert row["total_revenue"] == D("2010") and row["aov"] == 502.5


def test_reports(src):
    fact = marts.fact_sales(src)
    cats = {r["product_category"]: (r["total_revenue"], r["orders"], r["customers"])
            for r in reports.category_performance(fact).collect()}
    assert cats == {"Bikes": (1900, 2, 1), None: (100, 1, 1), "Gear": (10, 2, 1)}
    trend = [(r["order_month"], r["monthly_revenue"], r["orders"], r["aov"])
             for r in reports.revenue_trends(fact).collect()]
    assert trend == [(1, 1920, 2, 960.0), (2, 90, 2, 45.0)]
    terr = {r["territory_name"]: (r["total_revenue"], r["orders"], r["customers"])
            for r in reports.territory_performance(fact).collect()}
    assert terr == {"North": (1010, 2, 1), "Coast": (900, 1, 1), None: (100, 1, 1)}
    counts = {r["product_category"]: r["line_count"]
              for r in quality.category_line_counts(fact).collect()}
    assert counts == {"Bikes": 2, "Gear": 2}


def test_latest_revenue_check_counts_sales_days_not_calendar_days(src):
    fact = marts.fact_sales(src)
    assert [r["daily_revenue"] for r in kpi.daily_revenue(fact).orderBy("order_date").collect()] \
        == [1020, 900, 90]
    row = kpi.latest_revenue_check(fact).first()
    assert row["latest_revenue_date"].isoformat() == "2024-02-01"
    assert row["prev_7day_avg"] == 960.0
    assert row["revenue_ratio"] == pytest.approx(0.09375)
    assert row["revenue_drop_flag"] == 1
