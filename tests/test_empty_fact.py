"""Every fact-based operator runs on an empty fact: no errors, no invented rows."""

import pytest

from salescope import schemas
from salescope.operators import basket, customers, distribution, kpi, marts, quality, reports

EMPTY_RESULT = [
    reports.category_performance, reports.revenue_trends, reports.territory_performance,
    reports.monthly_category_revenue, reports.territory_category_revenue,
    reports.regional_trends, reports.category_share, reports.quarterly_seasonality,
    reports.monthly_seasonality, reports.monthly_growth, reports.product_revenue_ranking,
    customers.customer_revenue_summary, customers.top_customers, customers.repeat_purchases,
    customers.customer_cohort_retention, basket.category_bundle_pairs,
    quality.duplicate_order_product_rows, quality.category_line_counts,
    quality.unmapped_products, quality.table_preview, marts.order_totals,
    kpi.daily_revenue, kpi.trailing_revenue, kpi.latest_revenue_check, kpi.kpi_backfill,
    distribution.histogram, distribution.iqr_outliers, distribution.top_outliers,
    distribution.boxplot_stats, distribution.approx_quantiles,
    distribution.approx_distinct_by_category,
]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], schemas.FACT_SALES)


@pytest.mark.parametrize("operator", EMPTY_RESULT, ids=lambda f: f.__name__)
def test_empty_fact_gives_no_rows(empty, operator):
    assert operator(empty).collect() == []


def test_one_row_results_on_an_empty_fact(empty):
    base = kpi.base_kpi(empty).first()
    assert (base["total_rows"], base["distinct_orders"], base["customer_count"]) == (0, 0, 0)
    assert base["total_revenue"] is None and base["aov"] is None
    assert quality.duplicate_row_count(empty).first()["duplicate_rows"] == 0
    zero = kpi.zero_revenue_categories(empty).first()
    assert (zero["zero_revenue_category_count"], zero["zero_revenue_category_flag"]) == (0, 0)
    fences = distribution.iqr_fences(empty).collect()
    assert len(fences) == 1 and all(v is None for v in fences[0])
    drivers = reports.revenue_drivers(empty).first()
    assert drivers["months"] == 0 and drivers["corr_revenue_orders"] is None
    fresh = kpi.freshness_check(empty).first()
    assert fresh["latest_order_date"] is None and fresh["stale"] is None
