"""Totals that must reconcile across reports, and results that must not depend on
how the data is partitioned."""

import pytest

from compare import assert_same_rows, rows_of_spark
from conftest import data
from salescope.operators import basket, customers, distribution, kpi, reports
from salescope.plans import jobs


@pytest.fixture(scope="module")
def fact(spark):
    return jobs.fact(spark, data("odd")).cache()


def total(df, column):
    return sum(r[0] for r in df.select(column).collect() if r[0] is not None)


def test_revenue_reports_sum_to_the_fact(fact):
    whole = total(fact, "revenue")
    assert total(reports.category_performance(fact), "total_revenue") == whole
    assert total(reports.territory_performance(fact), "total_revenue") == whole
    assert total(reports.revenue_trends(fact), "monthly_revenue") == whole
    assert total(kpi.daily_revenue(fact), "daily_revenue") == whole
    assert total(reports.regional_trends(fact), "monthly_revenue") == whole
    assert total(reports.monthly_category_revenue(fact), "revenue") == whole
    assert total(reports.territory_category_revenue(fact), "revenue") == whole


def test_shares_sum_to_one(fact):
    assert total(reports.category_share(fact), "revenue_share") == pytest.approx(1.0)
    assert total(customers.repeat_purchases(fact), "customer_share") == pytest.approx(1.0)


def test_cohort_offset_zero_is_the_whole_cohort(fact):
    rows = customers.customer_cohort_retention(fact).filter("month_offset = 0").collect()
    assert rows and all(r["active_customers"] == r["cohort_customers"] for r in rows)
    assert all(r["retention"] == 1.0 for r in rows)


def test_histogram_counts_sum_to_values(fact):
    counts = {}
    for r in distribution.histogram(fact).collect():
        counts[r["measure"]] = counts.get(r["measure"], 0) + r["count"]
    assert counts["revenue"] == fact.filter("revenue IS NOT NULL").count()
    assert counts["order_qty"] == fact.filter("order_qty IS NOT NULL").count()


def test_bundle_pairs_never_exceed_their_parts(fact):
    for r in basket.category_bundle_pairs(fact).collect():
        assert 0 < r["orders_with_both"] <= min(r["orders_with_a"], r["orders_with_b"])
        assert r["category_a"] < r["category_b"]


@pytest.mark.parametrize("query", [
    "category_performance", "kpi_snapshot", "customer_cohort_retention", "kpi_backfill",
    "category_bundle_pairs", "boxplot_stats", "top_revenue_outliers", "duplicate_row_count",
])
def test_results_do_not_depend_on_partitioning(spark, query):
    folder = data("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "7", "31"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(rows_of_spark(getattr(jobs, query)(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[1], results[0])
    assert_same_rows(results[2], results[0])


TOTALS = {
    "category_performance": "total_revenue", "territory_performance": "total_revenue",
    "category_share": "total_revenue", "revenue_trends": "monthly_revenue",
    "regional_trends": "monthly_revenue", "monthly_category_revenue": "revenue",
    "territory_category_revenue": "revenue", "quarterly_seasonality": "revenue",
    "monthly_seasonality": "revenue", "monthly_growth": "monthly_revenue",
    "repeat_purchases": "revenue", "customer_cohort_retention": "revenue",
    "base_kpi": "total_revenue", "daily_revenue": "daily_revenue", "order_totals": "revenue",
    "customer_revenue_summary": "revenue", "top_customers": "revenue",
    "product_revenue_ranking": "revenue", "unmapped_products": "revenue",
}


@pytest.mark.parametrize("query,column", sorted(TOTALS.items()))
def test_money_totals_keep_the_total_type(spark, query, column):
    df = getattr(jobs, query)(spark, data("sf0.001"))
    assert df.schema[column].dataType.simpleString() == "decimal(28,4)"
