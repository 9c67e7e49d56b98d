"""Physical-plan checks: pruned, filtered scans; no pair-producing joins; Python
only where the categorisation service is called."""

import contextlib
import io

import pytest

from conftest import data
from salescope.plans import jobs

LAZY_JOBS = [
    "fact_sales", "category_performance", "territory_performance", "revenue_trends",
    "customer_cohort_retention", "top_customers", "category_bundle_pairs", "kpi_snapshot",
    "kpi_backfill", "validation_gates", "duplicate_order_product_rows", "duplicate_row_count",
    "cleaning_checks", "product_revenue_ranking", "monthly_growth", "late_line_lag",
    "category_price_bands", "iqr_outliers", "top_revenue_outliers", "changed_sales_dates",
]


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plan_has_no_pair_joins_and_no_python(spark, job):
    plan = formatted_plan(getattr(jobs, job)(spark, data("sf0.001")))
    for node in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython", "MapInPandas"]:
        assert node not in plan, f"{job}: {node}"


def test_fact_scan_is_pruned_and_filtered(spark):
    plan = formatted_plan(jobs.fact_sales(spark, data("sf0.001")))
    scans = [block for block in plan.split("\n\n") if "order_detail.parquet" in block]
    assert scans, plan
    scan = scans[0]
    assert "GreaterThan(order_qty,0)" in scan and "IsNotNull(line_total)" in scan
    read_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "carrier_tracking_number" not in read_schema
    assert "modified_date" not in read_schema
