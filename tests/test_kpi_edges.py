"""Edge cases of the trailing mean, drop flag, zero-revenue categories and gates."""

import datetime as dt

import pytest

from handmade import daily_fact
from salescope import schemas
from salescope.operators import kpi


def latest(spark, revenues, threshold=0.5):
    return kpi.latest_revenue_check(daily_fact(spark, revenues), threshold).first()


def test_no_history(spark):
    row = latest(spark, [100])
    assert row["prev_7day_avg"] is None and row["revenue_ratio"] is None
    assert row["revenue_drop_flag"] == 0


def test_threshold_is_strict(spark):
    assert latest(spark, [100, 50])["revenue_ratio"] == 0.5
    assert latest(spark, [100, 50])["revenue_drop_flag"] == 0
    assert latest(spark, [100, "49.99"])["revenue_drop_flag"] == 1


def test_frame_is_seven_sales_days(spark):
    assert latest(spark, [1000] + [100] * 8)["prev_7day_avg"] == 100.0


def test_zero_mean(spark):
    row = latest(spark, [0, 10])
    assert row["revenue_ratio"] is None and row["revenue_drop_flag"] == 0


def test_cancelling_category_is_counted(spark):
    fact = daily_fact(spark, [10, -10])
    row = kpi.zero_revenue_categories(fact).first()
    assert (row["zero_revenue_category_count"], row["zero_revenue_category_flag"]) == (1, 1)


def test_empty_fact_gives_one_snapshot_row_and_fails_first_gate(spark):
    empty = spark.createDataFrame([], schemas.FACT_SALES)
    rows = kpi.kpi_snapshot(empty).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row["total_rows"] == 0 and row["revenue_drop_flag"] == 0
    assert row["zero_revenue_category_count"] == 0 and row["latest_revenue_date"] is None
    gates = kpi.validation_gates(kpi.kpi_snapshot(empty)).collect()
    assert [g["first_failure"] for g in gates] == [True, False, False, False]
    with pytest.raises(kpi.GateFailure, match="No data in fact table"):
        kpi.check_gates(kpi.validation_gates(kpi.kpi_snapshot(empty)))


def test_null_revenue_gate(spark):
    fact = daily_fact(spark, [100, 100]).union(
        daily_fact(spark, [100]).selectExpr(*[
            "CAST(NULL AS DECIMAL(18,4)) AS revenue" if c == "revenue" else c
            for c in schemas.FACT_COLUMNS]))
    gates = {g["gate"]: g for g in kpi.validation_gates(kpi.kpi_snapshot(fact)).collect()}
    assert gates["null_revenue"]["failed"] and gates["null_revenue"]["first_failure"]


def test_freshness(spark):
    fact = daily_fact(spark, [100])  # one day: 2024-01-01
    fresh = kpi.freshness_check(fact, dt.date(2024, 1, 3)).first()
    stale = kpi.freshness_check(fact, dt.date(2024, 1, 4)).first()
    assert (fresh["age_days"], fresh["stale"]) == (2, False)
    assert (stale["age_days"], stale["stale"]) == (3, True)


def test_backfill_last_row_equals_snapshot(spark):
    fact = daily_fact(spark, [100, 40, 0, 300, 5, 7, 900, 1, 2, 3])
    last = kpi.kpi_backfill(fact).orderBy("as_of_date").collect()[-1]
    snap = kpi.kpi_snapshot(fact).first()
    for column in ["total_rows", "distinct_orders", "total_revenue", "customer_count", "aov",
                   "daily_revenue", "prev_7day_avg", "revenue_ratio", "revenue_drop_flag",
                   "zero_revenue_category_count"]:
        assert last[column] == snap[column], column


def test_backfill_zero_category_turns_on_and_off(spark):
    rows = kpi.kpi_backfill(daily_fact(spark, [10, -10, 5])).orderBy("as_of_date").collect()
    assert [r["zero_revenue_category_count"] for r in rows] == [0, 1, 0]
