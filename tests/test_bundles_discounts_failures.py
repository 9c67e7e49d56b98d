"""Category pairs beyond any fixed number, discount bands, and failures of the daily run."""

from decimal import Decimal as D

import pytest

from handmade import star
from salescope.operators import basket, incremental, kpi, marts, quality, reports
from salescope.plans import daily_run


def test_pairs_of_seventy_categories(spark):
    # Order 1 holds all 70 categories, order 2 the first two, order 3 none.
    rows = [(1, f"c{i:02d}") for i in range(70)] + [(2, "c00"), (2, "c01"), (2, "c01"), (3, None)]
    pairs = basket.category_bundle_pairs(spark.createDataFrame(rows, "order_id long, product_category string")).collect()
    assert len(pairs) == 70 * 69 // 2
    assert tuple(pairs[0]) == ("c00", "c01", 2, 2, 2, pytest.approx(2 / 3), pytest.approx(1.5))
    assert tuple(pairs[-1])[:5] == ("c68", "c69", 1, 1, 1)


def test_discount_bands(spark):
    rows = sorted(map(tuple, reports.discount_effect(marts.fact_sales(star(spark))).collect()))
    assert rows[:2] == [(1, D("0.00"), 1, 3, D("1020.0000"), 3.0, D("0")), (1, D("0.10"), 1, 1, D("900.0000"), 1.0, D("100"))]


def log_rows(spark, out):
    return spark.read.parquet(f"{out}/pipeline_run_log").collect()


def test_broken_cleaning_check_does_not_stop_the_run(spark, scratch_dir, monkeypatch):
    def broken(src):
        raise RuntimeError("no check")

    monkeypatch.setattr(quality, "cleaning_checks", broken)
    daily_run.daily_sales_run(spark, star(spark), scratch_dir, threshold=0.0)
    assert [r.status for r in log_rows(spark, scratch_dir)] == ["SUCCESS"]


def test_broken_snapshot_is_logged_once(spark, scratch_dir, monkeypatch):
    def broken(fact, threshold):
        raise RuntimeError("no snapshot")

    monkeypatch.setattr(kpi, "kpi_snapshot", broken)
    daily_run.daily_sales_run(spark, star(spark), scratch_dir)
    assert [(r.status, r.message) for r in log_rows(spark, scratch_dir)] == [("FAILED", "no snapshot")]


def test_quarantine_is_replaced_under_dynamic_overwrite(spark, scratch_dir):
    src = star(spark)
    assert incremental.quarantine_bad_lines(src, scratch_dir + "/q").count() > 0
    good = star(spark, detail=[r for r in src.order_detail.collect() if r.line_id == 11])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert incremental.quarantine_bad_lines(good, scratch_dir + "/q").count() == 0
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_extract_tells_empty_text_from_null(spark, scratch_dir):
    df = spark.createDataFrame([(1, "", "a"), (2, None, 'b "q", x'), (3, " pad ", None)], "id long, x string, y string")
    daily_run.write_csv_extract(df, scratch_dir + "/e")
    assert sorted(daily_run.read_csv_extract(spark, scratch_dir + "/e", df.schema).collect()) == sorted(df.collect())


def test_plans_scan_once_and_hash(spark):
    fact = marts.fact_sales(star(spark))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan(reports.product_revenue_ranking(fact))
    assert "LeftSemi" not in plan(quality.duplicate_order_product_rows(fact))
    assert quality.duplicate_order_product_rows(fact).count() == 2
