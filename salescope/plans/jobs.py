"""One job per named query: ``job(spark, folder) -> DataFrame``.

``folder`` holds the source tables as ``<name>.parquet``. Each job reads the
sources under their declared schemas, builds the operator's lazy plan and
returns it; nothing is collected. Jobs that write (marts, extracts, KPI
history, incremental stores, streams) write below ``output_root(spark)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import (
    basket, change_points, customers, dashboard, distribution, enrich, forecast, incremental, kpi, marts, quality, recommend,
    reports, sketches,
)
from salescope.plans import daily_run
from salescope.schemas import KPI_HISTORY
from salescope.session import job_output
from salescope.streaming import fact_stream
from salescope.sources import load_sources, table_inventory as list_tables, register_sources
from salescope.sources import read_table, validate_sources
from salescope.sources import ingest_sources as ingest


def sources(spark: SparkSession, folder: str):
    """The folder's source tables, each read on first use."""
    return load_sources(spark, folder)


def fact(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact over the folder's sources."""
    return marts.fact_sales(load_sources(spark, folder, with_replies=False))


# Sources and marts.

def ingest_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Read, validate and register the seven sources; row count per table."""
    return ingest(spark, folder)


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Registered source tables by name with row and column counts."""
    names = register_sources(validate_sources(load_sources(spark, folder)))
    return list_tables(spark, names=names)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact: accepted order lines with header, product and territory attributes."""
    return fact(spark, folder)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines joined to their header, unfiltered, with the raw order timestamp."""
    return marts.order_lines(sources(spark, folder))


def product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its product's descriptive attributes."""
    return marts.product_lines(sources(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with subcategory and category names."""
    return marts.dim_product(sources(spark, folder))


def dim_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Territory dimension."""
    return marts.dim_territory(sources(spark, folder))


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose header never arrived."""
    return marts.orphan_lines(sources(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: date, customer, territory, lines, units, revenue."""
    return marts.order_totals(fact(spark, folder))


# Data quality.

def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Joined-line count and NULL counts of customer, product, total, quantity."""
    return quality.null_profile(sources(spark, folder))


def duplicate_line_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids found on more than one raw order line."""
    return quality.duplicate_line_ids(sources(spark, folder))


def invalid_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with a zero or negative quantity."""
    return quality.invalid_quantity(sources(spark, folder))


def invalid_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with a non-positive total or a negative unit price."""
    return quality.invalid_revenue(sources(spark, folder))


def missing_category(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines whose category name does not resolve."""
    return quality.missing_category(sources(spark, folder))


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus copies of fully identical fact rows."""
    return quality.duplicate_row_count(fact(spark, folder))


def duplicate_order_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose (order, product) pair repeats, all copies."""
    return quality.duplicate_order_product_rows(fact(spark, folder))


def category_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines per named category, most frequent first."""
    return quality.category_line_counts(fact(spark, folder))


def unmapped_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products behind fact revenue that reaches no category."""
    return quality.unmapped_products(fact(spark, folder))


def cleaning_checks(spark: SparkSession, folder: str) -> DataFrame:
    """All cleaning checks as (check, flagged) rows; never gating."""
    return quality.cleaning_checks(sources(spark, folder))


# Reports.

def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and customers per category, highest revenue first."""
    return reports.category_performance(fact(spark, folder))


def revenue_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, orders and average order value in time order."""
    return reports.revenue_trends(fact(spark, folder))


def territory_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and customers per territory group and territory."""
    return reports.territory_performance(fact(spark, folder))


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and customers per month and category."""
    return reports.monthly_category_revenue(fact(spark, folder))


def territory_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and customers per territory group and category."""
    return reports.territory_category_revenue(fact(spark, folder))


def regional_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, orders and average order value per territory group."""
    return reports.regional_trends(fact(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of revenue, with customers, orders and AOV."""
    return reports.category_share(fact(spark, folder))


def quarterly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per calendar quarter over all years, ranked."""
    return reports.quarterly_seasonality(fact(spark, folder))


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per calendar month over all years, ranked."""
    return reports.monthly_seasonality(fact(spark, folder))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month and year-over-year revenue growth."""
    return reports.monthly_growth(fact(spark, folder))


def revenue_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of monthly revenue with order count and with AOV."""
    return reports.revenue_drivers(fact(spark, folder))


def product_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per product, ranked within its category."""
    return reports.product_revenue_ranking(fact(spark, folder))


# KPIs and validation.

def base_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-fact KPIs: rows, NULL revenue, orders, revenue, customers, AOV, latest date."""
    return kpi.base_kpi(fact(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per sales date."""
    return kpi.daily_revenue(fact(spark, folder))


def trailing_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales date's revenue beside the mean of the seven before it."""
    return kpi.trailing_revenue(fact(spark, folder))


def latest_revenue_check(spark: SparkSession, folder: str) -> DataFrame:
    """Latest sales date, its ratio to the trailing mean, and a drop flag."""
    return kpi.latest_revenue_check(fact(spark, folder))


def zero_revenue_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories whose all-time revenue sums to zero, with a flag."""
    return kpi.zero_revenue_categories(fact(spark, folder))


def kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row, 14-column KPI snapshot."""
    return kpi.kpi_snapshot(fact(spark, folder))


def validation_gates(spark: SparkSession, folder: str) -> DataFrame:
    """The four ordered hard gates on the KPI snapshot."""
    return kpi.validation_gates(kpi.kpi_snapshot(fact(spark, folder)))


def freshness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the latest order date at today's date, and a staleness flag; stale data logs a warning."""
    freshness = kpi.freshness_check(fact(spark, folder))
    row = spark.createDataFrame(freshness.collect(), freshness.schema)
    kpi.warn_if_stale(row)
    return row


def discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units, revenue and discount given per calendar month and discount rate."""
    return reports.discount_effect(fact(spark, folder))


def kpi_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI snapshot as of the end of each past sales date."""
    return kpi.kpi_backfill(fact(spark, folder))


# Distributions and outliers.

def line_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """50-bin histograms of line revenue and order quantity."""
    return distribution.histogram(fact(spark, folder))


def boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and flier counts of revenue and quantity."""
    return distribution.boxplot_stats(fact(spark, folder))


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue quartiles and interquartile-range fences."""
    return distribution.iqr_fences(fact(spark, folder))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows outside the revenue fences."""
    return distribution.iqr_outliers(fact(spark, folder))


def top_revenue_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue outliers, ranked."""
    return distribution.top_outliers(fact(spark, folder))


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate revenue quantiles from a bounded sketch."""
    return distribution.approx_quantiles(fact(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers and orders per category."""
    return distribution.approx_distinct_by_category(fact(spark, folder))


# Customers and baskets.

def customer_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, revenue, first and last date, AOV per customer."""
    return customers.customer_revenue_summary(fact(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 highest-spending customers with AOV and revenue share."""
    return customers.top_customers(fact(spark, folder))


def repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue by number of orders placed."""
    return customers.repeat_purchases(fact(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly first-order cohorts and their activity in later months."""
    return customers.customer_cohort_retention(fact(spark, folder))


def category_bundle_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Category pairs bought in the same order, with support and lift."""
    return basket.category_bundle_pairs(fact(spark, folder))


# Enrichment.

def normalize_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Product names in their lower-case matching form."""
    return enrich.normalize_product_names(sources(spark, folder).product)


def categorize_products(spark: SparkSession, folder: str) -> DataFrame:
    """Replays the categorisation service's scripted answers from ``classify_reply``."""
    src = sources(spark, folder)
    return enrich.categorize_products(src.product, replies=src.classify_reply)


def predict_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted category for products whose category does not resolve."""
    return enrich.predict_missing_category(sources(spark, folder))


# Incremental maintenance.

def changed_sales_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Sales dates touched by lines written after the last order time."""
    return incremental.changed_sales_dates(sources(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Writes accepted and quarantined lines; returns the quarantine."""
    target = job_output(spark, "quarantine_bad_lines", folder)
    return incremental.quarantine_bad_lines(sources(spark, folder), target)


def upsert_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the order lines into the line-id store; returns its fact."""
    store = job_output(spark, "upsert_fact_lines", folder)
    return incremental.upsert_fact_lines(sources(spark, folder), store)


# Daily batch and its sinks.

def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Persists the three marts as named tables; row count per mart."""
    root = job_output(spark, "publish_marts", folder)
    return daily_run.publish_marts(spark, daily_run.build_marts(sources(spark, folder)), root)


def export_mart_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the three CSV extracts; row count per extract."""
    out_dir = job_output(spark, "export_mart_extracts", folder)
    return daily_run.export_mart_extracts(
        spark, daily_run.build_marts(sources(spark, folder)), out_dir)


def append_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Appends today's KPI snapshot to the KPI history; returns the row."""
    target = job_output(spark, "append_kpi_summary", folder) + "/kpi_summary"
    row = daily_run.snapshot_row(fact(spark, folder), kpi.DROP_THRESHOLD)
    return daily_run.append_kpi_summary(spark, row, target, dt.datetime.now())


def daily_sales_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily batch; returns the run-log row it appended, SUCCESS or FAILED."""
    return daily_run.daily_sales_run(spark, sources(spark, folder), job_output(spark, "daily_sales_run", folder))


# Streams. Order lines are streamed from the folder's order_detail files.

def _line_files(folder: str) -> str:
    return f"{folder.rstrip('/')}/order_detail*.parquet"


def streaming_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the folder's order-line files into the fact; returns it."""
    base = job_output(spark, "streaming_fact_sales", folder)
    read = lambda: load_sources(spark, folder, with_replies=False)
    fact_stream.start_fact_stream(spark, read, _line_files(folder), f"{base}/fact_batches",
                                  f"{base}/progress").awaitTermination()
    return fact_stream.read_fact(spark, f"{base}/fact_batches", read())


def streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Streams order lines into revenue per date; returns it."""
    base = job_output(spark, "streaming_daily_revenue", folder)
    read = lambda: load_sources(spark, folder, with_replies=False)
    fact_stream.start_daily_revenue_stream(spark, read, _line_files(folder), f"{base}/daily_batches",
                                           f"{base}/progress").awaitTermination()
    return fact_stream.read_daily_revenue(spark, f"{base}/daily_batches", read())


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five fact rows in a stated order with the fact's shape."""
    return quality.table_preview(fact(spark, folder))


# Added analyses.

def late_line_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Lines by days between order date and last write, with cumulative share."""
    return incremental.late_line_lag(sources(spark, folder))


def category_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and products per category and list-price band."""
    src = load_sources(spark, folder, with_replies=False)
    return reports.category_price_bands(marts.fact_sales(src), src.product)


def restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Sales dates whose latest-version revenue changed after the last order time."""
    return incremental.restatement_impact(sources(spark, folder))


def line_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose revenue disagrees with quantity, price and discount."""
    return quality.line_total_mismatches(fact(spark, folder))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders, customers and AOV at every level of time, category and territory group."""
    return dashboard.dashboard_cube(fact(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spend scores of every customer."""
    return customers.customer_rfm_scores(fact(spark, folder))


def repurchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of purchases not yet followed by another, by days since."""
    return customers.repurchase_survival(fact(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five products per customer that they have not bought yet."""
    src = load_sources(spark, folder, with_replies=False)
    return recommend.product_recommendations(marts.fact_sales(src), src.product)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units per product for the next twelve months, with a backtest."""
    return forecast.demand_forecast(fact(spark, folder))


def kpi_history_drift(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs that moved between recorded runs by more than new sales days explain."""
    history = read_table(spark, f"{folder.rstrip('/')}/kpi_history.parquet", KPI_HISTORY, "kpi_history")
    return kpi.kpi_history_drift(history, fact(spark, folder))


def revenue_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of steady daily revenue per territory group."""
    return change_points.revenue_change_points(fact(spark, folder))


def distinct_customer_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Stores a sketch of each day's customers; distinct customers of every period of months."""
    store = job_output(spark, "distinct_customer_sketches", folder)
    sketches.store_daily_sketches(fact(spark, folder), store)
    return sketches.customers_by_period(spark, store)
