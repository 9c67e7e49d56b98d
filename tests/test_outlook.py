"""Forecasts, recommendations, change points, customer sketches and the daily run's new checks."""

import datetime as dt
import itertools
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data
from salescope import schemas
from salescope.operators import change_points, customers, dashboard, kpi, marts, recommend, sketches
from salescope.plans import jobs
from salescope.sources import load_sources


def sales(spark, rows):
    """A fact from (order_id, customer_id, product_id, date, quantity, revenue, category, group)."""
    return spark.createDataFrame(
        [(o, i, c, 1, p, dt.date.fromisoformat(d), q, D(r), D(0), D(r), "n", cat, "t", g)
         for i, (o, c, p, d, q, r, cat, g) in enumerate(rows)], schemas.FACT_SALES)


def test_cube_tells_a_null_value_from_a_total(spark):
    rows = [(1, 7, 1, "2024-01-31", 1, 10, None, "E"), (1, 7, 2, "2024-01-31", 1, 5, "Bikes", "E"),
            (2, 7, 2, "2024-02-01", 1, 1, "Bikes", None), (3, None, 2, "2025-02-01", 1, 2, "Bikes", "E")]
    found = {tuple(r)[:6]: tuple(r)[6:] for r in dashboard.dashboard_cube(sales(spark, rows)).collect()}
    assert found[None, None, True, None, True, None] == (D(18), 3, 1, 6.0)
    assert found[None, None, False, None, True, None] == (D(10), 1, 1, 10.0)
    assert found[None, None, True, None, False, None] == (D(1), 1, 1, 1.0)
    assert found[2024, None, False, "Bikes", True, None] == (D(6), 2, 1, 3.0)
    assert found[2025, 2, False, "Bikes", False, "E"] == (D(2), 1, 0, 2.0)
    assert len(found) == sum(len({tuple(None if not on else v for on, v in zip(mask, (y, m, c, g))) for y, m, c, g in cells})
                             for time in ((0, 0), (1, 0), (1, 1)) for rest in itertools.product((0, 1), repeat=2)
                             for mask in [(*time, *rest)]
                             for cells in [{(2024, 1, "-", "E"), (2024, 1, "Bikes", "E"), (2024, 2, "Bikes", "-"), (2025, 2, "Bikes", "E")}])


def test_survival_of_three_customers(spark):
    rows = [(1, 1, 1, "2024-01-01", 1, 1, "a", "E"), (2, 1, 1, "2024-01-01", 1, 1, "a", "E"), (3, 1, 1, "2024-01-05", 1, 1, "a", "E"),
            (4, 2, 1, "2024-01-07", 1, 1, "a", "E"), (5, 3, 1, "2024-01-01", 1, 1, "a", "E"), (6, 3, 1, "2024-01-11", 1, 1, "a", "E")]
    found = [tuple(r) for r in customers.repurchase_survival(sales(spark, rows)).collect()]
    # First purchases: back after 4 and 10 days, one not within 4. Later ones: watched for 6 and 0 days.
    assert found == [(False, 4, 3, 1, 1, pytest.approx(2 / 3)), (False, 10, 1, 1, 0, 0.0), (True, 0, 2, 0, 1, 1.0), (True, 6, 1, 0, 1, 1.0)]


def test_scores_of_few_and_equal_customers(spark):
    rows = [(i, i % 4, 1, "2024-01-0%d" % (i % 4 + 1), 1, 5, "a", "E") for i in range(8)]
    found = {r.customer_id: r for r in customers.customer_rfm_scores(sales(spark, rows)).collect()}
    assert [found[c].recency_score for c in range(4)] == [1, 2, 3, 4]
    assert {(r.frequency_score, r.monetary_score, r.orders) for r in found.values()} == {(1, 1, 2)}
    assert customers.customer_rfm_scores(sales(spark, [])).count() == 0


def cheapest(values, least):
    """All segmentations, tried one by one."""
    n = len(values)
    penalty = 2 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    options = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= least:
                cost = sum(np.var(values[a:b]) * (b - a) + penalty for a, b in zip(edges, edges[1:]))
                options.append((round(cost, 6), len(edges), edges[:-1]))
    return min(options)[2]


def test_cuts_are_the_cheapest_of_all():
    rng = np.random.default_rng(1)
    for trial in range(60):
        values = np.repeat(rng.integers(0, 4, 5) * 6.0, rng.integers(1, 6, 5)) if trial % 3 else np.full(12, 5.0)
        values = values + (rng.normal(0, 1, len(values)) if trial % 2 else 0)
        if len(values) >= 4:
            assert change_points.best_cuts(values, 2) == cheapest(values, 2)


def test_segments_hold_each_sales_day_once(spark):
    days = [(i, 1, 1, str(dt.date(2024, 1, 1) + dt.timedelta(days=i)), 1, 100 + i % 3 + (900 if i >= 20 else 0), "a", None) for i in range(40)]
    found = [tuple(r)[1:4] for r in change_points.revenue_change_points(sales(spark, days)).orderBy("segment_start").collect()]
    assert found == [(dt.date(2024, 1, 1), dt.date(2024, 1, 20), 20), (dt.date(2024, 1, 21), dt.date(2024, 2, 9), 20)]


def test_sketches_are_near_the_exact_counts(spark, scratch_dir):
    fact = marts.fact_sales(load_sources(spark, data("sf0.01"), with_replies=False))
    sketches.store_daily_sketches(fact, f"{scratch_dir}/daily")
    found = {(r.from_month, r.to_month): r.approx_customers for r in sketches.customers_by_period(spark, f"{scratch_dir}/daily").collect()}
    rows = fact.select("customer_id", F.trunc("order_date", "month").alias("m")).dropna().distinct().collect()
    months = sorted({r.m for r in rows})
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), estimate in found.items():
        exact = len({r.customer_id for r in rows if a <= r.m <= b})
        assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_recommendations_cover_everyone_and_are_bought(spark):
    src = load_sources(spark, data("sf0.01"), with_replies=False)
    fact = marts.fact_sales(src)
    last = fact.agg(F.max("order_date")).first()[0]
    cut = last - dt.timedelta(days=90)
    old = fact.filter(F.col("order_date") <= F.lit(cut))
    on_sale = {r.product_id for r in src.product.collect() if r.sell_end_date is None or r.sell_end_date.date() > cut}
    bought, later, orders = {}, {}, {}
    for r in fact.select("customer_id", "product_id", "order_id", "order_date").dropna().collect():
        (bought if r.order_date <= cut else later).setdefault(r.customer_id, set()).add(r.product_id)
        if r.order_date <= cut:
            orders.setdefault(r.product_id, set()).add(r.order_id)
    found = {}
    for r in recommend.product_recommendations(old, src.product).orderBy("customer_id", "recommendation_rank").collect():
        found.setdefault(r.customer_id, []).append((r.recommendation_rank, r.product_id, r.score))
    popular = sorted(set(orders) & on_sale, key=lambda p: (-len(orders[p]), p))
    hits = usual = 0
    for customer, had in bought.items():
        candidates = [p for p in popular if p not in had]
        got = found.get(customer, [])
        assert [g[0] for g in got] == list(range(1, min(5, len(candidates)) + 1))
        assert {g[1] for g in got} <= set(candidates) and len({g[1] for g in got}) == len(got)
        assert all(a[2] >= b[2] for a, b in zip(got, got[1:]))
        new = later.get(customer, set())
        hits += bool(new & {g[1] for g in got})
        usual += bool(new & set(candidates[:5]))
    assert hits >= 0.9 * usual


def test_recommendations_are_made_in_more_tasks_the_more_purchases_there_are(spark, monkeypatch):
    product = load_sources(spark, data("sf0.001")).product
    ids = [r.product_id for r in product.filter("sell_end_date IS NULL").orderBy("product_id").limit(9).collect()]
    rows = [(10 * c + i % 2, c, ids[(c * i) % 9], "2024-01-01", 1, 5, "a", "E") for c in range(1, 41) for i in range(1, 5)]
    fact = sales(spark, rows)
    found = []
    for purchases in (10_000, 10):
        monkeypatch.setattr(recommend, "SCORED_PURCHASES", purchases, raising=False)
        got = recommend.product_recommendations(fact, product).withColumn("task", F.spark_partition_id()).collect()
        found.append((sorted(tuple(r)[:3] for r in got), len({r.task for r in got})))
    assert found[0][0] == found[1][0] and {r[0] for r in found[0][0]} == set(range(1, 41))
    assert found[0][1] == 1 and found[1][1] > 5
