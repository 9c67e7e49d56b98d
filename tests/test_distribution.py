"""Histograms, box plots, exact quantile search and the approximate sketches."""

import numpy as np
import pytest

from compare import rows_of_spark
from conftest import data
from salescope.functions.quantiles import exact_quantiles, order_statistics
from salescope.operators import distribution, marts
from salescope.plans import jobs
from salescope.sources import load_sources


def values_df(spark, values, column="revenue"):
    return spark.createDataFrame([(float(v),) for v in values], f"{column} double")


def test_histogram_edges(spark):
    df = values_df(spark, [0, 5, 10])
    rows = distribution.histogram(df, ["revenue"], bins=2).collect()
    assert [r["count"] for r in rows] == [1, 2]


def test_histogram_constant_column(spark):
    rows = distribution.histogram(values_df(spark, [5, 5]), ["revenue"], bins=2).collect()
    assert [(r["bin_start"], r["bin_end"], r["count"]) for r in rows] == [
        (4.5, 5.0, 0), (5.0, 5.5, 2)]


def test_boxplot(spark):
    rows = distribution.boxplot_stats(values_df(spark, [1, 2, 3, 4, 5, 6, 7, 100]),
                                      ["revenue"]).collect()
    r = rows[0]
    assert (r["q1"], r["median"], r["q3"]) == (2.75, 4.5, 6.25)
    assert (r["lower_whisker"], r["upper_whisker"], r["flier_count"]) == (1.0, 7.0, 1)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_order_statistics_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    # Heavy duplicates, a long tail and negative values, so the search must recurse.
    values = np.concatenate([rng.lognormal(3, 2, 3000), np.full(500, 42.0),
                             -rng.exponential(5, 200), [1e9, -1e9]])
    df = values_df(spark, values)
    ranks = [0, 1, 17, 1849, len(values) - 1]
    found = order_statistics(df, "revenue", ranks, buckets=16, max_collect=50)
    ordered = np.sort(values)
    assert [found[k] for k in ranks] == [ordered[k] for k in ranks]
    q = exact_quantiles(df, "revenue", [0.25, 0.5, 0.75, 0.9])
    for p, v in q.items():
        assert v == pytest.approx(float(np.quantile(values, p)), rel=1e-12)


def test_exact_quantiles_empty(spark):
    assert exact_quantiles(values_df(spark, []), "revenue", [0.5]) == {0.5: None}


def test_approx_quantiles_within_rank_error(spark):
    folder = data("sf0.01")
    fact = marts.fact_sales(load_sources(spark, folder, with_replies=False))
    values = np.sort(np.array([float(r[0]) for r in fact.select("revenue").collect()]))
    n = len(values)
    result = sorted(rows_of_spark(jobs.approx_revenue_quantiles(spark, folder)))
    previous = -np.inf
    for p, v in result:
        below = np.searchsorted(values, v, side="left")
        at_or_below = np.searchsorted(values, v, side="right")
        assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n
        assert v in values and v >= previous
        previous = v


def test_approx_distinct_within_five_percent(spark):
    folder = data("sf0.01")
    fact = jobs.fact(spark, folder)
    exact = {r[0]: (r[3], r[2]) for r in jobs.category_performance(spark, folder).collect()}
    for category, customers, orders in distribution.approx_distinct_by_category(fact).collect():
        want_customers, want_orders = exact[category]
        assert abs(customers - want_customers) <= 0.05 * want_customers
        assert abs(orders - want_orders) <= 0.05 * want_orders
