"""Property tests: histograms and exact quantiles against NumPy on generated columns."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salescope.functions.quantiles import exact_quantiles, order_statistics
from salescope.operators import distribution

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
columns = st.lists(st.one_of(finite, st.sampled_from([0.0, 1.5, -2.25])), min_size=1,
                   max_size=60)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=columns)
def test_histogram_counts_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "revenue double")
    rows = distribution.histogram(df, ["revenue"], bins=5).collect()
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts = [0] * 5
    for v in values:
        counts[min(int(np.floor((v - lo) * 5 / (hi - lo))), 4)] += 1
    assert [r["count"] for r in rows] == counts
    assert sum(counts) == len(values)


@SETTINGS
@given(values=columns, probs=st.lists(st.floats(0, 1), min_size=1, max_size=4))
def test_quantiles_match_numpy(spark, values, probs):
    df = spark.createDataFrame([(v,) for v in values], "revenue double")
    got = exact_quantiles(df, "revenue", probs, persist=False)
    for p in probs:
        want = float(np.quantile(np.array(values), p))
        assert abs(got[p] - want) <= 1e-9 * max(1.0, abs(want))
    ranks = list(range(len(values)))
    found = order_statistics(df, "revenue", ranks, buckets=4, max_collect=3)
    assert [found[k] for k in ranks] == sorted(values)


KPI_COLUMNS = ["total_rows", "distinct_orders", "total_revenue", "customer_count", "aov",
               "daily_revenue", "prev_7day_avg", "revenue_ratio", "revenue_drop_flag",
               "zero_revenue_category_count"]

fact_rows = st.lists(
    st.tuples(st.integers(1, 6),                       # order id
              st.sampled_from([1, 2, None]),           # customer
              st.integers(0, 9),                       # day offset
              st.sampled_from(["Bikes", "Gear", None]),
              st.sampled_from(["10", "-10", "0", "3.5", "120"])),
    min_size=1, max_size=14)


@settings(max_examples=4, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=fact_rows)
def test_backfill_equals_snapshot_cut_at_each_date(spark, rows):
    import datetime as dt
    from decimal import Decimal

    from salescope import schemas
    from salescope.operators import kpi

    start = dt.date(2024, 1, 1)
    # An order keeps one date and customer, as headers do.
    first = {}
    for order, customer, day, _, _ in rows:
        first.setdefault(order, (customer, day))
    data = [(order, i, first[order][0], 1, 100, start + dt.timedelta(days=first[order][1]), 1,
             Decimal(value), Decimal("0"), Decimal(value), "p", category, "t", "g")
            for i, (order, _, _, category, value) in enumerate(rows)]
    fact = spark.createDataFrame(data, schemas.FACT_SALES)
    backfill = {r["as_of_date"]: r for r in kpi.kpi_backfill(fact).collect()}
    for day, row in backfill.items():
        snap = kpi.kpi_snapshot(fact.filter(fact.order_date <= day)).first()
        for column in KPI_COLUMNS:
            assert row[column] == snap[column], (day, column)
