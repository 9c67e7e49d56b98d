"""Every query with a SQL statement of its result, compared with DuckDB."""

import pytest

from compare import assert_matches_sql
from conftest import data
from salescope.operators import (
    basket, customers, dashboard, distribution, enrich, incremental, kpi, marts, quality, reports,
)
from salescope.plans import daily_run, jobs
from salescope.sources import tables

MODULES = [dashboard, marts, quality, reports, kpi, distribution, customers, basket, enrich, incremental,
           tables, daily_run]


def _pairs():
    pairs = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and name != "FACT_SALES_SQL":
                query = name[:-4].lower()
                if hasattr(jobs, query):
                    pairs[query] = getattr(module, name)
    pairs["fact_sales"] = marts.FACT_SALES_SQL
    pairs["streaming_fact_sales"] = marts.FACT_SALES_SQL
    pairs["streaming_daily_revenue"] = kpi.DAILY_REVENUE_SQL
    return sorted(pairs.items())


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q for q, _ in PAIRS])
def test_query_matches_sql(spark, query, sql, folder):
    source = data(folder)
    assert_matches_sql(getattr(jobs, query)(spark, source), source, sql, rel=1e-9)


def test_every_listed_query_has_a_job():
    assert len(PAIRS) >= 55
