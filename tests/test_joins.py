"""Lookups are broadcast only under a proven row bound; above it the join shuffles."""

import contextlib
import io

from handmade import detail_rows, star
from salescope.functions import joins
from salescope.functions.joins import broadcast_all_if_bounded, broadcast_if_bounded
from salescope.operators import marts


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_lookup_over_the_bound_is_not_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        lookup = spark.range(10).withColumnRenamed("id", "k")
        small_side = broadcast_if_bounded(lookup, max_rows=100)
        over_side = broadcast_if_bounded(lookup, max_rows=5)
        assert "BroadcastHashJoin" in plan_of(big.join(small_side, "k"))
        assert "BroadcastHashJoin" not in plan_of(big.join(over_side, "k"))
        assert big.join(over_side, "k").count() == 10
        a, b = broadcast_all_if_bounded([lookup, big], max_rows=100)
        assert "BroadcastHashJoin" in plan_of(big.join(a, "k"))
        assert "BroadcastHashJoin" not in plan_of(lookup.join(b, "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_fact_join_gets_more_tasks_with_more_lines(spark, monkeypatch):
    for copies in (1, 2):
        src = star(spark, detail=detail_rows() * copies)
        planned = marts.fact_sales(src).collect()
        with monkeypatch.context() as patch:
            patch.setattr(joins, "PLANNED_ROWS", 4)
            patch.setattr(joins, "TASK_ROWS", 1)
            dealt = marts.fact_sales(src)
        assert f", {9 * copies}), REPARTITION_BY_NUM" in plan_of(dealt)
        assert sorted(dealt.collect(), key=str) == sorted(planned, key=str)
