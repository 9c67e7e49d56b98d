"""Upserts by line id and the streaming fact survive splits, replays and restarts."""

import datetime as dt
from decimal import Decimal as D

from compare import assert_same_rows, rows_of_spark
from handmade import detail_rows, star
from salescope import schemas
from salescope.operators import incremental, marts


def versions():
    base = detail_rows()
    later = dt.datetime(2024, 4, 1)
    corrected = (1, 11, None, 1, 100, D("1000"), D("0"), D("800"), later)
    rejected = (2, 21, None, 0, 100, D("1000"), D("0.10"), D("0"), later)  # now fails the filter
    return base, [corrected, rejected]


def test_upsert_latest_version_wins_and_replays_are_harmless(spark, scratch_dir):
    base, late = versions()
    src = star(spark)
    df = lambda rows: spark.createDataFrame(rows, schemas.ORDER_DETAIL)
    store = incremental.LineStore(spark, f"{scratch_dir}/store")
    for batch in [late, base[:4], base[4:], base[:4], late]:
        store.merge(df(batch))
    got = {r["line_id"]: r for r in store.fact(src).collect()}
    assert got[11]["revenue"] == D("800") and 21 not in got
    # Brute force: the latest version of each line through the fact's own rules.
    everything = base + late
    latest = {}
    for row in everything:
        if row[1] not in latest or row[8] > latest[row[1]][8]:
            latest[row[1]] = row
    expected = marts.fact_sales(src.replace(order_detail=df(list(latest.values()))))
    assert_same_rows(rows_of_spark(store.fact(src).drop("modified_date")),
                     rows_of_spark(expected))


def test_quarantine_partitions_every_line(spark, scratch_dir):
    src = star(spark)
    quarantined = incremental.quarantine_bad_lines(src, f"{scratch_dir}/q")
    reasons = sorted(r["reason"] for r in quarantined.collect())
    assert reasons == ["missing_header", "nonpositive_order_qty", "null_line_total"]
    accepted = incremental.accepted_from(f"{scratch_dir}/q", spark)
    assert accepted.count() + quarantined.count() == len(detail_rows())


def _write_batch(spark, rows, folder, name):
    spark.createDataFrame(rows, schemas.ORDER_DETAIL).coalesce(1).write.parquet(f"{folder}/{name}")
