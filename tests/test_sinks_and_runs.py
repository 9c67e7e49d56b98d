"""CSV extracts, mart publishing and the daily run's success and failure paths."""

import datetime as dt
import os

from compare import assert_same_rows, rows_of_spark
from handmade import star
from salescope import schemas
from salescope.plans import daily_run
from salescope.sources import load_sources


def test_csv_round_trip_and_format(spark, scratch_dir):
    # Made-up text with a comma, quotes, padding, non-ASCII, a line break, '' and NULL.
    rows = [(1, 'a, "b"', "  padded  "), (2, "Solvé", None), (3, "line\nbreak", "")]
    df = spark.createDataFrame(rows, "id bigint, t string, u string")
    path = os.path.join(scratch_dir, "x.csv")
    assert daily_run.write_csv_extract(df.coalesce(1), path) == 3
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    raw = open(os.path.join(path, part), "rb").read()
    assert raw.startswith("﻿id,t,u".encode("utf-8"))
    assert b'"a, ""b"""' in raw and b"  padded  " in raw
    # An empty string is written quoted, a NULL as an empty field.
    assert b'2,Solv\xc3\xa9,\n' in raw and b'break",""' in raw
    back = daily_run.read_csv_extract(spark, path, "id bigint, t string, u string")
    assert_same_rows(rows_of_spark(back.filter("id < 3")), rows[:2])
    assert back.filter("id = 3").first()["t"] == "line\nbreak"


def test_publish_twice_gives_same_tables(spark, scratch_dir):
    src = star(spark)
    built = daily_run.build_marts(src)
    first = sorted(daily_run.publish_marts(spark, built, scratch_dir).collect())
    second = sorted(daily_run.publish_marts(spark, built, scratch_dir).collect())
    assert first == second == sorted([("fact_sales", 6), ("dim_product", 3), ("dim_territory", 2)])
    assert spark.table("fact_sales").count() == 6


def run(spark, src, folder, **options):
    row = daily_run.daily_sales_run(spark, src, folder, dt.datetime(2024, 3, 1, 6, 0), dt.date(2024, 2, 3), **options).first()
    assert spark.read.parquet(f"{folder}/pipeline_run_log").filter("run_ts is not null").collect()[-1]["status"] == row["status"]
    return row["status"], row["message"]


def test_failed_gate_publishes_marts_and_nothing_else(spark, scratch_dir):
    src = star(spark)  # its last sales day falls far below the trailing mean
    assert run(spark, src, scratch_dir) == ("FAILED", "Revenue dropped significantly vs previous 7-day average")
    assert spark.read.parquet(f"{scratch_dir}/pipeline_run_log").count() == 1
    assert spark.read.parquet(f"{scratch_dir}/marts/fact_sales").count() == 6
    assert not os.path.exists(f"{scratch_dir}/kpi_summary")
    assert not os.path.exists(f"{scratch_dir}/extracts")


def test_broken_export_is_logged_after_the_kpi_row(spark, scratch_dir, monkeypatch):
    def broken(df, path):
        raise OSError("disk full")

    monkeypatch.setattr(daily_run, "write_csv_extract", broken)
    assert run(spark, star(spark), scratch_dir, threshold=0.05) == ("FAILED", "disk full")
    assert spark.read.parquet(f"{scratch_dir}/kpi_summary").count() == 1


def test_missing_table_is_logged(spark, scratch_dir):
    status, message = run(spark, load_sources(spark, f"{scratch_dir}/nowhere"), scratch_dir)
    assert status == "FAILED" and "order_header" in message


def test_successful_run_appends_and_exports(spark, scratch_dir):
    src = star(spark)
    run_ts = dt.datetime(2024, 3, 1, 6, 0)
    for _ in range(2):
        row = daily_run.daily_sales_run(spark, src, scratch_dir, run_ts, dt.date(2024, 2, 3),
                                        threshold=0.05).first()
        assert (row["status"], row["message"]) == ("SUCCESS", daily_run.SUCCESS_MESSAGE)
    kpis = spark.read.parquet(f"{scratch_dir}/kpi_summary")
    assert kpis.columns == schemas.KPI_SUMMARY.fieldNames() and kpis.count() == 2
    fact_csv = daily_run.read_csv_extract(spark, f"{scratch_dir}/extracts/vw_fact_sales.csv",
                                          schemas.FACT_SALES)
    assert fact_csv.count() == 6
    assert spark.read.parquet(f"{scratch_dir}/pipeline_run_log").count() == 2


def test_stale_data_warns_but_does_not_fail(spark, scratch_dir, caplog):
    src = star(spark)
    with caplog.at_level("WARNING"):
        row = daily_run.daily_sales_run(spark, src, scratch_dir, dt.datetime(2024, 6, 1),
                                        dt.date(2024, 6, 1), threshold=0.05).first()
    assert row["status"] == "SUCCESS"
    assert any("stale" in message for message in caplog.messages)
