"""The daily batch: checks, marts, KPI gate, KPI history, CSV extracts, run log.

Order of work in ``daily_sales_run``:

1. The three marts are published as named tables, replacing earlier versions,
   while the cleaning checks run. Everything after reads the published tables,
   so the fact is built once and a lost executor costs no more than a scan.
2. The KPI snapshot (one row) and its freshness are computed. Stale data only
   warns. The four gates are tested in order before anything else is written.
3. If all pass, one KPI row is appended to the history and the three CSV
   extracts are overwritten (three concurrent writes).
4. One run-log row is appended and returned: ``SUCCESS``, or ``FAILED`` with the
   failed gate or the error. Nothing is raised. After a failed gate, the KPI
   history and the extracts are as they were; a failed export leaves the KPI row.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from salescope.operators import kpi, marts, quality
from salescope.schemas import KPI_SNAPSHOT, KPI_SUMMARY, RUN_LOG
from salescope.sources import Sources, validate_sources

log = logging.getLogger(__name__)

PIPELINE_NAME = "salescope_daily_sales"
SUCCESS_MESSAGE = "Pipeline completed successfully"
MART_NAMES = ["fact_sales", "dim_product", "dim_territory"]
EXTRACT_NAMES = {"fact_sales": "vw_fact_sales.csv", "dim_product": "vw_dim_product.csv",
                 "dim_territory": "vw_dim_territory.csv"}
BOM = "﻿"


def run_concurrently(tasks: list[Callable[[], object]], workers: int = 4) -> list[object]:
    """Run independent Spark actions as concurrent jobs; results in task order.

    The first failure is raised after every task has finished, so no write
    is left running in the background.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = [pool.submit(task) for task in tasks]
    return [future.result() for future in futures]


def build_marts(src: Sources, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    return {"fact_sales": fact if fact is not None else marts.fact_sales(src),
            "dim_product": marts.dim_product(src),
            "dim_territory": marts.dim_territory(src)}


def publish_marts(spark: SparkSession, built: dict[str, DataFrame], root: str,
                  database: str | None = None) -> DataFrame:
    """Persist each mart as a named table stored under ``root/<name>``, replacing it.

    Returns one row per mart with the row count of the persisted table,
    read from the table itself.
    """
    def publish(name: str, df: DataFrame) -> Callable[[], str]:
        table = f"{database}.{name}" if database else name

        def write() -> str:
            df.write.mode("overwrite").format("parquet").option("path", f"{root}/{name}") \
                .saveAsTable(table)
            return table
        return write

    tables = run_concurrently([publish(name, df) for name, df in built.items()])
    rows = [spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("mart"), "row_count")
            for name, table in zip(built, tables)]
    out = rows[0]
    for part in rows[1:]:
        out = out.unionByName(part)
    return out


def write_csv_extract(df: DataFrame, path: str) -> int:
    """Overwrite one CSV extract (a folder of part files) and return its data rows.

    UTF-8 with a byte-order mark before the header, comma separated, fields
    with a comma, quote or line break quoted with quotes doubled, NULL as an
    empty field, padding and non-ASCII text kept, dates as yyyy-MM-dd. The
    row count is observed during the write, without a second pass.
    """
    first, *rest = df.columns
    renamed = df.withColumnRenamed(first, BOM + first)
    observation = Observation(f"rows_{abs(hash(path))}")
    observed = renamed.observe(observation, F.count(F.lit(1)).alias("rows"))
    (observed.write.mode("overwrite")
     .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
     .option("encoding", "UTF-8").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))
    return int(observation.get["rows"])


def export_mart_extracts(spark: SparkSession, built: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write one CSV extract per mart; one row per extract with its data rows."""
    def export(name: str, df: DataFrame) -> Callable[[], tuple[str, int]]:
        return lambda: (EXTRACT_NAMES[name], write_csv_extract(df, f"{out_dir}/{EXTRACT_NAMES[name]}"))

    counts = run_concurrently([export(name, df) for name, df in built.items()])
    return spark.createDataFrame(counts, "extract string, row_count bigint")


def read_csv_extract(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an extract back under the mart's schema (the inverse of write_csv_extract)."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("enforceSchema", True)
            # A null value that no text holds; else a quoted empty string would become NULL.
            .option("nullValue", "\u0001")
            .option("multiLine", True)
            .schema(schema).csv(path))


def append_kpi_summary(spark: SparkSession, snapshot_row: Row, target: str,
                       run_ts: dt.datetime) -> DataFrame:
    """Append run_ts and the 14 snapshot columns as one row of the KPI history table."""
    values = [run_ts] + [snapshot_row[f.name] for f in KPI_SNAPSHOT.fields]
    row = spark.createDataFrame([tuple(values)], KPI_SUMMARY)
    row.write.mode("append").parquet(target)
    return row


def append_run_log(spark: SparkSession, target: str, pipeline_name: str, status: str,
                   message: str, run_ts: dt.datetime) -> DataFrame:
    """Append one audit row (SUCCESS or FAILED) to the run log."""
    row = spark.createDataFrame([(run_ts, pipeline_name, status, message)], RUN_LOG)
    row.write.mode("append").parquet(target)
    return row


def snapshot_row(fact: DataFrame, threshold: float) -> Row:
    return kpi.kpi_snapshot(fact, threshold).first()


def daily_sales_run(spark: SparkSession, src: Sources, out_dir: str,
                    run_ts: dt.datetime | None = None, as_of: dt.date | None = None,
                    threshold: float = kpi.DROP_THRESHOLD,
                    pipeline_name: str = PIPELINE_NAME) -> DataFrame:
    """Run the daily batch over ``src``, writing below ``out_dir``; return the run-log row.

    A failure, be it a gate, a missing table or a broken write, is logged as
    FAILED and not raised. Cleaning checks only report: one that breaks is
    logged, and the run goes on.
    """
    run_ts = run_ts or dt.datetime.now()
    out_dir = out_dir.rstrip("/")
    try:
        _check_and_publish(spark, src, out_dir, run_ts, as_of or dt.date.today(), threshold)
        status, message = "SUCCESS", SUCCESS_MESSAGE
    except Exception as error:
        log.error("the daily run failed: %s", error, exc_info=not isinstance(error, kpi.GateFailure))
        status, message = "FAILED", str(error)
    return append_run_log(spark, f"{out_dir}/pipeline_run_log", pipeline_name, status, message, run_ts)


def _check_and_publish(spark: SparkSession, src: Sources, out_dir: str, run_ts: dt.datetime, as_of: dt.date,
                       threshold: float) -> None:
    """All steps of the daily run but its log row; raises at the first that fails."""
    def checks() -> None:
        try:
            for check in quality.cleaning_checks(src).collect():
                log.info("cleaning check %s: %s", check["check"], check["flagged"])
        except Exception:
            log.exception("the cleaning checks broke; the run goes on without them")

    validate_sources(src)
    run_concurrently([checks, lambda: publish_marts(spark, build_marts(src), f"{out_dir}/marts")])
    published = {name: spark.read.parquet(f"{out_dir}/marts/{name}") for name in MART_NAMES}
    fact = published["fact_sales"]
    snapshot, _ = run_concurrently([
        lambda: snapshot_row(fact, threshold),
        lambda: kpi.warn_if_stale(kpi.freshness_check(fact, as_of)),
    ])
    kpi.check_gates(kpi.validation_gates(spark.createDataFrame([tuple(snapshot)], KPI_SNAPSHOT)))
    append_kpi_summary(spark, snapshot, f"{out_dir}/kpi_summary", run_ts)
    export_mart_extracts(spark, published, f"{out_dir}/extracts")


_MART_COUNTS = """
, dp AS ({dim_product}), dt AS ({dim_territory})
SELECT '{fact}' AS {label}, COUNT(*) AS row_count FROM fact_sales
UNION ALL SELECT '{product}', COUNT(*) FROM dp
UNION ALL SELECT '{territory}', COUNT(*) FROM dt
"""

PUBLISH_MARTS_SQL = marts.over_fact(_MART_COUNTS.format(
    dim_product=marts.DIM_PRODUCT_SQL, dim_territory=marts.DIM_TERRITORY_SQL, label="mart",
    fact="fact_sales", product="dim_product", territory="dim_territory"))

EXPORT_MART_EXTRACTS_SQL = marts.over_fact(_MART_COUNTS.format(
    dim_product=marts.DIM_PRODUCT_SQL, dim_territory=marts.DIM_TERRITORY_SQL, label="extract",
    fact="vw_fact_sales.csv", product="vw_dim_product.csv", territory="vw_dim_territory.csv"))
