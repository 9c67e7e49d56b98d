"""Spark session and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library relies on: ANSI arithmetic, adaptive
# execution (runtime coalescing and skew-join splitting), UTC session time.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "salescope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go here, never to a machine-local
    temporary folder. Raises when the session names no such folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    spark.sparkContext.setCheckpointDir(path)
    return path


def stored_copy(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and go on from the file.

    For a reduced table that several later steps read: the steps before run
    once, and a lost executor does not repeat them.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/copy-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Where jobs without an explicit target write their tables and extracts.

    ``spark.salescope.output.dir`` when set, else a folder beside the session's
    warehouse (the cluster's table store). Raises on a cluster whose session
    configures neither, as the default warehouse is a folder of one machine.
    """
    root = spark.conf.get("spark.salescope.output.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local") and not context.getConf().contains("spark.sql.warehouse.dir"):
        raise RuntimeError("set spark.salescope.output.dir or spark.sql.warehouse.dir to a shared folder")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/salescope_output"


def job_output(spark: SparkSession, job: str, source_folder: str) -> str:
    """Stable output folder of one job over one source folder.

    Reruns over the same sources reuse it (so restarts resume and reruns
    replace); different source folders never share state.
    """
    import hashlib

    key = hashlib.sha1(source_folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{key}"
