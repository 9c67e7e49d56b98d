"""Lineage cuts in the cluster's shared folder, and Arrow batch helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salescope.session import shared_dir


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a local session without one gets its own."""
    try:
        return shared_dir(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the written rows.

    A lost executor then costs no recomputation of what came before.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and go on from the file.

    Like ``cut``; later steps can also read single columns, and the size is known when joins are planned.
    """
    path = f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, in a local, remote or object-store path."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], column: str, budget: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds about ``budget`` bytes in each; rows stay whole."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * budget / max(batch.column(column).nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int = 1 << 16) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key is spread over two tables."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < least:
            continue
        joined = pa.Table.from_batches(held).combine_chunks()
        keys = joined.column(key).to_numpy()
        stop = int(keys.searchsorted(keys[-1]))
        if stop:
            yield joined.slice(0, stop)
        held = joined.slice(stop).to_batches()
        rows = sum(b.num_rows for b in held)
        least = max(least, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()
