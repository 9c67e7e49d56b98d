"""Parallel reads from an operational relational database over JDBC.

A table (or a query result) is read in ``num_partitions`` ranges of a
numeric key, one JDBC connection per range, so the read scales with the
cluster instead of streaming through one connection. Bounds come from one
small MIN/MAX query when not given; rows outside them are still read (the
first and last ranges are open-ended), so the bounds only shape the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def as_relation(table: str | None = None, query: str | None = None) -> str:
    """A ``dbtable`` expression for a table name or a parenthesised, aliased query."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    return table if table is not None else f"({query}) src"


def key_bounds(spark: SparkSession, url: str, relation: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """MIN and MAX of the key, read through one small JDBC query; None on an empty table."""
    probe = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {relation} b) bounds"
    row = spark.read.jdbc(url, probe, properties=properties or {}).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_source_database(spark: SparkSession, url: str, key: str, num_partitions: int,
                         table: str | None = None, query: str | None = None,
                         properties: dict[str, str] | None = None,
                         bounds: tuple[int, int] | None = None,
                         fetch_size: int = 10_000) -> DataFrame:
    """Read a table or query result in parallel key ranges over JDBC."""
    relation = as_relation(table, query)
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    bounds = bounds or key_bounds(spark, url, relation, key, props)
    if bounds is None:
        return spark.read.jdbc(url, relation, properties=props)
    lower, upper = bounds
    return spark.read.jdbc(url, relation, column=key, lowerBound=lower, upperBound=upper + 1,
                           numPartitions=max(1, num_partitions), properties=props)
