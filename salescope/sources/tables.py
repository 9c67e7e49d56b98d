"""Parquet sources read under their declared schemas.

Every source is read with its own schema from the file footer, checked
against the declared schema, and projected to exactly the declared columns
and types. Extra columns are ignored; a missing table, a missing column or a
column whose stored type cannot be read as the declared type fails before
anything is registered. NULLs and dirty values pass through: rejecting them
is the job of the quality checks, not of ingestion.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from salescope.schemas import SOURCE_SCHEMAS


class SourceError(ValueError):
    """A source table is missing or does not fit its declared schema."""


class Sources:
    """The seven source tables of a daily run, as DataFrames.

    Tables are given directly, or read on first use by ``loader(name)``, so a
    job touching two tables never opens the other five.
    """

    NAMES = tuple(SOURCE_SCHEMAS)

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame | None):
        unknown = set(tables) - set(self.NAMES)
        if unknown:
            raise TypeError(f"unknown source tables: {sorted(unknown)}")
        self._tables = {k: v for k, v in tables.items() if v is not None}
        self._loader = loader

    def __getattr__(self, name: str) -> DataFrame | None:
        if name.startswith("_") or name not in self.NAMES:
            raise AttributeError(name)
        if name not in self._tables:
            if self._loader is None:
                return None
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def items(self) -> list[tuple[str, DataFrame]]:
        """Every available table, loading those not yet read."""
        return [(name, getattr(self, name)) for name in self.NAMES
                if getattr(self, name) is not None]

    def replace(self, **tables: DataFrame) -> "Sources":
        merged = Sources(self._loader, **{**self._tables, **tables})
        return merged


def _integral_rank(dtype: T.DataType) -> int:
    order = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    for rank, kind in enumerate(order):
        if isinstance(dtype, kind):
            return rank
    return -1


def readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether a stored column type converts to the declared type without loss."""
    if stored == declared:
        return True
    if _integral_rank(declared) >= 0 and _integral_rank(stored) >= 0:
        return _integral_rank(stored) <= _integral_rank(declared)
    if isinstance(declared, T.DecimalType):
        if isinstance(stored, T.DecimalType):
            return (stored.scale <= declared.scale
                    and stored.precision - stored.scale <= declared.precision - declared.scale)
        digits = {0: 3, 1: 5, 2: 10, 3: 19}.get(_integral_rank(stored))
        return digits is not None and digits <= declared.precision - declared.scale
    if isinstance(declared, (T.TimestampNTZType, T.TimestampType)):
        return isinstance(stored, (T.TimestampNTZType, T.TimestampType, T.DateType))
    return False


def conform(raw: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Project a table to its declared columns and types, or fail naming the problem."""
    stored = {f.name.lower(): f for f in raw.schema.fields}
    columns = []
    for field in schema.fields:
        found = stored.get(field.name.lower())
        if found is None:
            raise SourceError(f"source table {name!r} lacks column {field.name!r}")
        if not readable_as(found.dataType, field.dataType):
            raise SourceError(
                f"column {name}.{field.name} is stored as {found.dataType.simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}")
        column = F.col(f"`{found.name}`")
        if found.dataType != field.dataType:
            column = column.cast(field.dataType)
        columns.append(column.alias(field.name))
    return raw.select(*columns)


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Read one Parquet table and project it to its declared schema."""
    try:
        raw = spark.read.parquet(path)
    except AnalysisException as exc:
        raise SourceError(f"source table {name!r} cannot be read at {path}: {exc}") from exc
    return conform(raw, schema, name)


def load_catalog_sources(spark: SparkSession, database: str | None = None) -> Sources:
    """The source tables from the session catalog (tables or views named as the sources).

    Each is conformed to its declared schema on first use, like Parquet files.
    """
    def loader(name: str) -> DataFrame | None:
        qualified = f"{database}.{name}" if database else name
        try:
            raw = spark.table(qualified)
        except AnalysisException as exc:
            if name == "classify_reply":
                return None
            raise SourceError(f"source table {qualified!r} is not in the catalog") from exc
        return conform(raw, SOURCE_SCHEMAS[name], name)

    return Sources(loader)


def load_sources(spark: SparkSession, folder: str, with_replies: bool = True) -> Sources:
    """The source tables at ``folder/<name>.parquet``, each read on first use under its
    declared schema (``validate_sources`` reads them all at once)."""
    folder = folder.rstrip("/")
    names = [n for n in SOURCE_SCHEMAS if with_replies or n != "classify_reply"]

    def loader(name: str) -> DataFrame | None:
        if name not in names:
            return None
        return read_table(spark, f"{folder}/{name}.parquet", SOURCE_SCHEMAS[name], name)

    return Sources(loader)


def validate_sources(sources: Sources) -> Sources:
    """Read every table now, so a missing or ill-typed table fails before any work."""
    sources.items()
    return sources


def register_sources(sources: Sources) -> list[str]:
    """Register each source as a temporary view under its table name."""
    names = []
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def ingest_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Read, validate and register the sources; one row per table with its row count.

    All tables are validated before any is registered, so a bad table leaves
    the catalog untouched. Row counts come from one Spark job whose scans read
    only Parquet footers.
    """
    sources = validate_sources(load_sources(spark, folder))
    register_sources(sources)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in sources.items()]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def table_inventory(spark: SparkSession, names: list[str] | None = None, n: int = 10) -> DataFrame:
    """The first ``n`` registered tables by name, with row and column counts.

    ``names`` restricts the listing to those tables (for example the sources
    of one run), so other views in a shared session do not crowd them out.
    """
    listed = sorted({t.name for t in spark.catalog.listTables()
                     if names is None or t.name in names})[:n]
    if not listed:
        schema = "table_name string, row_count bigint, column_count int"
        return spark.createDataFrame([], schema)
    parts = []
    for name in listed:
        df = spark.table(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("table_name")


INGEST_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}"
    for name in SOURCE_SCHEMAS)

TABLE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, "
    f"CAST({len(schema.fields)} AS INTEGER) AS column_count FROM {name}"
    for name, schema in sorted(SOURCE_SCHEMAS.items())) + "\nORDER BY table_name"
