"""Sources are read under their declared schemas, from files or from the catalog."""

import os

import pytest

from conftest import data
from handmade import star
from salescope import schemas
from salescope.operators import marts
from salescope.sources import (SourceError, ingest_sources, load_catalog_sources, load_sources,
                               register_sources, validate_sources)


def test_parquet_sources_have_declared_schemas(spark):
    src = validate_sources(load_sources(spark, data("sf0.001")))
    for name, df in src.items():
        assert df.schema == schemas.SOURCE_SCHEMAS[name], name


def test_missing_table_fails_before_registering(spark, scratch_dir):
    spark.read.parquet(os.path.join(data("sf0.001"), "product.parquet")) \
        .write.parquet(os.path.join(scratch_dir, "product.parquet"))
    with pytest.raises(SourceError, match="cannot be read"):
        ingest_sources(spark, scratch_dir)


def test_missing_or_unreadable_column_fails(spark, scratch_dir):
    detail = spark.read.parquet(os.path.join(data("sf0.001"), "order_detail.parquet"))
    detail.drop("line_total").write.parquet(os.path.join(scratch_dir, "a", "order_detail.parquet"))
    detail.withColumn("order_qty", detail.order_qty.cast("string")) \
        .write.parquet(os.path.join(scratch_dir, "b", "order_detail.parquet"))
    with pytest.raises(SourceError, match="lacks column 'line_total'"):
        load_sources(spark, os.path.join(scratch_dir, "a")).order_detail
    with pytest.raises(SourceError, match="order_qty"):
        load_sources(spark, os.path.join(scratch_dir, "b")).order_detail


def test_catalog_sources_are_conformed(spark):
    src = star(spark)
    # A narrower key type and an extra column in the catalog copy of the headers.
    header = src.order_header.selectExpr("CAST(order_id AS INT) AS order_id", "*", "1 AS extra") \
        .drop(src.order_header.order_id)
    register_sources(src.replace(order_header=header))
    catalog = load_catalog_sources(spark)
    assert catalog.order_header.schema == schemas.ORDER_HEADER
    assert sorted(marts.fact_sales(catalog).collect()) == sorted(marts.fact_sales(src).collect())
