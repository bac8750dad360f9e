"""Readers for the input tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.  Reads
use a declared schema, so a missing optional column comes back as NULL
instead of failing, and no type inference pass is made over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; absent columns are NULL of the declared type."""
    return spark.read.schema(schema).parquet(path)


MAX_SPREAD_SPLITS = 64


def spread(spark: SparkSession, df: DataFrame, keys: list[str]) -> DataFrame:
    """Spread a small scan over all cores when it has very few input splits.

    A small file read in one or two splits would otherwise run every
    row-level step (validation, geocoding, polygon tests) in one task.  Only
    scans of fewer than ``min(slots, MAX_SPREAD_SPLITS)`` splits (a few GB at
    most) are redistributed; larger tables already arrive in many splits and
    are never reshuffled for this.  Rows are hashed on near-unique record
    columns (no sort is needed, unlike round-robin), and filters and column
    pruning still reach the scan below the exchange.
    """
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(slots, MAX_SPREAD_SPLITS):
        return df.repartition(slots, *keys)
    return df


def request_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records as delivered by the daily API pulls (all text plus pull columns)."""
    feed = read_declared(spark, table_path(tables_dir, "request_feed"), schemas.FEED_SCHEMA)
    return spread(spark, feed, ["service_request_id", "updated_datetime", "fetched_at"])


def loaded_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table of typed, enriched requests."""
    return read_declared(spark, table_path(tables_dir, "loaded_requests"), schemas.WAREHOUSE_SCHEMA)


def tract_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The census tract polygon layer with GeoJSON geometry text."""
    return read_declared(spark, table_path(tables_dir, "tract_shapes"), schemas.TRACT_SHAPES_SCHEMA)


def address_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gazetteer used to repair missing coordinates."""
    return read_declared(spark, table_path(tables_dir, "address_book"), schemas.GAZETTEER_SCHEMA)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, casting, and adding absent ones as NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
