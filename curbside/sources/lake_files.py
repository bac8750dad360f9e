"""Reading every Parquet batch under a folder as one table.

Batches landed at different times may carry different column sets (the
source adds fields over time).  Files are read with schema merging, aligned
by column name, and conformed to a declared schema, so a column absent from
a file is NULL on its rows.  Files that are not Parquet (stray CSV copies,
notes) are skipped by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curbside.sources.tables import conform


def read_parquet_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    raw = (
        spark.read.option("mergeSchema", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )
    return conform(raw, schema)


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Stack batches row-wise by column name; a column missing from a batch is NULL, duplicates stay."""
    if not batches:
        raise ValueError("no batches to union")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
