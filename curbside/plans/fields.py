"""A table of raw records that gains a column when the API starts to deliver a new field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.schemas import FEED_SCHEMA
from curbside.sources.catalog import publish
from curbside.sources.landings import LANDING, LandedTable
from curbside.sources.tables import conform


def delivered_fields(records: DataFrame) -> list[T.StructField]:
    """The fields that hold a value somewhere in ``records``."""
    counts = records.agg(*(F.count(c).alias(c) for c in records.columns)).first()
    return [f for f in records.schema.fields if counts[f.name]]


def land_records(spark: SparkSession, name: str, root: str, records: DataFrame, key: str) -> None:
    """Land records in the catalog table ``name`` over ``root``, registered with the first batch.

    Fields new to the table become columns of it, NULL in the records landed before.
    """
    known = [f for f in spark.table(name).schema.fields if f.name != LANDING] if spark.catalog.tableExists(name) else []
    names = {f.name for f in known}
    schema = T.StructType(known + [f for f in delivered_fields(records) if f.name not in names])
    if not schema.fields:
        return
    table = LandedTable(spark, root, schema)
    table.land(conform(records, schema), key)
    publish(spark, name, table)


def field_history(records: DataFrame) -> DataFrame:
    """Per field of ``records``: the first and last pull that delivered it, and the rows that hold it."""
    fields = [c for c in records.columns if c != LANDING]
    pull = F.col("pull_id")
    seen = lambda c: F.struct(
        F.lit(c).alias("field"), *(f(F.when(F.col(c).isNotNull(), pull)).alias(f"{n}_pull_id") for n, f in (("first", F.min), ("last", F.max))),
        F.count(c).alias("filled_rows"),
    )
    return records.agg(F.array(*map(seen, fields)).alias("f")).select(F.inline("f")).where("filled_rows > 0")


CATALOG_NEW_FIELDS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, min(pull_id) AS first_pull_id, max(pull_id) AS last_pull_id, count(*) AS filled_rows "
    f"FROM request_feed WHERE {c} IS NOT NULL HAVING count(*) > 0"
    for c in FEED_SCHEMA.names
)
