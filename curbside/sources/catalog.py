"""Landed tables by name: a partitioned catalog table over their folder.

The table is registered once.  After each landing its partitions are added, those of
replaced landings dropped, and fields that the landed table gained become columns, NULL
in older rows.  The catalog only ever names finished landings.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession

from curbside.sources.landings import LANDING, LandedTable


def _ddl(fields) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def _spec(partition: dict) -> str:
    return ", ".join(f"`{k}` = " + ("null" if v is None else f"'{v}'") for k, v in partition.items())


def _parsed(partition: str) -> dict:
    """Values of a partition written as ``a=1/b=2``."""
    pairs = (part.split("=", 1) for part in partition.split("/"))
    return {k: None if v == "__HIVE_DEFAULT_PARTITION__" else unquote(v) for k, v in pairs}


def publish(spark: SparkSession, name: str, table: LandedTable) -> None:
    """Make the current contents of ``table`` readable as ``name``."""
    fields = [f for f in table.schema.fields if f.name not in table.partition_by]
    if not spark.catalog.tableExists(name):
        keys = ", ".join(f"`{c}`" for c in (LANDING, *table.partition_by))
        parts = [f for f in table.schema.fields if f.name in table.partition_by]
        columns = _ddl(fields) + f", `{LANDING}` string" + "".join(f", {_ddl([f])}" for f in parts)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({keys}) LOCATION '{table.root}'")
    known = set(spark.table(name).columns)
    added = [f for f in fields if f.name not in known]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl(added)})")
    named = [_parsed(row.partition) for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    live = table.live()
    gone = [p for p in named if p[LANDING] not in {row.name for row in live}]
    if gone:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(f"PARTITION ({_spec(p)})" for p in gone))
    new = table.partitions(row for row in live if row.name not in {p[LANDING] for p in named})
    if new:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"PARTITION ({_spec(p)})" for p in new))
    spark.catalog.refreshTable(name)
