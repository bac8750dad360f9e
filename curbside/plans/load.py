"""Loading new lake requests into the warehouse, and keeping current-state tables.

The warehouse may start from existing files (an earlier warehouse export) and
grows by landings.  A load computes the cursor (highest loaded id) from finished
landings only, takes the lake rows above it, keeps one row per id (latest update)
and lands them as one batch.  A load that stops before its end is invisible, so
the cursor never moves past missing rows and a retry appends each id once; a
load with nothing new lands nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import schemas
from curbside.operators import dedup
from curbside.operators.clean import TYPED_FEED_SQL
from curbside.plans.ingest import LAKE_SQL, greatest_row_order
from curbside.sources.landings import LandedTable

STREAM_START = "stream_start"


class Warehouse:
    """The warehouse table at ``root``, optionally starting from existing files."""

    def __init__(self, spark: SparkSession, root: str, base_paths: list[str] | None = None):
        self.spark = spark
        self.table = LandedTable(spark, root, schemas.WAREHOUSE_SCHEMA)
        self.base_paths = list(base_paths or [])

    def read(self) -> DataFrame:
        if not self.base_paths or self.table.replaced_all():
            return self.table.read()
        base = self.spark.read.schema(schemas.WAREHOUSE_SCHEMA).parquet(*self.base_paths)
        return base.unionByName(self.table.read()) if self.table.live() else base

    def read_appended(self) -> DataFrame:
        """Rows landed after the starting files."""
        return self.table.read()

    def cursor(self):
        return id_cursor(self.read())

    def last_pull(self) -> int | None:
        """The last pull that the load stream brought."""
        return max((row.last_pull for row in self.table.finished() if row.last_pull is not None), default=None)

    def stream_cursor(self):
        """The id cursor when the load stream first started.

        It is kept once: a restarted stream that took the current cursor
        instead would skip lower ids that reach the lake late.
        """
        if not self.table.has(STREAM_START):
            nothing = self.spark.createDataFrame([], schemas.WAREHOUSE_SCHEMA)
            self.table.land(nothing, STREAM_START, cursor=self.cursor())
        return next(row.cursor for row in self.table.finished() if row.key == STREAM_START)


def id_cursor(rows: DataFrame):
    """Highest service_request_id of a table (a one-row aggregate), or None if it is empty."""
    return rows.agg(F.max("service_request_id").alias("m")).first()["m"]


def rows_above(rows: DataFrame, cursor) -> DataFrame:
    if cursor is None:
        return rows
    return rows.where(F.col("service_request_id") > F.lit(cursor))


def pending_requests(lake_rows: DataFrame, cursor) -> DataFrame:
    """Lake rows above the cursor, one per id (latest update), in warehouse columns."""
    above = rows_above(lake_rows, cursor).select(*schemas.WAREHOUSE_COLUMNS)
    return dedup.latest_by_update(above)


def count_pending(lake_rows: DataFrame, cursor) -> DataFrame:
    """Cursor, number of lake rows above it, and their distinct ids."""
    above = rows_above(lake_rows, cursor)
    stats = above.agg(
        F.count(F.lit(1)).alias("pending"),
        F.countDistinct("service_request_id").alias("pending_ids"),
    )
    return stats.select(
        F.lit(cursor).cast("bigint").alias("cursor"),
        F.col("pending").cast("bigint"),
        F.col("pending_ids").cast("bigint"),
    )


def load_new_requests(spark: SparkSession, warehouse: Warehouse, lake_rows: DataFrame) -> tuple[str | None, DataFrame]:
    """Append lake requests above the warehouse cursor; returns (commit key, appended rows)."""
    cursor = warehouse.cursor()
    pending = pending_requests(lake_rows, cursor).checkpoint(eager=True)
    top = pending.agg(F.max("service_request_id").alias("m")).first()["m"]
    if top is None:
        return None, spark.createDataFrame([], schemas.WAREHOUSE_SCHEMA)
    key = f"load-{cursor}-{top}"
    warehouse.table.land(pending, key)
    return key, warehouse.table.read(row for row in warehouse.table.finished() if row.key == key)


def dedupe_warehouse(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Replace the warehouse, in one landing, by one current row per request id."""
    current = dedup.latest_warehouse_version(warehouse.read())
    warehouse.table.land(current, f"dedupe-{uuid.uuid4().hex[:12]}", replace_all=True)
    return warehouse.read()


class CurrentState:
    """A table holding the latest delivered version of every request (an upsert by id).

    A merge only lands its own rows; readers take the latest version of each
    id.  After ``landings`` merges the next one also folds the earlier ones in,
    so the table never holds many versions of a request for long.
    """

    def __init__(self, spark: SparkSession, root: str, landings: int = 20):
        self.table = LandedTable(spark, root, schemas.TYPED_SCHEMA)
        self.landings = landings

    def read(self) -> DataFrame:
        return dedup.latest_delivered_version(self.table.read())

    def merge(self, typed_updates: DataFrame, key: str) -> None:
        """Merge typed rows: per id, the greatest update wins (then pull, then fetch time)."""
        fold = len(self.table.live()) >= self.landings
        rows = self.table.read().unionByName(typed_updates) if fold else typed_updates
        self.table.land(dedup.latest_delivered_version(rows), key, replace_all=fold)


# Reference SQL (DuckDB) over the feed, gazetteer, tract and warehouse views.
def _latest_sql(rows_sql: str, lead: str, columns: list[str]) -> str:
    order = f"{lead}, {greatest_row_order(columns)}"
    return f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY service_request_id ORDER BY {order}) AS rn FROM ({rows_sql})
) WHERE rn = 1
"""


_WAREHOUSE_CURSOR = "(SELECT max(service_request_id) FROM loaded_requests)"
_PENDING_LAKE_ROWS = (
    f"SELECT * FROM ({LAKE_SQL}) WHERE {_WAREHOUSE_CURSOR} IS NULL OR service_request_id > {_WAREHOUSE_CURSOR}"
)

COUNT_PENDING_SQL = f"""
SELECT {_WAREHOUSE_CURSOR} AS cursor,
    (SELECT CAST(count(*) AS BIGINT) FROM ({_PENDING_LAKE_ROWS})) AS pending,
    (SELECT CAST(count(DISTINCT service_request_id) AS BIGINT) FROM ({_PENDING_LAKE_ROWS})) AS pending_ids
"""

INCREMENTAL_LOAD_SQL = _latest_sql(
    f"SELECT {', '.join(schemas.WAREHOUSE_COLUMNS)} FROM ({_PENDING_LAKE_ROWS})",
    "updated_datetime DESC NULLS LAST",
    schemas.WAREHOUSE_COLUMNS,
)

DEDUPE_WAREHOUSE_SQL = _latest_sql(
    "SELECT * FROM loaded_requests",
    "updated_datetime DESC NULLS LAST, (status_description = 'Closed') DESC NULLS LAST",
    schemas.WAREHOUSE_COLUMNS,
)

DEDUP_LATEST_VERSION_SQL = _latest_sql(
    TYPED_FEED_SQL,
    "updated_datetime DESC NULLS LAST, pull_id DESC NULLS LAST, fetched_at DESC NULLS LAST",
    schemas.TYPED_COLUMNS,
)
