"""Parquet tables that grow by landings, written with plain Spark appends.

Each batch is written to a partition of its own, ``landing=<name>``, and a small
table beside the data (``_finished``) gets one row once the write has ended.  Readers
take the landings that this table names, so a batch that stopped part way is never
read, and a batch whose key is already there is not written again.  Nothing is renamed
or deleted: a landing that replaces earlier ones says so in its row.

One job at a time may land batches in a table; any number may read it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINISHED = "_finished"
LANDING = "landing"
ALL = "*"
MAX_RECORDS_PER_FILE = 2_000_000
FINISHED_SCHEMA = "number long, name string, key string, last_pull long, open_pull long, replaces array<string>, cursor long"


class LandedTable:
    """A table of ``schema`` below the folder ``root``, partitioned by landing and then by ``partition_by``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: Iterable[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def finished(self) -> list[Row]:
        """All finished landings in order."""
        try:
            rows = self.spark.read.schema(FINISHED_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/{FINISHED}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(rows.collect(), key=lambda row: row.number)  # one row a batch

    def live(self) -> list[Row]:
        """The finished landings that no later one replaces."""
        rows = self.finished()
        start = max((i for i, row in enumerate(rows) if ALL in row.replaces), default=0)
        gone = {name for row in rows for name in row.replaces}
        return [row for row in rows[start:] if row.name not in gone]

    def replaced_all(self) -> bool:
        """Whether a landing replaced all contents, those from before the first landing included."""
        return any(ALL in row.replaces for row in self.finished())

    def has(self, key: str) -> bool:
        return any(row.key == key for row in self.finished())

    def land(
        self, rows: DataFrame, key: str, pulls: list[int] = (), may_grow: bool = False, replace_all: bool = False, cursor: int | None = None,
        pieces_per_file: int | None = None,
    ) -> bool:
        """Write a batch once; False if a batch with this key has landed before.

        ``pulls`` names the feed pulls that the batch holds.  If the last of them
        ``may_grow``, a later batch that holds this pull again replaces this one.
        With ``pieces_per_file`` a file gets up to so many partitions of ``rows`` as they
        are, which suits partitions of even size: no row is shuffled.
        """
        earlier = self.finished()
        if any(row.key == key for row in earlier):
            return False
        name = f"n{len(earlier)}-{uuid.uuid4().hex[:8]}"
        # Rebalancing joins small pieces to few files and splits a partition value that holds many rows.
        rows = rows.select(*self.schema.names)
        if pieces_per_file:
            cores = self.spark.sparkContext.defaultParallelism
            balanced = rows.coalesce(max(cores, -(-rows.rdd.getNumPartitions() // pieces_per_file)))
        else:
            balanced = rows.hint("rebalance", *self.partition_by)
        balanced.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*self.partition_by).parquet(f"{self.root}/{LANDING}={name}")
        replaced = [ALL] if replace_all else [row.name for row in earlier if row.open_pull in set(pulls)]
        last = max(pulls, default=None)
        entry = (len(earlier), name, key, last, last if may_grow else None, replaced, cursor)
        self.spark.createDataFrame([entry], FINISHED_SCHEMA).coalesce(1).write.parquet(f"{self.root}/{FINISHED}/{name}")
        return True

    def read(self, landings: Iterable[Row] | None = None) -> DataFrame:
        """The table's rows, or those of some of its landings."""
        names = [row.name for row in (self.live() if landings is None else landings)]
        if not names:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*(f"{self.root}/{LANDING}={name}" for name in names)).select(*self.schema.names)

    def partitions(self, landings: Iterable[Row]) -> list[dict]:
        """Partition values of some landings, as the catalog needs them."""
        names = [row.name for row in landings]
        if not names or not self.partition_by:
            return [{LANDING: name} for name in names]
        schema = T.StructType([*self.schema.fields, T.StructField(LANDING, T.StringType())])
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        rows = reader.parquet(*(f"{self.root}/{LANDING}={name}" for name in names))
        return [row.asDict() for row in rows.select(LANDING, *self.partition_by).distinct().collect()]
