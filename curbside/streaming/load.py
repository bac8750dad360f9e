"""The warehouse load as a Structured Streaming query over new lake landings.

The stream follows the lake's table of finished landings, so it never sees half a
batch.  Each micro-batch reads the pulls landed since the last load, keeps rows above
the warehouse's starting cursor whose id the warehouse does not hold yet, takes the
latest update per id and lands them as one batch named by the last pull.  A replayed
micro-batch finds its pulls loaded, so no id is appended twice.  A pull that may still
grow is loaded once a later one has begun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside import schemas
from curbside.plans.ingest import RequestLake, exclude_landed
from curbside.plans.load import Warehouse, pending_requests
from curbside.sources.landings import FINISHED, FINISHED_SCHEMA


def append_new_requests(warehouse: Warehouse, lake_rows: DataFrame, base_cursor, last_pull: int) -> None:
    """Append, once, the latest version of lake ids above ``base_cursor`` not yet in the warehouse."""
    pending = pending_requests(lake_rows, base_cursor).checkpoint(eager=True)
    ids = F.col("service_request_id")
    stats = pending.agg(F.count("*").alias("n"), F.min(ids).alias("lo"), F.max(ids).alias("hi")).first()
    fresh = exclude_landed(pending, warehouse.read(), stats["n"], stats["lo"], stats["hi"]) if stats["n"] else pending
    warehouse.table.land(fresh.select(*schemas.WAREHOUSE_COLUMNS), f"stream-to-pull-{last_pull}", [last_pull])


def start_load_stream(
    spark: SparkSession,
    lake: RequestLake,
    warehouse: Warehouse,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the load stream over the lake's landings (from the first one), or go on from its checkpoint."""
    base_cursor = warehouse.stream_cursor()
    landings = spark.readStream.schema(FINISHED_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{lake.root}/{FINISHED}")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows, last = lake.settled_since(warehouse.last_pull())
        if last is not None:
            append_new_requests(warehouse, rows, base_cursor, last)

    writer = landings.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 hours")
    return writer.start()
