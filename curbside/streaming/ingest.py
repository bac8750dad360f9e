"""The daily ingest as a Structured Streaming query.

Raw feed files are read as a file stream (files arrive in pull order).  Each
micro-batch is landed with the same code as the batch ingest: typed, bad
rows quarantined, de-duplicated to the earliest pull's version, anti-joined
against the lake, enriched and landed.  A micro-batch may end inside a pull, so its
newest pull is landed apart and its raw rows are kept beside the lake; the next
micro-batch lands that pull again from all of its rows, which replaces the first
part.  A micro-batch replayed after a restart finds its landings finished and lands
nothing twice; the stream's own checkpoint records which files were consumed.

Optionally the query also keeps the daily distinct-request counts current.
Because the lake holds each request id in one pull, the per-group distinct
counts of the landings add up exactly.  They are replaced with their landing, and
the mart is their per-group sum, which updates earlier days when late rows arrive
without any watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from curbside import schemas
from curbside.plans import marts, staging
from curbside.plans.enrich import Enricher
from curbside.plans.ingest import LAKE_SQL, RequestLake, land_pulls, pull_ids
from curbside.sources.landings import LandedTable

COUNTS_KEYS = marts.DAILY_TOTAL_KEYS
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("requested_date", T.DateType()),
        T.StructField("service_categories", T.StringType()),
        T.StructField("agency_categories", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField(marts.MEASURE, T.LongType()),
    ]
)


def feed_stream(spark: SparkSession, feed_dir: str, max_files_per_trigger: int = 20) -> DataFrame:
    """Raw feed files under ``feed_dir`` (any depth) as a stream, with the declared schema."""
    return (
        spark.readStream.schema(schemas.FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(feed_dir)
    )


class DailyCounts:
    """Daily distinct-request counts kept per lake landing; the mart is their sum."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = LandedTable(spark, root, COUNTS_SCHEMA)

    def count_landing(self, lake: RequestLake, key: str, pulls: list[int], may_grow: bool) -> None:
        landed = lake.table.read(row for row in lake.table.finished() if row.key == key)
        self.table.land(marts.count_requests(staging.with_staging_columns(landed), COUNTS_KEYS), key, pulls, may_grow)

    def read(self) -> DataFrame:
        return self.table.read().groupBy(*COUNTS_KEYS).agg(F.sum(marts.MEASURE).cast("bigint").alias(marts.MEASURE))


def start_ingest_stream(
    spark: SparkSession,
    feed_dir: str,
    lake: RequestLake,
    gazetteer: DataFrame,
    layer: DataFrame,
    checkpoint_dir: str,
    counts: DailyCounts | None = None,
    max_files_per_trigger: int = 20,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops after consuming every file."""
    enricher = Enricher(gazetteer, layer)

    def land(batch: DataFrame, batch_id: int) -> None:
        pulls = pull_ids(batch)
        if not pulls:
            return
        newest, kept = pulls[-1], lake.newest_pull
        key = f"stream-{batch_id}-{pulls[0]}-{newest}"
        earlier = kept.read(row for row in kept.finished() if row.last_pull in pulls and row.key != key)
        kept.land(batch.where(F.col("pull_id") == newest), key, [newest])
        rows = batch.unionByName(earlier)
        for part, may_grow in ((pulls[:-1], False), ([newest], True)):
            if part:
                held = rows.where(F.col("pull_id").between(part[0], part[-1]))
                land_pulls(spark, lake, held, part, enricher, f"{key}-{part[-1]}", may_grow=may_grow)
                if counts is not None:
                    counts.count_landing(lake, f"{key}-{part[-1]}", part, may_grow)

    writer = feed_stream(spark, feed_dir, max_files_per_trigger).writeStream.foreachBatch(land).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="1 minute")
    return writer.start()



# Reference SQL (DuckDB): the daily total mart over the lake landed from the whole feed.
STREAM_DAILY_COUNTS_SQL = marts.mart_sql(
    marts.DAILY_TOTAL_KEYS, source=f"(SELECT {', '.join(schemas.WAREHOUSE_COLUMNS)} FROM ({LAKE_SQL}))"
)
