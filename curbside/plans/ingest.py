"""Landing the feed's daily pulls into the insert-only request lake.

The lake is a Parquet table that grows by landings (``sources.landings``),
partitioned by request month.  Each run takes the pulls after the last landed
one, types them (bad rows go to a quarantine table), keeps per request id the
version from its lowest pull, drops ids the lake already holds, enriches the
rest and lands them together with the number of the last pull.  A run that
stops before that leaves nothing visible to lake readers; rerunning it lands the
same rows once.

Keeping the lake insert-only by id makes one run over all pulls, one run per
pull, and reruns produce the same lake.

The anti-join against landed ids avoids shuffling the lake: the new batch is
small, so its distinct ids are broadcast (after a row-count check) into a
semi-join over the lake's id column, which Parquet statistics further prune
to the batch's id range.  Only when a batch is too large to broadcast does
the anti-join shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import schemas
from curbside.functions.calendar import cursor_text, month_start, wall_clock
from curbside.operators import clean, dedup
from curbside.operators.clean import TYPED_FEED_SQL
from curbside.plans.enrich import Enricher, enrich_sql
from curbside.sources.catalog import publish
from curbside.sources.landings import LandedTable
from curbside.session import checkpoint_root, written

MAX_BROADCAST_IDS = 5_000_000
QUARANTINE_DIR = "_quarantine"
NEWEST_PULL_DIR = "_newest_pull"


class RequestLake:
    """The request lake at ``root``, its quarantine table, and the raw rows of a pull that may still grow."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = LandedTable(spark, self.root, schemas.LAKE_SCHEMA, [schemas.LAKE_PARTITION])
        self.quarantine = LandedTable(spark, f"{self.root}/{QUARANTINE_DIR}", schemas.QUARANTINE_SCHEMA)
        self.newest_pull = LandedTable(spark, f"{self.root}/{NEWEST_PULL_DIR}", schemas.FEED_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def read_besides(self, pulls: list[int]) -> DataFrame:
        """The lake without a landing that one with these pulls would replace."""
        return self.table.read(row for row in self.table.live() if row.open_pull not in set(pulls))

    def settled_since(self, pull: int | None) -> tuple[DataFrame, int | None]:
        """Rows landed after ``pull``, without a newest pull that may still grow, and the last pull among them."""
        last = self.last_pull()
        rows = [row for row in self.table.live() if row.open_pull != last or last is None]
        rows = [row for row in rows if pull is None or row.last_pull > pull]
        return self.table.read(rows), max((row.last_pull for row in rows), default=None)

    def read_quarantine(self) -> DataFrame:
        return self.quarantine.read()

    def last_pull(self) -> int | None:
        return max((row.last_pull for row in self.table.finished() if row.last_pull is not None), default=None)

    def publish(self, table_name: str) -> None:
        """Register the lake in the catalog, or bring its entry up to date."""
        publish(self.spark, table_name, self.table)


def to_lake_rows(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn(
        schemas.LAKE_PARTITION, month_start(F.col("requested_datetime"))
    ).select(*schemas.LAKE_COLUMNS)


def exclude_landed(batch: DataFrame, landed: DataFrame, n_ids: int, min_id, max_id) -> DataFrame:
    """Rows of ``batch`` whose id is not among the ``landed`` rows."""
    landed = landed.select("service_request_id")
    if min_id is not None:
        landed = landed.where(F.col("service_request_id").between(min_id, max_id))
    ids = batch.select("service_request_id")
    if n_ids <= MAX_BROADCAST_IDS:
        already = landed.join(F.broadcast(ids), "service_request_id", "left_semi").distinct()
        return batch.join(F.broadcast(already), "service_request_id", "left_anti")
    return batch.join(landed, "service_request_id", "left_anti")


def pull_ids(feed: DataFrame) -> list[int]:
    """The pulls in a feed, in order (one value per pull); fails on rows that name no pull."""
    found = [row["pull_id"] for row in feed.select("pull_id").distinct().collect()]
    if None in found:
        raise ValueError("the feed holds rows without a pull_id, which no landing would ever pick up")
    return sorted(found)


def land_pulls(
    spark: SparkSession,
    lake: RequestLake,
    raw: DataFrame,
    pulls: list[int],
    enricher: Enricher,
    key: str,
    start: dt.datetime | None = None,
    may_grow: bool = False,
) -> int:
    """Type, quarantine, de-duplicate and enrich whole pulls, and land them in one batch.

    ``raw`` holds all rows of ``pulls`` known so far.  If a landing that may
    grow holds one of them, it is replaced.  Returns the number of valid ids (0
    when the key has landed before).
    """
    if lake.table.has(key):
        return 0
    checkpoint_root(spark)
    lake.quarantine.land(clean.quarantine_bad_records(raw), key, pulls, may_grow)
    typed = clean.cast_request_types(raw)
    if start is not None:
        typed = typed.where(F.col("requested_datetime") >= wall_clock(start))
    first = written(dedup.first_delivered_version(typed), "first-versions")
    stats = first.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("service_request_id").alias("lo"),
        F.max("service_request_id").alias("hi"),
    ).first()
    n_ids = int(stats["n"])
    new = exclude_landed(first, lake.read_besides(pulls), n_ids, stats["lo"], stats["hi"]) if n_ids else first
    lake.table.land(to_lake_rows(enricher.enrich(new)), key, pulls, may_grow)
    return n_ids


def ingest_pulls(
    spark: SparkSession,
    lake: RequestLake,
    feed: DataFrame,
    gazetteer: DataFrame,
    layer: DataFrame,
    upto_pull: int | None = None,
    start: dt.datetime | None = None,
    table_name: str | None = None,
) -> dict:
    """Land every pull after the lake's last landed pull (up to ``upto_pull``).

    The pending pulls (one, in a daily run) are computed and landed together; a
    stopped run resumes after the last landed pull.  To catch up in steps, call
    it with rising ``upto_pull``.  ``start`` keeps only requests made at or after
    it (a backfill into an empty lake).  With ``table_name`` the lake is also
    brought up to date in the catalog.
    """
    last = lake.last_pull()
    pending, pull = feed, F.col("pull_id")
    if last is not None:
        pending = pending.where(pull.isNull() | (pull > F.lit(last)))
    if upto_pull is not None:
        pending = pending.where(pull.isNull() | (pull <= F.lit(upto_pull)))
    pulls = pull_ids(pending)
    if not pulls:
        return {"batch_ids": 0, "first_pull": None, "last_pull": last}
    added = land_pulls(spark, lake, pending, pulls, Enricher(gazetteer, layer), key=f"pulls-{pulls[0]}-{pulls[-1]}", start=start)
    if table_name:
        lake.publish(table_name)
    return {"batch_ids": added, "first_pull": pulls[0], "last_pull": pulls[-1]}


def land_api_pull(
    spark: SparkSession,
    lake: RequestLake,
    ask: Callable[[str | None, int], DataFrame],
    gazetteer: DataFrame,
    layer: DataFrame,
    table_name: str | None = None,
) -> DataFrame:
    """The scheduled pull: ask the API for requests since the lake's newest one and land them.

    ``ask(since, pull_id)`` reads the API's records from a time on (None: all), stamped
    with the pull, as ``paged_api.read_paged_api`` does; it may add conditions.  The
    records are fetched once and kept before they are used.  Returns one row per request
    newly landed; a run that finds nothing new returns none.
    """
    checkpoint_root(spark)
    since, before = cursor_max_time(lake.read()).first()[0], lake.last_pull()
    pull = 0 if before is None else before + 1
    ingest_pulls(spark, lake, written(ask(since, pull), "api-records"), gazetteer, layer, table_name=table_name)
    landed = lake.table.read(row for row in lake.table.finished() if row.last_pull == pull)
    columns = ["service_request_id", "requested_datetime", "updated_datetime", "pull_id", "page_no", "fetched_at"]
    return landed.select(*columns).distinct()  # a request in overlapping tracts has a row for each


def cursor_max_time(lake_rows: DataFrame) -> DataFrame:
    """Latest request time in the lake, to the second, as yyyy-MM-ddTHH:mm:ss (NULL if none)."""
    return lake_rows.agg(cursor_text(F.max("requested_datetime")).alias("max_requested"))



def greatest_row_order(columns: list[str]) -> str:
    """SQL ORDER BY terms that rank rows as the struct maximum does: column by column, NULL lowest."""
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


def lake_sql(start: str | None = None) -> str:
    """Reference SQL (DuckDB) of the lake landed from the whole feed (optionally from ``start``)."""
    typed = TYPED_FEED_SQL
    if start is not None:
        typed = f"SELECT * FROM ({TYPED_FEED_SQL}) WHERE requested_datetime >= TIMESTAMP '{start}'"
    order = (
        "pull_id ASC, updated_datetime DESC NULLS LAST, fetched_at DESC NULLS LAST, "
        + greatest_row_order(schemas.TYPED_COLUMNS)
    )
    firsts = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY service_request_id ORDER BY {order}) AS rn FROM ({typed})
) WHERE rn = 1
"""
    return (
        f"SELECT *, CAST(date_trunc('month', requested_datetime) AS DATE) AS request_month "
        f"FROM ({enrich_sql(firsts)})"
    )


LAKE_SQL = lake_sql()
BACKFILL_FROM_START_SQL = lake_sql("2024-01-01 00:00:00")
CURSOR_MAX_TIME_SQL = (
    f"SELECT strftime(max(requested_datetime), '%Y-%m-%dT%H:%M:%S') AS max_requested FROM ({LAKE_SQL})"
)
REGISTER_LAKE_TABLE_SQL = (
    f"SELECT request_month, CAST(count(*) AS BIGINT) AS row_count FROM ({LAKE_SQL}) GROUP BY request_month"
)
