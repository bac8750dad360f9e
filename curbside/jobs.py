"""One entry point per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as
``<name>.parquet`` (request_feed, loaded_requests, tract_shapes,
address_book).  Every job reads whole tables and returns a DataFrame; jobs
that land tables write under a fresh folder below the session's shared
checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside import schemas
from curbside.functions.calendar import wall_clock
from curbside.operators import clean, dedup, geocode, spatial
from curbside.plans import boundaries, dashboard, enrich, fields, forecast, ingest, load, marts, reports, staging
from curbside.sources import csv_files, jdbc, tables
from curbside.sources.landings import LandedTable
from curbside.session import checkpoint_root, new_work_dir


# -- typing -----------------------------------------------------------------
def cast_request_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed rows; rows failing a check are left out (see quarantine_bad_records)."""
    return clean.cast_request_types(tables.request_feed(spark, tables_dir))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows failing typing, with the first failing check, written to a quarantine table."""
    table = LandedTable(spark, new_work_dir(spark, "quarantine"), schemas.QUARANTINE_SCHEMA)
    table.land(clean.quarantine_bad_records(tables.request_feed(spark, tables_dir)), "feed")
    return table.read()


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per pull and reason beside the rows delivered, zeros included."""
    return clean.quarantine_summary(tables.request_feed(spark, tables_dir))


# -- staging and marts --------------------------------------------------------
def staged_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_requests(tables.loaded_requests(spark, tables_dir))


def stage_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse rows with calendar fields and service and agency categories."""
    return staged_warehouse(spark, tables_dir)


def mart_daily_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests per day, service category and agency category."""
    return marts.mart_daily_total(staged_warehouse(spark, tables_dir))


def mart_daily_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests per day, tract, neighborhood and both categories."""
    return marts.mart_daily_by_geo(staged_warehouse(spark, tables_dir))


def mart_weekly_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests per Monday-to-Sunday week, tract, neighborhood and categories."""
    return marts.mart_weekly_by_geo(staged_warehouse(spark, tables_dir))


def approx_daily_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily total mart with approximate (HyperLogLog sketch) distinct counts."""
    return marts.approx_daily_distinct(staged_warehouse(spark, tables_dir))


def approx_weekly_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly geography mart with approximate distinct counts."""
    return marts.approx_weekly_by_geo(staged_warehouse(spark, tables_dir))


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the three marts into a fresh folder; one summary row per mart."""
    return marts.build_marts(spark, staged_warehouse(spark, tables_dir), new_work_dir(spark, "marts"))


# -- geography --------------------------------------------------------------
def tract_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed tract layer, checkpointed once and reused by every spatial join."""
    return enrich.load_tract_layer(tables.tract_shapes(spark, tables_dir))


def load_tract_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract polygons parsed into multipolygons with vertex counts and bounding boxes."""
    return tract_layer(spark, tables_dir).select(*boundaries.BOUNDARY_COLUMNS)


def spatial_join_within(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse request points joined to every tract polygon strictly containing them."""
    points = tables.loaded_requests(spark, tables_dir).select("service_request_id", "lat", "long")
    points = tables.spread(spark, points, ["service_request_id", "lat"])
    return spatial.assign_polygons(points, tract_layer(spark, tables_dir), spatial.LAYER_ATTRIBUTES)


def export_tract_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract polygons as GeoJSON features, also written as one FeatureCollection document."""
    features = boundaries.tract_features(tract_layer(spark, tables_dir)).checkpoint(eager=True)
    boundaries.write_feature_collection(features, new_work_dir(spark, "tracts-geojson"))
    return features


def typed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cast_request_types(tables.request_feed(spark, tables_dir))


def geocode_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct addresses of rows needing coordinate repair, with request counts."""
    return geocode.geocode_candidates(typed_feed(spark, tables_dir), tables.address_book(spark, tables_dir))


def geocode_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer coordinates for each (request, candidate address) found."""
    return geocode.geocode_lookup(typed_feed(spark, tables_dir), tables.address_book(spark, tables_dir))


def enrich_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed rows with repaired coordinates and containing-tract attributes."""
    return enrich.enrich_requests(
        typed_feed(spark, tables_dir),
        tables.address_book(spark, tables_dir),
        tract_layer(spark, tables_dir),
    )


# -- dashboard panels -------------------------------------------------------
def _mart_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_daily_by_geo(staged_warehouse(spark, tables_dir))


def _mart_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_daily_total(staged_warehouse(spark, tables_dir))


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per neighborhood with a trailing 7-row moving average."""
    return dashboard.trend_series(_mart_by_geo(spark, tables_dir))


def cross_filtered_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend narrowed to the tracts whose code ends in '01' (a map selection)."""
    mart = _mart_by_geo(spark, tables_dir)
    ending = tables.loaded_requests(spark, tables_dir).where(F.col("tractce").endswith("01"))
    selection = [row["tractce"] for row in ending.select("tractce").distinct().collect()]  # at most one a tract
    return dashboard.cross_filtered_trend(mart, selection=selection, level="tractce")


def weekday_category_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily requests per weekday and service category."""
    return dashboard.weekday_category_mean(_mart_total(spark, tables_dir))


def weekday_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday by category matrix of standardized mean daily requests."""
    return dashboard.weekday_heatmap(_mart_total(spark, tables_dir))


def choropleth_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-tract totals numbered to match the drawable boundary features."""
    return dashboard.choropleth_data(_mart_by_geo(spark, tables_dir), tract_layer(spark, tables_dir))


def rank_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts ranked by total requests, with no cut-off."""
    return dashboard.rank_areas(_mart_by_geo(spark, tables_dir))


def resolve_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts and neighborhoods of the clicked map features 0, 1, 2 and 10."""
    return dashboard.resolve_selection(choropleth_data(spark, tables_dir), dashboard.DEFAULT_SELECTION)


def active_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract polygons that have requests (all categories)."""
    return boundaries.active_boundaries(tables.tract_shapes(spark, tables_dir), _mart_by_geo(spark, tables_dir))


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the selector and slice dimensions with their counts."""
    return dashboard.dimension_values(_mart_by_geo(spark, tables_dir))


def catalog_new_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land raw records in a catalog table that gains columns with the API; since when each field is delivered."""
    feed = tables.request_feed(spark, tables_dir)
    name, root = f"raw_requests_{uuid.uuid4().hex[:8]}", new_work_dir(spark, "raw-requests")
    bounds = feed.agg(F.min("pull_id"), *(F.percentile_approx("pull_id", q) for q in (0.25, 0.5, 0.75)), F.max("pull_id")).first()
    before = None
    for last in sorted({b for b in bounds if b is not None}):
        part = feed.where(F.col("pull_id") <= last)
        fields.land_records(spark, name, root, part if before is None else part.where(F.col("pull_id") > before), f"to-{last}")
        before = last
    return fields.field_history(spark.table(name) if before is not None else feed)


# -- service reports ----------------------------------------------------------
def response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and third-quartile hours to close per month, neighborhood and service category."""
    return reports.response_times(tables.loaded_requests(spark, tables_dir))


def open_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests opened, closed and still open per day and neighborhood."""
    checkpoint_root(spark)
    return reports.open_backlog(tables.loaded_requests(spark, tables_dir))


def volume_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests per neighborhood against the same weekday in earlier weeks; surges go to a notice table."""
    checkpoint_root(spark)
    levels = reports.volume_levels(_mart_by_geo(spark, tables_dir)).checkpoint(eager=True)
    notices = LandedTable(spark, new_work_dir(spark, "surge-notices"), levels.schema)
    notices.land(levels.where(F.col("score") >= reports.SURGE_SCORE), "surges")
    return levels


def reconcile_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that the warehouse lacks, holds outdated, or that the feed doesn't know."""
    return reports.reconcile(typed_feed(spark, tables_dir), tables.loaded_requests(spark, tables_dir))


# -- landing: lake, warehouse, current state ----------------------------------
def _landing_inputs(spark: SparkSession, tables_dir: str):
    return (
        tables.request_feed(spark, tables_dir),
        tables.address_book(spark, tables_dir),
        tract_layer(spark, tables_dir),
    )


def build_lake(spark: SparkSession, tables_dir: str, upto_pull=None, start=None, table_name=None):
    """Land the whole feed into a fresh lake; returns the lake."""
    feed, gazetteer, layer = _landing_inputs(spark, tables_dir)
    lake = ingest.RequestLake(spark, new_work_dir(spark, "lake"))
    ingest.ingest_pulls(spark, lake, feed, gazetteer, layer, upto_pull=upto_pull, start=start, table_name=table_name)
    return lake


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all pulls into a fresh insert-only lake, registered as a catalog table."""
    name = f"requests_lake_{uuid.uuid4().hex[:8]}"
    lake = build_lake(spark, tables_dir, table_name=name)
    return lake.read()


BACKFILL_START = dt.datetime(2024, 1, 1)


def backfill_from_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of an empty lake with only requests made on or after 2024-01-01."""
    return build_lake(spark, tables_dir, start=BACKFILL_START).read()


def cursor_max_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake's time cursor: its latest request time as text to the second."""
    return ingest.cursor_max_time(build_lake(spark, tables_dir).read())


def count_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows (and ids) above the warehouse's highest loaded id."""
    lake_rows = build_lake(spark, tables_dir).read()
    cursor = load.id_cursor(tables.loaded_requests(spark, tables_dir))
    return load.count_pending(lake_rows, cursor)


def _warehouse_from(spark: SparkSession, tables_dir: str) -> load.Warehouse:
    return load.Warehouse(
        spark, new_work_dir(spark, "warehouse"), base_paths=[tables.table_path(tables_dir, "loaded_requests")]
    )


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append lake requests above the warehouse cursor; returns the appended rows."""
    lake_rows = build_lake(spark, tables_dir).read()
    warehouse = _warehouse_from(spark, tables_dir)
    _, appended = load.load_new_requests(spark, warehouse, lake_rows)
    return appended


def dedupe_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a copy of the warehouse by one current row per request."""
    return load.dedupe_warehouse(spark, _warehouse_from(spark, tables_dir))


def dedup_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every valid request: its latest delivered version."""
    state = load.CurrentState(spark, new_work_dir(spark, "current-state"))
    state.merge(typed_feed(spark, tables_dir), key="feed")
    return state.read()


def register_lake_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed in two steps, registering the lake once and refreshing it after each.

    Returns the row count per request month read through the table name.
    """
    feed, gazetteer, layer = _landing_inputs(spark, tables_dir)
    lake = ingest.RequestLake(spark, new_work_dir(spark, "lake"))
    middle = feed.agg(F.percentile_approx("pull_id", 0.5).alias("m")).first()["m"]
    name = f"requests_lake_{uuid.uuid4().hex[:8]}"
    ingest.ingest_pulls(spark, lake, feed, gazetteer, layer, upto_pull=middle)
    lake.publish(name)
    ingest.ingest_pulls(spark, lake, feed, gazetteer, layer)
    lake.publish(name)
    return spark.table(name).groupBy("request_month").agg(F.count(F.lit(1)).alias("row_count"))


def stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the lake into a copy of the warehouse with a stream over new lake landings.

    Returns the rows the stream appended.
    """
    from curbside.streaming.load import start_load_stream

    lake = build_lake(spark, tables_dir)
    warehouse = _warehouse_from(spark, tables_dir)
    query = start_load_stream(spark, lake, warehouse, new_work_dir(spark, "load-stream-checkpoint"))
    query.awaitTermination()
    return warehouse.read_appended()


# -- file and database round trips ------------------------------------------
def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the warehouse as headed CSV, one file per request month, and read it all back."""
    folder = new_work_dir(spark, "warehouse-csv")
    warehouse = tables.loaded_requests(spark, tables_dir)
    csv_files.write_csv(warehouse, folder, split_by=F.date_format("requested_datetime", "yyyy-MM"))
    return csv_files.read_csv(spark, folder, schemas.WAREHOUSE_SCHEMA)


JDBC_SPLIT = dt.datetime(2024, 7, 1)


def jdbc_warehouse_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the warehouse to a JDBC table in two loads and read it back by id ranges.

    The database is an in-memory Derby instance inside this process, so the
    round trip needs no server (and only works where executors share the
    driver's process, as in local mode).
    """
    url = f"jdbc:derby:memory:warehouse_{uuid.uuid4().hex[:12]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    warehouse = tables.loaded_requests(spark, tables_dir)
    early = F.col("requested_datetime") < wall_clock(JDBC_SPLIT)
    jdbc.append_rows(warehouse.where(early), url, "WAREHOUSE", props)
    jdbc.append_rows(warehouse.where(~F.coalesce(early, F.lit(False))), url, "WAREHOUSE", props)
    return jdbc.read_parallel(spark, url, "WAREHOUSE", schemas.WAREHOUSE_SCHEMA, properties=props)


def sync_warehouse_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a database with the current warehouse, merge the feed's current versions into it, and read it back.

    The database is an in-memory one, as in ``jdbc_warehouse_roundtrip``.
    """
    url = f"jdbc:derby:memory:sync_{uuid.uuid4().hex[:12]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    held = dedup.latest_warehouse_version(tables.loaded_requests(spark, tables_dir))
    jdbc.append_rows(held.withColumn("change", F.lit("kept")), url, "WAREHOUSE", props)
    checkpoint_root(spark)
    current = enrich.enrich_requests(
        dedup.latest_delivered_version(typed_feed(spark, tables_dir)), tables.address_book(spark, tables_dir), tract_layer(spark, tables_dir)
    )
    once = dedup.latest_by_update(current.select(*schemas.WAREHOUSE_COLUMNS))  # overlapping tracts give several rows
    jdbc.merge_rows(once, url, "WAREHOUSE", "service_request_id", "updated_datetime", properties=props)
    schema = T.StructType([*schemas.WAREHOUSE_SCHEMA.fields, T.StructField("change", T.StringType())])
    return jdbc.read_parallel(spark, url, "WAREHOUSE", schema, properties=props)


# -- forecasting ------------------------------------------------------------
def forecast_daily_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """28-day forecast of daily requests per service category (trend plus weekday effect)."""
    return forecast.forecast(_mart_total(spark, tables_dir))


def forecast_holdout_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast and flat-baseline errors on the last 28 days, added to a history table; returns this run's."""
    errors = forecast.holdout_error(_mart_total(spark, tables_dir))
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    dated = errors.withColumn("run_at", wall_clock(run_at))
    history = LandedTable(spark, f"{checkpoint_root(spark)}/curbside/forecast-error-history", dated.schema)
    history.land(dated, run_at.isoformat())
    return history.read().where(F.col("run_at") == wall_clock(run_at)).drop("run_at")
