"""Typing and validation of raw request records.

A raw batch is split in one pass into typed rows and quarantined rows.  The
split never aborts: a row with a malformed id, timestamp or coordinate goes
to quarantine with the first failing check, and the rest of the batch is
typed.  Together the two outputs are exactly the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside import schemas
from curbside.functions import validation as V

REASON = "reason"


def drop_columns_like(df: DataFrame, marker: str = "@") -> DataFrame:
    """Drop every column whose name contains the marker (source-computed fields)."""
    return df.drop(*[c for c in df.columns if marker in c])


def drop_region_codes(df: DataFrame) -> DataFrame:
    """Drop the source-computed region fields, by their '@' marker or their known names."""
    df = drop_columns_like(df, "@")
    return df.drop(*[c for c in schemas.REGION_CODE_FIELDS if c in df.columns])


def with_failure_reason(raw: DataFrame) -> DataFrame:
    """Add the first failing check of each row (NULL when the row types cleanly)."""
    return raw.withColumn(
        REASON,
        V.first_failure(
            F.col("service_request_id"),
            F.col("requested_datetime"),
            F.col("updated_datetime"),
            F.col("lat"),
            F.col("long"),
        ),
    )


def type_columns(df: DataFrame) -> DataFrame:
    """Cast id, the two timestamps and the coordinates; other columns pass unchanged."""
    return df.withColumns(
        {
            "service_request_id": V.typed_id(F.col("service_request_id")),
            "requested_datetime": V.typed_timestamp(F.col("requested_datetime")),
            "updated_datetime": V.typed_timestamp(F.col("updated_datetime")),
            "lat": V.typed_coordinate(F.col("lat")),
            "long": V.typed_coordinate(F.col("long")),
        }
    )


def cast_request_types(raw: DataFrame) -> DataFrame:
    """Typed rows of a raw batch: rows failing a check are left out (see quarantine)."""
    checked = with_failure_reason(raw).where(F.col(REASON).isNull())
    typed = type_columns(checked)
    return typed.select(*schemas.TYPED_COLUMNS)


def quarantine_bad_records(raw: DataFrame) -> DataFrame:
    """Rows failing a check, with their raw text, pull columns and first failing check."""
    checked = with_failure_reason(raw).where(F.col(REASON).isNotNull())
    return checked.select(*schemas.QUARANTINE_COLUMNS)


REASONS = ("missing_id", "bad_id", "bad_requested_datetime", "bad_updated_datetime", "bad_lat", "bad_long")


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """One row per pull and reason: rows delivered by the pull, rows rejected for the reason, and their share."""
    failed = [F.count(F.when(F.col(REASON) == name, 1)).alias(name) for name in REASONS]
    pulls = with_failure_reason(raw).groupBy("pull_id").agg(
        F.min("fetched_at").alias("first_fetched_at"), F.count(F.lit(1)).alias("delivered_rows"), *failed
    )
    reasons = F.array(*(F.struct(F.lit(n).alias("reason"), F.col(n).alias("rejected_rows")) for n in REASONS))
    return pulls.withColumn("r", F.explode(reasons)).select(
        "pull_id", "r.reason", "first_fetched_at", "delivered_rows", "r.rejected_rows",
        (F.col("r.rejected_rows") / F.col("delivered_rows")).alias("rejected_share"),
    )


# Reference SQL (DuckDB) over a `request_feed` view: the first failing check per row.
_CHECKED_FEED_SQL = r"""
SELECT *,
    CASE
        WHEN service_request_id IS NULL THEN 'missing_id'
        WHEN NOT regexp_full_match(trim(service_request_id), '[0-9]+')
            OR TRY_CAST(trim(service_request_id) AS BIGINT) IS NULL THEN 'bad_id'
        WHEN requested_datetime IS NOT NULL
            AND (NOT regexp_full_match(requested_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?')
                 OR TRY_CAST(requested_datetime AS TIMESTAMP) IS NULL) THEN 'bad_requested_datetime'
        WHEN updated_datetime IS NOT NULL
            AND (NOT regexp_full_match(updated_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?')
                 OR TRY_CAST(updated_datetime AS TIMESTAMP) IS NULL) THEN 'bad_updated_datetime'
        WHEN lat IS NOT NULL AND lower(trim(lat)) NOT IN ('nan', '+nan', '-nan')
            AND (NOT regexp_full_match(trim(lat), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 OR TRY_CAST(trim(lat) AS DOUBLE) IS NULL) THEN 'bad_lat'
        WHEN long IS NOT NULL AND lower(trim(long)) NOT IN ('nan', '+nan', '-nan')
            AND (NOT regexp_full_match(trim(long), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 OR TRY_CAST(trim(long) AS DOUBLE) IS NULL) THEN 'bad_long'
    END AS reason
FROM request_feed
"""

TYPED_FEED_SQL = f"""
SELECT
    CAST(trim(service_request_id) AS BIGINT) AS service_request_id,
    CAST(requested_datetime AS TIMESTAMP) AS requested_datetime,
    closed_date,
    CAST(updated_datetime AS TIMESTAMP) AS updated_datetime,
    status_description, status_notes, agency_responsible, service_name, service_subtype, service_details,
    address, street, supervisor_district, neighborhoods_sffind_boundaries, police_district, point, source,
    bos_2012, media_url,
    CASE WHEN lower(trim(lat)) IN ('nan', '+nan', '-nan') THEN NULL ELSE CAST(trim(lat) AS DOUBLE) END AS lat,
    CASE WHEN lower(trim(long)) IN ('nan', '+nan', '-nan') THEN NULL ELSE CAST(trim(long) AS DOUBLE) END AS long,
    pull_id, page_no, fetched_at
FROM ({_CHECKED_FEED_SQL}) WHERE reason IS NULL
"""

QUARANTINED_FEED_SQL = f"""
SELECT service_request_id, requested_datetime, updated_datetime, lat, long, pull_id, page_no, fetched_at, reason
FROM ({_CHECKED_FEED_SQL}) WHERE reason IS NOT NULL
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH pulls AS (
    SELECT pull_id, min(fetched_at) AS first_fetched_at, count(*) AS delivered_rows FROM request_feed GROUP BY pull_id
),
reasons AS (
    SELECT unnest(['missing_id', 'bad_id', 'bad_requested_datetime', 'bad_updated_datetime', 'bad_lat', 'bad_long']) AS reason
),
rejected AS (SELECT pull_id, reason, count(*) AS n FROM ({_CHECKED_FEED_SQL}) WHERE reason IS NOT NULL GROUP BY ALL)
SELECT pull_id, reason, first_fetched_at, delivered_rows, coalesce(n, 0) AS rejected_rows,
    coalesce(n, 0) / delivered_rows AS rejected_share
FROM pulls CROSS JOIN reasons LEFT JOIN rejected USING (pull_id, reason)
"""
