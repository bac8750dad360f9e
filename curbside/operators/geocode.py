"""Repair of near-zero coordinates from a gazetteer.

Rows whose latitude is near zero and whose address names a specific place
(not an intersection, not "no specific address") are geocoding candidates.
A candidate whose exact address text is in the gazetteer takes the
gazetteer's latitude and longitude; every other row keeps its coordinates,
even a zero.  The lookup is an equi-join on the address text, planned as a
broadcast join when the gazetteer's row count is under a checked bound and
otherwise as a shuffle join restricted to candidate rows, so the bulk of
the rows never moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators.clean import TYPED_FEED_SQL

# Gazetteer rows are (address, lat, long); this bound keeps the broadcast near 100 MB.
MAX_BROADCAST_ADDRESSES = 2_000_000


def is_candidate(lat: Column, address: Column) -> Column:
    lowered = F.lower(address)
    return (
        lat.isNotNull()
        & (F.abs(lat) < 1)
        & address.isNotNull()
        & ~lowered.contains("intersection")
        & ~lowered.contains("specific address")
    )


def _gazetteer_side(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.select(
        F.col("address").alias("_g_address"),
        F.col("lat").alias("_g_lat"),
        F.col("long").alias("_g_long"),
    )


def gazetteer_fits_broadcast(gazetteer: DataFrame, max_rows: int = MAX_BROADCAST_ADDRESSES) -> bool:
    return gazetteer.count() <= max_rows


def _sized(gazetteer_side: DataFrame, broadcast_ok: bool) -> DataFrame:
    return F.broadcast(gazetteer_side) if broadcast_ok else gazetteer_side


def geocode_candidates(typed: DataFrame, gazetteer: DataFrame, broadcast_ok: bool | None = None) -> DataFrame:
    """Distinct candidate addresses with their distinct request count and gazetteer presence.

    The count is a two-phase distinct aggregation, so an address shared by a
    large share of the rows is pre-aggregated before it is shuffled.
    """
    if broadcast_ok is None:
        broadcast_ok = gazetteer_fits_broadcast(gazetteer)
    cands = typed.where(is_candidate(F.col("lat"), F.col("address")))
    per_address = cands.groupBy("address").agg(
        F.countDistinct("service_request_id").alias("n_requests")
    )
    known = _sized(
        gazetteer.select(F.col("address").alias("_g_address")).distinct().withColumn("_known", F.lit(True)),
        broadcast_ok,
    )
    joined = per_address.join(known, per_address["address"] == known["_g_address"], "left")
    return joined.select(
        "address",
        F.col("n_requests").cast("bigint").alias("n_requests"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_gazetteer"),
    )


def geocode_lookup(typed: DataFrame, gazetteer: DataFrame, broadcast_ok: bool | None = None) -> DataFrame:
    """One row per distinct (request id, candidate address) found in the gazetteer."""
    if broadcast_ok is None:
        broadcast_ok = gazetteer_fits_broadcast(gazetteer)
    cands = typed.where(is_candidate(F.col("lat"), F.col("address"))).select(
        "service_request_id", "address"
    ).distinct()
    g = _sized(_gazetteer_side(gazetteer), broadcast_ok)
    found = cands.join(g, cands["address"] == g["_g_address"], "inner")
    return found.select(
        "service_request_id",
        "address",
        F.col("_g_lat").alias("lat"),
        F.col("_g_long").alias("long"),
    )


def repair_coordinates(typed: DataFrame, gazetteer: DataFrame, broadcast_ok: bool | None = None) -> DataFrame:
    """Candidates found in the gazetteer take its lat and long; other rows are unchanged."""
    if broadcast_ok is None:
        broadcast_ok = gazetteer_fits_broadcast(gazetteer)
    cols = typed.columns
    g = _gazetteer_side(gazetteer)
    candidate = is_candidate(F.col("lat"), F.col("address"))
    repaired_lat = F.when(F.col("_g_address").isNotNull(), F.col("_g_lat")).otherwise(F.col("lat"))
    repaired_long = F.when(F.col("_g_address").isNotNull(), F.col("_g_long")).otherwise(F.col("long"))
    out_cols = [
        repaired_lat.alias("lat") if c == "lat" else repaired_long.alias("long") if c == "long" else F.col(c)
        for c in cols
    ]
    if broadcast_ok:
        joined = typed.join(F.broadcast(g), candidate & (F.col("address") == F.col("_g_address")), "left")
        return joined.select(*out_cols)
    # Large gazetteer: shuffle only the candidate rows; the rest pass through untouched.
    flagged = typed.withColumn("_cand", candidate)
    cands = flagged.where(F.col("_cand")).drop("_cand")
    rest = flagged.where(~F.col("_cand")).drop("_cand")
    joined = cands.join(g, F.col("address") == F.col("_g_address"), "left").select(*out_cols)
    return joined.unionByName(rest.select(*cols))


# Reference SQL (DuckDB) over `request_feed` and `address_book` views.
_CANDIDATE_ROWS_SQL = f"""
SELECT * FROM ({TYPED_FEED_SQL})
WHERE lat IS NOT NULL AND abs(lat) < 1 AND address IS NOT NULL
  AND NOT contains(lower(address), 'intersection') AND NOT contains(lower(address), 'specific address')
"""

GEOCODE_CANDIDATES_SQL = f"""
SELECT address, CAST(COUNT(DISTINCT service_request_id) AS BIGINT) AS n_requests,
    address IN (SELECT address FROM address_book) AS in_gazetteer
FROM ({_CANDIDATE_ROWS_SQL}) GROUP BY address
"""

GEOCODE_LOOKUP_SQL = f"""
SELECT DISTINCT c.service_request_id, c.address, a.lat, a.long
FROM ({_CANDIDATE_ROWS_SQL}) c JOIN address_book a ON c.address = a.address
"""
