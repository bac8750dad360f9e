"""Enrichment of typed request rows: coordinate repair and tract assignment.

``enrich_requests`` is one lazy plan: repair near-zero coordinates from the
gazetteer (broadcast join), then left-join each point to every tract
polygon containing it (grid-cell join with the exact test in the join
condition).  Rows are never de-duplicated, so a repeated input row gives
repeated output rows, and a point in two overlapping tracts gives two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbside import schemas
from curbside.operators import geocode, spatial
from curbside.operators.clean import TYPED_FEED_SQL
from curbside.plans.boundaries import LAYER_EDGES_SQL, LOAD_TRACT_BOUNDARIES_SQL

ENRICH_ATTRIBUTES = list(schemas.TRACT_ATTRIBUTES)


def load_tract_layer(shapes: DataFrame) -> DataFrame:
    """Parse the tract layer once and keep it as a checkpointed table for every join."""
    return spatial.parse_layer(shapes).checkpoint(eager=True)


class Enricher:
    """Gazetteer and tract index prepared once (size checks included) for many batches."""

    def __init__(self, gazetteer: DataFrame, layer: DataFrame, cell_size: float = spatial.DEFAULT_CELL_SIZE):
        self.gazetteer = gazetteer
        self.gazetteer_broadcast = geocode.gazetteer_fits_broadcast(gazetteer)
        self.tracts = spatial.PolygonIndex(layer, ENRICH_ATTRIBUTES, cell_size)

    def enrich(self, typed: DataFrame) -> DataFrame:
        """Typed rows with repaired coordinates and the tract attributes of every containing tract."""
        repaired = geocode.repair_coordinates(typed, self.gazetteer, self.gazetteer_broadcast)
        located = self.tracts.assign(repaired, lon_col="long", lat_col="lat")
        return located.select(*[c for c in typed.columns if c not in ENRICH_ATTRIBUTES], *ENRICH_ATTRIBUTES)


def enrich_requests(
    typed: DataFrame,
    gazetteer: DataFrame,
    layer: DataFrame,
    cell_size: float = spatial.DEFAULT_CELL_SIZE,
) -> DataFrame:
    """Typed rows with repaired coordinates and the tract attributes of every containing tract."""
    return Enricher(gazetteer, layer, cell_size).enrich(typed)


def points_in_tracts_sql(points_sql: str, keep: str, attributes: list[str]) -> str:
    """Reference SQL (DuckDB): left join of points (rid, px, py, ...) to every containing tract.

    A relational restatement of the rule, independent of the grid index:
    each (point, tract) pair whose box strictly contains the point is tested
    against all of the tract's edges; ring parity decides containment, holes
    exclude, and an edge through the point excludes.  ``keep`` lists the
    point columns to return.
    """
    attrs = ", ".join(f"s.{a}" for a in attributes)
    return f"""
WITH pts AS ({points_sql}),
layer AS ({LOAD_TRACT_BOUNDARIES_SQL}),
edges AS ({LAYER_EDGES_SQL}),
cand AS (
    SELECT p.rid, p.px, p.py, l.tractce
    FROM pts p JOIN layer l
      ON l.coordinates IS NOT NULL AND p.px > l.min_long AND p.px < l.max_long
     AND p.py > l.min_lat AND p.py < l.max_lat
),
per_ring AS (
    SELECT c.rid, c.tractce, e.part, e.ring,
        SUM(CASE WHEN (e.ay > c.py) <> (e.by > c.py)
                  AND (((e.bx - e.ax) * (c.py - e.ay) - (e.by - e.ay) * (c.px - e.ax)) > 0) = (e.by > e.ay)
                 THEN 1 ELSE 0 END) % 2 = 1 AS odd,
        BOOL_OR((e.bx - e.ax) * (c.py - e.ay) - (e.by - e.ay) * (c.px - e.ax) = 0
                AND c.px BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                AND c.py BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)) AS touches
    FROM cand c JOIN edges e ON e.tractce = c.tractce
    GROUP BY c.rid, c.tractce, e.part, e.ring
),
per_part AS (
    SELECT rid, tractce, part,
        BOOL_OR(ring = 1 AND odd) AS in_outer, BOOL_OR(ring > 1 AND odd) AS in_hole, BOOL_OR(touches) AS touches
    FROM per_ring GROUP BY rid, tractce, part
),
hits AS (
    SELECT rid, tractce FROM per_part GROUP BY rid, tractce
    HAVING BOOL_OR(in_outer AND NOT in_hole) AND NOT BOOL_OR(touches)
)
SELECT {keep}, {attrs}
FROM pts p
LEFT JOIN hits h ON h.rid = p.rid
LEFT JOIN tract_shapes s ON s.tractce = h.tractce
"""


SPATIAL_JOIN_WITHIN_SQL = points_in_tracts_sql(
    "SELECT row_number() OVER () AS rid, service_request_id, lat, long, long AS px, lat AS py FROM loaded_requests",
    "p.service_request_id, p.lat, p.long",
    spatial.LAYER_ATTRIBUTES,
)

def repaired_sql(typed_sql: str) -> str:
    """Typed rows (reference SQL) with gazetteer coordinates for candidates, numbered, as points."""
    return f"""
SELECT n.* REPLACE (
        CASE WHEN a.address IS NOT NULL THEN a.lat ELSE n.lat END AS lat,
        CASE WHEN a.address IS NOT NULL THEN a.long ELSE n.long END AS long),
    CASE WHEN a.address IS NOT NULL THEN a.long ELSE n.long END AS px,
    CASE WHEN a.address IS NOT NULL THEN a.lat ELSE n.lat END AS py
FROM (SELECT row_number() OVER () AS rid, * FROM ({typed_sql})) n
LEFT JOIN address_book a
  ON n.address = a.address AND n.lat IS NOT NULL AND abs(n.lat) < 1
 AND NOT contains(lower(n.address), 'intersection') AND NOT contains(lower(n.address), 'specific address')
"""


def enrich_sql(typed_sql: str) -> str:
    """Reference SQL of enrichment over any typed-row relation."""
    return points_in_tracts_sql(
        repaired_sql(typed_sql),
        ", ".join(f"p.{c}" for c in schemas.TYPED_COLUMNS),
        ENRICH_ATTRIBUTES,
    )


ENRICH_REQUESTS_SQL = enrich_sql(TYPED_FEED_SQL)
