"""Point-in-polygon assignment of request locations to census tracts.

The polygon layer is parsed once into a normalized multipolygon with its
bounding box and kept as a checkpointed table.  Each polygon is exploded to
the cells of a regular longitude/latitude grid that its box covers; each
point falls in exactly one cell.  Points are then left-joined to the cell
index on the cell key, with the bounding-box test and the exact
point-in-polygon test inside the join condition, so unmatched points
survive with NULL attributes and no de-duplication is needed.

The exact test is even-odd ray casting per ring with higher-order array
functions (JVM-side, no Python): a point is within a multipolygon when it is
inside some part's outer ring and inside none of that part's holes, and lies
on no edge or vertex of any ring (boundary points are outside).  Edge tests
use cross products, never division.  Each cell of the index carries only
the edges a point in that cell can touch or cross, so a test looks at a
handful of edges rather than every ring of the polygon.

The cell index grows with the layer, not with the requests.  It is broadcast
only when its row count is below a bound checked at run time; otherwise the
join shuffles on the cell key and adaptive execution splits hot cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions import geojson

DEFAULT_CELL_SIZE = 0.0025
# Edges and rows of the cell index, about 50 bytes each: this bound keeps the broadcast near 100 MB.
MAX_BROADCAST_EDGES = 2_000_000

LAYER_ATTRIBUTES = [
    "tractce",
    "name",
    "neighborhoods_analysis_boundaries",
    "geoid",
    "land_area_sqm",
    "layer_version",
]


def parse_layer(shapes: DataFrame, geom_col: str = "the_geom") -> DataFrame:
    """Attributes plus geom_type, coordinates, parts, vertices and bounding box.

    One row per input row; unparseable or missing geometry gives NULL geometry
    columns.  The geometry text column itself is dropped.
    """
    header = geojson.geometry_header(F.col(geom_col))
    multi = geojson.parse_multipolygon(header["type"], header["coordinates"])
    parsed = shapes.withColumn("coordinates", multi)
    pos = geojson.positions(F.col("coordinates"))
    xs = F.transform(pos, lambda p: p[0])
    ys = F.transform(pos, lambda p: p[1])
    valid = F.col("coordinates").isNotNull()
    return parsed.withColumns(
        {
            "geom_type": F.when(valid, header["type"]),
            "parts": F.size("coordinates").cast("int"),
            "vertices": F.size(pos).cast("int"),
            "min_long": F.array_min(xs),
            "min_lat": F.array_min(ys),
            "max_long": F.array_max(xs),
            "max_lat": F.array_max(ys),
        }
    ).withColumns(
        {
            "parts": F.when(valid, F.col("parts")),
            "vertices": F.when(valid, F.col("vertices")),
        }
    ).drop(geom_col)


def polygon_edges(coordinates: str = "coordinates") -> str:
    """SQL: every edge of every ring as struct(part, ring, ax, ay, bx, by); ring 0 is a part's outer ring.

    Edge i joins position i to position (i + 1) mod n, so an unclosed ring is
    closed implicitly and a closed ring adds only a zero-length edge.
    """
    return (
        f"flatten(transform({coordinates}, (part, p) -> flatten(transform(part, (ring, r) -> "
        "transform(filter(sequence(0, greatest(size(ring), 1) - 1), i -> i < size(ring)), i -> "
        "named_struct('part', p, 'ring', r, 'ax', ring[i][0], 'ay', ring[i][1], "
        "'bx', ring[(i + 1) % size(ring)][0], 'by', ring[(i + 1) % size(ring)][1]))))))"
    )


def grid_index(layer: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """One row per (polygon, grid cell its bounding box covers), with the edges that cell needs.

    A point's ray-casting test (a ray towards +x) and its boundary test only
    involve edges whose latitude range overlaps the point's and that reach
    the point's longitude or beyond, so each cell keeps just the edges that
    overlap its latitude band and extend to its left side or further right.
    Bands are widened by a tiny margin; keeping an extra edge never changes a
    result.  Invalid geometry is left out.
    """
    cs = float(cell_size)
    eps = cs * 1e-6
    valid = layer.where(F.col("coordinates").isNotNull() & F.col("min_long").isNotNull())
    with_edges = valid.withColumn("_all_edges", F.expr(polygon_edges("coordinates")))
    with_x = with_edges.withColumn(
        "_gx",
        F.explode(
            F.sequence(
                F.floor(F.col("min_long") / F.lit(cs)).cast("long"),
                F.floor(F.col("max_long") / F.lit(cs)).cast("long"),
            )
        ),
    )
    cells = with_x.withColumn(
        "_gy",
        F.explode(
            F.sequence(
                F.floor(F.col("min_lat") / F.lit(cs)).cast("long"),
                F.floor(F.col("max_lat") / F.lit(cs)).cast("long"),
            )
        ),
    )
    band = (
        f"filter(_all_edges, e -> greatest(e.ay, e.by) >= _gy * {cs!r} - {eps!r} "
        f"AND least(e.ay, e.by) <= (_gy + 1) * {cs!r} + {eps!r} "
        f"AND greatest(e.ax, e.bx) >= _gx * {cs!r} - {eps!r})"
    )
    return cells.withColumn("_edges", F.expr(band)).drop("_all_edges")


def _cross(e: str) -> str:
    return f"(({e}.bx - {e}.ax) * (_py - {e}.ay) - ({e}.by - {e}.ay) * (_px - {e}.ax))"


def _on_edge(e: str) -> str:
    return (
        f"({_cross(e)} = 0 AND _px BETWEEN least({e}.ax, {e}.bx) AND greatest({e}.ax, {e}.bx) "
        f"AND _py BETWEEN least({e}.ay, {e}.by) AND greatest({e}.ay, {e}.by))"
    )


def _crossing(e: str) -> str:
    return f"((({e}.ay > _py) <> ({e}.by > _py)) AND (({_cross(e)} > 0) = ({e}.by > {e}.ay)))"


def within_sql(edges: str = "_edges") -> str:
    """SQL predicate: point (_px, _py) strictly within the polygon whose relevant edges are ``edges``.

    Rings crossed an odd number of times by the ray contain the point; the
    point is inside when some part's outer ring (ring 0) contains it and no
    hole of that part does, and it lies on no edge.
    """
    crossed = f"filter({edges}, e -> {_crossing('e')})"
    odd = (
        f"filter(array_distinct(transform({crossed}, e -> named_struct('part', e.part, 'ring', e.ring))), "
        f"k -> size(filter({crossed}, e -> e.part = k.part AND e.ring = k.ring)) % 2 = 1)"
    )
    inside = f"exists({odd}, o -> o.ring = 0 AND NOT exists({odd}, h -> h.part = o.part AND h.ring > 0))"
    return f"(NOT exists({edges}, e -> {_on_edge('e')})) AND {inside}"


class PolygonIndex:
    """The cell index of a polygon layer, built and size-checked once, reused for many point sets."""

    def __init__(
        self,
        layer: DataFrame,
        attributes: list[str],
        cell_size: float = DEFAULT_CELL_SIZE,
        max_broadcast_edges: int = MAX_BROADCAST_EDGES,
    ):
        self.attributes = list(attributes)
        self.cell_size = float(cell_size)
        index = grid_index(layer, cell_size).select(
            "_gx",
            "_gy",
            "_edges",
            F.col("min_long").alias("_x0"),
            F.col("min_lat").alias("_y0"),
            F.col("max_long").alias("_x1"),
            F.col("max_lat").alias("_y1"),
            *[F.col(a).alias(f"_poly_{a}") for a in self.attributes],
        )
        self.index = index.checkpoint(eager=True)
        edges = self.index.agg(F.sum(F.size("_edges") + F.lit(1)).alias("n")).first()["n"] or 0
        self.broadcast = edges <= max_broadcast_edges

    def assign(self, points: DataFrame, lon_col: str = "long", lat_col: str = "lat") -> DataFrame:
        """Left join of points to every polygon containing them (see ``assign_polygons``)."""
        cs = F.lit(self.cell_size)
        base_cols = [c for c in points.columns if c not in self.attributes]
        pts = points.select(*base_cols).withColumns(
            {"_px": F.col(lon_col), "_py": F.col(lat_col)}
        ).withColumns(
            {
                "_cx": F.floor(F.col("_px") / cs).cast("long"),
                "_cy": F.floor(F.col("_py") / cs).cast("long"),
            }
        )
        cond = (
            (F.col("_cx") == F.col("_gx"))
            & (F.col("_cy") == F.col("_gy"))
            & (F.col("_px") > F.col("_x0"))
            & (F.col("_px") < F.col("_x1"))
            & (F.col("_py") > F.col("_y0"))
            & (F.col("_py") < F.col("_y1"))
            & F.expr(within_sql("_edges"))
        )
        index = F.broadcast(self.index) if self.broadcast else self.index
        joined = pts.join(index, cond, "left")
        return joined.select(*base_cols, *[F.col(f"_poly_{a}").alias(a) for a in self.attributes])


def assign_polygons(
    points: DataFrame,
    layer: DataFrame,
    attributes: list[str],
    lon_col: str = "long",
    lat_col: str = "lat",
    cell_size: float = DEFAULT_CELL_SIZE,
    max_broadcast_edges: int = MAX_BROADCAST_EDGES,
) -> DataFrame:
    """Left join of points to every polygon containing them.

    Returns the point columns (minus any named like an attribute) plus the
    polygon attributes: one row per point and containing polygon, or one row
    with NULL attributes when none contains it (or its coordinates are NULL).
    """
    index = PolygonIndex(layer, attributes, cell_size, max_broadcast_edges)
    return index.assign(points, lon_col, lat_col)

