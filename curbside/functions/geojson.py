"""GeoJSON geometry text to a normalized multipolygon column, and back.

Parsing runs as JVM-side JSON functions: the geometry object is read as
``(type, coordinates text)`` and the coordinates are parsed a second time
with the nested array type its geometry type implies.  A Polygon becomes a
multipolygon of one part.  Anything unparseable, of another type, or with a
position lacking two numbers gives NULL, never an error.

A multipolygon is ``array<array<array<array<double>>>>``: parts, rings,
positions, and ``[longitude, latitude]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSITION = T.ArrayType(T.DoubleType())
RING = T.ArrayType(POSITION)
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

_HEADER = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
)


def geometry_header(geom_text: Column) -> Column:
    """The geometry object's type and its raw coordinates text."""
    return F.from_json(geom_text, _HEADER)


def _positions_valid(multi: Column) -> Column:
    """True when every part, ring and position is present and positions hold two numbers."""
    return F.forall(
        multi,
        lambda part: part.isNotNull()
        & F.forall(
            part,
            lambda ring: ring.isNotNull()
            & F.forall(
                ring,
                lambda p: p.isNotNull()
                & (F.size(p) >= 2)
                & p[0].isNotNull()
                & p[1].isNotNull(),
            ),
        ),
    )


def parse_multipolygon(geom_type: Column, coords_text: Column) -> Column:
    """Coordinates of a Polygon or MultiPolygon as a multipolygon; NULL when invalid."""
    multi = (
        F.when(geom_type == "MultiPolygon", F.from_json(coords_text, MULTIPOLYGON))
        .when(geom_type == "Polygon", F.array(F.from_json(coords_text, POLYGON)))
    )
    return F.when(multi.isNotNull() & F.forall(multi, lambda part: part.isNotNull()) & _positions_valid(multi), multi)


def positions(multi: Column) -> Column:
    """All positions of all rings of all parts, closing repeats included."""
    return F.flatten(F.flatten(multi))


def feature_json(
    feature_id: Column, coordinates: Column, properties: Column
) -> Column:
    """One GeoJSON Feature object as text, NULL properties written as JSON null."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        feature_id.alias("id"),
        F.struct(F.lit("MultiPolygon").alias("type"), coordinates.alias("coordinates")).alias("geometry"),
        properties.alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})
