import json

import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.operators import spatial
from curbside.sources import tables

# Hand-built layer: A is a 10x10 square with a 2x2 hole; B is a concave "U";
# C has two parts; D overlaps A's eastern strip.
SQUARE_WITH_HOLE = {
    "type": "Polygon",
    "coordinates": [
        [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]],
        [[4, 4], [6, 4], [6, 6], [4, 6], [4, 4]],
    ],
}
U_SHAPE = {
    "type": "Polygon",
    "coordinates": [[[20, 0], [30, 0], [30, 10], [27, 10], [27, 3], [23, 3], [23, 10], [20, 10], [20, 0]]],
}
TWO_PARTS = {
    "type": "MultiPolygon",
    "coordinates": [
        [[[40, 0], [42, 0], [42, 2], [40, 2], [40, 0]]],
        [[[44, 0], [46, 0], [46, 2], [44, 2], [44, 0]]],
    ],
}
OVERLAP = {"type": "Polygon", "coordinates": [[[8, 0], [12, 0], [12, 10], [8, 10], [8, 0]]]}


def _layer(spark):
    rows = [
        ("A", json.dumps(SQUARE_WITH_HOLE)),
        ("B", json.dumps(U_SHAPE)),
        ("C", json.dumps(TWO_PARTS)),
        ("D", json.dumps(OVERLAP)),
        ("E", '{"type": "MultiPolygon", "coordinates": [[[[1, 1], [2, 2'),
        ("F", None),
        ("G", '{"type": "Point", "coordinates": [1, 1]}'),
        ("H", '{"type": "Polygon", "coordinates": [[[1], [2, 2], [3, 3], [1, 1]]]}'),
    ]
    shapes = spark.createDataFrame(rows, "tractce string, the_geom string")
    return spatial.parse_layer(shapes)


def test_parse_layer_normalizes_and_rejects(spark):
    got = {r.tractce: r for r in _layer(spark).collect()}
    assert got["A"].geom_type == "Polygon" and got["A"].parts == 1 and got["A"].vertices == 10
    assert got["C"].geom_type == "MultiPolygon" and got["C"].parts == 2 and got["C"].vertices == 10
    assert (got["B"].min_long, got["B"].min_lat, got["B"].max_long, got["B"].max_lat) == (20, 0, 30, 10)
    for bad in "EFGH":
        assert got[bad].coordinates is None and got[bad].geom_type is None and got[bad].parts is None


@pytest.mark.parametrize("max_broadcast_edges", [spatial.MAX_BROADCAST_EDGES, 0])
def test_point_in_polygon_cases(spark, max_broadcast_edges):
    points = spark.createDataFrame(
        [
            (1, 1.0, 1.0),  # inside A
            (2, 10.0, 5.0),  # on A's edge, inside D: D only
            (3, 0.0, 0.0),  # A's vertex
            (4, 5.0, 5.0),  # in A's hole
            (5, 25.0, 8.0),  # in B's notch
            (6, 25.0, 1.0),  # inside B
            (7, 45.0, 1.0),  # C's second part
            (8, 9.0, 5.0),  # A and D overlap
            (9, None, 1.0),  # no location
            (10, 100.0, 100.0),  # outside everything
            (11, 4.0, 5.0),  # on the hole's edge
        ],
        "id long, long double, lat double",
    )
    out = spatial.assign_polygons(points, _layer(spark), ["tractce"], cell_size=3.0, max_broadcast_edges=max_broadcast_edges)
    got = sorted((r.id, r.tractce) for r in out.collect())
    assert got == sorted(
        [
            (1, "A"),
            (2, "D"),
            (3, None),
            (4, None),
            (5, None),
            (6, "B"),
            (7, "C"),
            (8, "A"),
            (8, "D"),
            (9, None),
            (10, None),
            (11, None),
        ]
    )


def _brute_within(px, py, multi):
    """Independent check: winding-free parity per ring with an explicit boundary test."""

    def on_segment(a, b):
        cross = (b[0] - a[0]) * (py - a[1]) - (b[1] - a[1]) * (px - a[0])
        return cross == 0 and min(a[0], b[0]) <= px <= max(a[0], b[0]) and min(a[1], b[1]) <= py <= max(a[1], b[1])

    def inside(ring):
        hits = 0
        for a, b in zip(ring, ring[1:] + ring[:1]):
            if (a[1] > py) != (b[1] > py):
                x_cross = a[0] + (py - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                if px < x_cross:
                    hits += 1
        return hits % 2 == 1

    for part in multi:
        for ring in part:
            for a, b in zip(ring, ring[1:] + ring[:1]):
                if on_segment(a, b):
                    return False
    return any(inside(part[0]) and not any(inside(h) for h in part[1:]) for part in multi)


def test_spatial_join_matches_brute_force(spark, mid_dir):
    layer = spatial.parse_layer(tables.tract_shapes(spark, mid_dir)).where(F.col("coordinates").isNotNull())
    polys = [(r.tractce, r.coordinates) for r in layer.select("tractce", "coordinates").collect()]
    got = jobs.spatial_join_within(spark, mid_dir)
    pts = {
        (r.service_request_id, r.lat, r.long)
        for r in tables.loaded_requests(spark, mid_dir).select("service_request_id", "lat", "long").collect()
    }
    expected = set()
    for rid, lat, lon in pts:
        if lat is None or lon is None:
            continue
        for code, multi in polys:
            if _brute_within(lon, lat, multi):
                expected.add((rid, lat, lon, code))
    actual = {(r.service_request_id, r.lat, r.long, r.tractce) for r in got.collect() if r.tractce is not None}
    assert actual == expected
    # every input row appears at least once
    assert got.select("service_request_id").distinct().count() == len({p[0] for p in pts})
