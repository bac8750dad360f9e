"""Declared schemas at every boundary of the request data flow.

Raw API records are text; typing happens once, in operators.clean.  The
warehouse keeps a fixed 24-column contract; the lake adds the pull columns
and the month partition column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The text fields of a raw request record, in the order the API delivers them.
FEED_TEXT_FIELDS = [
    "service_request_id",
    "requested_datetime",
    "closed_date",
    "updated_datetime",
    "status_description",
    "status_notes",
    "agency_responsible",
    "service_name",
    "service_subtype",
    "service_details",
    "address",
    "street",
    "supervisor_district",
    "neighborhoods_sffind_boundaries",
    "police_district",
    "point",
    "source",
    "bos_2012",
    "media_url",
    "lat",
    "long",
]

# Source-computed region codes; the API marks them with '@' in their names.
REGION_CODE_FIELDS = ["computed_region_ward_2022", "computed_region_zone_grid"]

# Columns describing which pull and page delivered a record.
PULL_FIELDS = [
    T.StructField("pull_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
]
PULL_COLUMNS = [f.name for f in PULL_FIELDS]

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_TEXT_FIELDS + REGION_CODE_FIELDS]
    + PULL_FIELDS
)

_TYPED_OVERRIDES = {
    "service_request_id": T.LongType(),
    "requested_datetime": T.TimestampNTZType(),
    "updated_datetime": T.TimestampNTZType(),
    "lat": T.DoubleType(),
    "long": T.DoubleType(),
}

# A typed request record: five fields cast, region codes dropped, pull columns kept.
TYPED_SCHEMA = T.StructType(
    [T.StructField(c, _TYPED_OVERRIDES.get(c, T.StringType())) for c in FEED_TEXT_FIELDS]
    + PULL_FIELDS
)
TYPED_COLUMNS = TYPED_SCHEMA.fieldNames()

TRACT_ATTRIBUTES = ["tractce", "name", "neighborhoods_analysis_boundaries"]

ENRICHED_SCHEMA = T.StructType(
    TYPED_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in TRACT_ATTRIBUTES]
)
ENRICHED_COLUMNS = ENRICHED_SCHEMA.fieldNames()

LAKE_PARTITION = "request_month"
LAKE_SCHEMA = T.StructType(
    ENRICHED_SCHEMA.fields + [T.StructField(LAKE_PARTITION, T.DateType())]
)
LAKE_COLUMNS = LAKE_SCHEMA.fieldNames()

# The warehouse table: typed text fields without the pull columns, plus tract attributes.
WAREHOUSE_SCHEMA = T.StructType(
    [T.StructField(c, _TYPED_OVERRIDES.get(c, T.StringType())) for c in FEED_TEXT_FIELDS]
    + [T.StructField(c, T.StringType()) for c in TRACT_ATTRIBUTES]
)
WAREHOUSE_COLUMNS = WAREHOUSE_SCHEMA.fieldNames()

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("service_request_id", T.StringType()),
        T.StructField("requested_datetime", T.StringType()),
        T.StructField("updated_datetime", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("long", T.StringType()),
    ]
    + PULL_FIELDS
    + [T.StructField("reason", T.StringType())]
)
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.fieldNames()

TRACT_SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("tractce", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("neighborhoods_analysis_boundaries", T.StringType()),
        T.StructField("geoid", T.StringType()),
        T.StructField("the_geom", T.StringType()),
        T.StructField("land_area_sqm", T.DoubleType()),
        T.StructField("layer_version", T.StringType()),
    ]
)

GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("street", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

NEIGHBORHOOD = "neighborhoods_analysis_boundaries"
