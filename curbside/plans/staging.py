"""The staging view: warehouse rows with calendar fields and categories.

Staging is a single projection (no filter, no de-duplication), so Catalyst
folds it into whatever reads it and prunes the warehouse scan to the columns
the consumer needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions import calendar as cal
from curbside.functions import categories as cat

STAGED_COLUMNS = [
    "service_request_id",
    "requested_datetime",
    "updated_datetime",
    "requested_date",
    "day_of_week",
    "week_end_date",
    "month_end_date",
    "service_categories",
    "agency_categories",
    "status_description",
    "status_notes",
    "agency_responsible",
    "service_name",
    "service_subtype",
    "service_details",
    "supervisor_district",
    "neighborhoods_sffind_boundaries",
    "police_district",
    "source",
    "tractce",
    "name",
    "neighborhoods_analysis_boundaries",
    "lat",
    "long",
]


def with_staging_columns(requests: DataFrame) -> DataFrame:
    """Add request date, weekday name, week end, month end and the two categories."""
    day = cal.request_date(F.col("requested_datetime"))
    return requests.withColumns(
        {
            "requested_date": day,
            "day_of_week": cal.day_name(day),
            "week_end_date": cal.week_end_date(day),
            "month_end_date": cal.month_end_date(day),
            "service_categories": cat.service_category(F.col("service_name")),
            "agency_categories": cat.agency_category(F.col("agency_responsible")),
        }
    )


def stage_requests(warehouse: DataFrame) -> DataFrame:
    """The staging view: warehouse columns with dates and categories."""
    return with_staging_columns(warehouse).select(*STAGED_COLUMNS)


# Reference SQL (DuckDB) for the staging view over a `loaded_requests` view:
# weekday names, Monday-based weeks and exact, case-sensitive category lists.
_STAGED_TEMPLATE = """
SELECT
    service_request_id,
    requested_datetime,
    updated_datetime,
    CAST(requested_datetime AS DATE) AS requested_date,
    dayname(CAST(requested_datetime AS DATE)) AS day_of_week,
    CAST(date_trunc('week', CAST(requested_datetime AS DATE)) + INTERVAL 6 DAY AS DATE) AS week_end_date,
    last_day(CAST(requested_datetime AS DATE)) AS month_end_date,
    CASE
        WHEN service_name IN ('Catch Basin Maintenance', 'Sewer Issues', 'Tree Maintenance', 'Street Defects',
            'Street and Sidewalk Cleaning', 'General Request - PUC', 'Sidewalk or Curb',
            'Blocked Street or SideWalk', 'Damaged Property') THEN 'weather_related'
        WHEN service_name IN ('General Request - HUMAN SERVICES AGENCY', 'General Request - HUMAN RESOURCES',
            'General Request - AGING ADULT SERVICES', 'General Request - MEDICAL EXAMINER',
            'General Request - DPH', 'Child Request') THEN 'health_related'
        WHEN service_name IN ('Encampments', 'Homeless Concerns', 'Abandoned Vehicle') THEN 'homeless_related'
        ELSE 'other'
    END AS service_categories,
    CASE
        WHEN starts_with(agency_responsible, 'DPW') THEN 'dpw'
        WHEN starts_with(agency_responsible, 'Recology') THEN 'recology'
        WHEN starts_with(agency_responsible, 'DPT') THEN 'dpt'
        WHEN starts_with(agency_responsible, 'SFMTA') THEN 'sfmta'
        WHEN starts_with(agency_responsible, 'RPD') THEN 'rpd'
        WHEN starts_with(agency_responsible, 'PUC') THEN 'sfpuc'
        WHEN starts_with(agency_responsible, 'DPH') THEN 'dph'
        WHEN starts_with(agency_responsible, 'DBI') THEN 'dbi'
        ELSE 'other'
    END AS agency_categories,
    status_description, status_notes, agency_responsible, service_name, service_subtype, service_details,
    supervisor_district, neighborhoods_sffind_boundaries, police_district, source,
    tractce, name, neighborhoods_analysis_boundaries, lat, long
FROM {source}
"""


def staged_sql(source: str) -> str:
    """The staging view's reference SQL over any relation with the warehouse columns."""
    return _STAGED_TEMPLATE.format(source=source)


STAGED_REQUESTS_SQL = staged_sql("loaded_requests")
