"""Service and agency category rules used by the staging view.

Matching is exact and case-sensitive, as in the warehouse's modelling layer.
The rules are data: each list below can be replaced by a caller without
touching the expression builders.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service names per service category; any other name, NULL included, is "other".
SERVICE_CATEGORY_RULES = [
    (
        "weather_related",
        [
            "Catch Basin Maintenance",
            "Sewer Issues",
            "Tree Maintenance",
            "Street Defects",
            "Street and Sidewalk Cleaning",
            "General Request - PUC",
            "Sidewalk or Curb",
            "Blocked Street or SideWalk",
            "Damaged Property",
        ],
    ),
    (
        "health_related",
        [
            "General Request - HUMAN SERVICES AGENCY",
            "General Request - HUMAN RESOURCES",
            "General Request - AGING ADULT SERVICES",
            "General Request - MEDICAL EXAMINER",
            "General Request - DPH",
            "Child Request",
        ],
    ),
    ("homeless_related", ["Encampments", "Homeless Concerns", "Abandoned Vehicle"]),
]
OTHER = "other"

# The four service categories in display order (heatmap columns).
SERVICE_CATEGORIES = [name for name, _ in SERVICE_CATEGORY_RULES] + [OTHER]

# Agency-queue prefixes and the agency category each maps to; first match wins.
AGENCY_PREFIX_RULES = [
    ("DPW", "dpw"),
    ("Recology", "recology"),
    ("DPT", "dpt"),
    ("SFMTA", "sfmta"),
    ("RPD", "rpd"),
    ("PUC", "sfpuc"),
    ("DPH", "dph"),
    ("DBI", "dbi"),
]


def service_category(service_name: Column, rules=SERVICE_CATEGORY_RULES) -> Column:
    expr = None
    for category, names in rules:
        cond = service_name.isin(*names)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(OTHER))


def agency_category(agency: Column, rules=AGENCY_PREFIX_RULES) -> Column:
    expr = None
    for prefix, category in rules:
        cond = agency.startswith(prefix)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(OTHER))
