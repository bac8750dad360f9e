"""Dashboard panels as DataFrame functions of the marts and a few parameters.

Every panel reads a mart (already aggregated per day), so the windows and
small global rankings here run over at most one row per day and slice, or one
row per area, never over request rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import calendar as cal
from curbside.functions import categories as cat
from curbside.operators import aggregate as agg
from curbside.operators.window import moving_average
from curbside.plans.boundaries import LOAD_TRACT_BOUNDARIES_SQL
from curbside.plans.marts import MART_DAILY_BY_GEO_SQL, MART_DAILY_TOTAL_SQL
from curbside.schemas import NEIGHBORHOOD

ALL = "all"
SLICES = (NEIGHBORHOOD, "agency_categories", "service_categories")
LEVELS = ("tractce", NEIGHBORHOOD)
WINDOWS = (1, 7, 30)
DEFAULT_SELECTION = ("0", "1", "2", "10")


def filter_category(mart: DataFrame, category: str = ALL) -> DataFrame:
    """Keep rows of one service category; ``all`` keeps everything."""
    if category == ALL:
        return mart
    return mart.where(F.col("service_categories") == F.lit(category))


def filter_selected_areas(mart: DataFrame, level: str, selection) -> DataFrame:
    """Keep rows whose level value is selected; an empty selection keeps everything.

    ``selection`` is a list of values, or a DataFrame with a ``level`` column
    (joined as a semi-join, so a large selection never passes through the driver).
    """
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}")
    if selection is None:
        return mart
    if isinstance(selection, DataFrame):
        if selection.isEmpty():
            return mart
        return mart.join(selection.select(level).distinct(), level, "left_semi")
    values = list(selection)
    if not values:
        return mart
    return mart.where(F.col(level).isin(values))


def trend_series(mart_by_geo: DataFrame, slice_col: str = NEIGHBORHOOD, category: str = ALL, n: int = 7) -> DataFrame:
    """Daily totals per slice value with a trailing n-row moving average."""
    if slice_col not in SLICES:
        raise ValueError(f"slice must be one of {SLICES}")
    kept = filter_category(mart_by_geo, category)
    daily = agg.aggregate(kept, ["requested_date", slice_col], "sum", "daily_requests").withColumn(
        "agg_value", F.col("agg_value").cast("bigint")
    )
    return moving_average(daily, slice_col, "requested_date", "agg_value", n).select(
        "requested_date", slice_col, "agg_value", "agg_value_ma"
    )


def cross_filtered_trend(
    mart_by_geo: DataFrame,
    selection=None,
    level: str = "tractce",
    slice_col: str = NEIGHBORHOOD,
    category: str = ALL,
    n: int = 7,
) -> DataFrame:
    """The trend narrowed to a service category and to areas selected on the map."""
    kept = filter_selected_areas(filter_category(mart_by_geo, category), level, selection)
    return trend_series(kept, slice_col, ALL, n)


def weekday_category_mean(mart_total: DataFrame, category: str = ALL) -> DataFrame:
    """Mean daily requests per weekday and service category over days with requests."""
    kept = filter_category(mart_total, category)
    per_day = kept.groupBy("requested_date", "day_of_week", "service_categories").agg(
        F.sum("daily_requests").alias("day_total")
    )
    means = per_day.groupBy("day_of_week", "service_categories").agg(
        F.avg("day_total").alias("mean_requests")
    )
    return means.select(
        "day_of_week",
        cal.weekday_index(F.col("day_of_week")).alias("dow_index"),
        "service_categories",
        "mean_requests",
    )


def weekday_heatmap(mart_total: DataFrame, category: str = ALL) -> DataFrame:
    """Weekday x category matrix of mean daily requests, z-scored per category across weekdays."""
    means = weekday_category_mean(mart_total, category).where(F.col("dow_index").isNotNull())
    scored = means.withColumn("z", agg.zscore(F.col("mean_requests"), ["service_categories"])).withColumn(
        "map_index", cal.weekday_label(F.col("dow_index"), F.col("day_of_week"))
    )
    wide = agg.pivot_wide(scored, ["map_index"], "service_categories", "z", cat.SERVICE_CATEGORIES)
    return wide.select("map_index", *[F.col(c).cast("double").alias(c) for c in cat.SERVICE_CATEGORIES])


def area_totals(mart_by_geo: DataFrame, level: str = "tractce", category: str = ALL) -> DataFrame:
    """Sum of daily requests per non-NULL level value."""
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}")
    kept = filter_category(mart_by_geo, category).where(F.col(level).isNotNull())
    return kept.groupBy(level).agg(F.sum("daily_requests").cast("bigint").alias("sum_requests"))


def choropleth_data(
    mart_by_geo: DataFrame,
    layer: DataFrame,
    level: str = "tractce",
    category: str = ALL,
) -> DataFrame:
    """Per tract: its level's total, the level value as id, the numeric tract and a feature number.

    ``object_id`` numbers, from 0 in numeric tract order, only the rows whose
    tract has drawable geometry in ``layer``, so map clicks resolve to the
    same rows the totals describe.
    """
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}")
    # One pass over the mart: sums per tract and neighborhood, then the level's total over those.
    sums = filter_category(mart_by_geo, category).groupBy("tractce", NEIGHBORHOOD).agg(F.sum("daily_requests").alias("part"))
    totals = sums.withColumn("sum_requests", F.sum("part").over(Window.partitionBy(level)).cast("bigint")).drop("part")
    pairs = totals.dropna(subset=["tractce", NEIGHBORHOOD]).where(F.col("tractce").rlike(r"^[0-9]+\z"))
    drawable = layer.where(F.col("coordinates").isNotNull()).select(
        F.col("tractce").alias("_drawable")
    ).distinct()
    rows = pairs.join(drawable, F.col("tractce") == F.col("_drawable"), "left")
    rows = rows.withColumn("tract_int", F.col("tractce").try_cast("int")).withColumn("id", F.col(level))
    numbered = Window.partitionBy(F.col("_drawable").isNotNull()).orderBy("tract_int", "tractce", NEIGHBORHOOD)
    rows = rows.withColumn(
        "object_id",
        F.when(F.col("_drawable").isNotNull(), (F.row_number().over(numbered) - 1).cast("string")),
    )
    return rows.select("tractce", NEIGHBORHOOD, "sum_requests", F.col("id").cast("string"), "tract_int", "object_id")


def rank_areas(mart_by_geo: DataFrame, level: str = "tractce", category: str = ALL) -> DataFrame:
    """Every area with its total, its rank (ties share) and the largest total of all."""
    totals = area_totals(mart_by_geo, level, category)
    whole = Window.partitionBy(F.lit(1))
    return totals.select(
        F.col(level).cast("string").alias("area"),
        "sum_requests",
        agg.dense_position(F.col("sum_requests")).cast("int").alias("position"),
        F.max("sum_requests").over(whole).alias("max_total"),
    )


def resolve_selection(choropleth: DataFrame, selection=DEFAULT_SELECTION) -> DataFrame:
    """Distinct (tract, neighborhood) of the rows whose feature number or tract code is selected."""
    values = list(selection)
    if not values:
        return choropleth.select("tractce", NEIGHBORHOOD).limit(0)
    hit = F.col("object_id").isin(values) | F.col("tractce").isin(values)
    return choropleth.where(hit).select("tractce", NEIGHBORHOOD).distinct()


def dimension_values(mart_by_geo: DataFrame) -> DataFrame:
    """Distinct values (NULL included) of the selector and slice dimensions, with counts.

    The geography mart carries all four dimensions, so one pass over it serves them all.
    """
    names = ("service_categories", "agency_categories", NEIGHBORHOOD, "tractce")
    pairs = F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(name).cast("string").alias("value")) for name in names))
    values = mart_by_geo.select(*names).distinct().select(F.explode(pairs).alias("v")).select("v.*").distinct()
    same = Window.partitionBy("dimension")
    return values.withColumn("n_values", F.count(F.lit(1)).over(same)).select("dimension", "value", "n_values")


# Reference SQL (DuckDB) for the default panels, over a `loaded_requests` view
# (and `tract_shapes` for the boundary panel).
def _trend_sql(mart_filter: str, n: int = 7) -> str:
    return f"""
WITH mart AS ({MART_DAILY_BY_GEO_SQL}),
daily AS (
    SELECT requested_date, neighborhoods_analysis_boundaries, CAST(SUM(daily_requests) AS BIGINT) AS agg_value
    FROM mart WHERE requested_date IS NOT NULL AND neighborhoods_analysis_boundaries IS NOT NULL AND {mart_filter}
    GROUP BY requested_date, neighborhoods_analysis_boundaries
)
SELECT requested_date, neighborhoods_analysis_boundaries, agg_value,
    CASE WHEN COUNT(*) OVER w = {n} THEN AVG(agg_value) OVER w END AS agg_value_ma
FROM daily
WINDOW w AS (PARTITION BY neighborhoods_analysis_boundaries ORDER BY requested_date
             ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
"""


TREND_SERIES_SQL = _trend_sql("TRUE")
CROSS_FILTERED_TREND_SQL = _trend_sql(
    "(tractce LIKE '%01' OR NOT EXISTS (SELECT 1 FROM loaded_requests WHERE tractce LIKE '%01'))"
)

WEEKDAY_CATEGORY_MEAN_SQL = f"""
WITH mart AS ({MART_DAILY_TOTAL_SQL}),
per_day AS (
    SELECT requested_date, day_of_week, service_categories, SUM(daily_requests) AS day_total
    FROM mart GROUP BY requested_date, day_of_week, service_categories
)
SELECT day_of_week,
    CAST(CASE day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3
        WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 END AS INTEGER)
        AS dow_index,
    service_categories, AVG(day_total) AS mean_requests
FROM per_day GROUP BY day_of_week, service_categories
"""

WEEKDAY_HEATMAP_SQL = f"""
WITH means AS (SELECT * FROM ({WEEKDAY_CATEGORY_MEAN_SQL}) WHERE dow_index IS NOT NULL),
scored AS (
    SELECT *,
        CASE WHEN stddev_pop(mean_requests) OVER c = 0 THEN 0.0
             ELSE (mean_requests - AVG(mean_requests) OVER c) / stddev_pop(mean_requests) OVER c END AS z
    FROM means WINDOW c AS (PARTITION BY service_categories)
)
SELECT CAST(dow_index AS VARCHAR) || ' - ' || day_of_week AS map_index,
    MAX(z) FILTER (WHERE service_categories = 'weather_related') AS weather_related,
    MAX(z) FILTER (WHERE service_categories = 'health_related') AS health_related,
    MAX(z) FILTER (WHERE service_categories = 'homeless_related') AS homeless_related,
    MAX(z) FILTER (WHERE service_categories = 'other') AS other
FROM scored GROUP BY 1
"""

RANK_AREAS_SQL = f"""
WITH mart AS ({MART_DAILY_BY_GEO_SQL}),
totals AS (
    SELECT tractce AS area, CAST(SUM(daily_requests) AS BIGINT) AS sum_requests
    FROM mart WHERE tractce IS NOT NULL GROUP BY tractce
)
SELECT area, sum_requests, CAST(RANK() OVER (ORDER BY sum_requests DESC) AS INTEGER) AS position,
    MAX(sum_requests) OVER () AS max_total
FROM totals
"""

DIMENSION_VALUES_SQL = f"""
WITH total AS ({MART_DAILY_TOTAL_SQL}), geo AS ({MART_DAILY_BY_GEO_SQL}),
v AS (
    SELECT * FROM (SELECT DISTINCT 'service_categories' AS dimension, service_categories AS value FROM total)
    UNION ALL SELECT * FROM (SELECT DISTINCT 'agency_categories', agency_categories FROM total)
    UNION ALL SELECT * FROM (SELECT DISTINCT 'neighborhoods_analysis_boundaries',
                                            neighborhoods_analysis_boundaries FROM geo)
    UNION ALL SELECT * FROM (SELECT DISTINCT 'tractce', tractce FROM geo)
)
SELECT dimension, value, CAST(COUNT(*) OVER (PARTITION BY dimension) AS BIGINT) AS n_values FROM v
"""

ACTIVE_BOUNDARIES_SQL = """
SELECT * FROM tract_shapes
WHERE tractce IN (SELECT tractce FROM loaded_requests WHERE tractce IS NOT NULL)
"""

CHOROPLETH_DATA_SQL = f"""
WITH mart AS ({MART_DAILY_BY_GEO_SQL}),
totals AS (
    SELECT tractce, CAST(SUM(daily_requests) AS BIGINT) AS sum_requests
    FROM mart WHERE tractce IS NOT NULL GROUP BY tractce
),
pairs AS (
    SELECT DISTINCT tractce, neighborhoods_analysis_boundaries FROM mart
    WHERE tractce IS NOT NULL AND neighborhoods_analysis_boundaries IS NOT NULL
      AND regexp_full_match(tractce, '[0-9]+')
),
drawable AS (SELECT tractce FROM ({LOAD_TRACT_BOUNDARIES_SQL}) WHERE coordinates IS NOT NULL),
numbered AS (
    SELECT p.tractce, p.neighborhoods_analysis_boundaries, t.sum_requests, p.tractce AS id,
        TRY_CAST(p.tractce AS INTEGER) AS tract_int, p.tractce IN (SELECT tractce FROM drawable) AS drawn
    FROM pairs p JOIN totals t ON t.tractce = p.tractce
)
SELECT tractce, neighborhoods_analysis_boundaries, sum_requests, id, tract_int,
    CASE WHEN drawn THEN CAST(row_number() OVER (PARTITION BY drawn
        ORDER BY tract_int, tractce, neighborhoods_analysis_boundaries) - 1 AS VARCHAR) END AS object_id
FROM numbered
"""

RESOLVE_SELECTION_SQL = f"""
SELECT DISTINCT tractce, neighborhoods_analysis_boundaries FROM ({CHOROPLETH_DATA_SQL})
WHERE object_id IN ('0', '1', '2', '10') OR tractce IN ('0', '1', '2', '10')
"""
