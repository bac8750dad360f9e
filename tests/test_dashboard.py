import datetime as dt

import pytest
from pyspark.errors import PySparkException

from curbside import jobs
from curbside.operators import aggregate, geocode
from curbside.operators.window import moving_average
from curbside.plans import dashboard
from tests.compare import assert_same_rows
from tests.conftest import duck

PANELS = [
    ("trend_series", dashboard.TREND_SERIES_SQL),
    ("cross_filtered_trend", dashboard.CROSS_FILTERED_TREND_SQL),
    ("weekday_category_mean", dashboard.WEEKDAY_CATEGORY_MEAN_SQL),
    ("weekday_heatmap", dashboard.WEEKDAY_HEATMAP_SQL),
    ("rank_areas", dashboard.RANK_AREAS_SQL),
    ("dimension_values", dashboard.DIMENSION_VALUES_SQL),
    ("active_boundaries", dashboard.ACTIVE_BOUNDARIES_SQL),
    ("choropleth_data", dashboard.CHOROPLETH_DATA_SQL),
    ("resolve_selection", dashboard.RESOLVE_SELECTION_SQL),
    ("geocode_candidates", geocode.GEOCODE_CANDIDATES_SQL),
    ("geocode_lookup", geocode.GEOCODE_LOOKUP_SQL),
]


@pytest.mark.parametrize("name,sql", PANELS, ids=[p[0] for p in PANELS])
def test_panel_matches_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), sql)


def test_moving_average_counts_rows_not_days(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "a", 2), (dt.date(2024, 1, 2), "a", 4), (dt.date(2024, 1, 10), "a", 9)],
        "d date, s string, v long",
    )
    got = [r.agg_value_ma for r in moving_average(df, "s", "d", "v", 2).orderBy("d").collect()]
    assert got == [None, 3.0, 6.5]


def test_zscore_population_and_constant(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 2, 2.0), ("a", 3, 3.0), ("a", 4, None), ("b", 1, 5.0), ("b", 2, 5.0)],
        "k string, i int, v double",
    )
    out = {(r.k, r.i): r.z for r in df.withColumn("z", aggregate.zscore(F.col("v"), ["k"])).collect()}
    assert round(out[("a", 1)], 6) == -1.224745 and out[("a", 2)] == 0 and round(out[("a", 3)], 6) == 1.224745
    assert out[("a", 4)] is None and out[("b", 1)] == 0 and out[("b", 2)] == 0


def test_unknown_aggregate_and_duplicate_pivot_cell_raise(spark):
    df = spark.createDataFrame([("x", "c", 1.0), ("x", "c", 2.0)], "i string, c string, v double")
    with pytest.raises(ValueError):
        aggregate.aggregate(df, ["i"], "median", "v")
    with pytest.raises(PySparkException, match="duplicate pivot cell"):
        aggregate.pivot_wide(df, ["i"], "c", "v", ["c"]).collect()


def test_choropleth_numbering_and_selection(spark, odd_dir):
    rows = jobs.choropleth_data(spark, odd_dir).collect()
    numbered = sorted((r.tract_int, r.object_id) for r in rows if r.object_id is not None)
    assert [int(o) for _, o in numbered] == list(range(len(numbered)))
    assert all(r.sum_requests > 0 and r.id == r.tractce for r in rows)
    by_id = {r.object_id: (r.tractce, r.neighborhoods_analysis_boundaries) for r in rows}
    want = {by_id[k] for k in dashboard.DEFAULT_SELECTION if k in by_id}
    got = {(r.tractce, r.neighborhoods_analysis_boundaries) for r in jobs.resolve_selection(spark, odd_dir).collect()}
    assert got == want


def test_neighborhood_level_totals_repeat_per_tract(spark):
    mart = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "000100", "N", "other", 3), (dt.date(2024, 1, 1), "000200", "N", "other", 4)],
        "requested_date date, tractce string, neighborhoods_analysis_boundaries string, "
        "service_categories string, daily_requests long",
    )
    layer = spark.createDataFrame([("000100", [[[[0.0, 0.0]]]])], "tractce string, coordinates array<array<array<array<double>>>>")
    out = dashboard.choropleth_data(mart, layer, level="neighborhoods_analysis_boundaries").collect()
    assert sorted((r.tractce, r.sum_requests, r.object_id) for r in out) == [("000100", 7, "0"), ("000200", 7, None)]
    assert dashboard.resolve_selection(dashboard.choropleth_data(mart, layer), []).count() == 0
