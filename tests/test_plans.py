import datetime as dt

from pyspark.sql import functions as F

from curbside import jobs
from curbside.operators import clean
from curbside.plans import dashboard, forecast, marts
from tests.compare import rows_of_spark
from tests.conftest import duck


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan_has_no_nested_loop_join_or_python(spark, small_dir):
    plan = _plan(jobs.enrich_requests(spark, small_dir))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan


def test_marts_aggregate_partially_before_shuffle(spark, small_dir):
    plan = _plan(jobs.mart_daily_by_geo(spark, small_dir))
    assert "partial_count" in plan or "Partial" in plan or plan.count("HashAggregate") >= 2


def test_approximate_counts_within_bounds(spark, mid_dir):
    exact = {tuple(r[:4]): r[4] for r in jobs.mart_daily_total(spark, mid_dir).collect()}
    approx = {tuple(r[:4]): r[4] for r in jobs.approx_daily_distinct(spark, mid_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert approx[k] >= 1
        assert abs(approx[k] - v) <= (2 if v < 40 else 0.05 * v)
    weekly = {tuple(r[:5]): r[5] for r in jobs.mart_weekly_by_geo(spark, mid_dir).collect()}
    weekly_approx = {tuple(r[:5]): r[5] for r in jobs.approx_weekly_by_geo(spark, mid_dir).collect()}
    assert weekly.keys() == weekly_approx.keys()
    assert all(abs(weekly_approx[k] - v) <= (2 if v < 40 else 0.05 * v) for k, v in weekly.items())


def test_forecast_beats_flat_baseline_on_held_out_days(spark, data_root_dir):
    mart = jobs._mart_total(spark, data_root_dir)
    scores = forecast.holdout_error(mart).collect()
    assert {r.service_categories for r in scores} == {"weather_related", "health_related", "homeless_related", "other"}
    assert sum(r.forecast_mae for r in scores) < sum(r.baseline_mae for r in scores)
    assert {r.holdout_start for r in scores} == {mart.agg(F.max("requested_date")).first()[0] - dt.timedelta(days=27)}
    out = jobs.forecast_daily_requests(spark, data_root_dir)
    assert out.count() == 4 * forecast.DEFAULT_HORIZON
    assert out.where(F.col("lower_90") > F.col("forecast_requests")).count() == 0
    assert out.where(F.col("forecast_requests") > F.col("upper_90")).count() == 0
    last = mart.agg(F.max("requested_date")).first()[0]
    assert out.agg(F.min("forecast_date")).first()[0] == last + dt.timedelta(days=1)


def test_build_marts_rerun_writes_identical_tables(spark, small_dir):
    staged = jobs.staged_warehouse(spark, small_dir)
    from curbside.session import new_work_dir

    root = new_work_dir(spark, "marts-rerun")
    schema = marts.mart_daily_by_geo(staged).schema
    first = rows_of_spark(marts.build_marts(spark, staged, root))
    before = rows_of_spark(marts.read_mart(spark, root, "daily_by_geo", schema))
    second = rows_of_spark(marts.build_marts(spark, staged, root))
    after = rows_of_spark(marts.read_mart(spark, root, "daily_by_geo", schema))
    assert first == second and before == after


def test_quarantine_summary_matches_reference(spark, odd_dir):
    rows = jobs.quarantine_summary(spark, odd_dir).collect()
    expected = duck(odd_dir).execute(clean.QUARANTINE_SUMMARY_SQL).fetchall()
    key = lambda row: (row[0], row[1])
    assert sorted(map(tuple, rows), key=key) == sorted(expected, key=key)
    assert sum(r.rejected_rows for r in rows) == jobs.quarantine_bad_records(spark, odd_dir).count() > 0


def test_an_empty_selection_keeps_all_areas(spark):
    mart = spark.createDataFrame([("000100", 2), (None, 3)], "tractce string, daily_requests long")
    nothing = mart.where("tractce = 'x'").select("tractce")
    assert [dashboard.filter_selected_areas(mart, "tractce", s).count() for s in (nothing, [], None, ["000100"])] == [2, 2, 2, 1]


def test_panels_scan_the_warehouse_once(spark, small_dir):
    for job in (jobs.cross_filtered_trend, jobs.dimension_values, jobs.choropleth_data, jobs.resolve_selection):
        assert job(spark, small_dir)._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
