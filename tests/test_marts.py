import datetime as dt

from pyspark.sql import functions as F

from curbside import jobs
from curbside.functions import calendar as cal
from curbside.operators import clean
from curbside.plans import marts, staging
from tests.compare import assert_same_rows
from tests.conftest import duck


def test_stage_requests_matches_sql(spark, mid_dir):
    assert_same_rows(jobs.stage_requests(spark, mid_dir), duck(mid_dir), staging.STAGED_REQUESTS_SQL)


def test_daily_total_matches_sql(spark, mid_dir):
    assert_same_rows(jobs.mart_daily_total(spark, mid_dir), duck(mid_dir), marts.MART_DAILY_TOTAL_SQL)


def test_daily_by_geo_matches_sql(spark, mid_dir):
    assert_same_rows(jobs.mart_daily_by_geo(spark, mid_dir), duck(mid_dir), marts.MART_DAILY_BY_GEO_SQL)


def test_weekly_by_geo_matches_sql(spark, odd_dir):
    assert_same_rows(jobs.mart_weekly_by_geo(spark, odd_dir), duck(odd_dir), marts.MART_WEEKLY_BY_GEO_SQL)


def test_build_marts_summary_matches_sql(spark, odd_dir):
    assert_same_rows(jobs.build_marts(spark, odd_dir), duck(odd_dir), marts.BUILD_MARTS_SQL)


def test_calendar_edges(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 2, 25),), (dt.date(2024, 2, 26),), (dt.date(2023, 12, 31),), (None,)], "d date"
    )
    out = df.select(
        cal.week_end_date(F.col("d")).alias("w"),
        cal.month_end_date(F.col("d")).alias("m"),
        cal.day_name(F.col("d")).alias("n"),
    ).collect()
    assert [r.w for r in out] == [dt.date(2024, 2, 25), dt.date(2024, 3, 3), dt.date(2023, 12, 31), None]
    assert out[0].m == dt.date(2024, 2, 29)
    assert out[0].n == "Sunday" and out[1].n == "Monday"


def test_weekly_mart_merges_monday_and_sunday(spark):
    rows = [
        (1, dt.datetime(2024, 3, 4, 9), "Graffiti", "DPW Ops Queue", "010100", "Elm"),
        (2, dt.datetime(2024, 3, 10, 9), "Graffiti", "DPW Ops Queue", "010100", "Elm"),
        (2, dt.datetime(2024, 3, 10, 9), "Graffiti", "DPW Ops Queue", "010100", "Elm"),
        (3, dt.datetime(2024, 3, 10, 9), "Graffiti", "DPW Ops Queue", None, None),
    ]
    wh = spark.createDataFrame(
        rows,
        "service_request_id long, requested_datetime timestamp_ntz, service_name string, "
        "agency_responsible string, tractce string, neighborhoods_analysis_boundaries string",
    )
    for c in ["updated_datetime"]:
        wh = wh.withColumn(c, F.col("requested_datetime"))
    for c in staging.STAGED_COLUMNS:
        if c not in wh.columns and c not in ("requested_date", "day_of_week", "week_end_date",
                                               "month_end_date", "service_categories", "agency_categories"):
            wh = wh.withColumn(c, F.lit(None).cast("string"))
    staged = staging.stage_requests(wh.withColumn("lat", F.lit(None).cast("double"))
                                    .withColumn("long", F.lit(None).cast("double")))
    weekly = {(r.tractce, r.daily_requests) for r in marts.mart_weekly_by_geo(staged).collect()}
    assert weekly == {("010100", 2), (None, 1)}


def test_cast_and_quarantine_partition_the_feed(spark, odd_dir):
    con = duck(odd_dir)
    assert_same_rows(jobs.cast_request_types(spark, odd_dir), con, clean.TYPED_FEED_SQL)
    assert_same_rows(jobs.quarantine_bad_records(spark, odd_dir), con, clean.QUARANTINED_FEED_SQL)
    total = con.execute("SELECT count(*) FROM request_feed").fetchone()[0]
    assert jobs.cast_request_types(spark, odd_dir).count() + jobs.quarantine_bad_records(spark, odd_dir).count() == total
