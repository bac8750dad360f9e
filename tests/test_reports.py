import pytest
from pyspark.sql import functions as F

from curbside import jobs, schemas
from curbside.plans import reports
from curbside.sources import tables
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck

REPORTS = {
    "response_times": reports.RESPONSE_TIMES_SQL,
    "open_backlog": reports.OPEN_BACKLOG_SQL,
    "volume_surges": reports.VOLUME_SURGES_SQL,
    "reconcile_warehouse": reports.RECONCILE_WAREHOUSE_SQL,
}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_report_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), duck(tables_dir), REPORTS[name])


def _warehouse(spark, rows):
    made = spark.createDataFrame(rows, "service_request_id long, requested_datetime string, closed_date string")
    given = {c: F.col(c) for c in made.columns}
    return made.select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.WAREHOUSE_SCHEMA))


def test_open_requests_rank_behind_closed_ones(spark):
    at = lambda hour: f"2024-01-01T{hour:02d}:00:00.000"
    rows = [(1, at(0), at(1)), (2, at(0), at(2)), (3, at(0), at(9)), (4, at(0), None), (4, at(0), "soon"), (5, None, at(3))]
    got = reports.response_times(_warehouse(spark, rows)).first()
    assert (got.requests, got.closed_requests, got.median_hours, got.p75_hours) == (4, 3, 2.0, 9.0)
    late = reports.response_times(_warehouse(spark, rows[2:4] + [(6, at(5), at(4)), (7, at(0), None)])).first()
    assert (late.requests, late.median_hours, late.p75_hours) == (4, 9.0, None)


def test_reports_of_an_empty_warehouse(spark, small_dir):
    empty = tables.loaded_requests(spark, small_dir).limit(0)
    assert reports.response_times(empty).count() == reports.open_backlog(empty).count() == 0
    feed = jobs.typed_feed(spark, small_dir)
    found = reports.reconcile(feed, empty).groupBy("finding").count()
    assert rows_of_spark(found) == {("pending", feed.select("service_request_id").distinct().count()): 1}
