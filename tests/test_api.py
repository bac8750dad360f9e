"""The request API as a table and a stream, and the jobs that ask outside services.  All records are made up."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan, In, IsNotNull, IsNull, StringStartsWith

from curbside import jobs, schemas
from curbside.operators import resolver
from curbside.plans import fields, ingest
from curbside.session import checkpoint_root, new_work_dir
from curbside.sources import paged_api, tables
from curbside.sources.landings import LandedTable
from curbside.streaming.api import start_api_stream
from tests.compare import assert_same_rows
from tests.conftest import duck


def test_conditions_reach_the_endpoint():
    asked = []

    def get(params):
        asked.append(params)
        return [{"n": "5"}] if "$select" in params else [{"service_request_id": str(params["$offset"])}]

    api = paged_api.HttpPageTransport("http://unused", page_size=2, get=get)
    conditions = paged_api.Conditions(dt.datetime(2025, 1, 2), (("source", "in", ("Web", "O'Phone")), ("address", "null", False), ("street", "starts", "MAIN")))
    where = (
        "requested_datetime >= '2025-01-02T00:00:00' AND source in ('Web', 'O''Phone') AND address is not null AND starts_with(street, 'MAIN')"
    )
    assert api.page_count(conditions) == 3
    assert [r["service_request_id"] for page in range(3) for r in api.fetch(page, conditions)] == ["0", "2", "4"]
    pages = [{"$limit": 2, "$offset": at, "$order": "service_request_id", "$where": where} for at in (0, 2, 4)]
    assert asked == [{"$select": "count(*) AS n", "$where": where}, *pages]
    asked.clear()
    assert api.parts(1, api.end()) == [(1, 2), (3, 2)] and list(api.fetch_part((3, 2)))
    assert asked == [{"$select": "count(*) AS n"}, {"$limit": 2, "$offset": 3, "$order": "service_request_id"}]


def test_only_filters_that_the_api_applies_alike_are_sent():
    reader = paged_api.PagedApiReader(schemas.FEED_SCHEMA, {"path": "unused"})
    filters = [
        EqualTo(("source",), "Web"), In(("street",), ("A", "B")), IsNull(("closed_date",)), IsNotNull(("lat",)), StringStartsWith(("address",), "6"),
        EqualTo(("pull_id",), 7), GreaterThan(("requested_datetime",), "2025"),
    ]
    assert list(reader.pushFilters(filters)) == filters  # Spark checks them all again
    assert reader.conditions.others == (
        ("source", "in", ("Web",)), ("street", "in", ("A", "B")), ("closed_date", "null", True), ("lat", "null", False), ("address", "starts", "6")
    )


def _pages(rows, folder, page):
    rows.drop("pull_id", "page_no", "fetched_at").coalesce(1).write.json(f"{folder}/page={page}")
    return folder[len("file:"):] if folder.startswith("file:") else folder


@pytest.mark.parametrize("pushdown", ["true", "false"])
def test_filters_hold_whether_or_not_the_session_pushes_them_down(spark, pushdown):
    rows = spark.createDataFrame([("1", "Web"), ("2", "Phone"), ("3", None)], "service_request_id string, source string")
    folder = new_work_dir(spark, "pages")
    rows.coalesce(1).write.json(f"{folder}/page=0")
    before = spark.conf.get(paged_api.PUSHDOWN)
    spark.conf.set(paged_api.PUSHDOWN, pushdown)
    try:
        records = paged_api.read_paged_api(spark, path=folder.removeprefix("file:"))
        assert records.count() == 3
        assert [r.service_request_id for r in records.where("source = 'Web'").collect()] == ["1"]
    finally:
        spark.conf.set(paged_api.PUSHDOWN, before)


def test_scheduled_pull_lands_only_what_is_new(spark, small_dir):
    feed, gazetteer, layer = tables.request_feed(spark, small_dir), tables.address_book(spark, small_dir), jobs.tract_layer(spark, small_dir)
    first = feed.agg(F.min("pull_id")).first()[0]
    lake, seen = ingest.RequestLake(spark, new_work_dir(spark, "lake")), []
    folder = _pages(feed.where(F.col("pull_id") < first + 20), new_work_dir(spark, "pages"), 0)

    def ask(since, pull):
        seen.append((since, pull))
        return paged_api.read_paged_api(spark, path=folder, since=since, pull_id=pull)

    name = f"lake_{uuid.uuid4().hex[:8]}"
    whole = ingest.land_api_pull(spark, lake, ask, gazetteer, layer, name)
    assert whole.count() == lake.read().select("service_request_id").distinct().count() > 0
    newest = ingest.cursor_max_time(lake.read()).first()[0]
    assert ingest.land_api_pull(spark, lake, ask, gazetteer, layer, name).count() == 0
    assert spark.table(name).count() == lake.read().count()
    assert seen == [(None, 0), (newest, 1)]


def test_stopped_stream_delivers_each_record_once(spark):
    checkpoint_root(spark)
    rows = spark.createDataFrame([(str(i), "x") for i in range(6)], "service_request_id string, source string")
    folder, checkpoint = new_work_dir(spark, "pages"), new_work_dir(spark, "checkpoint")
    path = _pages(rows.where("service_request_id < 3"), folder, 0)
    table = LandedTable(spark, new_work_dir(spark, "records"), schemas.FEED_SCHEMA)

    class StopsAfterLanding(LandedTable):
        def land(self, *batch, **options):
            super().land(*batch, **options)
            raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped"):
        start_api_stream(paged_api.stream_paged_api(spark, path=path), StopsAfterLanding(spark, table.root, table.schema), checkpoint).awaitTermination()
    _pages(rows.where("service_request_id >= 3"), folder, 1)
    for _ in range(3):
        start_api_stream(paged_api.stream_paged_api(spark, path=path), table, checkpoint).awaitTermination()
    assert sorted(r[0] for r in table.read().select("service_request_id").collect()) == list("012345")
    assert sum(table.read([landing]).count() > 0 for landing in table.live()) == 2


def test_each_address_is_asked_once_and_failures_again(spark):
    checkpoint_root(spark)
    calls = new_work_dir(spark, "calls").removeprefix("file:")
    os.makedirs(calls)

    def service(address):
        """Fails for ``flaky`` at its first call and for ``down`` until the file ``up`` is there."""
        with open(f"{calls}/{address}", "a") as log:
            log.write("x")
        if address == "down" and not os.path.exists(f"{calls}/up") or address == "flaky" and os.path.getsize(f"{calls}/{address}") == 1:
            raise ConnectionError
        return None if address == "nowhere" else (1.0, 2.0)

    answers = LandedTable(spark, new_work_dir(spark, "answers"), resolver.ANSWERS)
    wanted = lambda *names: spark.createDataFrame([(n,) for n in names], "address string")
    resolver.resolve_addresses(wanted("a", "a", "nowhere", "flaky", "down", None), answers, service, callers=2, tries=2, wait=0)
    open(f"{calls}/up", "w").close()
    for _ in range(2):
        resolver.resolve_addresses(wanted("a", "nowhere", "flaky", "down", "b"), answers, service, callers=2, tries=2, wait=0)
    rows = {tuple(r)[:4] for r in answers.read().collect()}
    assert rows == {("a", 1.0, 2.0, 1), ("nowhere", None, None, 1), ("flaky", 1.0, 2.0, 1), ("down", 1.0, 2.0, 2), ("b", 1.0, 2.0, 2)}
    assert {n: os.path.getsize(f"{calls}/{n}") for n in ("a", "nowhere", "flaky", "down", "b")} == {"a": 1, "nowhere": 1, "flaky": 2, "down": 3, "b": 1}


def test_new_fields_become_columns_of_the_named_table(spark, odd_dir):
    assert_same_rows(jobs.catalog_new_fields(spark, odd_dir), duck(odd_dir), fields.CATALOG_NEW_FIELDS_SQL)
