import datetime as dt
import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from curbside import schemas
from curbside.sources import catalog, csv_files, lake_files, paged_api, tables
from curbside.sources.landings import LandedTable
from curbside.session import new_work_dir


def _write_pages(folder, pages):
    for n, records in enumerate(pages):
        os.makedirs(os.path.join(folder, f"page={n}"), exist_ok=True)
        with open(os.path.join(folder, f"page={n}", "part-0.json"), "w") as fh:
            for r in records:
                fh.write(json.dumps(r) + "\n")


# Records made up for the test: a field missing from one page, a malformed and a
# missing request time, and an id repeated across pages.
PAGES = [
    [
        {"service_request_id": "1", "requested_datetime": "2024-12-31T23:59:59.000", "pull_id": 1000,
         "page_no": 0, "fetched_at": "2025-01-01T06:00:00.000"},
        {"service_request_id": "2", "requested_datetime": "2025-01-01T00:00:00.000", "lat": "37.7",
         "pull_id": 1000, "page_no": 0, "fetched_at": "2025-01-01T06:00:00.000"},
    ],
    [
        {"service_request_id": "2", "requested_datetime": "2025-01-01T00:00:00", "computed_region_zone_grid": "7",
         "pull_id": 1001, "page_no": 0, "fetched_at": "2025-01-02T06:00:00.000"},
        {"service_request_id": "3", "requested_datetime": "2025/01/05T00:00:00.000", "pull_id": 1001,
         "page_no": 0, "fetched_at": "2025-01-02T06:00:00.000"},
        {"service_request_id": None, "pull_id": 1001, "page_no": 0, "fetched_at": "2025-01-02T06:00:00.000"},
    ],
]


def test_paged_source_reads_every_record_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    _write_pages(folder, PAGES)
    df = paged_api.read_paged_api(spark, path=folder)
    assert df.schema == schemas.FEED_SCHEMA
    assert df.rdd.getNumPartitions() == 2
    rows = df.collect()
    assert len(rows) == 5
    assert {r.computed_region_zone_grid for r in rows} == {None, "7"}
    assert sorted(r.fetched_at for r in rows)[0] == dt.datetime(2025, 1, 1, 6, 0)


def test_paged_source_time_filter_is_inclusive_and_drops_unreadable(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    _write_pages(folder, PAGES)
    got = paged_api.read_paged_api(spark, path=folder, since="2025-01-01T00:00:00")
    assert sorted(r.pull_id for r in got.collect()) == [1000, 1001]
    first = paged_api.read_paged_api(spark, path=folder, max_pages=1)
    assert first.count() == 2


def test_paged_source_empty_result_keeps_schema(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    _write_pages(folder, PAGES)
    empty = paged_api.read_paged_api(spark, path=folder, since="2030-01-01T00:00:00")
    assert empty.count() == 0 and empty.schema == schemas.FEED_SCHEMA
    none = paged_api.read_paged_api(spark, path=tempfile.mkdtemp(prefix="no-pages-"))
    assert none.count() == 0 and none.schema == schemas.FEED_SCHEMA


def test_csv_round_trip_keeps_nulls_spaces_quotes_and_types(spark, odd_dir):
    warehouse = tables.loaded_requests(spark, odd_dir)
    # rows made up for the test: empty text, padding, quotes, line breaks, accents
    extra = tables.conform(
        spark.createDataFrame(
            [(1, None, "", " DPW Ops Queue ", 'say "hi", ok\nnext', "é–ñ", 0.1 + 0.2)],
            "service_request_id long, requested_datetime timestamp_ntz, closed_date string, "
            "agency_responsible string, status_notes string, name string, lat double",
        ),
        schemas.WAREHOUSE_SCHEMA,
    )
    src = warehouse.unionByName(extra)
    folder = new_work_dir(spark, "csv-test")
    csv_files.write_csv(src, folder, split_by=F.date_format("requested_datetime", "yyyy-MM"))
    back = csv_files.read_csv(spark, folder, schemas.WAREHOUSE_SCHEMA)
    assert back.schema == schemas.WAREHOUSE_SCHEMA
    assert back.collect() and sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)


def test_parquet_batches_with_drifting_columns(spark):
    folder = new_work_dir(spark, "drift")
    old = spark.createDataFrame([(1, "a")], "service_request_id long, address string")
    new = spark.createDataFrame([(2, "b", "9")], "service_request_id long, address string, computed_region_zone_grid string")
    old.write.parquet(folder + "/batch-1")
    new.write.parquet(folder + "/batch-2")
    spark.createDataFrame([("x",)], "v string").write.csv(folder + "/stray")
    schema = spark.createDataFrame([], "service_request_id long, address string, computed_region_zone_grid string, lat double").schema
    got = sorted(tuple(r) for r in lake_files.read_parquet_batches(spark, folder, schema).collect())
    assert got == [(1, "a", None, None), (2, "b", "9", None)]


def test_readers_see_finished_landings_once(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "v long, m string")
    table = LandedTable(spark, new_work_dir(spark, "landed"), df.schema, ["m"])
    assert table.read().count() == 0
    assert table.land(df, "one", [1], may_grow=True) and not table.land(df, "one")
    df.write.partitionBy("m").parquet(f"{table.root}/landing=stopped")  # written but never finished
    assert table.read().count() == 3
    name = f"landed_{uuid.uuid4().hex[:8]}"
    catalog.publish(spark, name, table)
    assert sorted(r.v for r in spark.table(name).collect()) == [1, 2, 3]
    table.land(df.limit(1), "two", [1])
    table.land(df.limit(0), "nothing")
    catalog.publish(spark, name, table)
    assert table.read().count() == spark.table(name).count() == 1
    table.land(df.limit(2), "three", replace_all=True)
    assert table.read().count() == 2


def test_union_batches_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "b string, id long")
    got = sorted(tuple(r) for r in lake_files.union_batches([a, b]).collect())
    assert got == [(1, "x", None), (2, None, "y"), (2, None, "y")]
