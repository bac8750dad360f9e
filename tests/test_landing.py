import uuid

import pytest
from pyspark.sql import functions as F

from curbside import jobs, schemas
from curbside.functions.calendar import wall_clock
from curbside.operators import clean
from curbside.plans import ingest, load
from curbside.session import checkpoint_root, new_work_dir
from curbside.sources import paged_api, tables
from curbside.sources.landings import LandedTable
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck

NON_TRACT = [c for c in schemas.LAKE_COLUMNS if c not in schemas.TRACT_ATTRIBUTES]
# Columns the version rule determines; copies tied on them may differ elsewhere.
DETERMINED = ["service_request_id", "requested_datetime", "updated_datetime", "lat", "long",
              "pull_id", "fetched_at", "request_month"]

# Per request id: the lowest pull's version, latest update then latest fetch,
# coordinates repaired from the gazetteer; tract columns left out.
FIRST_VERSION_SQL = f"""
WITH typed AS ({clean.TYPED_FEED_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY service_request_id
        ORDER BY pull_id, updated_datetime DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
    FROM typed
),
firsts AS (SELECT * FROM ranked WHERE rn = 1),
cands AS (
    SELECT f.service_request_id, a.lat AS g_lat, a.long AS g_long
    FROM firsts f JOIN address_book a ON f.address = a.address
    WHERE f.lat IS NOT NULL AND abs(f.lat) < 1
      AND NOT contains(lower(f.address), 'intersection') AND NOT contains(lower(f.address), 'specific address')
)
SELECT f.service_request_id, f.requested_datetime, f.closed_date, f.updated_datetime, f.status_description,
    f.status_notes, f.agency_responsible, f.service_name, f.service_subtype, f.service_details, f.address,
    f.street, f.supervisor_district, f.neighborhoods_sffind_boundaries, f.police_district, f.point, f.source,
    f.bos_2012, f.media_url, coalesce(c.g_lat, f.lat) AS lat,
    CASE WHEN c.service_request_id IS NOT NULL THEN c.g_long ELSE f.long END AS long,
    f.pull_id, f.page_no, f.fetched_at, CAST(date_trunc('month', f.requested_datetime) AS DATE) AS request_month
FROM firsts f LEFT JOIN cands c ON f.service_request_id = c.service_request_id
"""


def _inputs(spark, d):
    return (
        tables.request_feed(spark, d),
        tables.address_book(spark, d),
        jobs.tract_layer(spark, d),
    )


# Ids whose top-ranked copies differ somewhere: which copy lands is left open.
OPEN_TIES_SQL = f"""
WITH typed AS ({clean.TYPED_FEED_SQL}),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY service_request_id
        ORDER BY pull_id, updated_datetime DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rk
    FROM typed
)
SELECT service_request_id FROM (SELECT DISTINCT * EXCLUDE (rk) FROM ranked WHERE rk = 1)
GROUP BY service_request_id HAVING count(*) > 1
"""


def test_lake_holds_first_version_of_every_typed_id(spark, odd_dir):
    lake_rows = jobs.incremental_ingest(spark, odd_dir)
    keys = lake_rows.groupBy("service_request_id", "tractce").count().where("count > 1").count()
    assert keys == 0
    con = duck(odd_dir)
    open_ids = [r[0] for r in con.execute(OPEN_TIES_SQL).fetchall()]
    want = (
        f"SELECT DISTINCT {', '.join(DETERMINED)} FROM ({FIRST_VERSION_SQL}) "
        f"WHERE service_request_id NOT IN (SELECT * FROM ({OPEN_TIES_SQL}))"
    )
    got = lake_rows.where(~F.col("service_request_id").isin(open_ids)).select(*DETERMINED).distinct()
    assert_same_rows(got, con, want)
    typed_ids = jobs.typed_feed(spark, odd_dir).select("service_request_id").distinct()
    assert typed_ids.join(lake_rows, "service_request_id", "left_anti").count() == 0


def test_split_runs_and_reruns_equal_one_run(spark, small_dir):
    feed, gaz, layer = _inputs(spark, small_dir)
    whole = ingest.RequestLake(spark, new_work_dir(spark, "lake-whole"))
    ingest.ingest_pulls(spark, whole, feed, gaz, layer)
    pulls = sorted(r.pull_id for r in feed.select("pull_id").distinct().collect())
    split = ingest.RequestLake(spark, new_work_dir(spark, "lake-split"))
    for cut in (pulls[len(pulls) // 3], pulls[2 * len(pulls) // 3], None):
        ingest.ingest_pulls(spark, split, feed, gaz, layer, upto_pull=cut)
    again = ingest.ingest_pulls(spark, split, feed, gaz, layer)
    assert again["first_pull"] is None
    assert rows_of_spark(split.read()) == rows_of_spark(whole.read())
    assert split.last_pull() == pulls[-1]
    quarantined = split.read_quarantine().count()
    assert quarantined == clean.quarantine_bad_records(feed).count()


def test_feed_rows_without_a_pull_are_refused(spark, small_dir):
    feed, gaz, layer = _inputs(spark, small_dir)
    lake = ingest.RequestLake(spark, new_work_dir(spark, "lake-unstamped"))
    with pytest.raises(ValueError, match="pull_id"):
        ingest.ingest_pulls(spark, lake, feed.withColumn("pull_id", F.lit(None).cast("long")), gaz, layer)


def test_api_records_land_as_a_stamped_pull(spark, small_dir):
    feed, gaz, layer = _inputs(spark, small_dir)
    folder = new_work_dir(spark, "api-pages")
    feed.limit(50).drop("pull_id", "page_no", "fetched_at").coalesce(1).write.json(f"{folder}/page=0")
    pulled = paged_api.read_paged_api(spark, path=folder, pull_id=7).checkpoint(eager=True)
    assert pulled.where("pull_id = 7 and page_no = 0 and fetched_at is not null").count() == 50
    lake = ingest.RequestLake(spark, new_work_dir(spark, "api-lake"))
    landed = ingest.ingest_pulls(spark, lake, pulled, gaz, layer)
    assert landed["last_pull"] == 7
    assert lake.read().select("service_request_id").distinct().count() == landed["batch_ids"] > 0


def test_resume_ignores_files_of_a_stopped_run(spark, small_dir):
    feed, gaz, layer = _inputs(spark, small_dir)
    pulls = sorted(r.pull_id for r in feed.select("pull_id").distinct().collect())
    stop = pulls[len(pulls) // 2]
    lake = ingest.RequestLake(spark, new_work_dir(spark, "lake-stop"))
    ingest.ingest_pulls(spark, lake, feed, gaz, layer, upto_pull=stop)
    # a run that wrote files of the next pull, then stopped before its end
    nxt = feed.where(F.col("pull_id") == pulls[len(pulls) // 2 + 1])
    partial = ingest.to_lake_rows(
        jobs.enrich.enrich_requests(clean.cast_request_types(nxt), gaz, layer)
    )
    partial.write.partitionBy(schemas.LAKE_PARTITION).parquet(f"{lake.root}/landing=stopped")
    name = f"stopped_lake_{uuid.uuid4().hex[:8]}"
    ingest.ingest_pulls(spark, lake, feed, gaz, layer, table_name=name)
    assert spark.table(name).count() == lake.read().count()
    whole = ingest.RequestLake(spark, new_work_dir(spark, "lake-whole"))
    ingest.ingest_pulls(spark, whole, feed, gaz, layer)
    assert rows_of_spark(lake.read()) == rows_of_spark(whole.read())


def test_backfill_keeps_requests_from_start(spark, small_dir):
    rows = jobs.backfill_from_start(spark, small_dir)
    assert rows.where(F.col("requested_datetime") < wall_clock(jobs.BACKFILL_START)).count() == 0
    assert rows.where(F.col("requested_datetime").isNull()).count() == 0
    full = jobs.incremental_ingest(spark, small_dir)
    kept = full.where(F.col("requested_datetime") >= wall_clock(jobs.BACKFILL_START))
    # ids first delivered before the start keep no earlier version in the backfill
    assert rows.select("service_request_id").distinct().count() >= kept.select("service_request_id").distinct().count()


def test_load_appends_each_new_id_once_and_reload_is_noop(spark, small_dir):
    lake_rows = jobs.build_lake(spark, small_dir).read()
    wh = load.Warehouse(spark, new_work_dir(spark, "wh"), [tables.table_path(small_dir, "loaded_requests")])
    base_cursor = wh.cursor()
    key, appended = load.load_new_requests(spark, wh, lake_rows)
    assert key is not None
    want_ids = {r[0] for r in lake_rows.where(F.col("service_request_id") > base_cursor).select("service_request_id").distinct().collect()}
    got = [r.service_request_id for r in appended.select("service_request_id").collect()]
    assert sorted(got) == sorted(want_ids)
    assert appended.columns == schemas.WAREHOUSE_COLUMNS
    key2, again = load.load_new_requests(spark, wh, lake_rows)
    assert key2 is None and again.count() == 0
    # a retried load whose rows were written but never finished adds nothing twice
    wh2 = load.Warehouse(spark, new_work_dir(spark, "wh2"), [tables.table_path(small_dir, "loaded_requests")])
    load.pending_requests(lake_rows, base_cursor).write.parquet(f"{wh2.table.root}/landing=stopped")
    load.load_new_requests(spark, wh2, lake_rows)
    assert wh2.read().count() == wh.read().count()


def test_dedupe_warehouse_one_row_per_id(spark, odd_dir):
    out = jobs.dedupe_warehouse(spark, odd_dir)
    wh = tables.loaded_requests(spark, odd_dir)
    assert out.count() == wh.select("service_request_id").distinct().count()
    latest = wh.groupBy("service_request_id").agg(F.max("updated_datetime").alias("u"))
    joined = out.join(latest, "service_request_id")
    assert joined.where(~F.col("updated_datetime").eqNullSafe(F.col("u"))).count() == 0


def test_catalog_table_sees_partitions_of_later_landings(spark, small_dir):
    rows = jobs.register_lake_table(spark, small_dir).collect()
    lake_total = jobs.incremental_ingest(spark, small_dir).count()
    assert sum(r.row_count for r in rows) == lake_total
    assert len({r.request_month for r in rows}) == len(rows)


LANDING_SQL = [
    ("incremental_ingest", "LAKE_SQL"),
    ("backfill_from_start", "BACKFILL_FROM_START_SQL"),
    ("cursor_max_time", "CURSOR_MAX_TIME_SQL"),
    ("register_lake_table", "REGISTER_LAKE_TABLE_SQL"),
    ("count_pending", "COUNT_PENDING_SQL"),
    ("incremental_load", "INCREMENTAL_LOAD_SQL"),
    ("stream_load", "INCREMENTAL_LOAD_SQL"),
    ("dedupe_warehouse", "DEDUPE_WAREHOUSE_SQL"),
    ("dedup_latest_version", "DEDUP_LATEST_VERSION_SQL"),
]



@pytest.mark.parametrize("name,const", LANDING_SQL, ids=[n for n, _ in LANDING_SQL])
def test_landing_job_matches_sql(spark, mid_dir, name, const):
    sql = getattr(ingest, const, None) or getattr(load, const)
    assert_same_rows(getattr(jobs, name)(spark, mid_dir), duck(mid_dir), sql)


def test_even_pieces_land_in_few_files_without_a_shuffle(spark):
    checkpoint_root(spark)
    rows = spark.range(0, 400, 1, 40)
    table = LandedTable(spark, new_work_dir(spark, "pieces"), rows.schema)
    table.land(rows, "a", pieces_per_file=5)
    in_file = {}
    for row in table.read().select("id", F.input_file_name().alias("file")).collect():
        in_file[row.id] = row.file
    assert sorted(in_file) == list(range(400)) and len(set(in_file.values())) == 8
    assert all(in_file[i] == in_file[i - i % 10] for i in in_file)  # each piece of ten went whole into one file
