import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from curbside import jobs, schemas
from curbside.plans import ingest, load, marts, staging
from curbside.session import new_work_dir
from curbside.sources import tables
from curbside.streaming import ingest as stream_ingest
from curbside.streaming.load import start_load_stream
from tests.compare import rows_of_spark


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write_pulls(feed, folder, pulls):
    """One Parquet file per pull (one write job), modification times in pull order."""
    part = feed.where(F.col("pull_id").isin(pulls)).withColumn("pull_part", F.col("pull_id"))
    part.repartition("pull_part").write.mode("append").partitionBy("pull_part").parquet(folder)
    root = _local(folder)
    for pull in pulls:
        sub = os.path.join(root, f"pull_part={pull}")
        for f in os.listdir(sub):
            os.utime(os.path.join(sub, f), (1_700_000_000 + pull, 1_700_000_000 + pull))


def test_stream_restarted_from_checkpoint_equals_batch_ingest(spark, small_dir):
    feed = tables.request_feed(spark, small_dir).checkpoint(eager=True)
    pulls = sorted(r.pull_id for r in feed.select("pull_id").distinct().collect())
    folder = new_work_dir(spark, "feed-stream")
    half = len(pulls) // 2
    _write_pulls(feed, folder, pulls[:half])
    gazetteer, layer = tables.address_book(spark, small_dir), jobs.tract_layer(spark, small_dir)
    lake = ingest.RequestLake(spark, new_work_dir(spark, "stream-lake"))
    counts = stream_ingest.DailyCounts(spark, new_work_dir(spark, "stream-counts"))
    checkpoint = new_work_dir(spark, "stream-checkpoint")
    for _ in range(2):
        q = stream_ingest.start_ingest_stream(
            spark, folder, lake, gazetteer, layer, checkpoint, counts=counts, max_files_per_trigger=250
        )
        q.awaitTermination()
        _write_pulls(feed, folder, [p for p in pulls[half:] if p not in set(pulls[:half])])
        half = len(pulls)
    batch = jobs.incremental_ingest(spark, small_dir)
    assert rows_of_spark(lake.read()) == rows_of_spark(batch)
    want = marts.mart_daily_total(staging.stage_requests(batch.select(*schemas.WAREHOUSE_COLUMNS)))
    assert rows_of_spark(counts.read()) == rows_of_spark(want)
    # the last landed pull is recorded with the landings
    assert lake.last_pull() == pulls[-1]


def test_pulls_split_over_micro_batches_equal_batch_ingest(spark, odd_dir):
    feed = tables.request_feed(spark, odd_dir)
    several = feed.groupBy("pull_id", "service_request_id").count().where("count > 1")
    pulls = sorted(r.pull_id for r in several.select("pull_id").distinct().orderBy("pull_id").limit(3).collect())
    feed = feed.where(F.col("pull_id").isin(pulls)).checkpoint(eager=True)
    gazetteer, layer = tables.address_book(spark, odd_dir), jobs.tract_layer(spark, odd_dir)
    whole = ingest.RequestLake(spark, new_work_dir(spark, "whole-lake"))
    ingest.ingest_pulls(spark, whole, feed, gazetteer, layer)
    # each file ends inside a pull, and the older versions of a request arrive first
    folder = new_work_dir(spark, "split-feed")
    newest = F.col("updated_datetime") == F.max("updated_datetime").over(Window.partitionBy("pull_id", "service_request_id"))
    halves = feed.withColumn("half", F.coalesce(newest, F.lit(False)).cast("int")).checkpoint(eager=True)
    lake = ingest.RequestLake(spark, new_work_dir(spark, "split-lake"))
    counts = stream_ingest.DailyCounts(spark, new_work_dir(spark, "split-counts"))
    checkpoint = new_work_dir(spark, "split-checkpoint")
    for ended, begun in zip([None, *pulls], [*pulls, None]):
        part = halves.where(((F.col("pull_id") == F.lit(ended)) & (F.col("half") == 1)) | ((F.col("pull_id") == F.lit(begun)) & (F.col("half") == 0)))
        part.drop("half").coalesce(1).write.mode("append").parquet(folder)
        stream_ingest.start_ingest_stream(spark, folder, lake, gazetteer, layer, checkpoint, counts=counts).awaitTermination()
    assert rows_of_spark(lake.read()) == rows_of_spark(whole.read())
    assert lake.read_quarantine().count() == whole.read_quarantine().count()
    want = marts.mart_daily_total(staging.stage_requests(whole.read().select(*schemas.WAREHOUSE_COLUMNS)))
    assert rows_of_spark(counts.read()) == rows_of_spark(want)


def test_restarted_load_stream_takes_late_lower_ids(spark):
    def rows(schema, *ids):
        return spark.createDataFrame([{"service_request_id": i} for i in ids], "service_request_id long").select(
            *(F.col(f.name) if f.name == "service_request_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )

    base = new_work_dir(spark, "base")
    rows(schemas.WAREHOUSE_SCHEMA, 10).write.parquet(base)
    root, checkpoint = new_work_dir(spark, "warehouse"), new_work_dir(spark, "load-checkpoint")
    lake = ingest.RequestLake(spark, new_work_dir(spark, "lake"))
    for pull, ids in ((1, (5, 20)), (2, (15, 20))):
        lake.table.land(rows(schemas.LAKE_SCHEMA, *ids), f"pull-{pull}", [pull])
        warehouse = load.Warehouse(spark, root, base_paths=[base])
        start_load_stream(spark, lake, warehouse, checkpoint).awaitTermination()
    assert sorted(r[0] for r in warehouse.read_appended().select("service_request_id").collect()) == [15, 20]


def test_load_stream_started_after_a_pull_landed_again(spark):
    """A pull that grew is loaded in its last version, once a later pull shows that it is whole."""
    def rows(schema, *versions):
        made = spark.createDataFrame(versions, "service_request_id long, status_notes string")
        return made.select(*(F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema))

    lake = ingest.RequestLake(spark, new_work_dir(spark, "lake"))
    warehouse, checkpoint = load.Warehouse(spark, new_work_dir(spark, "warehouse")), new_work_dir(spark, "checkpoint")
    loaded = lambda: sorted(tuple(r) for r in warehouse.read().select("service_request_id", "status_notes").collect())
    lake.table.land(rows(schemas.LAKE_SCHEMA, (1, "first")), "a", [7], may_grow=True)
    start_load_stream(spark, lake, warehouse, checkpoint).awaitTermination()
    assert loaded() == []
    lake.table.land(rows(schemas.LAKE_SCHEMA, (1, "later"), (2, "late")), "b", [7], may_grow=True)
    lake.publish(f"lake_{os.urandom(4).hex()}")
    lake.table.land(rows(schemas.LAKE_SCHEMA, (3, "next")), "c", [8])
    for folder in (checkpoint, new_work_dir(spark, "other-checkpoint")):
        start_load_stream(spark, lake, warehouse, folder).awaitTermination()
        assert loaded() == [(1, "later"), (2, "late"), (3, "next")]
