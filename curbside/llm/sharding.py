"""Places documents in weighted shards by rendezvous hashing.

Every (key, shard) pair has a hash; a document goes to the shard with the best
weighted hash, -weight / log(hash).  The choice depends on the key and the shards
alone, so a new shard takes over only the documents it wins and no others move.
Inside a shard, documents stand in hash order in gapless slots.  Slots come from
counts per hash range, so no task sorts a whole shard.

Odd input: documents with a NULL key share a shard but not a range; a NULL text
has size OVERHEAD; repeated rows get slots of their own; an empty table gives
no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.store import written
from curbside.session import new_work_dir

OVERHEAD = 8  # bytes a document takes beside its text
RANGES = 4096  # hash ranges of a shard
FILE_ROWS = 20_000  # documents in a file, about


def best_shard(key: Column, weights: list[float]) -> Column:
    """The shard with the best weighted hash for a key."""
    def score(shard: int) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + 1) / F.lit(float((1 << 53) + 1))
        return F.struct((-weights[shard] / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*map(score, range(len(weights)))))["shard"]


def write_shards(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``docs`` as Parquet in one folder per shard and return them read back, with shard and slot.

    Columns of those names are replaced.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit("slot"), F.col(key), F.coalesce(F.col(text), F.lit("")))
    placed = docs.drop("shard", "slot").withColumn("shard", best_shard(F.col(key), weights)).withColumn("__order", order)
    placed = placed.withColumn("__range", F.shiftrightunsigned("__order", 52))
    counts = written(placed.groupBy("shard", "__range").count(), "shard-ranges")  # at most shards x RANGES rows
    before = Window.partitionBy("shard").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    starts = F.broadcast(starts.withColumn("__file", F.floor(F.col("__start") / FILE_ROWS)))
    placed = placed.join(starts, ["shard", "__range"]).repartition("shard", "__file")
    inside = Window.partitionBy("shard", "__file", "__range").orderBy("__order", F.col(key))
    slots = placed.withColumn("slot", (F.col("__start") + F.row_number().over(inside) - 1).cast("long"))
    slots = slots.drop("__order", "__range", "__start", "__file")
    path = new_work_dir(spark, "shards")
    slots.write.partitionBy("shard").parquet(path)
    return spark.read.schema(slots.schema).parquet(path)
