"""Connected components of a large undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.store import written


def components(edges: DataFrame) -> DataFrame:
    """For every vertex in ``edges`` (a long, b long), the smallest vertex it can reach: (id, component).

    Alternates two steps until nothing changes: link each vertex's larger
    neighbours to its smallest neighbour, then its smaller ones.  The number of
    rounds grows with the logarithm of the largest component, the edge count
    never grows, and each round reads a written table.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = written(links, "links"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = written(small.where("a <> b").distinct(), "links")
        row = links.agg(F.count("*").alias("n"), F.sum(F.hash("a", "b").cast("long")).alias("h")).first()
        if (row["n"], row["h"]) == before:
            break
        before = (row["n"], row["h"])
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id")))
