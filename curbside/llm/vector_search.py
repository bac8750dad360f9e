"""Exact top-k search by inner product over integer vectors, by columnar branch and bound.

Vectors are packed in blocks that hold one dimension after another.  A task
takes a block of queries and a block of candidates and adds up products a few
dimensions at a time.  By Cauchy-Schwarz, the norms of the remaining dimensions
bound what a score can still gain or lose; candidates that can no longer reach
the k-th best lower bound are dropped and the others moved together.

Vectors are quantised to floor(SCALE * x).  Odd input: vectors that are NULL or
hold NULL, NaN or infinite components, or none, take no part; vectors of another
length than the query are not compared with it; rows repeating an id are
candidates each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 64
BLOCK = 8192  # vectors in a block
STEP = 16  # dimensions added between two prunings
PACKED = "dims int, ids binary, vectors binary"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, list[tuple[int, np.ndarray]]] = {}

    def block(dims: int) -> pa.RecordBatch:
        rows = held.pop(dims)
        ids = np.array([i for i, _ in rows], np.int64)
        return pa.RecordBatch.from_pydict({
            "dims": pa.array([dims], pa.int32()), "ids": [ids.tobytes()],
            "vectors": [np.floor(SCALE * np.stack([v for _, v in rows])).T.tobytes()],
        })

    for batch in batches:
        for i, vector in zip(batch.column("id").to_pylist(), batch.column("vector")):
            values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            held.setdefault(len(values), []).append((i, values))
            if len(held[len(values)]) == BLOCK:
                yield block(len(values))
    for dims in list(held):
        yield block(dims)


def best(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the candidates that can be among the k best, all ties included.

    ``rest`` holds the candidates' remaining norms.
    """
    left = np.arange(columns.shape[1])
    score = np.zeros(len(left))
    own = _remaining(query[:, None])[:, 0]
    for at in range(0, len(query), STEP):
        score += query[at : at + STEP] @ (columns[at : at + STEP] if len(left) == columns.shape[1] else columns[at : at + STEP, left])
        if len(left) > k:
            slack = own[at // STEP + 1] * rest[at // STEP + 1, left]
            low = np.partition(score - slack, len(left) - k)[len(left) - k]
            stay = score + slack >= low - 1e-6 * (1 + abs(low))
            left, score = left[stay], score[stay]
    return left, score


def _remaining(columns: np.ndarray) -> np.ndarray:
    """Norms of the dimensions from each multiple of STEP on."""
    squares = np.add.reduceat(columns**2, np.arange(0, len(columns), STEP), axis=0)
    tail = np.cumsum(squares[::-1], axis=0)[::-1]
    return np.sqrt(np.vstack([tail, np.zeros((1, columns.shape[1]))]))


def _search(k: int):
    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                if row["dims"] != row["q_dims"]:
                    continue
                ids, queries = (np.frombuffer(row[name], np.int64) for name in ("ids", "q_ids"))
                columns = np.frombuffer(row["vectors"]).reshape(row["dims"], -1)
                wanted = np.frombuffer(row["q_vectors"]).reshape(row["dims"], -1)
                rest = _remaining(columns)
                found: list[tuple[np.ndarray, ...]] = []
                for q, query in zip(queries, wanted.T):
                    at, scores = best(query, columns, rest, k + 1)  # the query itself may be among them
                    at, scores = at[ids[at] != q], scores[ids[at] != q]
                    order = np.lexsort((ids[at], -scores))[:k]
                    found.append((np.full(len(order), q), ids[at][order], scores[order].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors of each query, ties to the smaller id."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False)) & F.col(key).isNotNull()
    columns = [F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")]
    blocks = vectors.where(usable).select(columns).mapInArrow(_packed, PACKED)
    queries = vectors.where(usable & is_query).select(columns).mapInArrow(_packed, PACKED)
    queries = queries.toDF("q_dims", "q_ids", "q_vectors")
    # Blocks of the stated queries meet all blocks of the table.
    found = blocks.crossJoin(queries).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
