"""Similarity join of texts by the Jaccard index of their word n-grams.

Two texts are linked when their sets of lower-cased ``SHINGLE``-word runs have a
Jaccard index of at least ``PERCENT`` / 100; the result gives every document its
set size and the smallest document id it can reach over links.  No link is lost:

1. Texts with equal sets collapse to one representative.
2. Linked sets must share one of their first shingles in any fixed order, so
   only sets sharing one of those are compared.  The order puts the corpus's
   most frequent shingles last, so that passages many documents share bring
   few together.  The frequent list only changes the work, never the result.
3. Inside such a tile, sets of similar size are compared by hashed bitmap
   signatures: set bits that one signature has alone are shingles the other set
   lacks, which bounds the overlap from above.  Survivors are chained into
   blocks, so each set is moved once, however many tiles it was in.
4. Inside a block the same bound on wide bitmaps precedes an exact intersection
   of the sorted shingle arrays.

A tile or block is searched from one member at a time against those not yet
reached, so a large group of copies takes about one comparison a member.  Tiles
above ``TILE_SETS`` sets, and blocks whose texts are as many or hold too many
shingles, are cut into pairs of parts, which bounds a task's memory.

Odd input: texts that are NULL or hold no word have an empty set, link with
nothing and are their own component; shorter texts than ``SHINGLE`` words form
one run; rows repeating a document id share a component if one of them links;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.components import components
from curbside.llm.store import written
from curbside.llm.textarrays import LOWER_ASCII, Words, chunks, hash_words, mix, text_bytes, windows

SHINGLE = 4
PERCENT = 85
TILE_SETS = 4096
SET_SHINGLES = 500  # a text of a block counts as one set more for every so many shingles
FREQUENT_SETS = 32  # a shingle that this many sets have among their first is frequent
FREQUENT_SHINGLES = 200_000  # of those, how many are put last: 1.6 MB in every task
MAX_BAND = 12  # band k holds sets of 2**(k-1) to 2**k shingles and has signatures of 2**k bits

SETS = "n_shingles long, set_a long, set_b long, signature binary, first array<long>"
_SETS_TYPE = pa.struct([
    ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
    ("signature", pa.binary()), ("first", pa.list_(pa.int64())),
])


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words; one run if it has fewer."""
    at, grams = windows(words, size)
    edges = np.searchsorted(at, words.bounds)
    for i in range(len(edges) - 1):
        own = grams[edges[i] : edges[i + 1]]
        if not len(own) and words.bounds[i] < words.bounds[i + 1]:
            short = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            own = mix(np.uint64(len(short)) + _chain(short))
        yield np.unique(own)


def _chain(hashes: np.ndarray) -> np.ndarray:
    total = np.zeros(1, np.uint64)
    for i in range(len(hashes)):
        total = mix(total + hashes[i : i + 1])
    return total


def least_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of size n shares at least with any set it links to."""
    return -(-percent * n // 100)


def _sets_of(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for part in chunks(pa.record_batch({"text": column})):
        yield from shingle_sets(hash_words(*text_bytes(part.column("text")), fold=LOWER_ASCII), size)


def _described(size: int, percent: int, frequent):
    """A column function giving SETS for a text: set size, set identity, and the shingles to meet others by."""

    @F.arrow_udf(SETS)
    def described(texts: pa.Array) -> pa.Array:
        late = frequent.value
        sizes, a, b, signatures, first, lengths = [], [], [], [], [np.empty(0, np.uint64)], [0]
        for found in _sets_of(texts, size):
            n = len(found)
            if len(late) and n:
                at = np.minimum(np.searchsorted(late, found), len(late) - 1)
                found_late = late[at] == found
                ordered = np.concatenate([found[~found_late], found[found_late]])
            else:
                ordered = found
            meet = ordered[: n - int(least_overlap(np.int64(n), percent)) + 1] if n else ordered
            sizes.append(n)
            a.append(np.bitwise_xor.reduce(mix(found + np.uint64(1))) if n else 0)
            b.append(np.add.reduce(mix(found ^ np.uint64(0x5555))) if n else 0)
            signatures.append(bitmap(found, 1 << signature_band(n, percent)).tobytes())
            first.append(meet.copy())  # a view would keep the whole set in memory
            lengths.append(len(meet))
        values = pa.array(np.concatenate(first).view(np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), values)
        identity = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *identity, pa.array(signatures, pa.binary()), lists], fields=list(_SETS_TYPE))

    return described.asNondeterministic()  # else a filter on its result would run it twice


def signature_band(n: int, percent: int) -> int:
    """The highest size band in which a set of n shingles can meet a set it links to."""
    return min(max((100 * n // percent).bit_length(), 6), MAX_BAND)


def bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A signature with the bit of each shingle set, as 64-bit words."""
    flags = np.zeros(bits, np.uint8)
    flags[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(flags).view(np.uint64)


def may_link(sizes: np.ndarray, maps: np.ndarray, percent: int, i: int, others: np.ndarray) -> np.ndarray:
    """Whether set i can reach the threshold with each of ``others``, by set sizes and bitmap signatures."""
    n, m = sizes[i], sizes[others]
    near = others[(100 * np.minimum(n, m) >= percent * np.maximum(n, m))]
    m = sizes[near]
    alone = np.bitwise_count(maps[i] & ~maps[near]).sum(axis=1, dtype=np.int64)
    alone_there = np.bitwise_count(maps[near] & ~maps[i]).sum(axis=1, dtype=np.int64)
    most = np.minimum(n - alone, m - alone_there)
    return near[100 * most >= percent * (n + m - most)]


def spread(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """A spanning forest over 0..n-1: each found member is compared only with those not reached yet."""
    left = np.arange(n)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            found = linked(i, left)
            if len(found):
                yield from ((i, j) for j in found)
                queue.extend(found)
                left = left[~np.isin(left, found, assume_unique=True)]


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of equal ``key`` in sorted batches, gathered over batch borders; many small runs come together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last or (held and len(keys) and held[0].column(key)[0].as_py() != keys[0]):
            head = [*held, batch.slice(0, last)]
            yield pa.Table.from_batches([b for b in head if b.num_rows])
            held = []
        held.append(batch.slice(last))
    if rest := [b for b in held if b.num_rows]:
        yield pa.Table.from_batches(rest)


def _tiles(rows: DataFrame, *key: str, weight: Column | None = None) -> DataFrame:
    """Rows keyed by ``tile``: one for each value of ``key``, or one for each pair of parts if its rows weigh much.

    Values of ``key`` that hold the same ids, as the shingles of two copies do, would repeat the same
    comparisons; the smallest of them stands for all.
    """
    hashed = F.xxhash64("id")
    same = {"low": F.sum(hashed.bitwiseAND(0xFFFFFFFF)), "high": F.sum(F.shiftrightunsigned(hashed, 32))}
    weight = F.lit(1) if weight is None else weight
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("members"), F.sum(weight).alias("weight"), *(c.alias(n) for n, c in same.items()))
    counts = counts.where("members > 1").groupBy("members", "weight", *same).agg(F.min(F.struct(*key)).alias("key"))
    counts = counts.select("weight", "key.*")
    parts = F.ceil(F.col("weight") / F.lit(TILE_SETS)).cast("int")
    own = F.pmod(F.hash("id", F.lit(7)), F.col("parts"))
    pairs = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tile = F.xxhash64(*key, F.least("part", "other"), F.greatest("part", "other"))
    return (
        rows.join(counts.select(*key, parts.alias("parts")), [*key])
        .withColumn("part", own).withColumn("other", pairs).withColumn("tile", tile)
        .drop("parts", "part", "other")
    )


def _folded(signatures: pa.ChunkedArray, bits: int) -> np.ndarray:
    """Signatures as rows of 64-bit words, those of twice the width folded to ``bits``."""
    rows = signatures.to_pylist()
    wide = np.array([8 * len(row) > bits for row in rows])
    maps = np.empty((len(rows), bits // 64), np.uint64)
    maps[~wide] = np.frombuffer(b"".join(r for r, w in zip(rows, wide) if not w), np.uint64).reshape(-1, bits // 64)
    halves = np.frombuffer(b"".join(r for r, w in zip(rows, wide) if w), np.uint64).reshape(-1, 2, bits // 64)
    maps[wide] = halves[:, 0] | halves[:, 1]
    return maps


def _candidates(percent: int):
    """Chains the sets of each tile whose signatures allow a link."""

    def chained(batches):
        for table in _groups(batches, "tile"):
            found = [np.empty((0, 2), np.int64)]
            bands = table["band"].to_numpy()
            for band in np.unique(bands):
                found += _chained(table.filter(pa.array(bands == band)), 1 << int(band), percent)
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return chained


def _chained(table: pa.Table, bits: int, percent: int) -> Iterator[np.ndarray]:
    tiles, ids, sizes = (table[name].to_numpy() for name in ("tile", "id", "n_shingles"))
    maps = _folded(table["signature"], bits)
    edges = np.flatnonzero(np.diff(tiles, prepend=tiles[0] - 1, append=tiles[-1] - 1))
    counts = np.diff(edges)
    two = edges[:-1][counts == 2]  # most tiles are pairs: all of them at once
    n, m = sizes[two], sizes[two + 1]
    most = np.minimum(
        n - np.bitwise_count(maps[two] & ~maps[two + 1]).sum(axis=1, dtype=np.int64),
        m - np.bitwise_count(maps[two + 1] & ~maps[two]).sum(axis=1, dtype=np.int64),
    )
    two = two[100 * most >= percent * (n + m - most)]
    yield np.stack([ids[two], ids[two + 1]], axis=1)
    for at, count in zip(edges[:-1][counts > 2], counts[counts > 2], strict=True):
        test = partial(may_link, sizes[at : at + count], maps[at : at + count], percent)
        if pairs := [(ids[at + i], ids[at + j]) for i, j in spread(count, test)]:
            yield np.array(pairs, np.int64)


def _exact(size: int, percent: int):
    """Chains the texts of each block whose shingle sets reach the threshold."""

    def linked(batches):
        for table in _groups(batches, "tile"):
            tiles, ids = table["tile"].to_numpy(), table["id"].to_numpy()
            edges = np.flatnonzero(np.diff(tiles, prepend=tiles[0] - 1, append=tiles[-1] - 1))
            sets = (s for chunk in table["text"].chunks for s in _sets_of(chunk, size))  # made block by block
            found = [(int(ids[at + i]), int(ids[at + j]))
                     for at, to in zip(edges[:-1], edges[1:], strict=True)
                     for i, j in spread(to - at, block_links(list(islice(sets, int(to - at))), percent))]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return linked


def block_links(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """The exact test inside a block: bitmaps as wide as the largest set, then sorted-array intersection."""
    sizes = np.array([len(s) for s in sets])
    bits = max(64, 1 << int(sizes.max()).bit_length())
    maps = np.stack([bitmap(s, bits) for s in sets])

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        hits = []
        for j in may_link(sizes, maps, percent, i, others):
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                hits.append(j)
        return np.array(hits, np.int64)

    return linked


def similar_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """One row per document: its id, n_shingles and component_id, the smallest id reachable over links.

    Rows that repeat an id count as one document: a link of any of them joins all.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def described(frequent: np.ndarray) -> DataFrame:
        found = _described(size, percent, context.broadcast(frequent))(F.col("text"))
        return texts.select("id", found.alias("s")).select("id", "s.*")

    met = described(np.empty(0, np.uint64)).select(F.explode("first").alias("shingle"))
    often = met.groupBy("shingle").count().where(F.col("count") >= FREQUENT_SETS)
    often = often.orderBy(F.desc("count"), "shingle").limit(FREQUENT_SHINGLES).select("shingle").toPandas()
    sets = written(described(np.sort(often["shingle"].to_numpy(np.int64).view(np.uint64))), "shingle-sets")

    same = ["n_shingles", "set_a", "set_b"]
    filled = sets.where("n_shingles > 0 and id is not null")
    one = filled.groupBy(*same).agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("first").alias("first"))
    one = written(one, "distinct-sets")
    bands = [F.length(F.bin(n)).cast("int") for n in (F.col("n_shingles"), F.floor(100 * F.col("n_shingles") / percent))]
    bands = F.array_distinct(F.transform(F.array(*bands), lambda k: F.least(F.greatest(k, F.lit(6)), F.lit(MAX_BAND))))
    met = one.select("id", F.explode("first").alias("shingle"), bands.alias("bands"))
    tiles = _tiles(met.select("id", "shingle", F.explode("bands").alias("band")), "shingle", "band").drop("shingle")
    tiles = tiles.join(one.select("id", "n_shingles", "signature"), "id")
    pairs = tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_candidates(percent), "a long, b long")

    blocks = components(pairs).withColumnRenamed("component", "block").join(one.select("id", "n_shingles"), "id")
    blocks = _tiles(blocks, "block", weight=1 + F.floor(F.col("n_shingles") / SET_SHINGLES)).drop("n_shingles")
    blocks = texts.join(blocks.hint("merge"), "id").repartition("tile").sortWithinPartitions("tile")
    links = blocks.mapInArrow(_exact(size, percent), "a long, b long")

    copies = filled.join(one.select(*same, F.col("id").alias("b")), same).select(F.col("id").alias("a"), "b")
    linked = components(links).join(one.select("id"), "id", "right").select(
        F.col("id").alias("b"), F.coalesce("component", "id").alias("component_id")
    )
    placed = copies.join(linked, "b").groupBy(F.col("a").alias("id")).agg(F.min("component_id").alias("component_id"))
    return sets.join(placed, "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
