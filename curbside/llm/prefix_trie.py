"""The trie of conversation prefixes, built by recursive halving.

Conversations that start with the same turns share work when a model is trained or
served: each distinct prefix is a node of a trie.  The trie is built as in a van Emde
Boas layout: sequences are cut at half of the trie's height, each distinct upper half
is kept once, and the lower halves become forests below the prefix they were cut from.
Upper trie and lower forests are halved again in the same pass, so a trie of height h
takes log2(h) rounds, and shared prefixes are counted before they are cut further.
Totals return the other way: in each round the sum below a cut is added to the node
above it.

A turn is known by a 128-bit hash of its position, role and text, and a prefix by the
XOR of its turns' hashes, so a name never depends on where the cuts fell.

Odd input: turns are ordered by ``turn`` (NULL first, ties by role, then by a hash of
the text); a NULL role or text is empty; turns without a conversation id form one
conversation that is counted but never named.
Repeated rows are repeated turns.  Conversations without turns are members of the root
only.  An empty table has no nodes.  One row holds 20 bytes for each turn of a
conversation, so millions of turns fit, but no text.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.store import written

WORD = r"[^\x20\x09-\x0D]+"
_NO_NAME = "named_struct('a', 0L, 'b', 0L)"


def _joined(name: Column, turns: Column) -> Column:
    """The name of the prefix ``name`` followed by ``turns``."""
    return F.aggregate(turns, name, lambda at, t: F.struct(at["a"].bitwiseXOR(t["a"]).alias("a"), at["b"].bitwiseXOR(t["b"]).alias("b")))


def sequences(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row a conversation: conv_id and its turns as hashes with word counts, after a first element for the root."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(WORD)).cast("int")
    hashed = turns.select("conv_id", F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                                              role.alias("role"), F.xxhash64(text).alias("text"), words.alias("words")).alias("t"))
    # Ties are ordered by role, then by the text's hash: a fixed order that needs no text.
    ordered = F.transform(F.array_sort(F.transform(F.collect_list("t"), lambda t: F.struct(
        t["turn"].isNotNull(), t["turn"], t["role"], t["text"], t["a"].alias("a"), t["b"].alias("b"), t["words"].alias("words")))),
        lambda t, i: F.struct(F.xxhash64(t["a"], i).alias("a"), F.xxhash64(i, t["b"]).alias("b"), t["words"].alias("words")))
    found = hashed.groupBy("conv_id").agg(ordered.alias("turns"))
    if ids is not None:
        bare = ids.select("conv_id").distinct().join(found.select("conv_id"), ids["conv_id"].eqNullSafe(found["conv_id"]), "left_anti")
        found = found.unionByName(bare.withColumn("turns", F.array().cast(found.schema["turns"].dataType)))
    root = F.array(F.struct(F.lit(1).cast("long").alias("a"), F.lit(1).cast("long").alias("b"), F.lit(0).alias("words")))
    return found.select("conv_id", F.concat(root, "turns").alias("turns"))


def _halved(pieces: DataFrame, half: int) -> DataFrame:
    """Cut every piece after ``half`` turns and count equal upper parts once.

    A piece is a run of turns below the node ``top``.  ``cuts`` lists, from the
    highest cut to the lowest, the node above it or NULL where the piece lay above the cut.
    """
    long = F.size("turns") > half
    upper, lower = F.slice("turns", 1, half), F.slice("turns", half + 1, F.greatest(F.size("turns") - half, F.lit(0)))
    at_cut = _joined(F.col("top"), upper)
    none = F.lit(None).cast(pieces.schema["top"].dataType)
    part = lambda top, turns, ends, cut: F.struct(top.alias("top"), turns.alias("turns"), ends.alias("ends"), F.concat("cuts", F.array(cut)).alias("cuts"))
    above = part(F.col("top"), upper, F.when(long, 0).otherwise(F.col("ends")), none)
    below = part(at_cut, lower, F.col("ends"), at_cut)
    cut = pieces.select("members", "first", F.explode(F.when(long, F.array(above, below)).otherwise(F.array(above))).alias("p"))
    name = _joined(F.col("p.top"), F.col("p.turns"))
    return cut.groupBy(name.alias("name")).agg(
        F.first("p.top").alias("top"), F.first("p.turns").alias("turns"), F.first("p.cuts").alias("cuts"),
        F.sum("members").alias("members"), F.min("first").alias("first"), F.sum("p.ends").alias("ends"),
    )


def _grafted(nodes: DataFrame, level: int) -> DataFrame:
    """Add the totals of each forest below a cut of this level to the node above the cut."""
    cut = F.col("cuts")[level]
    sums = nodes.where(cut.isNotNull()).groupBy(cut.alias("name")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    total = lambda c: (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)
    return nodes.join(sums, "name", "left").select(*(total(c) if c in ("leaves", "saved") else c for c in nodes.columns))


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node (name), SHA-256 of the comma-joined ids of the conversations that end there, in rising order.

    Ids are sorted by Spark and hashed as they stream by, so a node may have any number of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            names, digests = [], []
            for a, b, conv in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (a, b) != at:
                    if state:
                        names.append(at)
                        digests.append(state.hexdigest())
                    at, state = (a, b), sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            yield made(names, digests)
        if state:
            yield made([at], [state.hexdigest()])

    def made(names: list, digests: list) -> pa.RecordBatch:
        columns = [pa.array([n[i] for n in names], pa.int64()) for i in (0, 1)] + [pa.array(digests, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "ends_sha256"])

    rows = ends.where("conv_id is not null").select("name.a", "name.b", "conv_id")
    digests = rows.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(digest, "a long, b long, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("name"), "ends_sha256")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row a distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    ``ids`` may name conversations (conv_id) that have no turns.  Returns conv_id (the
    smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (words that need not be read again, in the node's subtree) and
    ends_sha256 (digest of the ids of conversations that end here).
    """
    whole = written(sequences(turns, ids), "sequences")
    height = whole.agg(F.max(F.size("turns"))).first()[0] or 1
    top = F.expr(_NO_NAME)
    cuts = F.array().cast("array<struct<a:bigint,b:bigint>>")
    pieces = whole.select(top.alias("top"), "turns", cuts.alias("cuts"), F.lit(1).cast("long").alias("members"),
                          F.col("conv_id").alias("first"), F.lit(1).cast("long").alias("ends"))
    halves = [1 << k for k in reversed(range((height - 1).bit_length()))]
    for half in halves or [1]:
        pieces = written(_halved(pieces, half), "pieces")
    turn = F.col("turns")[0]
    nodes = pieces.select(
        "name", "top", "cuts", "first", "members", (F.col("members") == F.col("ends")).cast("long").alias("leaves"),
        ((F.col("members") - 1) * turn["words"]).alias("saved"), _depth(len(halves)).alias("depth"),
    )
    for level in range(len(halves)):
        nodes = written(_grafted(nodes, level), "totals")
    children = nodes.groupBy(F.col("top").alias("name")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("name").alias("top"), F.col("first").alias("parent_conv_id"))
    digests = _end_digests(whole.select("conv_id", _joined(top, F.col("turns")).alias("name")))
    return nodes.join(children, "name", "left").join(digests, "name", "left").join(parents, "top", "left").select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", F.col("members").alias("n_convs"),
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def _depth(levels: int) -> Column:
    """A node's depth: it lies below the cuts that its ``cuts`` name, which are half, a quarter, ... of the height deep."""
    below = (F.when(F.col("cuts")[k].isNotNull(), 1 << (levels - 1 - k)).otherwise(0) for k in range(levels))
    return sum(below, F.lit(0)).cast("long")
