"""Mixes overlapping sources to target weights by a minimum-cost flow.

Texts are grouped by membership pattern: the set of sources that hold them.  A
small network routes words from patterns to source quotas.  Each further
repetition of a pattern's texts costs more than the one before, so repetition is
spread evenly and shared texts serve the sources that need them most.  The flow
fixes how much of each pattern a source takes; documents are then selected by a
seeded hash so that each source meets its quota.

The network holds patterns with at least PATTERN_SHARE of all words by themselves.
Rarer ones are pooled by the neediest source among them, the one with the highest
target for its size, and routed together, so the network is bounded by the number
of sources and every shared text goes through it.  Targets
stop at MAX_REPEATS times a source's size, and the excess goes to the others by
weight, as no document is taken more often.

Odd input: a NULL or wordless text has size 0 and takes nothing; a NULL source
is a source of its own, last in order; an empty table gives an empty result;
rows that repeat an id are selected together.
"""

from __future__ import annotations

import heapq
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.store import written

MAX_REPEATS = 3
PATTERN_SHARE = 1e-3
POOL = -1  # stands first in the name of a pool of rare patterns
BINS = 1024
GAP_DOCUMENTS = 3  # documents out of turn that may bring a source closer to its quota
SEED = 17

Route = tuple[tuple[int, ...], int]  # a pattern and one of its sources


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quotas(sizes: list[int], weights: list[float]) -> list[float]:
    """Shares of all words by weight, none above MAX_REPEATS times its source's size."""
    total, capped = float(sum(sizes)), set()
    while True:
        free = total - sum(MAX_REPEATS * sizes[i] for i in capped)
        weight = sum(w for i, w in enumerate(weights) if i not in capped)
        shares = [MAX_REPEATS * n if i in capped else free * weights[i] / weight for i, n in enumerate(sizes)]
        over = {i for i, n in enumerate(sizes) if i not in capped and shares[i] > MAX_REPEATS * n}
        if not over:
            return [float(s) for s in shares]
        capped |= over


def min_cost_flow(n: int, arcs: list[tuple[int, int, int, int]]) -> list[int]:
    """Flow on each arc (from, to, capacity, cost) of the cheapest maximum flow from node 0 to node n - 1."""
    to, room, cost, out = [], [], [], [[] for _ in range(n)]
    for a, b, capacity, price in arcs:
        for x, y, r, c in ((a, b, capacity, price), (b, a, 0, -price)):
            out[x].append(len(to))
            to.append(y), room.append(r), cost.append(c)
    potential = [0] * n
    while True:
        distance, via = [float("inf")] * n, [-1] * n
        distance[0], heap = 0, [(0, 0)]
        while heap:
            d, x = heapq.heappop(heap)
            if d > distance[x]:
                continue
            for e in out[x]:
                y, total = to[e], d + cost[e] + potential[x] - potential[to[e]]
                if room[e] > 0 and total < distance[y]:
                    distance[y], via[y] = total, e
                    heapq.heappush(heap, (total, y))
        if via[n - 1] < 0:
            return room[1::2]
        potential = [p + min(d, distance[n - 1]) for p, d in zip(potential, distance)]
        path, x = [], n - 1
        while x:
            path.append(via[x])
            x = to[via[x] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount


def routed(held: dict[Route, tuple[int, float]], targets: list[float]) -> dict[Route, float]:
    """How often a source takes the words of a pattern, given for each such route its words and its part of the different ones."""
    patterns = sorted({pattern for pattern, _ in held})
    first, end = 1 + len(patterns), 1 + len(patterns) + len(targets)
    arcs = []
    node = {pattern: 1 + p for p, pattern in enumerate(patterns)}
    words, different = dict.fromkeys(patterns, 0), dict.fromkeys(patterns, 0.0)
    for (pattern, _), (n, part) in sorted(held.items()):
        words[pattern] += n
        different[pattern] += part
    for pattern in patterns:
        # A text in k sources can be taken up to k * MAX_REPEATS times; every further time costs more.
        once = ceil(different[pattern])
        arcs += [(0, node[pattern], once, k) for k in range(ceil(MAX_REPEATS * words[pattern] / once))]
    routes = sorted(held)
    arcs += [(node[pattern], first + source, MAX_REPEATS * held[pattern, source][0], 0) for pattern, source in routes]
    arcs += [(first + s, end, round(target), 0) for s, target in enumerate(targets)]
    flows = min_cost_flow(end + 1, arcs)
    start = len(arcs) - len(targets) - len(routes)
    return {key: flows[start + i] / held[key][0] for i, key in enumerate(routes)}


def plan(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), key: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """One row per document: key, draw, size, source_size, target of its source, and repeats, how often it is taken.

    ``weights`` repeat over the sources in code point order.  ``draw`` is the
    document's seeded hash, as ``seeded_draw`` gives it.
    """
    spark = docs.sparkSession
    rows = written(docs.select(
        F.col(key).alias("key"), seeded_draw(key, text).alias("draw"), F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("content"),
    ), "sized-documents")
    totals = sorted(
        rows.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["source"] is None, r["source"] or "")
    )
    sizes = [r["size"] for r in totals]
    targets = quotas(sizes, [weights[i % len(weights)] for i in range(len(sizes))]) if sum(sizes) else [0.0] * len(sizes)
    numbered = spark.createDataFrame(
        [(i, r["source"], r["size"], target) for i, (r, target) in enumerate(zip(totals, targets))],
        "s int, name string, source_size long, target double",
    )
    rows = rows.join(F.broadcast(numbered), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")

    need = F.struct(F.col("target") / F.nullif("source_size", F.lit(0)), "s")
    shared = rows.groupBy("content").agg(F.sort_array(F.collect_set("s")).alias("pattern"), F.max(need)["s"].alias("neediest"))
    rows = rows.join(shared.where(F.size("pattern") > 1), "content", "left").drop("content")
    rows = written(rows.withColumn("pattern", F.coalesce("pattern", F.array("s"))), "documents-by-pattern")
    rows = _pooled(rows, PATTERN_SHARE * sum(sizes))
    rates = spark.createDataFrame(
        [(list(pattern), s, rate) for (pattern, s), rate in routed(_held(rows), targets).items()], "pattern array<int>, s int, rate double"
    )
    rate = F.least(F.coalesce("rate", F.lit(0.0)), F.lit(float(MAX_REPEATS)))
    rows = rows.join(F.broadcast(rates), ["pattern", "s"], "left").withColumn("rate", rate)
    rows = rows.withColumn("base", F.floor(F.col("rate") + 1e-9).cast("int"))
    # The order in which a source's documents get one more repetition: the seeded draw over the rate's fraction.
    uniform = (F.shiftrightunsigned("draw", 11) + 1) / F.lit(float(1 << 53))
    place = F.when(F.col("base") < MAX_REPEATS, uniform / F.greatest(F.col("rate") - F.col("base"), F.lit(1e-6)))
    rows = rows.withColumn("place", place).drop("rate", "pattern", "n_sources", "neediest")
    last = spark.createDataFrame(_last_taken(rows, targets), "s int, last double, extra array<long>")
    more = (F.col("place") <= F.col("last")) | F.array_contains("extra", F.col("draw"))
    repeats = F.when(F.col("size") > 0, F.col("base") + F.coalesce(more, F.lit(False)).cast("int")).otherwise(0)
    return rows.join(F.broadcast(last), "s", "left").select(
        F.col("key").alias(key), "draw", "size", "source_size", "target", F.least(repeats, F.lit(MAX_REPEATS)).alias("repeats")
    )


def seeded_draw(key: str, text: str) -> Column:
    """A seeded 64-bit hash of a document; rows with equal id and text share it."""
    return F.xxhash64(F.lit(SEED), F.col(key), F.coalesce(F.col(text), F.lit("")))


def _pooled(rows: DataFrame, least: float) -> DataFrame:
    """``rows`` with n_sources, the size of their pattern, and patterns of under ``least`` words replaced by (POOL, neediest source)."""
    rows = rows.withColumn("n_sources", F.size("pattern"))
    sums = rows.where("n_sources > 1").groupBy("pattern").agg(F.sum("size").alias("words"))
    common = sums.where(F.col("words") >= least).select("pattern", F.lit(True).alias("common"))
    pool = F.when((F.col("n_sources") > 1) & F.col("common").isNull(), F.array(F.lit(POOL), "neediest"))
    return rows.join(F.broadcast(common), "pattern", "left").withColumn("pattern", F.coalesce(pool, "pattern")).drop("common")


def _held(rows: DataFrame) -> dict[Route, tuple[int, float]]:
    """Words by pattern and source, and the source's part of the different ones; a text in k sources counts 1 / k in each."""
    sums = rows.groupBy("pattern", "s").agg(F.sum("size").alias("words"), F.sum(F.col("size") / F.col("n_sources")).alias("part"))
    return {(tuple(r["pattern"]), r["s"]): (r["words"], r["part"]) for r in sums.where("words > 0").collect()}


def _last_taken(rows: DataFrame, targets: list[float]) -> list[tuple[int, float, list[int]]]:
    """For each source, the last place that gets one more repetition, and a few documents that close the gap left.

    Sizes are summed in BINS ranges of places first, so only the range holding
    the last place is put in order.
    """
    index = F.least(F.floor(F.col("place") * (BINS // 2)), F.lit(BINS)).cast("int")
    rows = rows.withColumn("bin", index)
    sums = rows.groupBy("s", "bin").agg(F.sum("size").alias("size"), F.sum(F.col("size") * F.col("base")).alias("sure")).collect()
    left = {s: target for s, target in enumerate(targets)}
    for r in sums:
        left[r["s"]] -= r["sure"]
    edge = {}
    for r in sorted((r for r in sums if r["bin"] is not None), key=lambda r: (r["s"], r["bin"])):
        if r["s"] not in edge:
            if r["size"] > left[r["s"]]:
                edge[r["s"]] = r["bin"]
            else:
                left[r["s"]] -= r["size"]
    if not edge:
        return [(s, float("inf"), []) for s in left]
    spark = rows.sparkSession
    edges = spark.createDataFrame([(s, b, float(left[s])) for s, b in edge.items()], "s int, edge int, left double")
    held = rows.join(F.broadcast(edges), "s").where("bin >= edge")
    queue = Window.partitionBy("s").orderBy("place", "draw")
    fits = held.where("bin = edge").withColumn("sum", F.sum("size").over(queue)).where(F.col("sum") <= F.col("left"))
    taken = {r["s"]: (r["last"], r["sum"]) for r in fits.groupBy("s").agg(F.max("place").alias("last"), F.max("sum").alias("sum")).collect()}
    ends = [(s, taken.get(s, (b / (BINS // 2) - 1e-12, 0))[0], float(left[s] - taken.get(s, (0, 0))[1])) for s, b in edge.items()]
    extra: dict[int, list[int]] = {s: [] for s, _, _ in ends}
    gap = {s: g for s, _, g in ends}
    for _ in range(GAP_DOCUMENTS):
        state = spark.createDataFrame([(s, last, gap[s], extra[s]) for s, last, _ in ends], "s int, last double, gap double, had array<long>")
        off = F.abs(F.col("gap") - F.col("size"))
        open_rows = held.join(F.broadcast(state), "s").where((F.col("place") > F.col("last")) & ~F.array_contains("had", F.col("draw")))
        close = open_rows.where((F.col("gap") > 0) & (F.col("size") > 0) & (off < F.col("gap")))
        found = close.groupBy("s").agg(F.min(F.struct(off.alias("off"), "draw", "size")).alias("best")).collect()
        for r in found:
            extra[r["s"]].append(r["best"]["draw"])
            gap[r["s"]] -= r["best"]["size"]
        if not found:
            break
    return [(s, last, extra[s]) for s, last, _ in ends] + [(s, float("inf"), []) for s in left if s not in edge]


def mixed(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents taken, each row as often as the mix repeats it."""
    taken = plan(docs, weights, key, text, source).where("repeats > 0").select(F.col("draw").alias("__draw"), F.col("repeats").alias("__repeats"))
    rows = docs.withColumn("__draw", seeded_draw(key, text)).join(taken.distinct(), "__draw")
    return rows.withColumn("__time", F.explode(F.sequence(F.lit(1), F.col("__repeats")))).select(docs.columns)
