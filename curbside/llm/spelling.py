"""Groups the spelling variants of a vocabulary: words that differ by one letter.

The words form a trie, kept as a table of edges whose labels run to the next node that
branches or ends a word.  A frontier of states (word, position, node, edits) is joined
with that table level by level: a state follows the edge that continues its word, or
spends its one edit on another.  States that reach the end of a word after one edit are
its near words.

Near the root every node branches widely, so an edit there would open most of the trie.
Each word is therefore also walked backwards, in a trie of reversed words, and edits are
tried only past the word's middle: of two words one edit apart, either the common start
or the common end reaches that far.

Odd input: NULL words or counts are ignored, and repeated words are added up; an empty
table gives an empty result.  Words may be of any length; letters are code points.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.store import written
from curbside.session import new_work_dir

LETTERS = "[A-Za-zÀ-ÿ]"
STATE = ("word", "backward", "position", "node", "edits")


def words(text: Column, least_letters: int = 1) -> Column:
    """The whole runs of at least so many letters in a text, with A to Z in lower case; NULL has none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))


def _node(backward: Column, prefix: Column) -> Column:
    return F.struct(F.xxhash64(backward, prefix).alias("a"), F.xxhash64(prefix, backward).alias("b"))


def _rest(position: Column) -> Column:
    return F.substr("spelled", position + 1)


def _spelled() -> Column:
    return F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word"))


def _bit(letter: Column) -> Column:
    """A letter, given by its code point, as one of 64 bits.  Letters may share a bit, so a set bit tells that one may be there."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), letter % 64)


def trie_paths(words: DataFrame) -> DataFrame:
    """The nodes (position, node, onward) that each of ``words`` (word) passes, forward and backward.

    A prefix is a node if words go on from it in different ways or end there.  ``onward``
    has the bits of all letters that go on from the node.  One word that passes the node
    brings them, the one that ends there if there is such a word; for others it is NULL.
    """
    steps = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward")).withColumn("spelled", _spelled())
    steps = steps.select("word", "backward", "spelled", F.explode(F.sequence(F.lit(1), F.length("spelled"))).alias("position")).select(
        "word", "backward", "position", _node(F.col("backward"), F.substr("spelled", F.lit(1), F.col("position"))).alias("node"),
        F.ascii(F.substr("spelled", F.col("position") + 1, F.lit(1))).alias("next"),  # 0 at the end
    )
    turn = F.when(F.col("next") == 0, F.lit(-(1 << 63))).otherwise(F.xxhash64("word"))
    ways = steps.groupBy("node").agg(
        F.min("next").alias("low"), F.max("next").alias("high"), F.min(turn).alias("first"),
        F.bit_or(F.when(F.col("next") > 0, _bit(F.col("next"))).otherwise(0)).alias("onward"),
    )
    stops = steps.join(ways.where("low <> high or low = 0").select("node", "first", "onward"), "node")
    stop = F.struct("position", "node", F.when(turn == F.col("first"), F.col("onward")).alias("onward"))
    return stops.groupBy("word", "backward").agg(F.array_sort(F.collect_list(stop)).alias("stops"))


def trie_edges(paths: DataFrame) -> DataFrame:
    """The edges (node, label, initial, child, found, onward) of the tries that ``paths`` run through.

    An edge's label holds all letters up to the next node.  ``found`` is the word that
    ends at the child, or NULL, and ``onward`` has the bits of the letters that go on from there.
    """
    links = paths.select("word", "backward", _spelled().alias("spelled"), "stops", F.posexplode("stops").alias("i", "stop"))
    last = F.get("stops", F.col("i") - 1)
    before = F.coalesce(last["position"], F.lit(0))
    label = F.substr("spelled", before + 1, F.col("stop.position") - before)
    ends = F.col("stop.position") == F.length("spelled")
    return links.where("stop.onward is not null").select(
        F.col("stop.node").alias("child"), F.coalesce(last["node"], _node(F.col("backward"), F.lit(""))).alias("node"),
        label.alias("label"), F.substr(label, F.lit(1), F.lit(1)).alias("initial"), F.when(ends, F.col("word")).alias("found"), "stop.onward",
    )


def _advance(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """All states that the frontier's states reach over one edge, with the word found there, if any."""
    states = frontier.withColumn("spelled", _spelled()).withColumn("rest", _rest(F.col("position")))
    size, middle = F.length("label"), F.floor(F.length("word") / 2)
    moved = lambda by, edits: F.struct((F.col("position") + size + by).cast("int").alias("position"), F.lit(edits).alias("edits"))
    taken = lambda by: F.substr("rest", F.lit(1), size + by)
    # An edit is spent where word and trie first part, and only if the trie goes on with the word's next letter.
    follows = lambda by: F.when(F.length("rest") == size + by, F.col("found").isNotNull()).otherwise(
        F.col("onward").bitwiseAND(_bit(F.ascii(F.substr("rest", size + by + 1, F.lit(1))))) != 0
    )
    edited = lambda by: F.when((F.length("rest") >= size + by) & follows(by) & (F.levenshtein("label", taken(by), 1) == 1), moved(by, 1))
    same = F.struct((F.col("position") + size).cast("int").alias("position"), "edits")
    ways = F.when(F.col("rest").startswith(F.col("label")), F.array(same)).when(
        (F.col("edits") == 0) & (F.col("position") + size > middle), F.array(*map(edited, (-1, 0, 1)))
    )
    # The edge that continues the word is found by its first letter; only past the middle are all edges tried.
    opened = (F.col("edits") == 0) & (F.col("position") >= middle)
    followed = states.where(~opened).withColumn("initial", F.substr("rest", F.lit(1), F.lit(1))).join(edges, ["node", "initial"])
    spread = states.where(opened).join(edges.drop("initial"), "node")
    columns = ["word", "backward", "child", "found", F.explode(F.filter(ways, lambda s: s.isNotNull())).alias("to")]
    reached = followed.select(*columns).union(spread.select(*columns))
    return reached.select("word", "backward", F.col("to.position").alias("position"), F.col("child").alias("node"), F.col("to.edits").alias("edits"), "found")


def near_words(words: DataFrame) -> DataFrame:
    """Every pair (word, near) of distinct ``words`` (word) that differ by one inserted, deleted or replaced letter, both ways."""
    spark = words.sparkSession
    paths = written(trie_paths(words), "trie-paths")
    edges = written(trie_edges(paths), "trie-edges")
    # No edit is tried before the middle, so a word starts from the last node that it passes up to there.
    start = F.get(F.reverse(F.filter("stops", lambda s: s["position"] <= F.floor(F.length("word") / 2))), F.lit(0))
    frontier = paths.select(
        "word", "backward", F.coalesce(start["position"], F.lit(0)).alias("position"),
        F.coalesce(start["node"], _node(F.col("backward"), F.lit(""))).alias("node"), F.lit(0).alias("edits"),
    )
    levels = new_work_dir(spark, "frontier")
    schema, level = frontier.withColumn("found", F.col("word")).schema, 0
    while True:
        path = f"{levels}/level={level}"
        _advance(frontier, edges).write.parquet(path)
        reached = spark.read.schema(schema).parquet(path)
        frontier = reached.where(F.col("position") < F.length("word") + 1 - F.col("edits")).select(*STATE)
        if frontier.isEmpty():
            break
        level += 1
    ends = spark.read.schema(schema).parquet(*(f"{levels}/level={i}" for i in range(level + 1)))
    # A near word ends with the word after one edit, or one letter earlier without any.
    ends = ends.where(F.col("found").isNotNull() & (F.col("position") == F.length("word") - 1 + F.col("edits")))
    return ends.select("word", F.col("found").alias("near")).distinct()


def count_words(occurrences: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """The vocabulary (word, n) of ``occurrences`` (word): words of enough letters that occur often enough."""
    return occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to, for words with a form: forms grow in count, so chains end."""
    known = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = written(known.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        known = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return known


def variants(vocabulary: DataFrame, times: int = 2) -> DataFrame:
    """Every word of ``vocabulary`` (word, n) with the form it is a variant of.

    A word's ``form`` is its most frequent near word (ties: the first in code-point
    order), if that occurs at least ``times`` as often; ``root`` follows forms to the
    last one.  Also returns n, n_near (number of near words) and form_n.
    """
    counts = written(vocabulary.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "vocabulary")
    pairs = near_words(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), F.max("near_n").alias("near_n"), F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("near")
    )
    fits = F.col("near_n") >= times * F.col("n")
    forms = written(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, F.col("near")).alias("form"), F.when(fits, F.col("near_n")).alias("form_n")
    ), "forms")
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
