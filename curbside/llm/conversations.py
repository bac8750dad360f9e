"""Formats logged conversations for training, without the snapshots that longer logs contain.

Chat services log a conversation again after each turn.  Every turn gets a
prefix hash of all turns up to it, and a conversation whose whole hash is another
one's prefix is dropped by an anti-join, as are all but the first of equal ones.
The rest are rendered with role markers, in segments of SEGMENT_TURNS turns, so
no conversation has to fit into one task.

Odd input: a NULL turn number comes first, a NULL role or text renders empty; a
NULL conversation id is a conversation of its own; repeated rows count once;
marker text inside a turn is broken up; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.store import written

SEGMENT_TURNS = 256


def maximal(turns: DataFrame) -> DataFrame:
    """Distinct turns (conv_id, turn, role, text, segment) of conversations that no other one continues or repeats."""
    one = turns.select("conv_id", "turn", "role", "text").distinct()
    one = one.withColumn("segment", F.coalesce(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit(-1)))
    given = F.array(*(F.col(c).isNull() for c in ("turn", "role", "text")))  # the hash passes over NULLs
    one = written(one.select("*", *(F.xxhash64(F.lit(k), given, "turn", "role", "text").alias(f"h{k}") for k in (1, 2))), "turns")
    parts = one.groupBy("conv_id", "segment").agg(
        F.count("*").alias("n"), F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"), F.max("turn").alias("last")
    )
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0).cast("long")
    before = parts.select(
        "conv_id", "segment", F.coalesce(F.sum("n").over(earlier), nothing).alias("n0"),
        *(F.coalesce(F.bit_xor(x).over(earlier), nothing).alias(f"{x}0") for x in ("x1", "x2")),
    )
    inside = Window.partitionBy("conv_id", "segment").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    rolling = one.select(
        "conv_id", "segment", F.count("*").over(inside).alias("n"),
        F.bit_xor("h1").over(inside).alias("x1"), F.bit_xor("h2").over(inside).alias("x2"),
    ).distinct()
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("conv_id", "segment")]
    prefixes = rolling.alias("r").join(before.alias("b"), same[0] & same[1]).select(
        "r.conv_id", (F.col("n") + F.col("n0")).alias("n"), F.col("x1").bitwiseXOR(F.col("x10")).alias("x1"),
        F.col("x2").bitwiseXOR(F.col("x20")).alias("x2"),
    )
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n"), F.bit_xor("x1").alias("x1"), F.bit_xor("x2").alias("x2"))
    lengths = whole.select(F.col("conv_id").alias("c"), F.col("n").alias("whole"))
    shorter = prefixes.join(lengths, F.col("conv_id").eqNullSafe(F.col("c"))).where("n < whole").select("n", "x1", "x2").distinct()
    kept = whole.join(shorter, ["n", "x1", "x2"], "left_anti").groupBy("n", "x1", "x2").agg(F.min("conv_id").alias("kept"))
    return one.drop("h1", "h2").join(kept.select("kept"), F.col("conv_id").eqNullSafe(F.col("kept")), "left_semi")


def rendered(turns: DataFrame) -> DataFrame:
    """(conv_id, segment, n_turns, text): maximal conversations with role markers."""
    part = lambda c: F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"<\|", "< |")
    line = F.concat(F.lit("<|"), part("role"), F.lit("|>\n"), part("text"), F.lit("\n<|end|>\n"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", line.alias("line"))))
    groups = maximal(turns).groupBy("conv_id", "segment").agg(F.count("*").alias("n_turns"), ordered.alias("lines"))
    text = F.array_join(F.transform("lines", lambda t: t["line"]), "")
    return groups.select("conv_id", "segment", "n_turns", text.alias("text"))
