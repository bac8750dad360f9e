"""Positions of pattern matches in texts, with SQL functions only.

Spark returns the texts of all matches but not where they are.  Splitting the
text by the same pattern gives what lies between them, and adding up lengths
gives the positions, counted in code points with exclusive ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,kind:string,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPAN)


def matches(text: Column, pattern: str | Column, kind: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in order, without those whose text fails ``keep``."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"), between.alias("gap"))
    start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))

    def add(done: Column, match: Column) -> Column:
        first = done["at"] + match["gap"]
        last = first + F.length(match["value"])
        span = F.struct(first.alias("start"), last.alias("end"), F.lit(kind).alias("kind"), match["value"].alias("value"))
        return F.struct(
            F.coalesce(last, first).alias("at"),
            F.when(match["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"),
        )

    spans = F.aggregate(found, start, add)["spans"]
    spans = F.filter(spans, lambda s: keep(s["value"])) if keep else spans
    return F.when(text.rlike(pattern) if isinstance(pattern, str) else F.regexp_like(text, pattern), spans).otherwise(no_spans())


def outside(spans: Column, taken: Column) -> Column:
    """Those of ``spans`` that overlap none of ``taken``."""
    return F.filter(spans, lambda s: ~F.exists(taken, lambda t: (s["start"] < t["end"]) & (t["start"] < s["end"])))


def listed(spans: Column, kinds: tuple[str, ...], by_start: bool) -> Column:
    """``kind:start:end`` of every span, comma-joined, by start then kind or by kind then start."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).cast("int")
    order = lambda s: (s["start"], rank(s)) if by_start else (rank(s), s["start"])
    keyed = F.transform(spans, lambda s: F.struct(
        order(s)[0].alias("a"), order(s)[1].alias("b"), s["end"].alias("c"),
        F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")).alias("name"),
    ))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["name"]), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with each span replaced by its label; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, span: Column) -> Column:
        piece = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), label(span))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], piece).otherwise(done["out"]).alias("out"),
        )

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, add, rest)).otherwise(text)
