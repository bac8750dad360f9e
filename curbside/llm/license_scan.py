"""Finds licence notices in texts by diagonal voting.

All runs of GRAM words of every text are joined to the same runs in a small set
of notices.  A match at text position i and notice position j votes for the
diagonal i - j; a notice that is present, even with words added or missing,
gathers its votes on a few neighbouring diagonals.  Those are merged to a span,
and the span is verified by the share of the notice's words inside its matching
runs, which must reach MIN_SHARE.

Beside that, fixed phrases are counted wherever their words stand together.

Odd input: a NULL text is empty and has no words; an empty table gives an empty
result; repeated rows get equal results; a NULL id is treated as a value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm.textarrays import ALPHANUMERIC, LOWER_ASCII, chunks, hash_words, text_bytes, windows

GRAM = 4
NEIGHBOURS = 3  # diagonals this close belong to one span
MIN_SHARE = 0.7

# Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices as their licences word them, and the label of each.
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License as published by the Free Software Foundation": "gpl",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

FOUND = T.StructType().add("n_words", T.LongType()).add("at", T.ArrayType(T.LongType())).add("phrase", T.ArrayType(T.IntegerType()))
_FOUND = pa.struct([("n_words", pa.int64()), ("at", pa.list_(pa.int64())), ("phrase", pa.list_(pa.int32()))])


def _grams(text: str, size: int) -> np.ndarray:
    raw = np.frombuffer(text.encode(), np.uint8)
    return windows(hash_words(raw, np.array([0, len(raw)]), ALPHANUMERIC, LOWER_ASCII), size)[1]


def _lists(at: np.ndarray, bounds: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
    """One list per text of the values whose word position ``at`` lies in it."""
    edges = pa.array(np.searchsorted(at, bounds).astype(np.int32))
    return [pa.ListArray.from_arrays(edges, pa.array(v)) for v in values]


@F.arrow_udf(T.ArrayType(T.LongType()))
def word_grams(texts: pa.Array) -> pa.Array:
    """Hashes of all runs of GRAM words of a text, in order."""
    parts = []
    for part in chunks(pa.record_batch({"text": texts})):
        words = hash_words(*text_bytes(part.column("text")), ALPHANUMERIC, LOWER_ASCII)
        at, grams = windows(words, GRAM)
        parts += _lists(at, words.bounds, grams.view(np.int64))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


@F.arrow_udf(FOUND)
def phrases(texts: pa.Array) -> pa.Array:
    """The number of words of a text, and where which of PHRASES start in it."""
    wanted = [(len(p.split()), _grams(p, len(p.split()))[0]) for p in PHRASES]
    parts = []
    for part in chunks(pa.record_batch({"text": texts})):
        words = hash_words(*text_bytes(part.column("text")), ALPHANUMERIC, LOWER_ASCII)
        found = {size: windows(words, size) for size in {size for size, _ in wanted}}
        hits = [found[size][0][found[size][1] == gram] for size, gram in wanted]
        at, phrase = np.concatenate(hits), np.repeat(np.arange(len(hits), dtype=np.int32), [len(h) for h in hits])
        order = np.argsort(at, kind="stable")
        at, phrase = at[order], phrase[order]
        first = words.bounds[np.searchsorted(words.bounds, at, "right") - 1]
        lists = _lists(at, words.bounds, at - first, phrase)
        parts.append(pa.StructArray.from_arrays([pa.array(np.diff(words.bounds)), *lists], fields=list(_FOUND)))
    return pa.concat_arrays(parts) if parts else pa.array([], _FOUND)


def notice_grams(docs: DataFrame) -> DataFrame:
    """(gram, notice, place, words): every run of GRAM words of NOTICES."""
    rows = []
    for k, text in enumerate(NOTICES):
        grams = _grams(text, GRAM).view(np.int64).tolist()
        rows += [(gram, k, place, len(grams) + GRAM - 1) for place, gram in enumerate(grams)]
    return docs.sparkSession.createDataFrame(rows, "gram long, notice int, place int, words int")


def notice_spans(texts: DataFrame) -> DataFrame:
    """Verified notices in ``texts`` (id, text): id, label, first and last word, and share of the notice found."""
    grams = texts.select("id", F.posexplode(word_grams("text")).alias("at", "gram"))
    votes = grams.join(F.broadcast(notice_grams(texts)), "gram").withColumn("diagonal", F.col("at") - F.col("place"))
    lines = votes.groupBy("id", "notice", "words", "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    along = Window.partitionBy("id", "notice").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS).cast("int")
    lines = lines.withColumn("apart", F.coalesce(apart, F.lit(0))).withColumn("span", F.sum("apart").over(along))
    merged = lines.groupBy("id", "notice", "words", "span").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last"),
    )
    inside = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + GRAM - 1))))
    labels = F.array(*map(F.lit, NOTICES.values()))
    return merged.withColumn("share", F.size(inside) / F.col("words")).where(F.col("share") >= MIN_SHARE).select(
        "id", F.get(labels, F.col("notice")).alias("label"), "first", "last", "share"
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: n_words, phrases found and where, all labels, and the best share of a notice as score."""
    row = F.xxhash64(F.col(key), F.col(text))
    found = notice_spans(docs.select(row.alias("id"), F.col(text).alias("text")))
    found = found.groupBy("id").agg(F.collect_set("label").alias("notices"), F.max("share").alias("share"))
    names = F.transform("p.phrase", lambda i: F.get(F.array(*map(F.lit, PHRASES.values())), i))
    counted = docs.select(F.col(key), row.alias("id"), phrases(F.col(text)).alias("p"))
    return counted.withColumn("names", names).join(found, "id", "left").select(
        key, "p.n_words", F.size("p.at").cast("long").alias("n_base"), F.array_min("p.at").alias("first_word"),
        F.array_max("p.at").alias("last_word"), _joined(F.col("names")).alias("base_labels"),
        _joined(F.concat("names", F.coalesce("notices", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("share", F.lit(0.0)).alias("score"),
    )
