"""Secrets in texts: known forms by pattern, unknown ones by character Markov models.

Two first-order models of character transitions, one of random strings and one
of ordinary words and identifiers, are trained from labelled samples.  A long
token outside the known forms is reported as ``random`` when the log-likelihood
ratio of the two models exceeds MIN_RATIO.  Everything runs as SQL functions.

Odd input: a NULL text is empty and has no spans; an empty table gives an empty
result; without samples both models are uniform and only patterns report.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm import spans

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{12,}"
SAMPLES = 20_000  # labelled strings of each class that the models are trained on
MIN_RATIO = 7.0  # log of 1,000: about one long token in as many is taken to be random


def known_secrets(text: Column) -> Column:
    """Spans of assigned passwords and keys, access key ids and long hexadecimal strings."""
    long_value = lambda found: F.length(F.regexp_extract(found, ASSIGN, 2)) >= 6
    return F.concat(
        spans.matches(text, ASSIGN, "assign", long_value), spans.matches(text, ACCESS, "access"),
        spans.matches(text, HEX, "hex"),
    )


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """(value, secret): values of known secrets, and long words of texts as ordinary strings.

    At most SAMPLES of each class, chosen by hash, so that reruns train the same models.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    secrets = docs.select(F.explode(known_secrets(body)).alias("s")).select(
        F.coalesce(F.nullif(F.regexp_extract("s.value", ASSIGN, 2), F.lit("")), F.col("s.value")).alias("value")
    )
    words = docs.select(F.explode(F.regexp_extract_all(body, F.lit(ORDINARY), F.lit(0))).alias("value"))
    chosen = [rows.distinct().orderBy(F.xxhash64("value"), "value").limit(SAMPLES) for rows in (secrets, words)]
    return chosen[0].withColumn("secret", F.lit(True)).unionAll(chosen[1].withColumn("secret", F.lit(False)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character transition, one row of the table after another."""
    pairs = samples.select("secret", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("value") - 1, F.lit(1))), lambda i: F.substring("value", i, F.lit(2))
    )).alias("pair"))
    counts = {(r["secret"], r["pair"]): r["count"] for r in pairs.groupBy("secret", "pair").count().where(
        F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).collect()}  # at most 2 x 67 x 67 rows
    size = len(TOKEN_CHARS)
    after = {(k, a): sum(counts.get((k, a + b), 0) for b in TOKEN_CHARS) for k in (True, False) for a in TOKEN_CHARS}
    share = lambda k, a, b: math.log((counts.get((k, a + b), 0) + 0.5) / (after[k, a] + 0.5 * size))
    return [share(True, a, b) - share(False, a, b) for a in TOKEN_CHARS for b in TOKEN_CHARS]


def ratio(token: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a token: above 0 it looks random, below 0 ordinary."""
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in model)), ",").cast("array<double>")
    place = lambda i: F.instr(F.lit(TOKEN_CHARS), F.substring(token, i, F.lit(1))) - 1
    step = lambda i: F.get(table, place(i) * len(TOKEN_CHARS) + place(i + 1))
    return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), lambda total, i: total + step(i))


def find_secrets(docs: DataFrame, model: list[float], text: str = "text", into: str = "secrets") -> DataFrame:
    """Every row of ``docs`` with its secrets as an array of spans; a column named ``into`` is replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    tokens = spans.matches(body, TOKEN, "random", lambda token: ratio(token, model) > MIN_RATIO)
    known = known_secrets(body)
    return docs.withColumn(into, known).withColumn(into, F.concat(F.col(into), spans.outside(tokens, F.col(into))))
