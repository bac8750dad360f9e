"""Removes personal data and the words that give it away.

Protected entities are e-mail addresses, IP addresses, payment cards and phone
numbers.  A word written next to an entity discloses it when seeing the word
tells who is meant: with n(e, t) texts in which term t stands near entity e,
its disclosure is PMI(e, t) / IC(e) = log(N n(e, t) / n(e) n(t)) / log(N / n(e)),
which is 1 when the term occurs with that entity only.  Terms from REMOVE on are
removed and those from GENERALISE on are replaced by their class, in all texts
that hold the entity.  At least MIN_TEXTS different texts must support a pair,
so chance neighbours and repeated copies are no evidence.  SQL functions only.

Odd input: a NULL text stays NULL and has no spans; an empty table gives an
empty result; repeated rows are treated alike; other columns pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm import spans
from curbside.llm.store import written

KINDS = ("email", "ip", "card", "phone", "general", "removed")
# Each run of characters is tried once, from its start or from where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

WINDOW = 60  # characters on either side of an entity that count as near
MIN_TEXTS = 3
GENERALISE = 0.8
REMOVE = 0.95
WORD = r"[\p{L}\p{N}]{2,}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    number = _digits(value)

    def weight(i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda s, i: s + weight(i))
    return F.when(F.length(number).between(16, 19), total % 10 == 0).otherwise(False)


def protected(text: Column) -> Column:
    """Spans of the protected entities in a text."""
    return F.concat(
        spans.matches(text, EMAIL, "email"), spans.matches(text, IP, "ip", lambda v: v.rlike(BYTE_PARTS)),
        spans.matches(text, CARD, "card", _luhn),
        spans.matches(text, PHONE, "phone", lambda v: F.length(_digits(v)).between(8, 15)),
    )


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def _near(text: Column, span: Column) -> Column:
    """Lower-cased whole words within WINDOW characters of a span."""
    # One more character than the window, where there is one, tells whether a word goes on beyond the edge.
    start = F.greatest(span["start"] - WINDOW - 1, F.lit(0))
    before = F.substring(text, start + 1, span["start"] - start)
    before = F.when(span["start"] > WINDOW, F.regexp_replace(before, r"^[\p{L}\p{N}]+", "")).otherwise(before)
    after = F.substring(text, span["end"] + 1, F.lit(WINDOW + 1))
    after = F.when(F.length(after) > WINDOW, F.regexp_replace(after, r"[\p{L}\p{N}]+$", "")).otherwise(after)
    return _words(F.concat(before, F.lit(" "), after))


def disclosing_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """(text_key, removed, general): the disclosing terms of the entities that a text holds, wherever they stand."""
    body = F.col(text)
    docs = docs.where(body.isNotNull())
    rows = docs.select(body.alias("text"), F.explode(protected(body)).alias("s"))
    near = rows.select(
        F.sha2("text", 256).alias("text_key"), F.col("s.value").alias("entity"),
        F.explode_outer(_near(F.col("text"), F.col("s"))).alias("term"),
    )
    near = written(near.distinct(), "terms-near-entities")
    pairs = near.where("term is not null").groupBy("entity", "term").agg(F.count("*").alias("n_et")).where(F.col("n_et") >= MIN_TEXTS)
    holders = near.select("entity", "text_key").distinct()
    entities = holders.groupBy("entity").agg(F.count("*").alias("n_e"))
    terms = docs.select(body.alias("text")).distinct().select(F.explode(_words(F.col("text"))).alias("term"))
    terms = terms.groupBy("term").agg(F.count("*").alias("n_t"))
    total = docs.select(F.sha2(body, 256)).distinct().count()
    bits = F.log(total * F.col("n_et") / (F.col("n_e") * F.greatest("n_t", "n_et"))) / F.log(F.lit(total) / F.col("n_e"))
    found = pairs.join(entities, "entity").where(F.col("n_e") < total).join(terms, "term").withColumn("disclosure", bits)
    found = found.where(F.col("disclosure") >= GENERALISE).groupBy("entity").agg(
        F.collect_list(F.when(F.col("disclosure") >= REMOVE, F.col("term"))).alias("removed"),
        F.collect_list(F.when(F.col("disclosure") < REMOVE, F.col("term"))).alias("general"),
    )
    held = holders.join(written(found, "terms-by-entity"), "entity").groupBy("text_key").agg(
        *(F.array_distinct(F.flatten(F.collect_list(kind))).alias(kind) for kind in ("removed", "general"))
    )
    return held.select("text_key", "removed", F.array_except("general", "removed").alias("general"))


def _of_terms(text: Column, terms: Column, kind: str) -> Column:
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(terms) > 0, spans.matches(text, pattern, kind)).otherwise(spans.no_spans())


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """Every row of ``docs`` with its protected entities and disclosing terms as spans in ``into``."""
    body = F.coalesce(F.col(text), F.lit(""))
    terms = disclosing_terms(docs, text).select(
        F.col("text_key").alias("__key"), F.col("removed").alias("__removed"), F.col("general").alias("__general")
    )
    marked = docs.withColumn(into, protected(body))
    held = marked.where(F.size(into) > 0).withColumn("__text_key", F.sha2(F.col(text), 256))
    held = held.join(terms, F.col("__text_key") == F.col("__key"), "left")
    present = [F.array_intersect(F.col(terms), _words(body)) for terms in ("__removed", "__general")]
    extra = F.concat(_of_terms(body, present[0], "removed"), _of_terms(body, present[1], "general"))
    held = held.withColumn(into, F.concat(F.col(into), spans.outside(extra, F.col(into)))).select(marked.columns)
    return marked.where(F.size(into) == 0).unionAll(held)


def label(span: Column) -> Column:
    """What stands in the sanitised text for a span: nothing, or the class of what it replaces."""
    general = F.when(span["value"].rlike(r"^\p{N}+$"), "[NUMBER]").when(span["value"].rlike(r"^\p{Lu}"), "[NAME]").otherwise("[TERM]")
    return F.when(span["kind"] == "removed", "").when(span["kind"] == "general", general).otherwise(
        F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
    )


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with personal data and disclosing terms taken out of the text."""
    found = find_personal_data(docs, text, "__personal")
    return found.withColumn(text, spans.replaced(F.col(text), F.col("__personal"), label)).select(docs.columns)
