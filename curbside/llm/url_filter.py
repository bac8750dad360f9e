"""URL filter whose block decisions reach a page's aliases.

Rules name a host and a path (``example.net/en/``) and fit that host, its
subdomains and all paths below; the longest fitting rule decides.  A blocked site
often stays reachable under other addresses, so redirects and canonical links join
addresses into groups of aliases (connected components): an address without a rule
of its own takes its group's decision.  An explicit allow anywhere in the group goes
before its blocks.

Odd input: a NULL url, or one without ``://``, has an empty host and path, fits no
rule and has no aliases; links with a NULL end are ignored; equal rows are judged
alike; empty tables give empty results.  Other columns of the pages stay as they
are; the new ones are the fields of one struct column whose name the caller picks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.components import components

ALLOW, BLOCK = "allow", "block"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"(?is)<link\b(?=[^>]*\brel=[\"']?canonical\b)[^>]*\bhref=[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv=[\"']?refresh\b)[^>]*\burl=[\"']?([^\"'\s>]+)"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host(url: Column) -> Column:
    """The host in lower case; empty where the url has none."""
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1))


def path(url: Column) -> Column:
    """The path without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def address(url: Column) -> Column:
    """What a server sees of a url: no fragment, scheme and host in lower case; NULL without a host."""
    start = _lower(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0))
    return F.when(start != "", F.concat(start, F.regexp_extract(F.substr(url, F.length(start) + 1), r"(?s)^[^#]*", 0)))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links (source, target) from pages to the address they name as canonical or refresh to."""
    targets = F.array(*(F.nullif(F.regexp_extract(html, p, 1), F.lit("")) for p in (_CANONICAL, _REFRESH)))
    found = pages.select(F.col(url).alias("source"), F.explode(F.filter(targets, lambda t: t.isNotNull())).alias("target"))
    site = F.regexp_extract("source", r"(?s)^.*?://[^/?#]*", 0)
    return found.withColumn(
        "target",
        F.when(F.col("target").startswith("//"), F.concat(F.regexp_extract("source", "^[^:]*:", 0), "target"))
        .when(F.col("target").startswith("/"), F.concat(site, "target"))
        .otherwise(F.col("target")),
    )


def _with_rule(urls: DataFrame, rules: DataFrame, url: str, into: str) -> DataFrame:
    """Adds struct ``into``: host, path, and the longest fitting rule with its decision.

    The rules that fit each distinct host are found by a join over its parent
    domains; pages then meet only those of their own host.
    """
    parts = urls.withColumn(into, F.struct(host(F.col(url)).alias("host"), path(F.col(url)).alias("path")))
    split = F.split(F.col("host"), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(split)), lambda i: F.array_join(F.slice(split, i, F.size(split)), "."))
    named = rules.select(
        F.regexp_extract("rule", "^[^/]*", 0).alias("domain"), F.regexp_extract("rule", "/.*", 0).alias("below"), "rule", "decision"
    )
    hosts = parts.select(F.col(f"{into}.host").alias("host")).where("host <> ''").distinct()
    fitting = hosts.select("host", F.explode(domains).alias("domain")).join(named, "domain").groupBy("host").agg(
        F.collect_set(F.struct(F.length("rule").alias("size"), F.col("decision").isin(ALLOW).alias("allows"), "rule", "decision", "below")).alias("__rules")
    )
    best = F.array_max(F.filter("__rules", lambda r: F.col(f"{into}.path").startswith(r["below"])))
    return parts.withColumn("__host", F.col(f"{into}.host")).join(fitting.withColumnRenamed("host", "__host"), "__host", "left").withColumn(
        into, F.struct(f"{into}.host", f"{into}.path", best["rule"].alias("rule"), best["decision"].alias("decision"))
    ).drop("__host", "__rules")


def alias_decisions(links: DataFrame, rules: DataFrame) -> DataFrame:
    """The decision (address, decision) that each linked address takes from its group of aliases, where there is one."""
    edges = links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")).where("a is not null and b is not null")
    groups = components(edges)
    ruled = _with_rule(groups, rules, "id", "own")
    decided = ruled.groupBy("component").agg(
        F.when(F.max(F.col("own.decision") == ALLOW), ALLOW).when(F.max(F.col("own.decision") == BLOCK), BLOCK).alias("decision")
    ).where("decision is not null")
    return groups.join(decided, "component").select(F.col("id").alias("address"), "decision")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url", into: str = "filter") -> DataFrame:
    """Adds struct ``into`` with host, path, rule (NULL if none fits) and verdict, allow or block.

    ``rules`` has the columns rule (``host/path``) and decision; ``links`` has
    source and target, such as redirects that a crawler logged and ``page_links``.
    Without a rule of its own or of an alias, a page is allowed.
    """
    own = _with_rule(pages, rules, url, into).withColumn("__address", F.when(F.col(f"{into}.rule").isNull(), address(F.col(url))))
    aliases = alias_decisions(links, rules).select(F.col("address").alias("__address"), F.col("decision").alias("__alias"))
    verdict = F.coalesce(F.col(f"{into}.decision"), "__alias", F.lit(ALLOW)).alias("verdict")
    return own.join(aliases, "__address", "left").withColumn(
        into, F.struct(f"{into}.host", f"{into}.path", f"{into}.rule", verdict)
    ).select(*pages.columns, into)
