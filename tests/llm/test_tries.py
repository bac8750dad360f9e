"""The URL filter, the conversation trie and spelling variants against brute force, on rows built here."""

import collections
import hashlib
import random
import re

import pytest

from curbside.llm import conversations, prefix_trie, spelling, url_filter
from curbside.llm.store import written

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "rule string, decision string")


def expected_rule(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [r for r, _ in RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def test_urls_follow_the_longest_rule_and_their_aliases(spark, rules):
    """Sites and pages here are made up."""
    urls = [
        None, "", "no address", "http://", "http://net", "HTTP://A.Example.NET/en/1?x=/#y", "https://example.net/de/1", "http://notexample.com/de/1",
        "http://example.com/de/1", "http://a.example.com/de", "http://a.org/fr/1", "http://a.org/de/1", "http://plain.com/1", "http://plain.com/2#part",
        "http://plain.com/3", "http://alone.com/?q=://b.net/", "http://plain.com/1", "https://long.org/" + "x" * 100_000,
    ]
    pages = spark.createDataFrame([(i, u, "h", "p", "r") for i, u in enumerate(urls)], "page_id long, url string, host string, path string, rule string")
    links = [
        ("http://plain.com/1", "https://example.net/de/1"),  # reaches a blocked page
        ("http://plain.com/2", "http://middle.com/"), ("http://middle.com/", "http://x.net/"), ("http://middle.com/", "http://a.org/fr/1"),  # one allowed
        ("http://alone.com/", None), (None, None), ("http://plain.com/3", "no address"),
    ]
    made = url_filter.judge(pages, rules, spark.createDataFrame(links, "source string, target string"))
    assert made.columns == [*pages.columns, "filter"]
    rows = {r.page_id: r["filter"] for r in made.collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule = expected_rule(url)
        verdict = dict(RULES)[rule] if rule else "block" if url == "http://plain.com/1" else "allow"
        assert tuple(rows[i]) == (host, path, rule, verdict), url
    assert url_filter.judge(pages.limit(0), rules, made.sparkSession.createDataFrame([], "source string, target string")).count() == 0


def test_links_named_in_pages(spark):
    html = [
        '<link href="/b" rel="canonical">', "<LINK rel=canonical href='https://c.org/x'>", '<link rel="icon" href="/i">',
        '<meta http-equiv="refresh" content="0; url=//d.org/y">', None, "",
    ]
    pages = spark.createDataFrame([(f"http://a.org/{i}?q", h) for i, h in enumerate(html)], "url string, html string")
    found = {r.source[-3]: r.target for r in url_filter.page_links(pages).collect()}
    assert found == {"0": "http://a.org/b", "1": "https://c.org/x", "3": "http://d.org/y"}


def expected_trie(conversations):
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    children = collections.Counter(n[:-1] for n in members if n)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * words
            leaves[node[:depth]] += node not in children
    for node, convs in members.items():
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        yield min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], digest


def test_prefix_trie(spark):
    """The turns are made up: few texts, so that many conversations share a beginning."""
    pick = random.Random(5)
    said = {c: tuple((pick.choice(["user", ""]), pick.choice(["a b", "", "c  d e"])) for _ in range(pick.choice([1, 2, 3, 9]))) for c in range(-3, 60)}
    said[70] = said[71] = said[3] + (("bot", "long " * 20_000),)
    said[80] = ()
    rows = [(c, t or None, r or None, x or None, "p") for c, turns in said.items() for t, (r, x) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(80,), (80,), (3,)], "conv_id long")
    got = collections.Counter(tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect())
    assert got == collections.Counter(expected_trie(said))
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def differ_by_one(a, b):
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[at + 1 :] == b[at + 1 :] or a[at:] == b[at + 1 :] or a[at + 1 :] == b[at:])


def test_spelling_variants(spark):
    pick = random.Random(7)
    counts = {"".join(pick.choice("abé") for _ in range(pick.randint(5, 8))): pick.randint(3, 60) for _ in range(250)}
    counts |= {"x" * 3000: 5, "x" * 2999: 10, "x" * 2997: 40, "hello": 20, "hallo": 9, "jello": 20, "helo": 100}
    rows = [(w, n - 1, "f") for w, n in counts.items()] + [(w, 1, "f") for w in counts] + [(None, 5, "f"), ("nothing", None, "f")]
    form, root = {}, {}
    near = {w: [v for v in counts if differ_by_one(w, v)] for w in counts}
    for word in sorted(counts, key=lambda w: -counts[w]):
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
        root[word] = root[form[word]] if form[word] else word
    got = spelling.variants(spark.createDataFrame(rows, "word string, n long, form string"))
    assert {tuple(r) for r in got.collect()} == {(w, form[w], root[w], counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    assert spelling.variants(got.select("word", "n").limit(0)).count() == 0


def test_every_trie_edge_comes_once(spark, capsys):
    words = spark.createDataFrame([(w,) for w in ("hello", "help", "helped", "jello", "élan")], "word string")
    edges = spelling.trie_edges(written(spelling.trie_paths(words), "paths"))
    edges.explain()
    assert "Exchange" not in capsys.readouterr().out  # they need no shuffle
    got = collections.Counter((r.label, r.found) for r in edges.collect())
    forward = [("hel", None), ("lo", "hello"), ("p", "help"), ("ed", "helped"), ("jello", "jello"), ("élan", "élan")]
    backward = [("olle", None), ("h", "hello"), ("j", "jello"), ("pleh", "help"), ("depleh", "helped"), ("nalé", "élan")]
    assert got == collections.Counter(forward + backward)


def test_words_are_runs_of_letters(spark):
    texts = [None, "", "Über-Straße, ÉTÉ x2y ×", "a" * 100_000]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = {r.i: r.w for r in frame.select("i", spelling.words(frame["text"]).alias("w")).collect()}
    assert found == {0: None, 1: [], 2: ["Über", "straße", "ÉtÉ", "x", "y", "×"], 3: ["a" * 100_000]}


def test_a_missing_role_and_a_missing_text_are_different_turns(spark):
    """The turns are made up."""
    turns = spark.createDataFrame([(1, 0, "user", None), (2, 0, None, "user")], "conv_id long, turn int, role string, text string")
    assert {r.conv_id for r in conversations.rendered(turns).collect()} == {1, 2}
