"""URL rules, components and embedding links against plain Python, on small made-up rows."""

from __future__ import annotations

import numpy as np

from biblioflow.llm.components import connected_components
from biblioflow.llm.near_vectors import link_near_vectors
from biblioflow.llm.url_rules import judge_urls

RULES = [("allow", "com", "/"), ("block", "bad.example.com", "/en/"), ("block", "net", "/es/"), ("allow", "good.net", "/es/")]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (100, 101), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200}


def test_blocks_spread_to_aliases_and_allow_wins(spark):
    # Made-up addresses that redirect to each other.
    canonical = '<head><link rel="canonical" href="{}"></head>'
    pages = [(1, "http://x.net/es/1", ""), (2, "http://y.org/1", canonical.format("http://x.net/es/1")),
             (3, "http://z.org/1", '<meta http-equiv="refresh" content="0; url=http://y.org/1">'),
             (4, "http://w.org/1", canonical.format("http://good.net/es/1")), (5, "http://v.net/es/1", canonical.format("http://w.org/1")),
             (6, "HTTP://Bad.Example.COM/en/a?x", None), (7, "http://other.com/?q=/en/", ""), (8, None, ""), (9, "no address", None)]
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert got == {1: ("x.net", "/es/1", "net/es/", "block"), 2: ("y.org", "/1", None, "block"), 3: ("z.org", "/1", None, "block"),
                   4: ("w.org", "/1", None, "allow"), 5: ("v.net", "/es/1", "net/es/", "block"),
                   6: ("bad.example.com", "/en/a", "bad.example.com/en/", "block"), 7: ("other.com", "/", "com/", "allow"),
                   8: ("", "", None, "allow"), 9: ("", "", None, "allow")}


def test_relative_aliases_are_resolved(spark):
    # Made-up pages that name their aliases by relative addresses.
    cases = [("http://x.net/", "/es/", "block"), ("http://u.org/a", "//bad.example.com/en/", "block"), ("http://t.net/a/c", "../es/b", "block"),
             ("http://s.net", "es/", "block"), ("http://q.net/b/", "./../../es/.", "block"), ("http://p.net/a/", "es/", "allow"),
             ("http://r.net/1", "?to=http://bad.example.com/en/", "allow"), ("http://o.net/1", "mailto:es/", "allow"), ("no address", "/es/", "allow")]
    pages = [(i, url, f'<meta http-equiv="refresh" content="0; url={to}">') for i, (url, to, _) in enumerate(cases)]
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    assert {r["page_id"]: r["verdict"] for r in rows} == {i: want for i, (*_, want) in enumerate(cases)}


def test_vector_links_match_all_pairs(spark):
    r = np.random.default_rng(4)
    centre = r.standard_normal(32)
    rows = [(i, (centre + 0.1 * r.standard_normal(32)).tolist(), i % 2) for i in range(900)]  # a crowd of several blocks
    rows += [(i, r.standard_normal(32).tolist(), i % 2) for i in range(900, 1100)]
    rows += [(i, rows[i - 1200][1], 0) for i in range(1200, 1206)]  # copies
    odd = [(2000, None, 0), (2001, [0.0] * 32, 0), (2002, [float("nan")] * 32, 0), (2003, [None] * 32, 0), (2004, rows[0][1], None), (2005, [], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {x["vec_id"]: (x["n_links"], x["component_id"], x["kept"]) for x in link_near_vectors(vectors).collect()}
    want = {i: (0, i, True) for i, *_ in odd}
    for label in (0, 1):
        own = [(i, v) for i, v, k in rows if k == label]
        units = np.array([v for _, v in own])
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        near = units @ units.T >= 0.98
        low = np.array([i for i, _ in own])
        for _ in range(20):
            low = np.where(near, low[None, :], 1 << 40).min(axis=1)
        want |= {i: (int(n) - 1, int(c), i == c) for (i, _), n, c in zip(own, near.sum(axis=1), low)}
    assert got == want
    assert link_near_vectors(vectors.limit(0)).count() == 0
