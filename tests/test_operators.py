"""Operators checked against brute force, exact counts or round trips."""

from __future__ import annotations

from collections import deque

import pytest
from pyspark.sql import functions as F

from biblioflow.catalog import Catalog
from biblioflow.operators import approx, entities, ids, loading, traversal
from biblioflow.sources.tables import read_uploads
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return Catalog(read_uploads(spark, data_dir("odd")))


@pytest.fixture(scope="module")
def small(spark):
    return Catalog(read_uploads(spark, data_dir("sf0.001")))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(
        tuple(r) for r in df.collect())


def rows_with_nulls(df):
    return sorted(map(repr, df.collect()))


def test_surrogate_ids_are_dense_and_ordered(odd):
    got = rows(ids.assign_surrogate_ids(odd))
    records = sorted((r.first_batch, r.id) for r in odd.publications.collect())
    want = sorted((doi, n) for n, (_, doi) in enumerate(records))
    assert got == want


def test_stubs_join_the_stored_publications(odd):
    stubs = entities.citation_stubs(odd)
    every = entities.with_stubs(odd.publications, stubs)
    assert rows(every, "id") == sorted(rows(odd.publications, "id") + rows(stubs, "doi"))


def bfs(edges, seeds, limit=None):
    out = {}
    graph_ = {}
    for a, b in edges:
        graph_.setdefault(a, set()).add(b)
    seen = set(seeds)
    queue = deque((s, 0) for s in seeds)
    while queue:
        node, d = queue.popleft()
        if limit is not None and d >= limit:
            continue
        for nxt in graph_.get(node, ()):
            if nxt not in seen:
                seen.add(nxt)
                out[nxt] = d + 1
                queue.append((nxt, d + 1))
    return sorted(out.items())


def test_traversal_matches_brute_force(small):
    edges = [tuple(r) for r in small.citations.collect()]
    seeds = ["doi:10.97007/classic.0", "doi:10.97007/classic.11"]
    assert rows(traversal.citation_closure(small.citations, seeds)) == bfs(edges, seeds)
    assert rows(traversal.citation_hops(small.citations, seeds[1], 2)) == bfs(
        edges, seeds[1:], 2)


def test_approximate_counts_within_bounds(spark):
    cat = Catalog(read_uploads(spark, data_dir("sf0.01")))
    est = approx.approx_entity_counts(cat).first().asDict()
    exact = {
        "dois": entities.doi_universe(cat).count(),
        "orcids": loading.author_entries(cat.uploads.author_blocks)
        .where(F.col("orcid").isNotNull()).select("orcid").distinct().count(),
        "venue_ids": cat.venue_ids.select("venue_id").distinct().count(),
        "cited": cat.cited_dois.count(),
    }
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.02 * n, (k, est[k], n)


def test_heavy_hitters_obey_share_bounds(spark):
    cat = Catalog(read_uploads(spark, data_dir("sf0.01")))
    share = 0.002
    got = {r.doi: r.citation_count for r in approx.approx_top_cited(cat, share).collect()}
    counts = {r.doi: r.citation_count for r in entities.citation_counts(cat).collect()}
    total = sum(counts.values())
    assert all(d in got for d, c in counts.items() if c >= 1.1 * share * total)
    assert all(counts[d] >= 0.9 * share * total for d in got)
    assert all(abs(got[d] - counts[d]) <= 0.01 * counts[d] for d in got)
