"""Pattern matching, federated rankings and batch loading of the graph store."""

from __future__ import annotations
from biblioflow.operators import federation
from biblioflow.operators.entities import publication_entities
from biblioflow.operators.venues import resolve_venues


def brute_force_match(triples, patterns):
    """Bindings of patterns (subject, predicate, object, optional) by nested loops."""
    solutions = [{}]
    for s, p, o, optional in patterns:
        nxt = []
        for sol in solutions:
            found = False
            for t in triples:
                b = dict(sol)
                ok = True
                for term, value in zip((s, p, o), t[:3]):
                    if term.startswith("?"):
                        if b.setdefault(term[1:], value) != value:
                            ok = False
                    elif term != value:
                        ok = False
                if ok:
                    found = True
                    nxt.append(b)
            if optional and not found:
                nxt.append(dict(sol))
        solutions = nxt
    return solutions


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "citing_doi string, cited_doi string")


def test_federated_ranking_scopes(spark):
    # Made-up citations: source 1 cites p three times and q twice, source 2
    # cites r three times and q twice, from distinct citing works.
    one = edges(spark, [(f"a{i}", "p") for i in range(3)] + [(f"b{i}", "q") for i in range(2)])
    two = edges(spark, [(f"c{i}", "r") for i in range(3)] + [(f"d{i}", "q") for i in range(2)])
    glob = federation.federated_most_cited_publications([one, two], "global")
    per = federation.federated_most_cited_publications([one, two], "per_source")
    assert sorted(tuple(r) for r in glob.collect()) == [("q", 4)]
    assert sorted(tuple(r) for r in per.collect()) == [("p", 3), ("r", 3)]
    venue_of = spark.createDataFrame([("p", "title:P"), ("q", "title:Q"), ("r", "title:P")],
                                     "doi string, venue_key string")
    venues = federation.federated_most_cited_venues([one, two], venue_of, "global")
    assert sorted(tuple(r) for r in venues.collect()) == [("title:P", 6)]


def test_repeated_edges_across_sources_count_once(spark):
    one = edges(spark, [("a", "x"), ("b", "x")])
    two = edges(spark, [("a", "x"), ("c", "y")])
    got = federation.federated_most_cited_publications([one, two], "global")
    assert [tuple(r) for r in got.collect()] == [("x", 2)]
