"""Citation ranks against an exact solution, on the given tables and a small made-up graph."""

from __future__ import annotations

import numpy as np
import pytest

from biblioflow.operators.influence import citation_rank
from biblioflow.operators.loading import load_reference_blocks
from biblioflow.sources.tables import read_table
from tests.conftest import data_dir


def exact(rows) -> dict[str, float]:
    """Ranks from the linear system itself, with what works without citations hand to all others."""
    nodes = sorted({x for row in rows for x in row if x is not None})
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    moves = np.zeros((n, n))
    for a, b in rows:
        if b is not None:
            moves[at[b], at[a]] = 1
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return dict(zip(nodes, ranks))


@pytest.mark.parametrize("name", ["made up", "odd"])
def test_ranks_are_within_a_thousandth(spark, name):
    if name == "odd":
        references = load_reference_blocks(read_table(spark, data_dir("odd"), "reference_blocks"))
    else:  # a cycle, a work that cites itself, a work that cites nothing, and one that only is cited
        rows = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "d"), ("d", "a"), ("e", None), ("f", "g")]
        references = spark.createDataFrame(rows, "citing_doi string, cited_doi string")
    want = exact([tuple(r) for r in references.collect()])
    got = {r["id"]: r["rank"] for r in citation_rank(references).collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1)
    assert max(abs(got[i] / want[i] - 1) for i in want) < 0.001
