"""Whitened vectors against a plain computation in numpy, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from biblioflow.llm.whitening import whiten_vectors


def test_whitening_equals_numpy(spark):
    r = np.random.default_rng(5)
    plain = (r.normal(size=(300, 6)) @ r.normal(size=(6, 6)) * 50 + 1_000_000).astype(int)
    odd = [None, [], [1, None, 3, 4, 5, 6], [1, 2], plain[7].tolist()]
    rows = [(i, v, "x") for i, v in enumerate(plain.tolist() + odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>, row string").repartition(5)
    found = whiten_vectors(vectors, "v", components=4)
    x = np.vstack([plain, plain[7]])
    centred = (len(x) * x - x.sum(0)) / len(x)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = {row["vec_id"]: np.array(row["whitened"]) for row in found.rows.collect()}
    assert sorted(got) == [*range(300), 304]
    ours = np.array([got[i] for i in sorted(got)])
    sign = np.sign((ours * want).sum(0))
    assert np.allclose(ours * sign, want, atol=1e-8)
    assert (found.n, found.sums) == (301, x.sum(0).tolist())
    assert found.explained == pytest.approx((values[::-1][:4] / values.sum()).tolist())
    assert found.identity_error < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [float("nan"), 1.0])], "vec_id long, embedding array<double>")
    line = whiten_vectors(vectors)
    assert sorted(abs(row["whitened"][0]) for row in line.rows.collect()) == pytest.approx([1.0, 1.0])
    assert line.explained == pytest.approx([1.0])
    assert [row["whitened"] for row in whiten_vectors(vectors.where("vec_id = 1")).rows.collect()] == [[]]
    assert whiten_vectors(vectors.limit(0)).rows.count() == 0
