"""Near-duplicate embeddings by randomly rotated binary codes.

A rotated vector's signs are its code; with the stored correction factor they
give an unbiased estimate of an inner product and a bound for its error. Only
pairs that the bound leaves open are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.llm.batches import written
from biblioflow.llm.components import connected_components

#: Vectors at cosine 0.98 agree in 14 signs with probability 0.4, so they
#: miss all 28 tables less than once in a million times.
TABLES = 28
SIGNS_PER_TABLE = 14
#: Standard errors between an estimate and the threshold before a pair is dismissed.
DEVIATIONS = 4.5
#: Vectors of a bucket that meet in one task at a time.
BLOCK = 400


@cache
def rotation(dimensions: int, number: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng((dimensions, number)).standard_normal((dimensions, dimensions)))[0]


def table_codes(units: np.ndarray) -> np.ndarray:
    """For each unit vector (rows) its signs in each table, as one number."""
    n, d = units.shape
    turns = -(-TABLES * SIGNS_PER_TABLE // d)
    signs = np.hstack([units @ rotation(d, i + 1) for i in range(turns)])[:, :TABLES * SIGNS_PER_TABLE] > 0
    return signs.reshape(n, TABLES, SIGNS_PER_TABLE) @ (1 << np.arange(SIGNS_PER_TABLE))


def linked_pairs(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the unit vectors ``x`` and ``y`` with cosine ``least`` or more."""
    d = x.shape[1]
    turned = x @ rotation(d, 0)
    codes = np.where(turned > 0, 1.0, -1.0) / np.sqrt(d)
    factor = (codes * turned).sum(axis=1, keepdims=True)  # stored with the code: its own inner product
    estimate = codes @ (y @ rotation(d, 0)).T / factor
    error = np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor / np.sqrt(max(1, d - 1))
    i, j = np.nonzero(estimate + DEVIATIONS * error >= least)
    exact = np.concatenate([np.einsum("ij,ij->i", x[i[k:k + 50_000]], y[j[k:k + 50_000]]) for k in range(0, len(i) or 1, 50_000)])
    return i[exact >= least], j[exact >= least]


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as hold the same components together as the links (a, b)."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    low, left, right = np.arange(len(nodes)), at[:len(a)], at[len(a):]
    while True:
        before = low.copy()
        np.minimum.at(low, left, before[right])
        np.minimum.at(low, right, before[left])
        low = low[low]
        if (low == before).all():
            other = low != np.arange(len(nodes))
            return nodes[other], nodes[low[other]]


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label, content (digest), unit and codes; the last three null if a vector can't link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, unit, codes = ([None] * len(batch) for _ in range(3))
            by_size: dict[int, list[int]] = {}
            rows = batch.column(2).to_pylist()
            for i, (label, v) in enumerate(zip(batch.column(1).to_pylist(), rows)):
                if label is not None and v and None not in v:
                    by_size.setdefault(len(v), []).append(i)
            for own in by_size.values():
                values = np.array([rows[i] for i in own], np.float64) + 0.0
                values = values / np.maximum(np.abs(values).max(axis=1, keepdims=True), 1e-300)
                length = np.linalg.norm(values, axis=1, keepdims=True)
                good = np.isfinite(length[:, 0]) & (length[:, 0] > 0)
                units = values[good] / length[good]
                for i, u, c in zip(np.array(own)[good], units, table_codes(units)):
                    content[i], unit[i], codes[i] = blake2b(u.tobytes(), digest_size=16).hexdigest(), u.tobytes(), c
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(content, pa.string()), pa.array(unit, pa.binary()), pa.array(codes, pa.list_(pa.int64()))],
                names=["vec_id", "label", "content", "unit", "codes"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, content string, unit binary, codes array<long>")


def compare_buckets(rows: DataFrame, least: float) -> DataFrame:
    """Links within buckets: (node, links, other).

    ``rows`` are sorted by meeting: (meeting, side, table, node, copies, unit,
    codes). Side 0 meets side 1, and side 2 meets itself. A pair counts in the first table that brings it together. ``links`` counts the
    copies at the other end; ``other``, where set, ties two nodes together.
    """
    def meet(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        side, table, node, copies, unit, codes = (pa.table({"c": pa.chunked_array([b.column(i) for b in rows])})["c"] for i in range(1, 7))
        side, node, copies = side.to_numpy(), node.to_numpy(), copies.to_numpy()
        units = np.array([np.frombuffer(u, np.float64) for u in unit.to_pylist()])
        codes, before = np.array(codes.to_pylist()), table[0].as_py()
        alone = side[0] == 2
        first, second = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        i, j = linked_pairs(units[first], units[second], least)
        i, j = first[i], second[j]
        ok = (codes[i, :before] != codes[j, :before]).all(axis=1)
        if alone:
            ok &= node[i] < node[j]
        i, j = i[ok], j[ok]
        counts = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        some = np.flatnonzero(counts)
        a, b = spanning_links(node[i], node[j])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([node[some], a])), pa.array(np.concatenate([counts[some], np.zeros(len(a))]).astype(np.int64)),
             pa.array([None] * len(some) + b.tolist(), pa.int64())], names=["node", "links", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if held and held[0].column(0)[0].as_py() != keys[start]:
                    if sum(map(len, held)) > 1:
                        yield meet(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if sum(map(len, held)) > 1:
            yield meet(held)

    return rows.mapInArrow(run, "node long, links long, other long")


def link_near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links between vectors of one label with cosine ``least`` or more.

    ``vectors`` has vec_id, label and embedding. Returns vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable) and
    kept (vec_id is component_id). Vectors that are null, empty, zero or hold
    null or non-finite numbers, or lack a label, link with nothing; nor do
    vectors of different length. Equal vectors are compared once.
    """
    rows = written(encode_vectors(vectors), "vector-codes")
    size = F.octet_length("unit")
    groups = rows.where("content is not null").groupBy("label", "content").agg(
        F.min("vec_id").alias("smallest"), F.count("*").alias("copies"), F.first("unit").alias("unit"), F.first("codes").alias("codes"))
    groups = written(groups.withColumn("node", F.xxhash64("label", "content")), "distinct-vectors")
    places = groups.select("node", "content", "label", size.alias("size"), F.posexplode("codes").alias("table", "code"))
    key = ["label", "size", "table", "code"]
    crowds = places.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    # A crowded bucket meets block by block: each block with itself and each other one.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = places.join(crowds, key).withColumn("blocks", blocks).withColumn("own", own)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    meeting = F.xxhash64(*key, low, high)
    side = F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    placed = placed.select(meeting.alias("meeting"), side.alias("side"), "table", "label", "content")
    met = placed.join(groups.select("label", "content", "node", "copies", "unit", "codes"), ["label", "content"])
    met = met.select("meeting", "side", "table", "node", "copies", "unit", "codes")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = written(compare_buckets(met.repartition(parts, "meeting").sortWithinPartitions("meeting"), least), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    per_group = groups.select("label", "content", "node", "copies", "smallest").join(links, "node", "left").join(components, "node", "left")
    per_group = per_group.withColumn("component", F.coalesce("component", "node"))
    smallest = per_group.groupBy("component").agg(F.min("smallest").alias("component_id"))
    out = rows.select("vec_id", "label", "content").join(per_group.drop("smallest").join(smallest, "component"), ["label", "content"], "left")
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
