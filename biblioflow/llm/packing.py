"""Packs documents into training sequences of a fixed size, with hardly any padding.

Shortest-pack-first over the length histogram: whole chunks of a document
fill sequences of their own; what is left of each document is placed by
length, longest first, always into the emptiest pack that has room. Only the
histogram (at most ``size`` counts) takes part, so the plan costs the same
for any number of documents. Documents then take their places by rank among
the documents of equal length.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.llm.batches import written
from biblioflow.llm.token_ids import TextEncoder, library_encoder, words_with_spaces

#: A join side of at most so many narrow rows may be broadcast (about 50 MB).
BROADCAST_ROWS = 2_000_000
#: Shorter gaps are padded rather than filled with a sliver of a document.
LEAST_PIECE = 8


def pack_histogram(counts: dict[int, int], size: int, least_piece: int = LEAST_PIECE) -> list[tuple]:
    """Places for ``counts[length]`` documents of each length below ``size``.

    Returns rows (length, first rank, end rank, start, piece length, sequence,
    offset): the document of rank r puts the tokens from ``start`` on into
    sequence ``sequence + r - first rank`` at ``offset``.
    """
    packs: list[tuple[int, int, tuple]] = []  # (-free tokens, packs alike, lengths in them)
    for length in sorted((n for n in counts if n), reverse=True):
        left = counts[length]
        while left:
            if packs and -packs[0][0] >= length:
                free, alike, held = heapq.heappop(packs)
                if alike > left:
                    heapq.heappush(packs, (free, alike - left, held))
            else:
                free, alike, held = -size, left, ()
            placed = min(alike, left)
            heapq.heappush(packs, (free + length, placed, (*held, length)))
            left -= placed
    # The emptiest packs are given up; their documents are cut to fill the gaps of the others.
    tokens = sum(length * n for length, n in counts.items())
    keep = -(-tokens // size)
    rank: dict[int, int] = defaultdict(int)
    rows, gaps, loose, sequence = [], [], [], 0
    for free, alike, held in sorted(packs, key=lambda p: (-p[0], p[2])):
        kept = min(alike, max(0, keep - sequence))
        offset = 0
        for length in held:
            first = rank[length]
            rank[length] += alike
            if kept:
                rows.append((length, first, first + kept, 0, length, sequence, offset))
            if alike > kept:
                loose.append((length, first + kept, first + alike, 0))
            offset += length
        if kept and free:
            gaps.append((sequence, kept, offset))
        sequence += kept
    small = [g for g in gaps if size - g[2] < least_piece]
    gaps = [g for g in gaps if size - g[2] >= least_piece]
    while loose:
        length, first, end, start = loose.pop()
        if not gaps:  # what the small gaps would have held
            gaps.append((sequence, end - first, 0))
            sequence += end - first
        at, alike, offset = gaps.pop()
        n, piece = min(end - first, alike), min(length - start, size - offset)
        rows.append((length, first, first + n, start, piece, at, offset))
        if end - first > n:
            loose.append((length, first + n, end, start))
        if alike > n:
            gaps.append((at + n, alike - n, offset))
        if length - start > piece:
            loose.append((length, first, first + n, start + piece))
        if size - offset > piece:
            (gaps if size - offset - piece >= least_piece else small).append((at, n, offset + piece))
    return rows


class Places:
    """Looks up the pieces of the document of a given length and rank."""

    def __init__(self, rows: list[tuple]) -> None:
        by_length = defaultdict(list)
        for length, *row in rows:
            by_length[length].append(row)
        self.cuts, self.rows = {}, {}
        for length, own in by_length.items():
            cuts = self.cuts[length] = np.unique([x for r in own for x in r[:2]])
            self.rows[length] = [[] for _ in cuts]
            for r in own:
                for i in range(*np.searchsorted(cuts, r[:2])):
                    self.rows[length][i].append(r)

    def pieces(self, length: int, rank: int) -> list[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of each piece."""
        own = self.rows[length][np.searchsorted(self.cuts[length], rank, "right") - 1]
        return [(start, n, sequence + rank - first, offset) for first, _, start, n, sequence, offset in own]


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Ids of each document, its length beyond full sequences, and its rank in its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(library_encoder(tokenizer), words_with_spaces)
        part, seen, full = TaskContext.get().partitionId(), defaultdict(int), 0
        for batch in batches:
            ids, sizes = encoder.encode(batch.column(1).to_pylist())
            stops = np.cumsum(sizes)
            columns: list[list] = [[], [], [], [], []]
            for stop, n in zip(stops.tolist(), sizes.tolist()):
                n += 1
                rest = n % size
                data = np.append(ids[stop - n + 1:stop], np.uint32(end_id)).astype("<u4").tobytes()
                for column, value in zip(columns, (n, rest, seen[rest], full, data)):
                    column.append(value)
                seen[rest] += 1
                full += n // size
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(batch), pa.int32()),
                 *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "part", "doc_tokens", "rest", "rank", "full", "ids"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part int, "
                                "doc_tokens long, rest int, rank long, full long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``size`` tokens.

    Returns one row per piece of a document: doc_id, start, length, ids,
    doc_tokens, sequence_id, offset. Each token lies in exactly one piece.
    A null text counts as empty and yields its end token alone; repeated rows
    are packed one by one; an empty table gives an empty result. Sequence ids
    are unique, not consecutive.
    """
    table = written(encode_documents(docs.select("doc_id", "text"), tokenizer, end_id, size), "token-ids")
    counts = table.groupBy("rest", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "length-counts")
    # At most ``size`` rows, whatever the number of documents.
    histogram = {r["rest"]: r["n"] for r in counts.groupBy("rest").agg(F.sum("n").alias("n")).collect()}
    rows = pack_histogram(histogram, size)
    offsets = counts.select("rest", "part", "before")
    if counts.count() <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(rows)
        for batch in batches:
            got = {k: batch.column(k).to_pylist() for k in batch.schema.names if k != "doc_id"}
            at, out = [], []
            for i, (n, rest, rank, full, part, before, data) in enumerate(zip(*(
                    got[k] for k in ("doc_tokens", "rest", "rank", "full", "part", "before", "ids")))):
                pieces = [(k * size, size, (part + 1 << 40) + full + k, 0) for k in range(n // size)]
                if rest:
                    pieces += [(n - rest + start, *p) for start, *p in places.pieces(rest, before + rank)]
                for start, length, sequence, offset in pieces:
                    at.append(i)
                    out.append((start, length, data[4 * start:4 * (start + length)], n, sequence, offset))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return table.join(offsets, ["rest", "part"]).mapInArrow(
        place, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
