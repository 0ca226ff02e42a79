"""Token ids in compressed shard files that answer questions without unpacking.

A shard file holds blocks of documents in ascending order. Each block is a
wavelet matrix: one plane of bits per binary digit of the ids, which gives
the id at a place, counts an id and finds its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm.token_ids import TextEncoder, encode_joined, library_encoder, word_ends, words_and_marks
from biblioflow.session import new_table_path

#: A block closes with the document that fills it, so memory stays bounded.
BLOCK_TOKENS = 1 << 19
SHARD_SCHEMA = "shard int, block int, levels int, n_tokens long, doc_ids array<long>, sizes array<long>, planes binary"


class WaveletMatrix:
    """A sequence of ids below ``2 ** levels`` as planes of bits, highest digit first."""

    def __init__(self, planes: np.ndarray, n: int) -> None:
        self.planes, self.n, self.levels = planes, n, len(planes)
        self._ranks: np.ndarray | None = None

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        """Each plane orders the ids by its digit, zeros first, for the next."""
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = np.empty((levels, -(-len(ids) // 8)), np.uint8)
        for i, level in enumerate(range(levels - 1, -1, -1)):
            ones = (ids >> level & 1).astype(bool)
            planes[i] = np.packbits(ones)
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(planes, len(ids))

    def all(self) -> np.ndarray:
        """The whole sequence, put together from the last plane up."""
        out = np.zeros(self.n, np.uint16 if self.levels <= 16 else np.uint32)
        for i in range(self.levels - 1, -1, -1):
            ones = np.unpackbits(self.planes[i], count=self.n).view(bool)
            zeros = self.n - np.count_nonzero(ones)
            above = np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | out.dtype.type(1 << self.levels - 1 - i)
            out = above
        return out

    def _ones(self, level: int, end: int) -> int:
        """Ones of a plane before ``end``: counts per byte, and the bits of the last byte."""
        if self._ranks is None:
            counts = np.cumsum(np.bitwise_count(self.planes), axis=1, dtype=np.int64)
            self._ranks = np.pad(counts, ((0, 0), (1, 0)))
        byte, bit = divmod(end, 8)
        rest = int(self.planes[level, byte]) >> 8 - bit if bit else 0
        return int(self._ranks[level, byte]) + rest.bit_count()

    def _zeros(self, level: int) -> int:
        return self.n - self._ones(level, self.n)

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for level in range(self.levels):
            bit = self._ones(level, i + 1) - self._ones(level, i)
            i = self._zeros(level) + self._ones(level, i) if bit else i - self._ones(level, i)
            value = value * 2 + bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie below the last plane."""
        start = 0
        for level in range(self.levels):
            if value >> self.levels - 1 - level & 1:
                zeros = self._zeros(level)
                start, end = zeros + self._ones(level, start), zeros + self._ones(level, end)
            else:
                start, end = start - self._ones(level, start), end - self._ones(level, end)
        return start, end

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs before place ``end``."""
        start, end = self._range(value, end)
        return end - start

    def select(self, value: int, k: int) -> int:
        """The place of occurrence number ``k``, from 0, of ``value``; -1 if there are fewer."""
        start, end = self._range(value, self.n)
        if k >= end - start:
            return -1
        i = start + k
        for level in range(self.levels - 1, -1, -1):
            bit = value >> self.levels - 1 - level & 1
            want = i - self._zeros(level) if bit else i
            low, high = 0, self.n - 1
            while low < high:  # the first place with so many equal bits up to it
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                low, high = (low, middle) if (ones if bit else middle + 1 - ones) > want else (middle + 1, high)
            i = low
        return i


def write_token_shards(docs: DataFrame, tokenizer: str, end_id: int = 2, levels: int = 16) -> str:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each and write shard files.

    Returns the folder below the shared folder. Shards and the documents in
    them ascend by doc_id, null ids first; equal ids follow by text. A null
    text counts as empty. ``levels`` digits must hold every id.
    """
    ends = word_ends(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode_strings = library_encoder(tokenizer)
        encoder = TextEncoder(lambda words: encode_joined(words, encode_strings, ends), words_and_marks)
        shard, blocks = TaskContext.get().partitionId(), 0
        doc_ids, sizes, held = [], [], []

        def block() -> pa.RecordBatch:
            nonlocal blocks, doc_ids, sizes, held
            counts = np.concatenate(sizes)
            ids, stops = np.concatenate(held), np.cumsum(counts)
            with_end = np.insert(ids, stops, end_id)
            if len(with_end) and int(with_end.max()) >> levels:
                raise ValueError(f"an id needs more than {levels} binary digits")
            matrix = WaveletMatrix.build(with_end, levels)
            row = {"shard": shard, "block": blocks, "levels": levels, "n_tokens": len(with_end), "doc_ids": doc_ids,
                   "sizes": (counts + 1).tolist(), "planes": matrix.planes.tobytes()}
            blocks, doc_ids, sizes, held = blocks + 1, [], [], []
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("levels", pa.int32()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("planes", pa.binary())]))

        for batch in batches:
            for part in (batch.slice(i, 100) for i in range(0, len(batch), 100)):
                ids, counts = encoder.encode(part.column(1).to_pylist())
                doc_ids += part.column(0).to_pylist()
                sizes.append(counts)
                held.append(ids)
                if sum(map(len, held)) >= BLOCK_TOKENS:
                    yield block()
        if doc_ids:
            yield block()

    spark = docs.sparkSession
    path = new_table_path(spark, "token-shards")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)
    return path


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the shard files at ``path``: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before, in all shards.
    """
    blocks = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # A few numbers per block of half a million tokens.
    sizes = sorted((r["shard"], r["block"], r["n_tokens"]) for r in blocks.select("shard", "block", "n_tokens").toLocalIterator())
    starts, total = {}, 0
    for shard, block, n in sizes:
        starts[shard, block], total = total, total + n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                planes = np.frombuffer(row["planes"], np.uint8).reshape(row["levels"], -1)
                ids = WaveletMatrix(planes, row["n_tokens"]).all().astype("<u4")
                stops = np.cumsum(row["sizes"])
                begin = stops - row["sizes"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begin + starts[row["shard"], row["block"]]),
                     pa.array(row["sizes"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(begin, stops)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
