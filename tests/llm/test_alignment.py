"""Aligned tokens against whole texts encoded and cut by their bytes, on small made-up rows."""

from __future__ import annotations

import functools
import os
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from biblioflow.llm.alignment import TextAligner, align_tokens, link_counts, score_links
from biblioflow.llm.batches import written

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["the", "garden", " ", "  ", "\n", "\n\n", "\t", "é", "日本語", "𝒳𝒴", "½", "ﬁ", ".", "...", "'s", "12345", "x" * 40,
         "<|endoftext|>", "<s>", "<0x0A>", "\x00", "\x1c", "​", " ", "re", "ing", "नमस्ते"]
#: Made up for the tests: null, empty, blank, long and mixed texts, and one that holds the sign for a space.
TEXTS = [None, "", " ", "  ", "\n", " a ", "a", "a▁b c", "word " * 3000, "日本" * 2000] + [
    "".join(random.Random(seed).choices(PARTS, k=60)) for seed in range(120)]


@functools.cache
def tools():
    tokenizer, model = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    return tokenizer, model, TextAligner(BYTE_LEVEL, PIECES)


def by_hand(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of a text's tokens from the bytes of its whole encodings."""
    if not text:
        return []
    tokenizer, model, sides = tools()
    ids_a, ids_b = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    raw_a, raw_b = sides.a.pieces.take(pa.array(ids_a)).to_pylist(), sides.b.pieces.take(pa.array(ids_b)).to_pylist()
    if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
        return []
    groups, rest_b, size_a, size_b = [([], [])], list(zip(ids_b, raw_b)), 0, 0
    for i, raw in zip(ids_a, raw_a):
        groups[-1][0].append(i)
        size_a += len(raw)
        while rest_b and size_b < size_a:
            i, raw = rest_b.pop(0)
            groups[-1][1].append(i)
            size_b += len(raw)
        if size_a == size_b:
            groups.append(([], []))
    return groups[:-1]


def test_alignment_equals_that_of_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "x")],
                                 "doc_id long, text string, groups string")
    aligned = written(align_tokens(docs, BYTE_LEVEL, PIECES).withColumn("row", F.monotonically_increasing_id()), "aligned")
    scored = score_links(aligned, link_counts(aligned)).collect()
    assert len(scored) == len(TEXTS) + 1
    groups = [by_hand(TEXTS[row["doc_id"]]) for row in scored]
    counts = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    for row, want in zip(scored, groups):
        assert row["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in want)
        links = [(a[-1], b[-1]) for a, b in want]
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in want), sum(len(b) for _, b in want))
        assert row["n_groups"] == row["n_links"] == len(links)
        assert row["n_best"] == sum(counts[x] == most[x[1]] for x in links)
        assert row["count_sum"] == sum(counts[x] for x in links)
    assert align_tokens(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0
