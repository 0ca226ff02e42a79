"""Alignment of the tokens that two tokenizers make of the same text.

The tokenizers report which characters each token covers. Those spans are
coarse: where tokens share a character, only their decoded bytes tell where
each one ends. Cutting a text where a token of both sides ends gives groups of
tokens that stand for the same bytes.
"""

from __future__ import annotations

import functools
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblioflow.llm.batches import WordMemo, add_columns, sums_by_text
from biblioflow.llm.token_ids import words_with_spaces

#: Characters of distinct words whose alignment a worker process keeps.
KEPT_CHARACTERS = 3_000_000
#: New words encoded in one go; the libraries' results take far more memory than the words.
WORDS_AT_ONCE = 20_000


def _byte_level_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: visible Latin-1 characters stand for themselves."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Tokens:
    """The tokens of some words, one after the other: ids, the spans they cover, and how many each word has."""

    def __init__(self, ids: list[int], spans: list[int], sizes: list[int]) -> None:
        self.ids = np.array(ids, np.int64)
        self.begins, self.ends = np.array(spans, np.int64).reshape(-1, 2).T
        self.sizes = np.array(sizes, np.int64)


class ByteLevelSide:
    """A byte-level tokenizer file of the tokenizers library. Its spans count characters."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a process per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        letters = _byte_level_letters()
        vocabulary = sorted((i, t) for t, i in self.tokenizer.get_vocab().items())
        self.pieces = pa.array([bytes(map(letters.get, t)) for _, t in vocabulary], pa.binary())

    def encode(self, words: list[str]) -> Tokens:
        coded = self.tokenizer.encode_batch(words, add_special_tokens=False)
        ids = [c.ids for c in coded]
        spans = chain.from_iterable(chain.from_iterable(c.offsets for c in coded))
        return Tokens(list(chain.from_iterable(ids)), list(spans), list(map(len, ids)))


class PieceSide:
    """A sentencepiece model that puts a space before a text. Its spans count bytes."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        texts = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = pa.array([bytes([int(t[3:5], 16)]) if self.model.is_byte(i) else t.replace("▁", " ").encode()
                                for i, t in enumerate(texts)], pa.binary())

    def encode(self, words: list[str]) -> Tokens:
        """A letter before each word takes the space that the model adds; no piece joins it with what follows."""
        ids, spans, sizes = [], [], []
        for coded in self.model.encode([f"a{w}" for w in words], return_type="proto", num_threads=1):
            before = len(ids)
            for piece in coded.pieces:
                begin = piece.begin
                if begin:
                    ids.append(piece.id)
                    spans += (begin - 1, piece.end - 1)
            sizes.append(len(ids) - before)
        return Tokens(ids, spans, sizes)


def byte_ends(tokens: Tokens, starts: np.ndarray, offsets: np.ndarray | None, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends in the bytes of all words.

    ``starts`` gives each word's place, and ``offsets`` the byte offset of each
    place if places count characters. A span is exact unless its last character
    is shared with the next token or it covers nothing. Such a token ends its
    decoded bytes, ``lengths`` of them, after the one before. A word's last token is exact.
    """
    word_ends = np.zeros(len(tokens.ids), bool)
    word_ends[np.cumsum(tokens.sizes)[tokens.sizes > 0] - 1] = True
    exact = (tokens.ends > tokens.begins) & (word_ends | (np.append(tokens.begins[1:], 0) >= tokens.ends))
    ends = np.repeat(starts, tokens.sizes) + tokens.ends
    ends = offsets[ends] if offsets is not None else ends
    last = np.maximum.accumulate(np.where(exact, np.arange(len(ends)), -1))
    decoded = np.cumsum(lengths)
    return np.where(last < 0, decoded, ends[last] + decoded - decoded[last])


def joined(values: pa.Array, ends: np.ndarray, separator: str | bytes) -> pa.Array:
    """``values`` joined to one text for each run that ends at ``ends``."""
    runs = pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), values)
    return pc.binary_join(runs, separator)


class TextAligner:
    """Aligns whole texts; each distinct word is encoded once while it is kept.

    Both tokenizers cut before a space or line end that follows a visible
    character, so the groups of a text are those of its words, one after the other.
    """

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a, self.b = ByteLevelSide(path_a), PieceSide(path_b)
        self._forget()

    def _forget(self) -> None:
        self.memo, self.characters = WordMemo(), 0
        self.groups = [pa.array([], pa.string())]
        #: Tokens of either side, groups, and 1 if a side doesn't give back the word's bytes.
        self.counts = np.empty((0, 4), np.int64)
        self.links = self.starts = np.empty(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        text = "".join(words)
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum(1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))])
        places = np.cumsum([0, *map(len, words)])[:-1]
        sides, raw = [], pa.array(words, pa.string()).cast(pa.binary())
        broken = np.zeros(len(words), bool)
        for side, starts, at in ((self.a, places, offsets), (self.b, offsets[places], None)):
            tokens = side.encode(words)
            pieces = side.pieces.take(pa.array(tokens.ids))
            broken |= ~pc.equal(joined(pieces, np.cumsum(tokens.sizes), b""), raw).to_numpy(zero_copy_only=False)
            sides.append((tokens, byte_ends(tokens, starts, at, pc.binary_length(pieces).to_numpy())))
        (a, ends_a), (b, ends_b) = sides
        _, cuts_a, cuts_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        sizes = np.bincount(np.repeat(np.arange(len(words)), a.sizes)[cuts_a], minlength=len(words))
        ids = [joined(pa.array(t.ids).cast(pa.string()), cuts + 1, ",") for t, cuts in ((a, cuts_a), (b, cuts_b))]
        groups = joined(pc.binary_join_element_wise(*ids, "|"), np.cumsum(sizes), ";")
        self.characters += len(text)
        self.groups.append(groups.cast(pa.string()))
        self.counts = np.concatenate([self.counts, np.stack([a.sizes, b.sizes, sizes, broken], axis=1)])
        self.links = np.concatenate([self.links, (a.ids[cuts_a] << 32) + b.ids[cuts_b]])

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Numbers of tokens of either side and of groups, the groups as text, and their links, for each text."""
        if self.characters > KEPT_CHARACTERS:
            self._forget()
        numbers, words = self.memo.numbers(words_with_spaces(f" {t}") if t else [] for t in texts)
        if self.memo.fresh:
            fresh, self.memo.fresh = self.memo.fresh, []
            for start in range(0, len(fresh), WORDS_AT_ONCE):
                self._learn(fresh[start:start + WORDS_AT_ONCE])
            self.groups = [pa.concat_arrays(self.groups)]
            self.starts = np.cumsum(self.counts[:, 2]) - self.counts[:, 2]
        counts = self.counts[numbers]
        broken = sums_by_text(counts[:, 3], words) > 0
        counts[np.repeat(broken, words)] = 0
        n_a, n_b, n_groups = sums_by_text(counts[:, :3], words).T
        sizes = counts[:, 2]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[numbers] - ends + sizes, sizes)
        kept = self.groups[0].take(pa.array(numbers[~np.repeat(broken, words)]))
        groups = joined(kept, np.cumsum(np.where(broken, 0, words)), ";").cast(pa.string())
        offsets = np.concatenate([[0], np.cumsum(n_groups)]).astype(np.int32)
        return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), groups,
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(self.links[at]))]


@functools.lru_cache(maxsize=1)
def text_aligner(path_a: str, path_b: str) -> TextAligner:
    """The aligner of a worker process; its words outlive a task."""
    return TextAligner(path_a, path_b)


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``docs`` with how the tokens of two tokenizers share each text.

    ``path_a`` is a byte-level file of the tokenizers library, which encodes
    the text behind a space, and ``path_b`` a sentencepiece model, which adds
    that space itself. New columns, replacing any of the same names: ``n_a``,
    ``n_b`` and ``n_groups`` count tokens and groups; ``groups`` lists the
    groups' ids as ``a1,a2|b1;a3|b2``; ``links`` holds, for each place where
    tokens of both sides end, the two ids as one number, ``a * 2^32 + b``.
    Null and empty texts have no tokens, nor do texts that one side doesn't
    give back byte by byte. Texts are aligned whole, however long.
    """
    long = T.LongType()
    fields = [T.StructField("n_a", long), T.StructField("n_b", long), T.StructField("n_groups", long),
              T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(long))]
    return add_columns(docs, "text", fields, lambda: text_aligner(path_a, path_b).align)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(link, count, best)``: how often each pair of ids is linked, and whether no other is for its second id."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("count"))
    second = F.col("link").bitwiseAND((1 << 32) - 1)
    most = counts.groupBy(second.alias("b")).agg(F.max("count").alias("most"))
    return (counts.withColumn("b", second).join(F.broadcast(most), "b")
            .select("link", "count", (F.col("count") == F.col("most")).alias("best")))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` without its links, but with their number, how many are the ``best``, and the sum of their counts.

    ``aligned`` must be a written table and have a ``row`` that tells its rows
    apart. Of two tokens that end together one ends with the other's bytes, so
    there are no more distinct links than the two vocabularies have bytes,
    however large the corpus: their counts fit every worker.
    """
    scores = (aligned.select("row", F.explode("links").alias("link")).join(F.broadcast(counts), "link").groupBy("row")
              .agg(F.count(F.lit(1)).alias("n_links"), F.sum(F.col("best").cast("long")).alias("n_best"),
                   F.sum("count").alias("count_sum")))
    numbers = ["n_links", "n_best", "count_sum"]
    return aligned.drop("links", *numbers).join(scores, "row", "left").fillna(0, numbers)
