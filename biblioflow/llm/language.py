"""Language identification with segmentation-marginalised unigrams.

Every language gets a probability for each piece of a fixed public
vocabulary. A word's probability is the sum over all ways to cut it into
pieces, which a forward pass adds up without listing them; a text's is the
product over its words.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblioflow.llm.batches import WordMemo, add_columns, hashed_share, sums_by_text

LETTERS = regex.compile(r"\p{L}+")
#: Longer runs of letters, such as sentences of scripts without spaces, are learnt from in parts of this length.
LONGEST_RUN = 64
LONGEST_PIECE = 10
UNDETERMINED = "und"
#: Texts whose words are held as strings and scores at a time; the words take many times the memory of the texts.
TEXTS_AT_ONCE = 100
#: Added to every expected count, so that unseen pieces stay possible.
SMOOTHING = 0.1


def read_pieces(path: str) -> list[str]:
    """Lower-case letter pieces of a rank file (base64 piece and rank per line).

    A leading space marks pieces that begin a word.
    """
    pieces = {" "}
    with open(path, "rb") as lines:
        for line in lines:
            try:
                piece = base64.b64decode(line.split()[0]).decode().lower()
            except UnicodeDecodeError:
                continue
            if len(piece) <= LONGEST_PIECE and piece.strip() and LETTERS.fullmatch(piece.removeprefix(" ")):
                pieces.add(piece)
    return sorted(pieces)


class Lattice:
    """All segmentations of words of one length, side by side."""

    def __init__(self, numbers: dict[str, int], words: list[str]) -> None:
        self.n, self.words, self.numbers = len(words[0]), words, numbers

    def pieces(self, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """(start, piece number of each word) of the pieces that end at ``end``.

        A letter outside the vocabulary is a piece of its own, number
        ``len(numbers)``; other missing pieces have the number after it.
        """
        get, unknown = self.numbers.get, len(self.numbers)
        for start in range(max(0, end - LONGEST_PIECE), end):
            missing = unknown + (end - start > 1)
            yield start, np.array([get(w[start:end], missing) for w in self.words])


def by_length(words: list[str], at_once: int = 20_000) -> Iterator[list[int]]:
    """Positions of words of equal length, in groups of bounded size."""
    groups = defaultdict(list)
    for i, w in enumerate(words):
        groups[len(w)].append(i)
    for own in groups.values():
        for i in range(0, len(own), at_once):
            yield own[i:i + at_once]


def word_scores(words: list[str], numbers: dict[str, int], probability: np.ndarray) -> np.ndarray:
    """Log probability of each word (rows) in each language (columns)."""
    out = np.zeros((len(words), probability.shape[1]))
    for own in by_length(words) if out.size else ():
        lattice = Lattice(numbers, [words[i] for i in own])
        window = {0: np.ones((len(own), probability.shape[1]))}
        scale = np.zeros((len(own), 1))
        for end in range(1, lattice.n + 1):
            window[end] = sum(window[start] * probability[p] for start, p in lattice.pieces(end))
            window.pop(end - LONGEST_PIECE, None)
            if end % 8 == 0:  # long words would leave the range of doubles
                most = window[end].max(axis=1, keepdims=True)
                window = {k: v / most for k, v in window.items()}
                scale += np.log(most)
        out[own] = np.log(np.maximum(window[lattice.n], 1e-300)) + scale
    return out


def expected_pieces(words: list[str], weights: np.ndarray, numbers: dict[str, int]) -> np.ndarray:
    """How often each piece occurs in the words, averaged over all segmentations.

    ``weights`` has a row per word and a column per language. Segmentations
    count by a prior that gives every piece the same probability.
    """
    prior = np.full(len(numbers) + 2, 1 / len(numbers))
    prior[-1] = 0
    out = np.zeros((len(numbers) + 2, weights.shape[1]))
    for own in by_length(words):
        lattice = Lattice(numbers, [words[i] for i in own])
        pieces = [list(lattice.pieces(end)) for end in range(1, lattice.n + 1)]
        forward = np.zeros((lattice.n + 1, len(own)))
        backward = np.zeros((lattice.n + 1, len(own)))
        forward[0] = backward[-1] = 1
        for end in range(1, lattice.n + 1):
            for start, p in pieces[end - 1]:
                forward[end] += forward[start] * prior[p]
        for end in range(lattice.n, 0, -1):
            for start, p in pieces[end - 1]:
                backward[start] += backward[end] * prior[p]
        for end in range(1, lattice.n + 1):
            for start, p in pieces[end - 1]:
                share = forward[start] * prior[p] * backward[end] / np.maximum(forward[-1], 1e-300)
                np.add.at(out, p, share[:, None] * weights[own])
    return out


def marked_words(text: str) -> list[str]:
    """Lower-case runs of letters, each behind the mark of a word's start."""
    return [" " + w for w in LETTERS.findall(text.lower())]


def fit_languages(docs: DataFrame, vocabulary: str, texts_per_language: int = 4000) -> dict:
    """Learn piece probabilities from ``docs`` (doc_id, text, lang).

    Rows without text or language are left out. Each language learns from
    about ``texts_per_language`` texts, chosen by a hash of doc_id; fewer if
    it has fewer. The model's size is the vocabulary times the languages.
    """
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages, pieces = sorted(counts), read_pieces(vocabulary)
    model = {"languages": languages, "pieces": pieces}
    if not languages:
        return model | {"probability": np.zeros((len(pieces) + 2, 0))}
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / counts[k]))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, column = {p: i for i, p in enumerate(pieces)}, {k: i for i, k in enumerate(languages)}
        total = np.zeros((len(pieces) + 2, len(languages)))
        for batch in batches:
            words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for w in marked_words(text):
                    for i in range(0, len(w), LONGEST_RUN):
                        words[w[i:i + LONGEST_RUN]][column[lang]] += 1
            if words:
                total += expected_pieces(list(words), np.array(list(words.values())), numbers)
        at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total[at])],
                                         names=["piece", "language", "n"])

    sample = docs.where(hashed_share(F.col("doc_id"), share[F.col("lang")])).select("text", "lang")
    found = sample.mapInArrow(count, "piece long, language long, n double")
    total = np.zeros((len(pieces) + 2, len(languages)))
    for r in found.groupBy("piece", "language").agg(F.sum("n").alias("n")).collect():
        total[r["piece"], r["language"]] = r["n"]
    total[:-1] += SMOOTHING
    total[-1] = 0  # pieces outside the vocabulary
    return model | {"probability": total / total.sum(axis=0)}


def identify_language(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) for the whole column ``text``.

    A text that is null or has no letter, or any text if the model has no
    language, gets ``und`` and score 0. Of equally likely languages the first
    by name wins. Existing columns with the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # vocabulary times languages

    def scorer():
        languages, probability = shared.value["languages"], shared.value["probability"]
        numbers = {p: i for i, p in enumerate(shared.value["pieces"])}
        memo, known = WordMemo(), np.zeros((0, len(languages) + 1))

        def score_few(texts: list[str | None]) -> list[pa.Array]:
            nonlocal memo, known
            if len(memo) >= memo.limit:
                memo, known = WordMemo(), known[:0]
            at, sizes = memo.numbers((t or "").lower().split() for t in texts)
            if memo.fresh:
                runs = [LETTERS.findall(w) for w in memo.fresh]
                distinct = list(dict.fromkeys(" " + r for own in runs for r in own))
                place = {w: i for i, w in enumerate(distinct)}
                scores = np.column_stack([word_scores(distinct, numbers, probability),
                                          np.ones(len(distinct))])
                flat = np.array([place[" " + r] for own in runs for r in own], np.int64)
                known = np.concatenate([known, sums_by_text(scores[flat], np.array([len(r) for r in runs], np.int64))])
                memo.fresh = []
            total = sums_by_text(known[at], sizes)
            best, share = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if languages:
                logs = total[:, :-1]
                top = logs.argmax(axis=1)
                share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                clear = total[:, -1] > 0.5  # it has a letter
                share = np.where(clear, share, 0.0)
                best = [languages[i] if ok else UNDETERMINED for i, ok in zip(top, clear)]
            return [pa.array(best, pa.string()), pa.array(share, pa.float64())]

        def score(texts: list[str | None]) -> list[pa.Array]:
            parts = [score_few(texts[i:i + TEXTS_AT_ONCE]) for i in range(0, max(1, len(texts)), TEXTS_AT_ONCE)]
            return [pa.concat_arrays(column) for column in zip(*parts)]

        return score

    return add_columns(docs, "text", [T.StructField("lang_pred", T.StringType()),
                                      T.StructField("score", T.DoubleType())], scorer)
