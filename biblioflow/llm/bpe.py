"""Byte-pair encoding and decoding of streams of text in constant memory.

A merge can only change tokens within a bounded distance of the text that is
still to come. That distance follows from the merge list alone, so tokens
further back are stable and leave the buffer at once.
"""

from __future__ import annotations

import codecs
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from biblioflow.llm.batches import add_columns
from biblioflow.llm.token_ids import TextEncoder, words_without_spaces


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Merges:
    """A merge list with its sufficient lookahead."""

    def __init__(self, merges: Iterable[tuple[str, str]]) -> None:
        self.rank: dict[tuple[str, str], int] = {}
        for pair in map(tuple, merges):
            self.rank.setdefault(pair, len(self.rank))
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """How many letters behind a token can still change it.

        Whether a token comes about where its letters stand depends on what
        its right part might join instead: an earlier merge with what follows.
        That merge in turn depends on what follows it. Ranks fall along such a
        chain, so one pass over the list finds the longest.
        """
        need: dict[str, int] = {}  # letters behind a token that decide whether it comes about
        reach: dict[str, int] = {}  # the same for what a token might become part of
        for left, right in self.rank:
            token = left + right
            own = max(need.get(right, 0), need.get(left, 0) - len(right), reach.get(right, 0))
            need[token] = max(need.get(token, 0), own)
            reach[left] = max(reach.get(left, 0), len(right) + need[token])
        return max([1, *reach.values()])

    def encode(self, letters: list[str]) -> list[str]:
        """Join the pair of lowest rank, the leftmost first, until none is left."""
        rank, parts = self.rank, list(letters)
        if len(parts) > 40:
            return self._encode_long(parts)
        while len(parts) > 1:
            best = min(pairs := [rank.get(p, 1 << 30) for p in zip(parts, parts[1:])])
            if best == 1 << 30:
                break
            i = pairs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _encode_long(self, parts: list[str | None]) -> list[str]:
        """The same by a heap of pairs, for long runs of letters."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(r, i, p) for i, p in enumerate(zip(parts, parts[1:])) if (r := self.rank.get(p)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, (left, right) = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = left + right, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (r := self.rank.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (r, a, (parts[a], parts[b])))
        return [p for p in parts if p is not None]

    def stream(self, letters: Iterable[str], last: str = "") -> Iterator[str]:
        """Tokens of a run of letters of any length, each as soon as it is stable.

        ``last`` is added to the final letter. The buffer holds at most three
        times the lookahead and the longest token.
        """
        held: list[str] = []
        for letter in letters:
            held.append(letter)
            if len(held) > 2 * self.lookahead + 256:
                end = 0
                for token in self.encode(held[:-1]):
                    if end + len(token) > len(held) - 1 - self.lookahead:
                        break
                    end += len(token)
                    yield token
                held = held[end:]
        if held:
            held[-1] += last
            yield from self.encode(held)


class Codec:
    """Encoder and decoder of one tokenizer file with byte-level merges."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.merges = Merges(tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.word_end = model["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.tokens = {i: t for t, i in (self.ids | special).items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        self.folds = {s["type"] for s in steps}
        parts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        # Byte-level tokenizers without a pattern of their own use this public one.
        pattern = next((p["pattern"]["Regex"] for p in parts if p["type"] == "Split"),
                       r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
        self.words = regex.compile(pattern)
        self.letters = byte_letters()
        self.bytes_out = (spec["decoder"] or {}).get("type") == "ByteLevel"

    def encode(self, text: str) -> list[int]:
        """Ids of one text, with the strings of special tokens as those tokens."""
        out: list[int] = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            if "NFC" in self.folds:
                part = unicodedata.normalize("NFC", part)
            if "Lowercase" in self.folds:
                part = part.lower() if "Σ" not in part else part.replace("Σ", "σ").lower()
            for word in self.words.findall(part):
                letters = [self.letters[b] for b in word.encode("utf-8", "replace")]
                if len(letters) > self.merges.lookahead:
                    tokens = self.merges.stream(letters, self.word_end)
                else:
                    letters[-1] += self.word_end
                    tokens = self.merges.encode(letters)
                out.extend(map(self.ids.__getitem__, tokens))
        return out

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of a stream of ids, piece by piece.

        With a byte-level decoder, bytes wait until they make up a letter.
        Without a decoder the tokens themselves follow each other, a space between.
        """
        if not self.bytes_out:
            for i, number in enumerate(ids):
                yield " " + self.tokens[number] if i else self.tokens[number]
            return
        codes = {letter: byte for byte, letter in self.letters.items()}
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for number in ids:
            token = self.tokens[number]
            data = token.encode() if token in self.special else bytes(codes[c] for c in token)
            yield state.decode(data)
        yield state.decode(b"", final=True)


def word_encoder(codec: Codec) -> TextEncoder:
    """``codec`` for whole texts, each distinct word encoded once.

    Only for codecs that drop white space between words.
    """
    return TextEncoder(lambda words: [codec.encode(w) for w in words], words_without_spaces)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with n_tokens, ids (32-bit little-endian) and decoded for its column ``text``.

    ``tokenizer`` names a file whose vocabulary drops white space. A null text
    counts as empty: no ids and the empty text. Existing columns with the
    three names are replaced.
    """
    def coder():
        codec = Codec(tokenizer)
        encoder = word_encoder(codec)

        def code(texts: list[str | None]) -> list[pa.Array]:
            ids, sizes = encoder.encode(texts)
            out, stop = [], 0
            for n in sizes.tolist():
                own = ids[stop:stop + n]
                out.append((own.astype("<u4").tobytes(), "".join(codec.decode(own.tolist()))))
                stop += n
            return [pa.array(sizes, pa.int64()), pa.array([x for x, _ in out], pa.binary()), pa.array([x for _, x in out], pa.string())]

        return code

    return add_columns(docs, "text", [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
                                      T.StructField("decoded", T.StringType())], coder)
