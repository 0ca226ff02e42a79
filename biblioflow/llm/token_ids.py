"""Token ids of whole texts, encoded once per distinct word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np

from biblioflow.llm.batches import WordMemo, sums_by_text

#: Strings that the tokenizer holds encoded at a time.
STRINGS_PER_CALL = 4096
#: Words that are encoded as one string.
WORDS_PER_STRING = 200

_WORD_END = re.compile(r"(?<=\S)(?=[ \n])")
#: ASCII punctuation from a letter or digit up to white space, without the signs of special tokens.
#: The pattern starts with the sign, which is quick to search for.
_MARKS_BEHIND_WORD = re.compile(r"([!-/:;=?@\[-^`{}~])(?<=[^\W_].)([!-/:;=?@\[-^`{}~]*)(?=\s|$)")


def words_with_spaces(text: str) -> list[str]:
    """Cut before each space or line end that follows a visible character.

    Byte-level tokenizers attach a space to the word behind it and never
    join a visible character with the space after it, so the ids of the
    pieces, put together, are the ids of the text.
    """
    separators = text.count(" ") + text.count("\n")
    words = text.split()
    single = len(words) == separators + 1 and len("".join(words)) + separators == len(text)
    if not single or "\0" in text:
        return _WORD_END.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def words_without_spaces(text: str) -> list[str]:
    """Cut at spaces and line ends, for tokenizers that lower case and drop white space.

    Lower case here already makes more words equal. Texts in which that could
    make a special token, or where the form of a letter depends on its place
    in the word, are left to the tokenizer.
    """
    if "<|" not in text and "Σ" not in text:
        text = text.lower()
    return text.replace("\n", " ").split(" ")


def words_and_marks(text: str) -> list[str]:
    """``words_without_spaces`` with the punctuation behind a word on its own.

    For tokenizers that also cut between letters or digits and other signs.
    Words then repeat more often.
    """
    return words_without_spaces(_MARKS_BEHIND_WORD.sub(r" \1\2", text))


def library_encoder(path: str) -> Callable[[list[str]], Iterator[list[int]]]:
    """Encode strings one after the other with the tokenizer file at ``path``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a process per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(texts: list[str]) -> Iterator[list[int]]:
        for i in range(0, len(texts), STRINGS_PER_CALL):
            # Without the places of tokens in their text, which nobody reads here.
            for encoding in tokenizer.encode_batch_fast(texts[i:i + STRINGS_PER_CALL], add_special_tokens=False):
                yield encoding.ids

    return encode


def word_ends(path: str) -> np.ndarray:
    """For each id of the tokenizer file at ``path``, whether its token ends a word; all False if none is marked so."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    mark, tokens = tokenizer.model.end_of_word_suffix, tokenizer.get_vocab(with_added_tokens=False)
    ends = np.zeros(max(tokenizer.get_vocab().values(), default=-1) + 1, bool)
    if mark:
        ends[[i for token, i in tokens.items() if token.endswith(mark)]] = True
    return ends


def encode_joined(words: list[str], encode: Callable[[list[str]], Iterator[list[int]]], ends: np.ndarray) -> Iterator[list[int]]:
    """Ids of each word, from a tokenizer that drops white space and marks the tokens that end a word.

    A call for one short string costs more than its tokens. So words of
    letters alone are encoded many at a time, with spaces between, and the ids
    are cut behind the marks. Where a tokenizer cuts such a word itself, there
    are more marks than words, and these words are encoded one by one.
    """
    plain = [w for w in words if w.isalpha()] if ends.any() else []
    groups = [plain[i:i + WORDS_PER_STRING] for i in range(0, len(plain), WORDS_PER_STRING)]

    def cut() -> Iterator[list[int]]:
        for group, ids in zip(groups, encode([" ".join(g) for g in groups])):
            stops = (np.flatnonzero(ends[ids]) + 1).tolist()
            if len(stops) == len(group) and stops[-1] == len(ids):
                yield from (ids[a:b] for a, b in zip([0, *stops], stops))
            else:
                yield from encode(group)

    joined, single = cut(), encode([w for w in words if not (plain and w.isalpha())])
    for word in words:
        yield next(joined if plain and word.isalpha() else single)


class TextEncoder:
    """Ids of whole texts: ``encode_words`` sees each new word once."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[list[int]]],
                 split: Callable[[str], list[str]], limit: int = 1_000_000) -> None:
        self.encode_words, self.split, self.limit = encode_words, split, limit
        self._forget()

    def _forget(self) -> None:
        self.memo = WordMemo(self.limit)
        self.ids, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of each text."""
        if len(self.memo) >= self.limit:
            self._forget()
        numbers, words = self.memo.numbers(self.split(t) if t else [] for t in texts)
        if self.memo.fresh:
            ids, sizes = array("I"), array("q")
            for word in self.encode_words(self.memo.fresh):
                ids.extend(word)
                sizes.append(len(word))
            self.memo.fresh = []
            self.ids = np.concatenate([self.ids, np.frombuffer(ids, np.uint32)])
            self.sizes = np.concatenate([self.sizes, np.frombuffer(sizes, np.int64)])
            self.starts = np.cumsum(self.sizes) - self.sizes
        if not len(numbers):
            return np.empty(0, np.uint32), words
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends + sizes, sizes)
        return self.ids[at], sums_by_text(sizes, words)
