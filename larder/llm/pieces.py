"""Encoding texts piece by piece, each distinct piece once.

Byte-level tokenizers never merge across the start of a word, and a word takes
the space before it along. A text may therefore be cut before every single
space, and its tokens are those of its pieces in order.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

#: How byte-level tokenizers of this family cut text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: What a remembered piece or word takes besides its letters and ids, in bytes.
ENTRY_BYTES = 200

#: Where a text with runs of spaces may be cut: before a single space.
BETWEEN_WORDS = regex.compile(r"(?<=\S)(?= \S)")


class _Numbers(dict):
    """Numbers pieces as they are first asked for; ``prefix`` comes before each."""

    def __init__(self, prefix: str, pending: list[str], table: PieceTable):
        super().__init__()
        self.prefix, self.pending, self.table = prefix, pending, table

    def __missing__(self, piece: str) -> int:
        number = self[piece] = self.table.size + len(self.pending)
        self.pending.append(self.prefix + piece)
        return number


class PieceTable:
    """Token ids of the pieces seen so far.

    ``encode`` turns new pieces into ids. When the pieces take about ``limit``
    bytes the table starts again, so its memory stays bounded.
    With ``spaced`` false, spaces have no tokens and don't go with a piece."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], spaced: bool = True, limit: int = 100_000_000):
        self.encode, self.spaced, self.limit = encode, spaced, limit
        self._clear()

    def _clear(self) -> None:
        self.size, self.held, self.pending = 0, 0, []
        self.first = _Numbers("", self.pending, self)
        self.later = _Numbers(" ", self.pending, self) if self.spaced else self.first
        self.ids, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _learn(self) -> None:
        if self.pending:
            gc.disable()  # many small lists at once, none of them in a cycle
            try:
                found = self.encode(self.pending)
            finally:
                gc.enable()
            counts = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))
            self.ids, self.counts = np.concatenate([self.ids, flat]), np.concatenate([self.counts, counts])
            self.size += len(found)
            self.held += ENTRY_BYTES * len(found) + sum(map(len, self.pending)) + 4 * len(flat)
            self.pending.clear()

    def _pieces(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.held > self.limit:
            self._clear()
        numbers: list[int] = []
        ends = [0]
        first, later = self.first.__getitem__, self.later.__getitem__
        for text in texts:
            if self.spaced and "  " in text:
                numbers.extend(map(first, BETWEEN_WORDS.split(text)))
            elif text:
                head, *rest = text.split(" ")
                if head:
                    numbers.append(first(head))
                numbers.extend(map(later, rest))
            ends.append(len(numbers))
        self._learn()
        return np.array(numbers, np.int64), np.array(ends)

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Number of tokens of each text."""
        pieces, ends = self._pieces(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self.counts[pieces])])[ends])

    def ids_of(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each begins
        (with the total at the end)."""
        pieces, ends = self._pieces(texts)
        counts = self.counts[pieces]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        starts = (np.cumsum(self.counts) - self.counts)[pieces]
        places = np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])
        return self.ids[places], bounds[ends]


class WordTable:
    """Encodes pieces by the tokens of their words, so that words which come in
    many pieces are encoded once. Words must be such that tokens never span two
    of them. When the words take about ``limit`` bytes the table starts again."""

    def __init__(self, words_of: Callable[[str], Sequence[str]], encode: Callable[[list[str]], Sequence[Sequence[int]]], limit: int = 50_000_000):
        self.words_of, self.encode, self.limit = words_of, encode, limit
        self.known: dict[str, tuple[int, ...]] = {}
        self.held = 0

    def __call__(self, pieces: Sequence[str]) -> list[Sequence[int]]:
        if self.held > self.limit:
            self.known.clear()
            self.held = 0
        known, parts = self.known, list(map(self.words_of, pieces))
        new = list(dict.fromkeys(word for words in parts for word in words if word not in known))
        known.update(zip(new, map(tuple, self.encode(new)), strict=True))
        self.held += ENTRY_BYTES * len(new) + 2 * sum(map(len, new))
        return [known[words[0]] if len(words) == 1 else [i for word in words for i in known[word]] for words in parts]


def library_encoder(path: str, words: regex.Pattern | None = None) -> Callable[[list[str]], list[Sequence[int]]]:
    """The tokenizers library with the file at ``path``, without added special
    tokens, truncation or padding. ``words`` is how that file cuts text; it
    lets plain ASCII pieces share the work on equal words."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core already
    tokenizer = load_tokenizer(path)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def words_of(piece: str) -> Sequence[str]:
        if not piece.isascii() or any(s in piece for s in special):
            return (piece,)
        return words.findall(piece)

    def encode(texts: list[str]) -> list[Sequence[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return encode if words is None else WordTable(words_of, encode)


def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def text_runs(texts: Sequence[str | None], size: int = 1 << 20):
    """Runs of texts of about ``size`` characters, with the index of the first;
    null counts as empty."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size or i == len(texts) - 1:
            yield start, [t or "" for t in texts[start : i + 1]]
            start, total = i + 1, 0
