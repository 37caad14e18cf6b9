"""Fast encoding by tokenizer files whose tokens mark the ends of words.

Such a tokenizer lower-cases a text, drops white space and never merges across
words. A character that no text holds can therefore stand for the end of each
word, and a plain byte-pair encoder does the rest. This holds for texts of
Latin-1 characters without special tokens; all others go to the tokenizers
library piece by piece.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import numpy as np
import regex
import tiktoken

from larder.llm.bpe import byte_letters
from larder.llm.pieces import PieceTable, library_encoder

#: How the tokenizer file cuts text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
END = "\0"
#: Latin-1 letters in lower case, digits and fractions, and white space.
_LETTERS, _NUMBERS, _SPACE = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
#: The same for lower-cased Latin-1 text.
LATIN_WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACE}{_LETTERS}{_NUMBERS}]+")


def _is_latin(text: str) -> bool:
    if END in text or "<|" in text:
        return False
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordEndEncoder:
    """Encodes texts by the tokenizer file at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters, vocabulary, mark = byte_letters(), model["vocab"], model["end_of_word_suffix"]
        # A word's last byte and its end come together before anything else merges.
        ended = [letter + mark for letter, byte in letters.items() if byte]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ordered = [*letters, *ended, *merged]

        def written(token: str) -> bytes:
            word = token.removesuffix(mark)
            return bytes(map(letters.__getitem__, word)) + END.encode() * (word != token)

        self.ids = np.array([vocabulary[token] for token in ordered], np.uint32)
        self.encoding = tiktoken.Encoding(
            "word ends", pat_str=rf"[^{END}]+{END}", mergeable_ranks={written(t): i for i, t in enumerate(ordered)}, special_tokens={}
        )
        encode = library_encoder(path, WORDS)
        self.others = PieceTable(lambda pieces: encode([p.lower() if p.isascii() and "<" not in p else p for p in pieces]), spaced=False)

    def _latin(self, text: str) -> np.ndarray:
        return self.ids[self.encoding.encode_to_numpy(END.join([*LATIN_WORDS.findall(text.lower()), ""]))]

    def ids_of(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each begins
        (with the total at the end)."""
        found = [self._latin(text) if _is_latin(text) else None for text in texts]
        rest = [i for i, ids in enumerate(found) if ids is None]
        if rest:
            ids, bounds = self.others.ids_of([texts[i] for i in rest])
            for i, part in zip(rest, np.split(ids, bounds[1:-1]), strict=True):
                found[i] = part
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)])
