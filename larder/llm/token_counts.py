"""Exact token counts of whole texts, however long.

A text of more than ``CHUNK`` characters is encoded in chunks that overlap.
Where tokenizing starts in mid-text the first tokens can be wrong, but as soon
as two overlapping chunks start a word at the same character, all that follows
is the same. The chunks are spliced there. When an overlap has no such place,
as within one endless word, it is widened until it has or the text ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.pieces import PieceTable, library_encoder, load_tokenizer, text_runs
from larder.sources.raw import raw_table

CHUNK = 32_768
OVERLAP = 256
#: Characters after a word that can decide where it ends (a special token's length, rounded up).
LOOKAHEAD = 32
TOKEN_LIMIT = 1024


class _Chunk:
    """A stretch of a text with its tokens and the places where words start."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        found = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.tokens = len(found)
        self.words: dict[int, int] = {}
        words, offsets = found.word_ids, found.offsets
        for i in range(1, len(words)):
            if words[i] is not None and words[i] != words[i - 1]:
                self.words.setdefault(start + offsets[i][0], i)


def count_long(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, encoding about ``chunk`` characters at a time."""
    left, entry, total, at = _Chunk(tokenizer, text, 0, chunk + overlap), 0, 0, chunk
    while left.end < len(text):
        right = _Chunk(tokenizer, text, at, at + chunk + overlap)
        width = overlap
        while True:
            known = left.end - LOOKAHEAD if left.end < len(text) else left.end
            splice = next((p for p in right.words if p < known and left.words.get(p, -1) > entry), None)
            if splice is not None or left.end == len(text):
                break
            width *= 2
            left = _Chunk(tokenizer, text, left.start, at + width)
            if right.end < left.end:
                right = _Chunk(tokenizer, text, at, left.end + overlap)
        if splice is None:
            break  # the widened chunk holds the rest of the text
        total += left.words[splice] - entry
        left, entry, at = right, right.words[splice], max(at + chunk, right.end - overlap)
    return total + left.tokens - entry


@lru_cache(maxsize=2)
def _tables(path: str) -> tuple[Tokenizer, PieceTable]:
    return load_tokenizer(path), PieceTable(library_encoder(path))


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens the byte-level tokenizer file at that path gives each
    text, without added special tokens. Null counts as empty."""

    @F.pandas_udf("long")
    def counted(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        library, table = _tables(tokenizer)
        for part in parts:
            found: list[int] = []
            for _, texts in text_runs(part.tolist()):
                counts = table.count([t if len(t) <= CHUNK else "" for t in texts]).tolist()
                found += [n if len(t) <= CHUNK else count_long(library, t) for t, n in zip(texts, counts, strict=True)]
            yield pd.Series(found, dtype="int64")

    return counted(text)


def token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than
    ``TOKEN_LIMIT`` tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = raw_table(spark, tables_dir, "documents")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
