"""Byte-pair encoding and decoding of whole texts.

Encoding speculates and verifies. For each distinct word, greedy longest match
proposes tokens. A proposal is right exactly when no adjacent pair of its
tokens would have merged across their border earlier than they formed; that is
tested for all pairs at once. Only words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.pieces import WORDS, PieceTable, WordTable, text_runs
from larder.sources.raw import raw_table

NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: printable Latin-1
    characters stand for themselves, all others for letters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-level vocabulary file (``.json``) as tables for encoding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters = byte_letters()
        vocab = data["model"]["vocab"]
        as_bytes = {name: bytes(map(letters.__getitem__, name)) for name in vocab}
        self.tokens = {as_bytes[name]: i for name, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.text = [b""] * size
        for token, i in [*self.tokens.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.text[i] = token
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            i, j, made = vocab[a], vocab[b], vocab[a + b]
            self.merges[i, j] = (rank, made)
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, i, j
        keys = np.array([i << 32 | j for i, j in self.merges], np.int64)
        order = np.argsort(keys)
        self.pairs = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array([r for r, _ in self.merges.values()], np.int64)[order], NEVER)
        # The longest token that begins with given two bytes bounds each search.
        self.longest: dict[bytes, int] = {}
        for token in self.tokens:
            self.longest[token[:2]] = max(self.longest.get(token[:2], 1), len(token))
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a << 32 | b
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when their bytes meet.

        Undoes the merges of both, latest first. At each stage the parts at the
        border must not merge before the next merge of either takes place."""
        fine, at = np.ones(len(a), bool), np.arange(len(a))
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            meet = self._pair_rank(a, b)
            clash = (meet < until_a) & (meet <= until_b)
            fine[at[clash]] = False
            on = ~clash & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            at, a, b, until_a, until_b = at[on], a[on], b[on], until_a[on], until_b[on]
            undo_a = self.rank[a] > self.rank[b]
            until_a, until_b = np.where(undo_a, self.rank[a], until_a), np.where(undo_a, until_b, self.rank[b])
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return fine

    def propose(self, word: bytes) -> list[int]:
        """Tokens of ``word`` by greedy longest match."""
        tokens, found, at = self.tokens, [], 0
        while at < len(word):
            end = min(at + self.longest.get(word[at : at + 2], 1), len(word))
            while (i := tokens.get(word[at:end])) is None:
                end -= 1
            found.append(i)
            at = end
        return found

    def merge(self, word: bytes) -> list[int]:
        """Tokens of ``word`` by merging its bytes in the order of the merges."""
        ids = [self.tokens[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges = self.merges
        queue = [(m[0], i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = merges[a, b][1], -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if m := merges.get((ids[i], ids[k])):
                    heapq.heappush(queue, (m[0], i, ids[i], ids[k]))
            if (h := before[i]) >= 0 and (m := merges.get((ids[h], ids[i]))):
                heapq.heappush(queue, (m[0], h, ids[h], ids[i]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Tokens of each word: proposed, verified, merged where that fails."""
        proposed = [self.propose(word) for word in words]
        counts = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((i for ids in proposed for i in ids), np.int64, int(counts.sum()))
        owner = np.repeat(np.arange(len(words)), counts)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[inner] << 32 | flat[inner + 1], return_inverse=True)
        fails = ~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[where]
        for i in np.unique(owner[inner[fails]]).tolist():
            proposed[i] = self.merge(words[i])
        return proposed

    def words_of(self, piece: str) -> list[str]:
        """The words of a piece of text; a special token is one word."""
        if not any(token in piece for token in self.special):
            return WORDS.findall(piece)
        parts = self.splitter.split(piece)
        return [w for part in parts for w in ((part,) if part in self.special else WORDS.findall(part))]

    def encode_distinct(self, words: list[str]) -> list[list[int]]:
        """Tokens of each word; special tokens stand for themselves."""
        found = self.encode_words([b"" if w in self.special else w.encode("utf-8", "surrogatepass") for w in words])
        return [ids or [self.special[word]] for ids, word in zip(found, words, strict=True)]


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[Vocabulary, PieceTable]:
    vocabulary = Vocabulary(path)
    return vocabulary, PieceTable(WordTable(vocabulary.words_of, vocabulary.encode_distinct))


@lru_cache(maxsize=2)
def _token_texts(path: str) -> list[bytes]:
    """The bytes of each token, by id; all that decoding needs."""
    return Vocabulary(path).text


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of packed token ids, special tokens included. Null is empty."""

    @F.pandas_udf("string")
    def decoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = _token_texts(vocabulary).__getitem__
        for part in parts:
            yield pd.Series([_text_of(np.frombuffer(x or b"", "<u4"), token) for x in part], dtype=object)

    return decoded(ids)


def _text_of(ids: np.ndarray, token) -> str:
    return b"".join(map(token, ids.tolist())).decode("utf-8", "replace")


def tokenized(docs: DataFrame, vocabulary: str, decoded: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of ``text`` by the vocabulary file at that
    path as packed little-endian unsigned 32-bit integers, and ``n_tokens``. Null
    counts as empty. With ``decoded``, a column of that name holds the text decoded
    from the ids again. Existing columns of these names are replaced.

    Rows are passed on after about a megabyte of text, which bounds a task's memory."""
    added = [T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())]
    added += [T.StructField(decoded, T.StringType())] if decoded else []
    kept = [field for field in docs.schema if field.name not in {new.name for new in added}]

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, table = _vocabulary(vocabulary)
        for part in parts:
            for first, texts in text_runs(part.column(part.num_columns - 1).to_pylist()):
                ids, bounds = table.ids_of(texts)
                data, ends = ids.astype("<u4").tobytes(), (bounds * 4).tolist()
                columns = [part.column(i).slice(first, len(texts)) for i in range(len(kept))]
                columns += [pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary()), pa.array(np.diff(bounds).astype(np.int64))]
                if decoded:
                    token = words.text.__getitem__
                    columns.append(pa.array([_text_of(ids[a:b], token) for a, b in zip(bounds, bounds[1:])], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=[field.name for field in [*kept, *added]])

    text = F.col("text").cast("string").alias("text")
    numbered = [F.col(f"`{field.name}`").alias(f"kept_{i}") for i, field in enumerate(kept)]
    return docs.select(*numbered, text).mapInArrow(encode, T.StructType([*kept, *added]))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and the
    SHA-256 of its packed ids and of the decoded text."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokenized(raw_table(spark, tables_dir, "documents").select("doc_id", "text"), path, decoded="decoded").select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
