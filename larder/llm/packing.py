"""Packing documents into training sequences by powers of two.

A document's tokens are cut into full sequences and, for the rest, into pieces
whose lengths are the powers of two that add up to it. Each piece is a sequence
of its own: none crosses documents and none needs padding. Sequences of one
length form a bucket, from which training draws its batches.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.bpe import byte_letters
from larder.llm.pieces import WORDS, text_runs
from larder.sources.raw import raw_table

SEQUENCE = 1024
END_ID = 0


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Encodes a text by the byte-level tokenizer file at ``path``, special
    tokens inside texts included. Tokens are merged in the order of the file's
    merges, and memory doesn't grow with the texts seen."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    letters, vocabulary = byte_letters(), data["model"]["vocab"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in data["model"]["merges"]]
    ordered = [*letters, *merged]
    special = {token["content"]: token["id"] for token in data["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): rank for rank, token in enumerate(ordered)}
    ids = np.array([*(vocabulary[token] for token in ordered), *special.values()], np.uint32)
    encoding = tiktoken.Encoding(
        os.path.basename(path), pat_str=WORDS.pattern, mergeable_ranks=ranks,
        special_tokens={token: len(ordered) + i for i, token in enumerate(special)},
    )
    return lambda text: ids[encoding.encode_to_numpy(text, allowed_special="all")]


def piece_lengths(tokens: int, sequence: int = SEQUENCE) -> list[int]:
    """Full sequences, then the powers of two that make up the rest, longest first."""
    rest = tokens % sequence
    return [sequence] * (tokens // sequence) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def packed_sequences(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """All tokens of ``docs`` in sequences of at most ``sequence`` (a power of two).

    Each document is the ids of its ``text`` by the byte-level tokenizer file at
    that path, null as an empty text, and then ``end_id``; repeated rows are
    documents of their own. One row per sequence: ``doc_id``, ``start`` (ids of
    the document before it), ``length``, ``doc_tokens`` (ids of the document),
    ``sequence_id``, ``offset`` (0, as a sequence holds one piece) and ``token_ids``
    (packed little-endian unsigned 32-bit integers). In order of ``sequence_id``,
    sequences of equal length follow each other."""
    if sequence < 1 or sequence & (sequence - 1):
        raise ValueError("the length of a sequence must be a power of two")

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A sequence_id is the length's power, the task and a number within the task.
        encode, task, made = byte_encoder(tokenizer), TaskContext.get().partitionId() << 31, 0
        for part in parts:
            for first, texts in text_runs(part.column("text").to_pylist()):
                owner, start, length, total, ids = [], [], [], [], []
                for i, text in enumerate(texts, first):
                    found = np.append(encode(text), np.uint32(end_id)).astype("<u4").tobytes()
                    at = 0
                    for n in piece_lengths(len(found) // 4, sequence):
                        owner.append(i)
                        start.append(at)
                        length.append(n)
                        total.append(len(found) // 4)
                        ids.append(found[at * 4 : (at + n) * 4])
                        at += n
                lengths = np.array(length, np.int64)
                bucket = np.bitwise_count(lengths - 1).astype(np.int64) << 58
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(owner)), pa.array(start, pa.int64()), pa.array(lengths),
                        pa.array(total, pa.int64()), pa.array(bucket + task + made + np.arange(len(lengths))),
                        pa.array(np.zeros(len(lengths), np.int64)), pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"],
                )
                made += len(lengths)

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        pack, f"doc_id {doc_type}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to the new folder ``path``, one folder per length."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each token of every document went: its sequences with the CRC-32 of
    their ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_sequences(raw_table(spark, tables_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
