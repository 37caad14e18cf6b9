"""Token ids of a corpus in compact files, and back.

A token folder is a Parquet table, so any store that Spark reaches can hold it
and a lost task leaves nothing behind. Each row is a segment of consecutive
documents with their ids in Simple-8b code; segments and files are in ascending
order of the documents' ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.pieces import text_runs
from larder.llm.simple8b import pack, unpack
from larder.llm.word_ends import WordEndEncoder
from larder.session import work_dir
from larder.sources.raw import raw_table

END_ID = 2


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEndEncoder:
    return WordEndEncoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of all ``docs`` and write the ids, with ``end_id`` after
    each document, to the new folder ``path`` in ascending order of ``doc_id``
    (null first, equal ones by text). ``tokenizer`` is the path of a tokenizer
    file that drops white space. Null texts count as empty."""

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, file, segment = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for part in parts:
            for first, texts in text_runs(part.column("text").to_pylist()):
                ids, bounds = table.ids_of(texts)
                ids = np.insert(ids, bounds[1:], end_id)
                words, escapes, blocks = pack(ids)
                row = {
                    "file": [file], "segment": [segment], "n_ids": [len(ids)],
                    "n_tokens": [(np.diff(bounds) + 1).astype(np.int64)],
                    "words": [words.astype("<u8").tobytes()], "escapes": [escapes.astype("<u8").tobytes()],
                    "blocks": [blocks.astype(np.int32)],
                }
                doc_ids = part.column("doc_id").slice(first, len(texts))
                columns = {"doc_ids": pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), doc_ids)}
                columns |= {name: pa.array(value) for name, value in row.items()}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
                segment += 1

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_ids array<{doc_type}>, file long, segment long, n_ids long, n_tokens array<long>, "
        "words binary, escapes binary, blocks array<int>"
    )
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, schema).write.parquet(path)


def _decode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for i in range(part.num_rows):
            row = {name: part.column(name)[i] for name in part.schema.names}
            words, escapes = (np.frombuffer(row[name].as_py(), "<u8") for name in ("words", "escapes"))
            ids = unpack(words, escapes, row["blocks"].values.to_numpy(), row["n_ids"].as_py()).astype("<u4").tobytes()
            counts = row["n_tokens"].values.to_numpy()
            bounds = np.concatenate([[0], np.cumsum(counts)])
            ends = (bounds * 4).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    row["doc_ids"].values, pa.array(bounds[:-1] + row["segment_start"].as_py()), pa.array(counts),
                    pa.array([ids[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ],
                names=["doc_id", "start", "n_tokens", "token_ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``token_ids`` (packed little-endian
    unsigned 32-bit integers), the end id included."""
    segments = spark.read.parquet(path)
    files = segments.groupBy("file").agg(F.sum("n_ids").alias("file_ids"))
    before_file = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("file", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("in_file")).join(
        files.select("file", F.coalesce(F.sum("file_ids").over(before_file), F.lit(0)).alias("file_start")), "file"
    ).select("file", "segment", (F.col("in_file") + F.col("file_start")).alias("segment_start"))
    doc_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    return segments.join(starts, ["file", "segment"]).mapInArrow(
        _decode, f"doc_id {doc_type}, start long, n_tokens long, token_ids binary"
    )


def token_file_index(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents written as token files and read back: where each begins,
    its number of ids and their CRC-32."""
    path = f"{work_dir(spark, 'token_files')}/ids"
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(raw_table(spark, tables_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
