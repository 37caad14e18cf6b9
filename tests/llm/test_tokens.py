import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.bpe import Vocabulary, decode, tokenized
from larder.llm.pieces import load_tokenizer
from larder.llm.simple8b import BLOCK, pack, unpack
from larder.llm.token_counts import CHUNK, count_long, token_count
from larder.llm.token_files import read_token_files, write_token_files
from larder.session import work_dir
from tests.llm.rows import ODD, SCHEMA, documents

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def odd_texts(count: int) -> list[str]:
    """Made-up texts of parts that are hard to cut."""
    parts = ["a", "b", "the", " ", "  ", "\n", "'s", "'", "1", "é", ".", "...", "<|endoftext|>", "\t", "ing", "X", " ", "日本", "aaaaaaaa"]
    chosen = random.Random(4)
    return ["".join(chosen.choice(parts) for _ in range(chosen.randint(0, 30))) for _ in range(count)]


def test_encoding_matches_the_library_and_decodes_back(spark):
    texts = [*odd_texts(400), *(t for _, t, _ in ODD), "a b " * 30_000]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)])
    library = load_tokenizer(BYTES)
    found = tokenized(docs, BYTES).withColumn("back", decode(F.col("token_ids"), BYTES)).collect()
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.back == (texts[row.doc_id] or "")


def test_proposals_are_verified_like_merging():
    vocabulary = Vocabulary(BYTES)
    words = sorted({w.encode() for t in odd_texts(300) for w in t.split()} | {b"thndouha", b"aaaaa", b"edthtion"})
    assert vocabulary.encode_words(words) == [vocabulary.merge(w) for w in words]


@pytest.mark.parametrize("chunk, overlap", [(40, 34), (64, 40), (300, 64)])
def test_spliced_chunks_count_like_the_whole(chunk, overlap):
    library = load_tokenizer(BYTES)
    for text in odd_texts(200) + ["a" * 1500, " " * 700 + "b", "word " * 300]:
        assert count_long(library, text * 3, chunk, overlap) == len(library.encode(text * 3, add_special_tokens=False))


def test_counts_of_short_null_and_very_long_texts(spark):
    texts = [None, "", "a  b", "some words. " * (CHUNK // 5)]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)])
    found = {r.doc_id: r.n for r in docs.select("doc_id", token_count(F.col("text"), BYTES).alias("n")).collect()}
    assert found == {i: len(load_tokenizer(BYTES).encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


@pytest.mark.parametrize("size", [0, 1, 61, BLOCK, BLOCK + 1, 3 * BLOCK])
@pytest.mark.parametrize("top", [1, 2, 50_000, 2**63])
def test_simple8b_round_trip(size, top):
    values = np.random.default_rng(1).integers(0, top, size, np.uint64)
    values[::50] = 2**64 - 1
    assert (unpack(*pack(values), size) == values).all()


def test_token_files_keep_the_order_of_documents(spark):
    path = f"{work_dir(spark, 'test')}/ids"
    write_token_files(documents(spark, ODD + [(20, "a <|endoftext|> İ B1", "a")]), path, WORDS)
    library, start = load_tokenizer(WORDS), 0
    ordered = sorted([*ODD, (20, "a <|endoftext|> İ B1", "a")], key=lambda r: (r[0] is not None, r[0] or 0))
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    for (doc_id, text, _), row in zip(ordered, found, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert zlib.crc32(row.token_ids) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_no_documents(spark):
    path = f"{work_dir(spark, 'test')}/ids"
    write_token_files(spark.createDataFrame([], SCHEMA), path, WORDS)
    assert read_token_files(spark, path).count() == 0
