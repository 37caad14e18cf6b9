"""Packed sequences put together again, against the tokenizers library."""

import os

import numpy as np
import pytest

from larder.llm.packing import packed_sequences, piece_lengths, write_buckets
from larder.llm.pieces import load_tokenizer
from tests.llm.rows import ODD, documents, words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_piece_lengths():
    assert piece_lengths(2 * 64 + 37, 64) == [64, 64, 32, 4, 1]
    assert piece_lengths(64, 64) == [64] and piece_lengths(1) == [1]


def test_every_token_lies_in_one_sequence(spark, tmp_path):
    texts = [*ODD, (20, " ".join(words(1, 3000)), "a"), (21, "a  b\n\n<|endoftext|> c <|endo don't १२ 東京   \x00", "b"), (22, " " * 5000, "b")]
    packed = packed_sequences(documents(spark, texts), TOKENIZER, sequence=128, end_id=0)
    write_buckets(packed, str(tmp_path / "buckets"))
    rows = spark.read.parquet(str(tmp_path / "buckets")).orderBy("sequence_id").collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    lengths = [r.length for r in rows]
    assert lengths == sorted(lengths) and set(lengths) <= {1 << b for b in range(8)}
    tokenizer = load_tokenizer(TOKENIZER)
    expected = sorted((str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, _ in texts)
    found = []
    for row in sorted(rows, key=lambda r: (str(r.doc_id), r.start)):
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == row.length
        if row.doc_id not in (2, None):  # repeated rows: their sequences can't be told apart
            if row.start == 0:
                found.append((str(row.doc_id), []))
            assert len(found[-1][1]) == row.start
            found[-1][1].extend(ids)
    assert sorted(found) == [(i, ids) for i, ids in expected if i not in ("2", "None")]
    assert sum(lengths) == sum(len(ids) for _, ids in expected)


def test_empty_table_and_bad_length(spark):
    assert packed_sequences(documents(spark, []), TOKENIZER).collect() == []
    with pytest.raises(ValueError):
        packed_sequences(documents(spark, []), TOKENIZER, sequence=100)
