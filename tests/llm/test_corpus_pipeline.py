"""All stages over a small corpus made up for the test, and what each leaves."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm.bpe import decode
from tests.llm.rows import words

COPIES, SIMILAR, TOXIC = range(1000, 1010), range(1100, 1110), range(1200, 1240)


def corpus(with_labels: bool):
    # Invented insults stand for real ones.
    insult = lambda i: " ".join(w if j % 6 else "grumbler" for j, w in enumerate(words(i, 60)))
    rows = [(i, " ".join(words(i, 60)), "en", "abc"[i % 3]) for i in range(300)]
    rows += [(i, ("A copied text " + " ".join(words(999, 50))).swapcase() if i % 2 else "A copied text " + " ".join(words(999, 50)), "en", "a") for i in COPIES]
    rows += [(i, " ".join([*words(998, 90), *words(i, 2)]), "en", "b") for i in SIMILAR]
    rows += [(i, insult(i), "en", "c") for i in TOXIC] + [(2000, None, None, None), (2001, "", "en", "a")]
    labels = [(i, 1, int(i in TOXIC)) for i, *_ in rows if i < 300 or i in TOXIC] if with_labels else []
    return rows, labels


@pytest.mark.parametrize("with_labels", [True, False])
def test_each_stage_leaves_the_right_documents(spark, tmp_path, with_labels):
    rows, labels = corpus(with_labels)
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left[name] = sorted(r.doc_id for r in docs.select("doc_id").distinct().collect())
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    toxic = set() if with_labels else set(TOXIC)
    clean = set(range(300)) | toxic
    assert set(left["toxicity"]) == clean | set(COPIES) | set(SIMILAR) | {2000, 2001}
    assert set(left["exact copies"]) == clean | {COPIES[-1]} | set(SIMILAR) | {2001}
    assert set(left["near copies"]) == clean | {COPIES[-1], SIMILAR[0], 2001}
    assert set(left["source mix"]) <= set(left["near copies"]) - {2001} and len(left["source mix"]) > 200
    path = os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.TOKENIZER)
    assert docs.filter((decode(F.col("token_ids"), path) != F.col("text")) | (F.col("n_tokens") < 1)).isEmpty()
