import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import vector_search
from larder.llm.quality import fit_quality, quality_scores, statistics, tree_rules
from larder.llm.toxicity import drop_toxic, fit_toxicity, toxicity_scores
from larder.llm.vector_search import nearest, search_blocks
from larder.llm.warc import archive_records, read_archives, write_archives
from larder.session import work_dir
from larder.sources.raw import raw_table
from tests.conftest import tables_dir
from tests.llm.rows import ODD, documents, words


def test_archives_round_trip_and_filters(spark):
    big = "é" * 800
    pages = spark.createDataFrame(
        [(1, "u", big), (2, None, big), (3, "a\r\nb", "small"), (4, "u", "small"), (5, "u", None), (None, "u", big), (6, "u", "WARC/1.1\r\n\r\n" * 90)],
        "page_id long, url string, html string",
    )
    path = f"{work_dir(spark, 'test')}/archives"
    write_archives(archive_records(pages, F.col("page_id"), F.col("url"), F.col("html")), path)
    records = read_archives(spark, path)
    found = {r.record_id: r for r in records.collect()}
    assert len(found) == 7
    assert found["<urn:page:1>"].refers_to == "<urn:page:2>" and found["<urn:page:1>"].payload is None
    assert found["<urn:page:1>"].payload_bytes == 1600
    assert bytes(found["<urn:page:2>"].payload).decode() == big
    assert bytes(found["<urn:page:6>"].payload).decode() == "WARC/1.1\r\n\r\n" * 90
    assert found["<urn:page:3>"].record_type == found["<urn:page:4>"].record_type == "response"
    assert found["<urn:page:3>"].target_uri == "a  b" and bytes(found["<urn:page:5>"].payload) == b""
    chosen = records.filter("record_type = 'revisit' AND payload_bytes > 5").select("refers_to", "record_type")
    assert {tuple(r) for r in chosen.collect()} == {("<urn:page:2>", "revisit")}


def test_archives_match_a_plain_count_of_copies(spark):
    bodies = ["x" * 999, "x" * 1000, "é" * 500, "y" * 5000, "", None]
    rows = [(i, bodies[i * i % 6], None if i % 2 else dt.datetime(2024, 5, i % 28 + 1, 3, tzinfo=dt.timezone.utc)) for i in range(60)]
    expected = set()
    for i, text, _ in rows:
        body = (text or "").encode()
        last = max(j for j, other, _ in rows if (other or "").encode() == body)
        revisit = len(body) >= 1000 and i != last
        expected.add((f"<urn:page:{i}>", len(body), "sha1:" + hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response",
                      f"<urn:page:{last}>" if revisit else None, None if revisit else body))
    pages = spark.createDataFrame(rows, "page_id long, html string, fetched_at timestamp")
    path = f"{work_dir(spark, 'test')}/archives"
    write_archives(archive_records(pages, F.col("page_id"), F.lit("u"), F.col("html"), fetched_at=F.col("fetched_at")), path)
    found = read_archives(spark, path).collect()
    assert {
        (r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found
    } == expected
    dates = {r.record_id: r.date for r in found}
    assert dates["<urn:page:2>"] == "2024-05-03T03:00:00Z" and dates["<urn:page:1>"] > "2024-06"


def test_archives_and_search_of_empty_tables(spark):
    path = f"{work_dir(spark, 'test')}/archives"
    pages = spark.createDataFrame([], "page_id long, html string")
    write_archives(archive_records(pages, F.col("page_id"), F.lit("u"), F.col("html")), path)
    assert read_archives(spark, path).count() == 0
    assert nearest(spark.createDataFrame([], "vec_id long, vector array<long>"), F.col("vec_id") == 0, 5).count() == 0


def test_each_of_repeated_ids_has_a_ranking(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SLICE_ROWS", 7)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 2)
    rng = np.random.default_rng(5)
    rows = [(i % 20 * 10, rng.integers(-3, 4, 3).tolist()) for i in range(60)]
    rows[20] = rows[0]  # equal in all columns
    expected = []
    for i, (one, vector) in enumerate(rows):
        if one % 50 == 0:
            scores = sorted((-int(np.dot(vector, other)), name) for j, (name, other) in enumerate(rows) if j != i)
            expected += [(one, rank, name, -score) for rank, (score, name) in enumerate(scores[:5], 1)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, 5)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_embeddings_are_rounded_down_and_broken_ones_left_out(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, -0.001]), (1, [0.5, 0.999]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (5, None), (50, [nan, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_search.embedding_neighbours(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 256 * 128 - 255)]


@pytest.mark.parametrize(("scores", "label", "least"), [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.95)])
def test_scores_rank_held_out_documents(spark, scores, label, least):
    """The share of held-out pairs of both labels that the score puts in order."""
    tables = tables_dir("sf0.1")  # smaller tables hold out few documents with a rare label
    labels = raw_table(spark, tables, "labels").select("doc_id", label)
    held = scores(spark, tables).filter("held_out").join(labels, "doc_id").toPandas()
    ranks, positive = held["score"].rank(), held[label] == 1
    count = positive.sum()
    area = (ranks[positive].sum() - count * (count + 1) / 2) / (count * (~positive).sum())
    assert area >= least


def test_search_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (3000, 6))
    vectors[100:1500] = vectors[100]  # one very common vector
    ids = rng.permutation(3000)
    got_ids, got = search_blocks(ids, vectors, ids[:50], vectors[:50], 5)
    for i in range(50):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:5]
        assert got_ids[i].tolist() == ids[best].tolist() and got[i].tolist() == scores[best].tolist()


def test_search_skips_nulls_and_returns_all_if_fewer(spark):
    rows = [(0, [2**31, 1]), (1, [2**31 - 1, 3]), (2, None), (None, [1, 1]), (3, [1])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 0, 5).collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 1, 2**62 - 2**31 + 3), (0, 2, 3, 2**31)]


def _training(spark, good, bad):
    rows = [(i % 4 + 1, good(i), 0.0) for i in range(120)] + [(i % 4 + 1, bad(i), 1.0) for i in range(60)]
    return spark.createDataFrame(rows, "fold int, text string, label double")


def test_toxic_documents_are_dropped_and_clean_ones_stay(spark):
    # Invented insults stand for real ones.
    insult = lambda i: " ".join(w if j % 9 else "grumbler" for j, w in enumerate(words(i, 60)))
    model = fit_toxicity(_training(spark, lambda i: " ".join(words(i + 500, 60)), insult))
    docs = documents(spark, [*ODD, (100, insult(999), "a"), (101, " ".join(words(998, 80)), "a")])
    left = drop_toxic(docs, model)
    assert left.columns == docs.columns
    assert left.count() == len(ODD) + 1 and left.filter("doc_id = 100").isEmpty()


def test_models_without_labels_give_one_score(spark):
    none = spark.createDataFrame([], "fold int, text string, label double")
    only_toxic = spark.createDataFrame([(1, "word", 1.0)], "fold int, text string, label double")
    for labels in (none, only_toxic):  # nothing tells texts apart, so all stay
        assert drop_toxic(documents(spark, ODD), fit_toxicity(labels)).count() == len(ODD)
    assert fit_quality(none).weights == []


def test_quality_rules_separate_held_out_texts(spark):
    noisy = lambda i: " ".join(w + "###" for w in words(i, 40))
    rules = fit_quality(_training(spark, noisy, lambda i: " ".join(words(i + 500, 40))))
    texts = spark.createDataFrame([(noisy(999),), (" ".join(words(998, 50)),), ("",)], "text string")
    noise, clean, empty = (r[0] for r in texts.select(rules.score(statistics(F.col("text")))).collect())
    assert noise < 0.3 < clean and 0 <= empty <= 1


def test_rules_are_the_paths_of_a_tree():
    tree = "  If (feature 0 <= 1.5)\n   If (feature 2 <= -1.0E-4)\n    Predict: 0.0\n   Else (feature 2 > -1.0E-4)\n    Predict: 1.0\n  Else (feature 0 > 1.5)\n   Predict: 1.0\n"
    low, high = (0, False, 1.5), (0, True, 1.5)
    assert tree_rules(tree) == {(low,), (low, (2, False, -1e-4)), (low, (2, True, -1e-4)), (high,)}
