import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import mixing
from larder.llm.exact_dedup import copy_groups, drop_copies
from larder.llm.mixing import cycled_weights, mix, mixed_documents, source_targets
from larder.llm.storage import ASCII_UPPER, keyed_rows, lower_ascii, stored
from tests.llm.rows import ODD, documents, words


def test_exact_groups_on_odd_rows(spark):
    rows = keyed_rows(documents(spark, ODD), "test")
    found = copy_groups(rows, lower_ascii(F.col("doc.text")), F.col("doc.doc_id")).collect()
    groups = Counter((r.keep_id, r.group_size) for r in found)
    # Four equal texts, two empty ones, two long equal ones; case counts beyond A-Z.
    assert groups == {(2, 4): 4, (4, 2): 2, (5, 1): 1, (6, 1): 1, (9, 2): 2, (8, 1): 1}
    assert sum(r.kept for r in found) == 6


def test_drop_copies_keeps_columns_and_one_row_of_each_text(spark):
    left = drop_copies(documents(spark, ODD))
    assert left.columns == documents(spark, ODD).columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 6, 8, 9]


def test_exact_groups_match_brute_force(spark):
    chosen, rows = random.Random(7), list(ODD)
    for i in range(300):  # texts around the size of blocks, many equal but for case or their last letter
        text = "".join(words(chosen.randrange(6), 1 + chosen.choice([1, 200, 204, 205, 409, 800])))
        rows.append((20 + i, text.upper() if chosen.random() < 0.3 else text[: -1 - chosen.randrange(2)], "a"))
    lower = str.maketrans(ASCII_UPPER, ASCII_UPPER.lower())
    members = {}
    for i, text, _ in rows:
        members.setdefault((text or "").translate(lower), []).append(i)
    found = copy_groups(keyed_rows(documents(spark, rows), "test"), lower_ascii(F.col("doc.text")), F.col("doc.doc_id")).collect()
    expected = Counter((i, max(x for x in ids if x is not None), len(ids)) for ids in members.values() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(members)


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("=a", 10, 5.0), ("=b", 1000, 2.0), ("=c", 1000, 1.0), ("", 0, 5.0)], "source_key string, source_size long, weight double")
    found = {r.source_key: r.target for r in source_targets(sizes).collect()}
    assert found[""] == 0 and found["=a"] == 30
    assert abs(found["=b"] - 1980 * 2 / 3) < 1e-6 and abs(found["=c"] - 1980 / 3) < 1e-6


def test_mix_comes_near_its_targets_and_agrees_with_itself(spark):
    rows = [(i, " ".join(words(i, 20 + i % 7)), "abc"[i % 3] if i % 10 else None) for i in range(600)]
    docs = documents(spark, rows + [(900, None, "a"), (901, " \n", "zero"), (5, rows[5][1], rows[5][2])])
    weights = cycled_weights(docs, (5, 2, 1))
    assert [r.weight for r in weights.orderBy(F.asc_nulls_last("source")).collect()] == [5, 2, 1, 5, 2]
    runs = [mix(keyed_rows(docs, "test"), weights, F.col("doc.doc_id"), F.col("doc.source"), F.col("doc.text")).drop("key") for _ in range(2)]
    first, second = (sorted(r.collect(), key=str) for r in runs)
    assert first == second
    for source in {(r.source_size, r.target) for r in first}:
        taken = sum(r.size * r.copies for r in first if (r.source_size, r.target) == source)
        assert abs(taken - source[1]) <= 14
    assert max(r.copies for r in first) <= 3
    assert mixed_documents(docs, weights).count() == sum(r.copies for r in first)


def test_mix_takes_whole_epochs_and_then_the_first_draws(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BIN_ROWS", 20)
    docs = documents(spark, [(i, " ".join(words(i, i % 11)), "ab"[i % 5 == 0]) for i in range(400)])
    text = F.col("doc.text")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(0), F.col("doc.doc_id"), text), 11) + 0.5) / float(2**53)
    rows = keyed_rows(docs, "test")
    draws = rows.select("doc.doc_id", "doc.source", (-F.log(uniform) / mixing.mean_length_quality(text, mixing.word_count(text))).alias("draw"))
    found = mix(rows, cycled_weights(docs, (1, 2)), F.col("doc.doc_id"), F.col("doc.source"), text)
    taken = {r.doc_id: r for r in found.collect()}
    order, start = sorted(draws.collect(), key=lambda r: r.draw), {"a": 0, "b": 0}
    for row in order:
        got = taken[row.doc_id]
        epochs = got.target // got.source_size
        more = start[row.source] + got.size / 2 <= got.target - epochs * got.source_size
        assert got.copies == (epochs + more if got.size else 0)
        start[row.source] += got.size
    assert len(taken) == 400 and start == {s: sum(r.size for r in taken.values() if r.source_size == start[s]) for s in start}


def test_stored_steps_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    assert stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "test").count() == 10
    for _ in range(50):  # removed in the background
        left = {name for name in shuffled() - before if name.endswith(".data")}
        if len(left) <= 1:  # that of the count itself
            break
        time.sleep(0.1)
    assert len(left) <= 1
