"""Ranked search against scores of every document for every query."""

import math
import random
import re
from collections import Counter

from larder.llm import lexical_search
from larder.llm.lexical_search import search_documents
from tests.llm.rows import ODD, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or "")))


def every_score(docs, queries, top):
    held = [(i, terms(text)) for i, text, *_ in docs]
    sizes = [sum(t.values()) for _, t in held]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(term for _, t in held for term in t)
    found = []
    for item, text in queries:
        ranked = []
        for (i, tf), size in zip(held, sizes, strict=True):
            score = 0
            for term, times in terms(text).items():
                if tf[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                    score += times * weight * (10**9 * tf[term] // (1000 * tf[term] + 12 * (75 + 25 * size * n // total)))
            if score > 0:
                ranked.append((-score, i is None, i))
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found, key=str)


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    chosen = random.Random(3)
    letters = ["aa", "AA", "bb", "b", "é", "É", "x1", "don't", "c-d", "cc", "dd", "ee"]
    texts = [(i, " ".join(chosen.choices(letters, k=chosen.randint(1, 30))), "s") for i in range(100, 260)]
    texts += [(i, "cc dd ee", "s") for i in range(300, 360)] + ODD  # many equal scores
    queries = [(1, "aa bb bb É"), (2, "cc"), (3, "x1, t don"), (4, None), (5, "unknown"), (6, "Same text x" + "x" * 8999), (7, "dd\tee;cc-é")]
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    expected = every_score(texts, queries, 20)
    assert sorted(map(tuple, search_documents(documents(spark, texts), asked).collect()), key=str) == expected
    # The same in many blocks of queries and of documents.
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(lexical_search, "SCORES", 50)
    assert sorted(map(tuple, search_documents(documents(spark, texts).coalesce(2), asked).collect()), key=str) == expected


def test_empty_tables(spark):
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search_documents(documents(spark, []), asked).collect() == []
    assert search_documents(documents(spark, [(1, "word", "s")]), asked.limit(0)).collect() == []
    assert search_documents(documents(spark, [(1, None, "s"), (2, "?", "s")]), asked).collect() == []
