"""Company mentions against a search of every text for every name."""

from __future__ import annotations

import re

import pytest

from larder.plans.mentions import name_mentions, recall_company_mentions
from larder.plans.recalls import bronze_from_tables, recall_latest_notice
from tests.conftest import SCALES, tables_dir


def named(text, name):
    for found in re.finditer(f"(?={re.escape(name)})", text or ""):
        before, after = text[: found.start()][-1:], text[found.start() + len(name) :][:1]
        if not before.isalnum() and not after.isalnum():
            return True
    return False


def by_hand(rows):
    owner = {}
    for url, title, _ in rows:
        found = re.search(r"\s[-–]\s", title or "")
        owner[url] = (title[: found.start()].strip() or None) if found else None
    names = set(owner.values()) - {None}
    return {
        (url, name, named(title, name), name == owner[url])
        for url, title, text in rows for name in names if named(title, name) or named(text, name)
    }


@pytest.mark.parametrize("scale", SCALES)
def test_mentions_equal_a_search_for_every_name(spark, scale):
    notices = recall_latest_notice(bronze_from_tables(spark, tables_dir(scale)))
    rows = [(r.url, r.title, r.full_text) for r in notices.collect()]
    found = [tuple(r) for r in recall_company_mentions(notices).collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(rows)


def test_names_that_are_hard_to_find(spark):
    rows = [
        ("1", "Éa Foods - Jam", "by Éa Foods"), ("2", "A.B. (West) – Tea", "Green & Co, xÉa Foods"), ("3", "Green – x", "aGreen Green1 Greens"),
        ("4", "Green & Co - y - z", None), ("5", None, "Made by Green."), ("6", "*** - q", "*** a\\E"), ("7", "a\\E - r", "Green-A.B. (West)*"), ("8", " - none", ""),
        ("9", "No-dash", "Éa  Foods"), ("10", "$1 \\1 - s", "$1 \\1"),
    ]
    notices = spark.createDataFrame(rows, "url string, title string, full_text string")
    assert {tuple(r) for r in recall_company_mentions(notices).collect()} == by_hand(rows)


def test_ten_thousand_names(spark):
    names = spark.range(10_000).selectExpr("concat('Maker ', id) AS name")
    texts = spark.range(500).selectExpr("id", "concat('From Maker ', id * 7, ' and Maker ', id * 7 + 1, '.') AS text")
    found = {(r.id, r.name) for r in name_mentions(texts, names, "id", ["text"]).collect()}
    assert found == {(i, f"Maker {i * 7 + d}") for i in range(500) for d in (0, 1)}
