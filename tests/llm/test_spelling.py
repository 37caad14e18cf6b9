"""Spelling variants against a comparison of all pairs of words."""

import random
import zlib

from larder.llm.spelling import spelling_forms, word_counts

SCHEMA = "word string, n long"


def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(counts: dict[str, int], min_length: int) -> set[tuple]:
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= min_length}
    form, close = {}, {}
    for word, n in words.items():
        close[word] = [other for other in words if near(word, other)]
        best = min(close[word], key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 10 * n else None
    found = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        found.add((word, form[word], root, n, len(close[word]), words.get(form[word])))
    return found


def made_up_words(seed: int) -> dict[str, int]:
    """Words with variants of them, many alike, some very long."""
    chosen, words = random.Random(seed), set()
    for length in [*range(1, 12)] * 15 + [23, 24, 25, 31, 400]:
        word = "".join(chosen.choice("abà") for _ in range(length))
        words.add(word)
        for _ in range(4):
            at, letter = chosen.randrange(length), chosen.choice("abcà")
            words.update([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :], word + letter])
    return {word: chosen.choice([1, 2, 3, 30, 45, 500, 6000]) for word in sorted(words - {""})}


def test_near_words_equal_a_comparison_of_all_pairs(spark):
    counts = made_up_words(5)
    rows = spark.createDataFrame(list(counts.items()), SCHEMA)
    for min_length in (1, 7):
        found = {tuple(row) for row in spelling_forms(rows, min_length=min_length).collect()}
        assert found == all_pairs(counts, min_length)
        assert any(root != word and root != form for word, form, root, *_ in found if form)


def test_a_group_of_more_than_64_words(spark):
    counts = {f"common{a}{b}": 2 + (a == b == "k") * 98 for a in "abcdefghijkl" for b in "abcdefghijkl"}
    found = {tuple(row) for row in spelling_forms(spark.createDataFrame(list(counts.items()), SCHEMA)).collect()}
    assert found == all_pairs(counts, 7)


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], SCHEMA)).collect() == []
    texts = spark.createDataFrame([(1, None), (2, ""), (None, "short words")], "doc_id long, text string")
    assert word_counts(texts).collect() == []


def test_counts_with_and_without_lost_letters(spark):
    texts = [(i, "Éclairage ÉCLAIRAGE letters-Letters x×÷yzzzzz short") for i in range(200)] + [(None, "letters")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, n int")
    assert {r.word: r.n for r in word_counts(docs).collect()} == {"Éclairage": 400, "letters": 401, "x×÷yzzzzz": 200}
    expected: dict[str, int] = {}
    for i, _ in texts[:-1]:
        for word, n in (("Éclairage", 2), ("letters", 2), ("x×÷yzzzzz", 1)):
            h = zlib.crc32(f"{i}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            if len(word) >= 7:
                expected[word] = expected.get(word, 0) + n
    thinned = {r.word: r.n for r in word_counts(docs.filter("doc_id IS NOT NULL"), thinning=31).collect()}
    assert thinned == expected and len(thinned) > 3
