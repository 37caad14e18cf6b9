"""Grouping the spelling variants of a corpus' words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A word whose near word is far more frequent is taken as a variant of
that form.

Near words agree outside a window of a few letters, so words are grouped by all
that surrounds such a window; words of up to ``3 * WINDOWS`` letters differ in
at most four letters within a group, which bounds its size whatever the corpus.
Within groups a bit-sliced index finds the near words: for every position and
letter, a set of bits marks the words that have that letter there. Going
through a word's letters, it keeps the set of words equal so far and the sets
with one error so far, looked up at shifted positions after an insertion or
deletion, for 64 words of the group at a time.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.storage import ASCII_UPPER, stored
from larder.sources.raw import raw_table

#: Letters of words, after A-Z are in lower case.
LETTERS = "a-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A near word is a word's form if it is at least this many times as frequent.
RATIO = 10
#: One in this many occurrences of a word in a document loses a letter in ``thinned`` counts.
THINNING = 31
#: Windows of a word at most; shorter words have windows of up to three letters.
WINDOWS = 8
#: Pairs of a word and 64 others that are handled at once.
PAIRS = 1 << 20
_LOWER = {ord(c): c.lower() for c in ASCII_UPPER}


def _counts(min_length: int, thinning: int | None):
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            total: Counter[str] = Counter()
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                if not text:
                    continue
                found = Counter(runs.findall(text.lower() if text.isascii() else text.translate(_LOWER)))
                if not thinning:
                    total.update(found)
                    continue
                seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in found.items():
                    h = zlib.crc32(word.encode(), seed)
                    if h % thinning == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1 :]
                        if len(word) < min_length:
                            continue
                    total[word] += n
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])

    return run


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, thinning: int | None = None) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for the words of at least
    ``min_length`` letters in the column ``text``. Null and empty texts have none.

    With ``thinning``, one in so many words of a document, chosen by the CRC-32
    of ``<doc_id>:<word>``, loses the letter at that number modulo its length. This
    puts a known share of misspellings into a clean corpus."""
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_counts(min_length, thinning), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _windows(word: Column, min_length: int) -> Column:
    """The windows of a word: for it as the shorter and as the longer of two
    near words, the shorter one's length, where the window starts and ends in
    that one, and what is around it."""

    def of(longer: int) -> Column:
        length = F.length(word) - longer
        count = F.least(F.ceil(length / 3), F.lit(WINDOWS)).cast("int")

        def window(i: Column) -> Column:
            start, end = F.floor(length * i / count).cast("int"), F.floor(length * (i + 1) / count).cast("int")
            around = F.concat(F.substr(word, F.lit(1), start), F.lit("_"), F.substr(word, end + longer + 1))
            return F.struct(length.alias("length"), start.alias("start"), end.alias("end"), around.alias("around"))

        return F.when(length >= min_length, F.transform(F.sequence(F.lit(0), count - 1), window)).otherwise(F.array())

    return F.concat(of(0), of(1))


def _near_bits(letters: np.ndarray, longer: np.ndarray, first: np.ndarray, last: bool, queries: np.ndarray):
    """The near words of the ``queries`` among the words of their groups.

    ``letters`` has the window of each word (0 behind its end), ``longer`` tells
    whether it has one more letter than the shorter ones, ``first`` is the first
    word of its group. Returns, for each pair of a query and 64 words with a
    near one among them, the query, the first of the 64 and the bits of the near."""
    width, count = letters.shape[1] - 1, len(letters)
    place = np.arange(count) - first
    starts = np.flatnonzero(place == 0)
    sizes = np.diff(np.append(starts, count))
    slices = -(-sizes // 64)
    slice_of_group = np.cumsum(slices) - slices
    group = np.repeat(np.arange(len(starts)), sizes)
    home, bit = slice_of_group[group] + place // 64, np.uint64(1) << (place % 64).astype(np.uint64)
    kinds = int(letters.max()) + 1
    total = int(slices.sum())

    def index(position: int) -> np.ndarray:
        """Per slice of 64 words and letter, the words with that letter there."""
        table = np.zeros(total * kinds, np.uint64)
        np.bitwise_or.at(table, home * kinds + letters[:, position], bit)
        return table

    is_long = np.zeros(total, np.uint64)
    np.bitwise_or.at(is_long, home[longer], bit[longer])
    used = np.zeros(total, np.uint64)
    np.bitwise_or.at(used, home, bit)
    per_query = slices[group[queries]]
    query = np.repeat(queries, per_query)
    within = np.arange(len(query)) - np.repeat(np.cumsum(per_query) - per_query, per_query)
    where = slice_of_group[group[query]] + within
    long_query, row = longer[query], where * kinds
    # Long words look for shorter ones only; the pair of two long ones meets again at their own length.
    equal = np.where(long_query, used[where] & ~is_long[where], used[where])
    replaced, inserted, deleted = (np.zeros(len(query), np.uint64) for _ in range(3))
    short, long = ~is_long[where], is_long[where]
    here = index(0)
    for i in range(width):
        following = index(i + 1)
        own, after = letters[query, i], letters[query, i + 1]
        same = here[row + own]
        differ = equal & ~same
        replaced = (replaced & same) | (differ & short)
        inserted = (inserted | (differ & long)) & following[row + own]
        deleted = (deleted | differ) & here[row + after]
        equal &= same
        here = following
    if last:  # the one letter more may come at the very end
        inserted |= equal & long
        deleted |= equal
    near = np.where(long_query, deleted, replaced | inserted)
    hit = np.flatnonzero(near)
    return query[hit], first[query[hit]] + within[hit] * 64, near[hit]


def _near(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word with near ones in its group: their number and the most frequent."""
    for part in parts:
        length, start, end = (part.column(name).to_numpy() for name in ("length", "start", "end"))
        groups = part.column("words")
        width, last = end - start, end == length
        for w, is_last in {*zip(width.tolist(), last.tolist(), strict=True)}:
            rows = np.flatnonzero((width == w) & (last == is_last))
            chosen = groups.take(pa.array(rows))
            sizes = np.diff(chosen.offsets.to_numpy())
            words, rarity = chosen.flatten().field("word").to_pylist(), chosen.flatten().field("rarity").to_numpy()
            begin, short = np.repeat(start[rows], sizes).tolist(), np.repeat(length[rows], sizes).tolist()
            longer = np.array([len(word) > s for word, s in zip(words, short, strict=True)])
            shown = np.array([word[b : b + w + (len(word) > s)] for word, b, s in zip(words, begin, short, strict=True)], f"<U{w + 1}")
            kinds, letters = np.unique(np.append(shown.view(np.uint32), np.uint32(0)), return_inverse=True)
            letters = letters[:-1].reshape(len(words), w + 1)
            first = np.repeat(np.cumsum(sizes) - sizes, sizes)
            ends = np.cumsum(-(-np.repeat(sizes, sizes) // 64))
            at = 0
            while at < len(words):
                stop = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS)), at + 1)
                query, base, near = _near_bits(letters, longer, first, is_last, np.arange(at, stop))
                at = stop
                if not len(query):
                    continue
                # Words are in order of frequency, so the lowest bit of the first 64 is the most frequent.
                begins = np.flatnonzero(np.concatenate([[True], query[1:] != query[:-1]]))
                lowest = near[begins] & (~near[begins] + np.uint64(1))
                best = base[begins] + np.bitwise_count(lowest - np.uint64(1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([words[i] for i in query[begins].tolist()], pa.string()),
                        pa.array(np.add.reduceat(np.bitwise_count(near).astype(np.int64), begins)),
                        pa.array(rarity[best]), pa.array([words[i] for i in best.tolist()], pa.string()),
                    ],
                    names=["word", "n_near", "rarity", "near"],
                )


def near_words(vocabulary: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``rarity``, which is minus its ``n``, and
    ``near``) for every word of ``vocabulary`` (distinct ``word``, ``n``) that has near
    words in it. ``best`` is the most frequent, of equal ones the first in code-point order."""
    copies = vocabulary.select(F.explode(_windows(F.col("word"), min_length)).alias("w"), (-F.col("n")).alias("rarity"), "word")
    groups = copies.groupBy("w").agg(F.array_sort(F.collect_list(F.struct("rarity", "word"))).alias("words"))
    near = groups.filter(F.size("words") > 1).select("w.length", "w.start", "w.end", "words").mapInArrow(
        _near, "word string, n_near long, rarity long, near string"
    )
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rarity", "near")).alias("best"))


def _roots(forms: DataFrame, most: int, ratio: int, job: str) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at it.
    Each form is ``ratio`` times as frequent as the one before, which bounds the
    chain; every turn doubles how far each word has followed it."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(math.log(max(most, 2), ratio), 1))) + 1):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), job)
    return roots


def spelling_forms(counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of ``counts`` (distinct ``word``, ``n``) with at least ``min_length``
    letters and ``min_count`` occurrences, and for each: ``n``, ``n_near`` (how many
    are near it), ``form`` (its most frequent near word if that is ``ratio`` times as
    frequent, else null), ``form_n`` and ``root`` (the last of the forms that
    follow, or the word itself). Empty without such words."""
    job = "spelling"
    vocabulary = stored(counts.filter((F.col("n") >= min_count) & (F.length("word") >= min_length)).select("word", "n"), job)
    is_form = -F.col("best.rarity") >= F.lit(ratio) * F.col("n")
    words = stored(
        vocabulary.join(near_words(vocabulary, min_length), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rarity")).alias("form_n"),
        ),
        job,
    )
    most = vocabulary.agg(F.max("n")).first()[0] or 0
    roots = _roots(words.filter("form IS NOT NULL"), most, ratio, job)
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def misspelled_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, where some words
    have lost a letter (see ``word_counts``)."""
    return spelling_forms(word_counts(raw_table(spark, tables_dir, "documents"), thinning=THINNING))
