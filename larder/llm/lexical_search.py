"""Ranked search of documents for many query texts at once, without an index.

An Aho-Corasick automaton of all terms of the queries goes through each text
once and counts them. Terms are guarded by a space on both sides, so that they
only match whole. The counts give the number of documents with each term, and
then the scores; every task keeps the best documents of each query only.

Scores follow the BM25 family in whole numbers, so that they are the same
everywhere.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.sources.raw import raw_table

TOP = 20
#: Queries are searched in blocks of about this many bytes, which bounds the automaton.
BLOCK_BYTES = 16_000_000
#: Scores of documents times queries that are held at once.
SCORES = 4_000_000
#: What separates terms (ASCII but for digits and letters) as spaces, A-Z in lower case.
_TERMS = bytes((c if c > 127 or chr(c).isalnum() else 32) for c in range(256)).lower()


def terms_of(text: str | None) -> bytes:
    """A text as UTF-8 with one space or more between its terms."""
    return (text or "").encode().translate(_TERMS)


def _automaton(terms: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    return automaton


def _counted(automaton):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, number = automaton.value.iter, itemgetter(1)
        for part in parts:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in part.column("text").to_pylist():
                data = terms_of(text)
                sizes.append(len(data.split()))
                found = Counter(map(number, scan(f" {data.decode()} ")))
                terms.extend(found)
                counts.extend(found.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
                ],
                names=["doc_id", "size", "terms", "counts"],
            )

    return run


def _best(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each query: highest score, then least doc_id, null last."""
    found = found.take(pc.sort_indices(found, [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
    query = found.column("query").to_numpy()
    first = np.flatnonzero(np.concatenate([[True], query[1:] != query[:-1]])) if len(query) else np.zeros(0, np.int64)
    place = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    return found.filter(pa.array(place < top))


def _ranked(weights: np.ndarray, postings, queries: int, documents: int, total: int, top: int):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, items, repeats = postings.value
        best, least = None, np.ones(queries, np.int64)
        step = max(SCORES // queries, 1)
        for part in parts:
            for at in range(0, part.num_rows, step):
                rows = part.slice(at, step)
                sizes, lists = rows.column("size").to_numpy(), rows.column("terms")
                terms, counts = lists.flatten().to_numpy(), rows.column("counts").flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(sizes)), np.diff(lists.offsets.to_numpy()))
                length = 100 - 25 + 25 * sizes * documents // total
                score = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[doc]))
                spread = starts[terms + 1] - starts[terms]
                entry = np.repeat(starts[terms] - (np.cumsum(spread) - spread), spread) + np.arange(int(spread.sum()))
                scores = np.zeros((len(sizes), queries), np.int64)
                np.add.at(scores.ravel(), np.repeat(doc * queries, spread) + items[entry], np.repeat(score, spread) * repeats[entry])
                if len(sizes) > top:
                    floor = np.maximum(least, np.partition(scores, -top, axis=0)[-top])
                else:
                    floor = least
                doc, query = np.nonzero(scores >= floor)
                found = pa.table({"query": query, "score": scores[doc, query], "doc_id": rows.column("doc_id").take(pa.array(doc))})
                best = _best(found if best is None else pa.concat_tables([best, found]), top)
                query, score = best.column("query").to_numpy(), best.column("score").to_numpy()
                full = np.bincount(query, minlength=queries) == top
                last = np.full(queries, np.iinfo(np.int64).max)
                np.minimum.at(last, query, score)
                least = np.where(full, last, 1)
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return run


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """For every row of ``queries`` (``item_id``, ``text``) the ``top`` documents with
    the highest scores above 0: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of digits, letters and non-ASCII characters, A-Z in lower
    case. Equal scores rank by ascending doc_id, null last. Null texts have no
    terms; equal rows of ``queries`` are one query, and an item_id with several
    texts is ranked for each. Repeated documents are ranked each."""
    spark, job = docs.sparkSession, "lexical_search"
    queries = queries.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    id_type = queries.schema["item_id"].dataType
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = None
    for block in range(blocks):
        asked = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        wanted = [Counter(terms_of(row.text).decode().split(" ")) for row in asked]
        for terms in wanted:
            terms.pop("", None)
        names = sorted(set().union(*wanted))
        if not names:
            continue
        hits = stored(
            texts.mapInArrow(_counted(spark.sparkContext.broadcast(_automaton(names))), f"doc_id {doc_type}, size long, terms array<int>, counts array<int>"), job
        )
        documents, total = hits.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
        if not documents:
            continue
        holding = dict(hits.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(names))], np.int64)
        number = {name: i for i, name in enumerate(names)}
        triples = sorted((number[name], item, n) for item, terms in enumerate(wanted) for name, n in terms.items())
        term, item, repeats = np.array(triples, np.int64).T
        postings = spark.sparkContext.broadcast((np.searchsorted(term, np.arange(len(names) + 1)), item, repeats))
        best = hits.filter(F.size("terms") > 0).mapInArrow(
            _ranked(weights, postings, len(asked), documents, total, top), f"query long, score long, doc_id {doc_type}"
        )
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(asked)], f"query long, item_id {id_type.simpleString()}")
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(ids, "query")
        ranked = ranked.select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return spark.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id {doc_type}, score long")
    return found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like each benchmark item, by the terms they share."""
    return search_documents(raw_table(spark, tables_dir, "documents"), raw_table(spark, tables_dir, "benchmark"))
