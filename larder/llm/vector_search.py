"""Exact top-k search by inner product, with blocks pruned by their bounds.

Vectors are dealt into slices of bounded size, and queries into groups; every
group meets every slice in one task. There, similar vectors are put into blocks
that keep their components' extremes. The extremes bound the score any vector
of a block can reach, so each query scores its blocks from the highest bound
down and stops when the next bound is below its k-th score so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.sources.raw import raw_table

SLICE_ROWS = 32_768
QUERY_ROWS = 4_096
BLOCK_ROWS = 512
PIVOTS = 32
NONE = np.iinfo(np.int64).max


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _exact(*parts: np.ndarray) -> np.dtype:
    """Floating point while all inner products are exact in it, else Python integers."""
    top = [float(np.abs(p.astype(float)).max(initial=0)) for p in parts]
    return np.dtype(float) if top[0] * top[-1] * parts[0].shape[1] < 2**53 else np.dtype(object)


def search_blocks(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ids and scores of its ``k`` best vectors, by score and
    then by id; ``NONE`` where there are fewer. A query skips the row of its own id.
    Ids are different."""
    kind = _exact(vectors, queries)
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    near = np.argmax((vectors @ vectors[:PIVOTS].T).astype(float), axis=1)
    order = np.lexsort((ids, near))
    blocks = [np.sort(order[i : i + BLOCK_ROWS]) for i in range(0, len(order), BLOCK_ROWS)]
    blocks = [b[np.argsort(ids[b], kind="stable")] for b in blocks]
    high, low = (np.array([f(vectors[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    turns = np.argsort(-bounds.astype(float), axis=1, kind="stable")
    best_ids = np.full((len(queries), k), NONE)
    best = np.full((len(queries), k), -np.inf, kind)
    for turn in range(len(blocks)):
        # A bound equal to the k-th score can still hold a smaller id.
        live = np.flatnonzero(bounds[np.arange(len(queries)), turns[:, turn]] >= best[:, -1])
        if not len(live):
            break
        for b in np.unique(turns[live, turn]).tolist():
            rows = live[turns[live, turn] == b]
            scores = queries[rows] @ vectors[blocks[b]].T
            scores[query_ids[rows][:, None] == ids[blocks[b]][None, :]] = -np.inf
            first = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found = np.take_along_axis(scores, first, axis=1)
            both = np.concatenate([best[rows], found], axis=1)
            names = np.concatenate([best_ids[rows], np.where(found == -np.inf, NONE, ids[blocks[b]][first])], axis=1)
            keep = np.lexsort((names, -both), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(both, keep, axis=1), np.take_along_axis(names, keep, axis=1)
    return best_ids, best


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product with each query.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long); rows where
    either is null take no part. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores go to the smaller vec_id. A query leaves
    out its own row only: of rows that repeat an id, each is a candidate, and each
    that is a query has a ranking of its own."""
    vectors = stored(
        vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL").select(
            F.monotonically_increasing_id().alias("row"), "vec_id", "vector", is_query.alias("is_query")
        ),
        "vector_search",
    )
    rows, asked, width = vectors.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))).first()
    slices, groups, width = -(-rows // SLICE_ROWS) or 1, -(-asked // QUERY_ROWS) or 1, width or 0

    def deal(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def search(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if data.empty or queries.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query", "query_id", "vec_id", "score")})
        # Places in the order of ids stand for the rows, as ids can repeat.
        data = data.sort_values(["vec_id", "row"])
        places, scores = search_blocks(
            np.arange(len(data)), _matrix(data["vector"], width),
            pd.Index(data["row"]).get_indexer(queries["row"]), _matrix(queries["vector"], width), k,
        )
        real = places != NONE
        asking = queries[["row", "vec_id"]].to_numpy().repeat(real.sum(axis=1), axis=0)
        return pd.DataFrame({
            "query": asking[:, 0], "query_id": asking[:, 1],
            "vec_id": data["vec_id"].to_numpy()[places[real]], "score": scores[real].astype(np.int64),
        })

    data = vectors.select("row", "vec_id", "vector", deal(slices, 1).alias("slice"), every(groups).alias("asked"))
    queries = vectors.filter("is_query").select("row", "vec_id", "vector", deal(groups, 2).alias("asked"), every(slices).alias("slice"))
    found = data.groupBy("slice", "asked").cogroup(queries.groupBy("slice", "asked")).applyInPandas(
        search, "query long, query_id long, vec_id long, score long"
    )
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 embeddings nearest to each whose id is divisible by 50, on
    components in steps of 1/256. Embeddings with a null or non-finite
    component take no part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vectors = raw_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))).alias("vector"),
    )
    return nearest(vectors, F.col("vec_id") % 50 == 0, 5)
