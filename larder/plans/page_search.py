"""Ranking report pages by their relevance to a search text (BM25)."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.reports import grocery_documents_job

SEARCH_TEXT = "supermarket competition margins"
TOP_PAGES = 20
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The runs of letters and digits of any script, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def report_page_search(pages: DataFrame, search: str = SEARCH_TEXT, k: int = TOP_PAGES) -> DataFrame:
    """The ``k`` pages that score highest for the words of ``search``, ties by
    path and page number; pages without any of the words are left out.

    ``pages`` is read twice, once for the number of pages, their mean length
    and the number of pages with each search word, once for the scores; pass a
    stored table. The limit is that of a top-k report."""
    terms = sorted(set(pages.sparkSession.range(1).select(words_of(F.lit(search))).first()[0]))
    counted = pages.select("source_path", "filename", "page_number", words_of(F.col("page_text")).alias("words")).select(
        "source_path", "filename", "page_number", F.size("words").alias("length"),
        *[(F.size("words") - F.size(F.array_remove("words", t))).alias(f"term_{i}") for i, t in enumerate(terms)],
    )
    total, mean, *with_term = counted.agg(
        F.count("*"), F.avg("length"), *[F.count_if(F.col(f"term_{i}") > 0) for i in range(len(terms))]
    ).first()

    def score(i: int, n: int) -> Column:
        often = F.col(f"term_{i}")
        length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0)
        rarity = math.log(1 + (total - n + 0.5) / (n + 0.5))
        return F.lit(rarity) * (SATURATION + 1) * often / (often + SATURATION * length)

    scored = counted.withColumn("score", F.round(reduce(add, [score(i, n) for i, n in enumerate(with_term)], F.lit(0.0)), 6))
    order = [F.desc("score"), F.asc("source_path"), F.asc("page_number")]
    best = scored.filter(F.col("score") > 0).orderBy(*order).limit(k).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("key"), "source_path", "page_number", "filename", "score"))).alias("best")
    )
    return best.select(F.posexplode("best").alias("pos", "page")).select(
        (F.col("pos") + 1).alias("rank"), "page.source_path", "page.filename", "page.page_number", "page.score"
    )


def report_page_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_page_search(grocery_documents_job(spark, tables_dir))
