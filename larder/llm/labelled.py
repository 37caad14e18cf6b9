"""Labelled documents to learn a classifier from, and its held-out fifth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import stored

FOLDS = 5
#: Classifiers learn from about this many labelled documents at most.
MAX_TRAINING_ROWS = 20_000


def fold(doc_id: Column) -> Column:
    """0 to 4 by the CRC-32 of the id as text; fold 0 is held out. Rows without
    an id have no label to learn from and count as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS, F.lit(0))


def training_documents(docs: DataFrame, labels: DataFrame, label: str, limit: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``fold``, ``text`` and ``label`` (0.0 or 1.0) of labelled documents
    outside fold 0, stored; a sample by hash of id if there are more than ``limit``."""
    known = labels.filter(F.col(label).isin(0, 1) & (fold(F.col("doc_id")) > 0)).groupBy("doc_id").agg(
        F.max(label).cast("double").alias("label")
    )
    share = min(1.0, limit / max(known.count(), 1))
    chosen = F.pmod(F.xxhash64(F.lit(17), F.col("doc_id").cast("long")), F.lit(1_000_000)) < int(share * 1_000_000)
    # The sample is taken before the join, so that only its texts are moved.
    texts = docs.select("doc_id", "text").filter(chosen & (fold(F.col("doc_id")) > 0))
    return stored(
        texts.join(known.filter(chosen), "doc_id").select(
            fold(F.col("doc_id")).alias("fold"), F.coalesce("text", F.lit("")).alias("text"), "label"
        ),
        "training",
    )


def constant_score(training: DataFrame) -> float | None:
    """The score to give all documents if the labels are all alike; 0.5 without any."""
    count, positive = training.agg(F.count("*"), F.sum("label")).first()
    return None if count and 0 < positive < count else positive / count if count else 0.5


def occurrences(text: Column, character: str) -> Column:
    """How often one ASCII character occurs in a text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character), F.lit("")))
