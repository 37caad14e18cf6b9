"""From raw documents to tokens for model training, stage by stage.

Every stage takes the documents that the one before it kept, and its result is
written before the next one starts, so a stage that fails can be run again from
there. All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from larder.llm.bpe import tokenized
from larder.llm.exact_dedup import drop_copies
from larder.llm.labelled import training_documents
from larder.llm.mixing import cycled_weights, mixed_documents
from larder.llm.shingle_join import drop_near_copies
from larder.llm.storage import stored
from larder.llm.toxicity import drop_toxic, fit_toxicity
from larder.sources.raw import raw_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels doesn't call toxic."""
    return drop_toxic(docs, fit_toxicity(training_documents(docs, raw_table(spark, tables_dir, "labels"), "toxic")))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, whatever the case of A-Z."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by similar texts."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a mix of sources to target weights takes them."""
    return mixed_documents(docs, cycled_weights(docs, SOURCE_WEIGHTS))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the ids and number of their tokens."""
    return tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = raw_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
