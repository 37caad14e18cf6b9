"""Toxicity by gradient-boosted trees over dense features of a text.

Features are the densities of two lexicons, of lexicon words close to a second
person, of capitals, of exclamation and question marks, and of words with
signs or digits inside. The lexicons hold word beginnings that are much more
common in toxic documents; they are learned from the labels, for any language.
Isotonic regression on documents that the trees haven't seen turns their
margin into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.labelled import constant_score, fold, occurrences, training_documents
from larder.llm.storage import keyed_rows, stored
from larder.sources.raw import raw_table

THRESHOLD = 0.5
STEM = 6
#: A stem is in the strong (mild) lexicon if it is in this many times the share of toxic documents as of others.
STRONG, MILD = 40.0, 5.0
LEXICON_SIZE = 60
CALIBRATION_FOLD = 4
#: Words that address the reader, in the languages of the corpus.
SECOND_PERSON = "you|your|yours|yourself|tu|te|toi|vous|votre|usted|ustedes|du|dich|dir|ihr|euch|sie"


def learn_lexicons(training: DataFrame) -> tuple[list[str], list[str]]:
    """Stems (first letters of words) typical of toxic documents: strong, mild."""
    stems = training.select(
        "label", F.explode(F.array_distinct(F.transform(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)), lambda w: F.substring(w, 1, STEM)))).alias("stem")
    )
    toxic, clean = training.agg(F.sum("label"), F.count("*") - F.sum("label")).first()
    counted = stems.groupBy("stem").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    ratio = (F.col("toxic") / toxic) / ((F.col("clean") + 1) / clean)
    found = counted.withColumn("ratio", ratio).filter((F.col("ratio") >= MILD) & (F.col("toxic") >= max(3, toxic / 100)))
    top = found.orderBy(F.desc(F.col("ratio") * F.col("toxic")), "stem").limit(LEXICON_SIZE).collect()
    return [r.stem for r in top if r.ratio >= STRONG], [r.stem for r in top if r.ratio < STRONG]


def features(text: Column, strong: list[str], mild: list[str]) -> Column:
    """The dense features of a text as an array of doubles; 0 for an empty text."""

    def words(stems: list[str]) -> str:
        return r"(?<!\p{L})(?:" + "|".join(map(re.escape, stems)) + ")" if stems else r"(?!)"

    near = rf"(?<!\p{{L}})(?:{SECOND_PERSON})(?:[^\p{{L}}]+\p{{L}}+){{0,3}}?[^\p{{L}}]+{words(strong + mild)}"
    total = occurrences(text, " ") + 1.0
    lowered = F.lower(text)
    hits = F.regexp_count(lowered, F.lit(words(strong))).cast("double")
    others = F.regexp_count(lowered, F.lit(words(mild))).cast("double")
    return F.array(
        hits / total, others / total,
        F.when(F.regexp_like(lowered, F.lit(words(strong + mild))), F.regexp_count(lowered, F.lit(near))).otherwise(0) / total,
        F.regexp_count(text, F.lit(r"\p{Lu}")) / F.greatest(F.char_length(text), F.lit(1)),
        (occurrences(text, "!") + occurrences(text, "?")) / total,
        F.regexp_count(text, F.lit(r"\p{L}[\d@$*#]+\p{L}")) / total,
        F.least(hits, F.lit(50.0)),
    )


@dataclass
class ToxicityModel:
    strong: list[str]
    mild: list[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float | None

    def score(self, docs: DataFrame, text: Column, keep: dict[str, Column]) -> DataFrame:
        """The columns ``keep`` of all ``docs`` with a ``score`` from 0 to 1."""
        kept = docs.select(*[c.alias(f"kept_{n}") for n, c in keep.items()], F.coalesce(text.cast("string"), F.lit("")).alias("text"))
        if self.constant is not None:
            scored = kept.withColumn("score", F.lit(float(self.constant)))
        else:
            ready = kept.withColumn("features", array_to_vector(features(F.col("text"), self.strong, self.mild))).drop("text")
            scored = self.calibration.transform(_with_margin(self.trees.transform(ready)))
            # The trees' own probability orders documents of one calibration step.
            scored = scored.withColumn("score", 0.999 * F.col("calibrated") + 0.001 * vector_to_array("probability")[1])
        return scored.select(*[F.col(f"kept_{n}").alias(n) for n in keep], "score")


def _with_margin(scored: DataFrame) -> DataFrame:
    return scored.withColumn("margin", vector_to_array("rawPrediction")[1])


def fit_toxicity(training: DataFrame) -> ToxicityModel:
    """A model of the rows ``fold``, ``text``, ``label`` of ``training``."""
    constant = constant_score(training)
    first = training.filter(F.col("fold") != CALIBRATION_FOLD)
    constant = constant if constant is not None else constant_score(first)
    if constant is not None:
        return ToxicityModel([], [], None, None, constant)
    strong, mild = learn_lexicons(first)
    ready = training.select("fold", "label", array_to_vector(features(F.col("text"), strong, mild)).alias("features")).persist()
    trees = GBTClassifier(maxIter=15, maxDepth=3, seed=1).fit(ready.filter(F.col("fold") != CALIBRATION_FOLD))
    unseen = _with_margin(trees.transform(ready.filter(F.col("fold") == CALIBRATION_FOLD)))
    if unseen.isEmpty():
        unseen = _with_margin(trees.transform(ready))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated").fit(unseen)
    ready.unpersist()
    return ToxicityModel(strong, mild, trees, calibration, None)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without those that score ``THRESHOLD`` or more; all columns stay.
    A model without labels of both kinds can't tell texts apart, so it drops none.

    Scores are stored first: a filter on them would compute the features again
    for each part of its condition."""
    if model.trees is None:
        return docs
    rows = keyed_rows(docs, "toxicity")
    scores = stored(model.score(rows, F.col("doc.text"), {"key": F.col("key")}), "toxicity")
    return rows.join(scores.filter(F.col("score") >= THRESHOLD).select("key"), "key", "left_anti").select("doc.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels.
    Null and empty texts are scored as texts without any of the features."""
    docs = raw_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(training_documents(docs, raw_table(spark, tables_dir, "labels"), "toxic"))
    return model.score(docs, F.col("text"), {"doc_id": F.col("doc_id")}).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
