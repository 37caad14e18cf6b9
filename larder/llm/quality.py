"""Text quality by a sparse ensemble of rules (RuleFit).

Shallow trees are grown over statistics of a text. Every path from a root to a
node is a rule, such as "few symbols and few repeated words". Logistic
regression with a lasso penalty weighs the rules and drops most. What is left
is compiled into one column expression, so scoring needs no model object.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.labelled import constant_score, fold, occurrences, training_documents
from larder.sources.raw import raw_table

THRESHOLD = 0.3
TREES, DEPTH = 12, 4
LASSO = 0.002
#: A rule: for each condition the statistic, whether it must be above, and the bound.
Rule = tuple[tuple[int, bool, float], ...]


def statistics(text: Column) -> Column:
    """Statistics of a text as an array of doubles; all are defined for empty texts."""
    length = F.greatest(F.char_length(text), F.lit(1))
    words = F.split(text, " ")
    total = F.size(words)
    return F.array(
        F.log1p(F.char_length(text)),
        length / total,
        F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")) / length,
        F.regexp_count(text, F.lit(r"\p{Lu}")) / length,
        F.size(F.array_distinct(words)) / total,
        occurrences(text, "|") / total,
        occurrences(text, "!") / total,
        occurrences(text, ".") / total,
        occurrences(text, "\n") / total,
    )


def tree_rules(description: str) -> set[Rule]:
    """The rules of all paths in the printed form of a tree ensemble."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (int(found[2]), found[3] == ">", float(found[4]))))
            rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


@dataclass
class QualityRules:
    weights: list[tuple[Rule, float]]
    intercept: float

    def score(self, values: Column) -> Column:
        """The probability of good quality for an array of ``statistics``."""
        total = reduce(lambda a, b: a + b, [_holds(r, values) * F.lit(w) for r, w in self.weights], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule, values: Column) -> Column:
    tests = [values[i] > bound if above else values[i] <= bound for i, above, bound in rule]
    return reduce(lambda a, b: a & b, tests).cast("double")


def fit_quality(training: DataFrame) -> QualityRules:
    """Rules and weights from the rows ``text`` and ``label`` of ``training``."""
    constant = constant_score(training)
    if constant is not None:
        odds = min(max(constant, 1e-6), 1 - 1e-6)
        return QualityRules([], float(-math.log(1 / odds - 1)))
    ready = training.select("label", statistics(F.col("text")).alias("values")).persist()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="onethird").fit(
        ready.select("label", array_to_vector("values").alias("features"))
    )
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return QualityRules([], 0.0)
    holds = array_to_vector(F.array(*[_holds(rule, F.col("values")) for rule in rules]))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=100).fit(ready.select("label", holds.alias("features")))
    ready.unpersist()
    weights = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return QualityRules(weights, float(lasso.intercept))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels.
    Null and empty texts are scored by the statistics of an empty text."""
    docs = raw_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = fit_quality(training_documents(docs, raw_table(spark, tables_dir, "labels"), "quality"))
    # A higher-order function binds the statistics once for all rules.
    values = F.transform(F.array(statistics(F.coalesce("text", F.lit("")))), rules.score)[0]
    return docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), values.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
