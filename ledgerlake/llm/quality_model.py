"""A quality score learned from labelled documents: a sparse ensemble of rules over text statistics.

Small trees are fitted to a bounded sample of labelled documents. Every path from
a root is a rule, a conjunction of limits on statistics. A logistic regression
with a lasso penalty weighs the rules and drops most of them; what is left is
compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.llm.quality_rules import TextStatistics
from ledgerlake.llm.text_arrays import chunks
from ledgerlake.sources.tables import store

FEATURES = ("words", "word_length", "symbols_per_word", "capital_share", "repeated_word_share", "repeated_line_share",
            "marks_per_word", "digits_per_word")
_MARK, _DIGIT = np.zeros(256, bool), np.zeros(256, bool)
_MARK[list(b"!?\"'()[]{}/\\=_~^`@+-:;")] = True
_DIGIT[ord("0"):ord("9") + 1] = True

Condition = tuple[int, str, float]


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics in ``FEATURES`` of every whole text; those of an empty text are 0."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                s = TextStatistics(chunk)
                words = np.maximum(s["n_words"], 1)
                values = (s["n_words"], s["word_chars"] / words, s["n_symbols"] / words,
                          s["n_upper"] / np.maximum(s["n_letters"], 1), s["n_repeat_words"] / words,
                          s["n_dup_lines"] / np.diff(chunk.lines[2]), chunk.per_text(_MARK[chunk.data]) / words,
                          chunk.per_text(_DIGIT[chunk.data]) / words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)),
                                                  *(pa.array(x.astype(np.float64)) for x in values)], ["doc_id", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{x} double" for x in FEATURES))


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """Every path from a root to a node in the printed form of Spark's trees, each once."""
    rules, path = {}, []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            rules[tuple(c for _, c in path)] = None
    return list(rules)


def rule_column(rule: tuple[Condition, ...]) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    holds = F.lit(True)
    for feature, sign, limit in rule:
        value = F.col(FEATURES[feature])
        holds = holds & (value <= limit if sign == "<=" else value > limit)
    return holds.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of a good document."""

    intercept: float
    weights: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for weight, rule in self.weights:
            total = total + F.lit(weight) * rule_column(rule)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, max_rows: int = 10_000, trees: int = 12, depth: int = 3, penalty: float = 2e-3) -> RuleEnsemble:
    """Fit an ensemble to rows of ``FEATURES`` and ``label`` (0 or 1), at most ``max_rows`` of them, drawn by a hash of ``doc_id``.

    Without any label every score is 0.5; with one label value only, it is that value.
    """
    sample = store(labelled.orderBy(F.xxhash64("doc_id")).limit(max_rows), "quality-sample")
    labels = [row[0] for row in sample.select("label").distinct().collect()]
    if len(labels) < 2:
        return RuleEnsemble({0.0: -np.inf, 1.0: np.inf}.get(labels[0], 0.0) if labels else 0.0, ())
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, subsamplingRate=0.7, seed=11,
                                    featureSubsetStrategy="onethird")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    rules = tree_rules(forest.fit(vectors).toDebugString)
    names = [f"rule_{k}" for k in range(len(rules))]
    fired = sample.select("label", *(rule_column(rule).alias(name) for rule, name in zip(rules, names)))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60)
    model = lasso.fit(VectorAssembler(inputCols=names, outputCol="features").transform(fired).select("label", "features"))
    return RuleEnsemble(float(model.intercept), tuple(
        (float(weight), rule) for weight, rule in zip(model.coefficients.toArray(), rules) if weight))


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column, max_rows: int = 10_000) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (0 to 1, higher for good) of every document.

    ``labels`` has ``doc_id`` and ``quality`` (0, 1 or null); rows for which
    ``held_out``, an expression of ``doc_id``, holds are never learned from. Only
    the text is scored; a null text counts as an empty one. Repeated rows get
    equal scores; other columns are not read.
    """
    measured = store(text_features(docs), "quality-features")
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    ensemble = fit_rules(measured.where(~held_out).join(known, "doc_id"), max_rows)
    return measured.select("doc_id", held_out.alias("held_out"), ensemble.score().alias("score"))
