"""Text quality by a sparse ensemble of rules over document statistics.

Shallow trees fitted to labelled documents propose rules: the conditions on the
way from a tree's root to any of its nodes, such as "many symbols and few
distinct words". A lasso-penalised logistic regression keeps the few rules that
add something and weighs them. The result is one Spark column expression over
the statistics, readable and without Python.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shop_analytics.llm.batches import slices

#: Statistics of a text, all 0 for an empty one. Shares of characters count UTF-8 bytes.
STATISTICS = (
    "log_words",  # log of 1 + number of words
    "word_length",  # mean bytes per word
    "upper_share", "digit_share", "symbol_share", "space_share", "other_share",  # of all bytes
    "distinct_share",  # distinct words per word
    "stutter_share",  # words equal to the one before
    "symbol_end_share",  # words that end in a symbol other than , and .
    "short_share",  # words of one byte
    "distinct_lines",  # distinct lines per line
    "line_words",  # log of 1 + words per line
)
#: Labelled documents that rules are fitted to, about and at most.
SAMPLE_DOCUMENTS = 50_000
TREES, DEPTH = 24, 3
#: Weight of the lasso penalty.
PENALTY = 0.002

_UPPER, _DIGIT, _SYMBOL, _SPACE, _OTHER = 1, 2, 3, 4, 5


def _byte_classes() -> np.ndarray:
    """The class of each byte: 0 for lower-case ASCII letters, ``_OTHER`` outside ASCII."""
    classes = np.full(256, _OTHER, np.uint8)
    for code in range(128):
        c = chr(code)
        classes[code] = (
            0 if c.islower() else _UPPER if c.isupper() else _DIGIT if c.isdigit() else _SPACE if c.isspace() else _SYMBOL
        )
    return classes


BYTE_CLASSES = _byte_classes()


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a whole text."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n = len(words)
    shares = np.bincount(BYTE_CLASSES[np.frombuffer(data, np.uint8)], minlength=6) / len(data)
    lines = [line for line in data.splitlines() if line.strip()]
    ends = np.frombuffer(bytes(w[-1] for w in words), np.uint8)
    symbol_ends = (BYTE_CLASSES[ends] == _SYMBOL) & (ends != ord(",")) & (ends != ord("."))
    return (
        np.log1p(n),
        sum(map(len, words)) / n,
        *shares[[_UPPER, _DIGIT, _SYMBOL, _SPACE, _OTHER]],
        len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        symbol_ends.mean(),
        sum(len(w) == 1 for w in words) / n,
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``STATISTICS`` of every row of ``docs`` (doc_id, text).

    A null text counts as empty, repeated rows are kept, other columns ignored.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = np.array([text_statistics(t) for t in batch.column("text").to_pylist()], float)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **dict(zip(STATISTICS, values.T.copy(), strict=True))})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(measure, "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))


@dataclass(frozen=True)
class Condition:
    """``statistic <= threshold``, or the opposite if ``above``."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = frozenset[Condition]


def _simplified(path: tuple[Condition, ...]) -> Rule:
    """The tightest condition per statistic and direction; the others follow from it."""
    tightest: dict[tuple[str, bool], Condition] = {}
    for c in path:
        known = tightest.setdefault((c.statistic, c.above), c)
        if (c.threshold > known.threshold) == c.above:
            tightest[c.statistic, c.above] = c
    return frozenset(tightest.values())


def tree_rules(root) -> Iterator[Rule]:
    """Rules of all nodes below the root of one of Spark's fitted trees."""
    open_nodes = [(root, ())]
    while open_nodes:
        node, path = open_nodes.pop()
        if path:
            yield _simplified(path)
        if node.subtreeDepth() > 0:
            split = node.split()
            name, threshold = STATISTICS[split.featureIndex()], split.threshold()
            open_nodes.append((node.leftChild(), (*path, Condition(name, False, threshold))))
            open_nodes.append((node.rightChild(), (*path, Condition(name, True, threshold))))


def _holds(rule: Rule) -> Column:
    conditions = [c.column() for c in sorted(rule, key=str)]
    holds = conditions[0]
    for c in conditions[1:]:
        holds = holds & c
    return holds.cast("double")


@dataclass
class QualityModel:
    """Weighted rules and an intercept; ``str()`` of the conditions explains a score."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of good quality, from the columns of ``STATISTICS``."""
        total = F.lit(float(self.intercept))
        for rule, weight in self.weights.items():
            total = total + F.lit(float(weight)) * _holds(rule)
        return 1 / (1 + F.exp(-total))


def fit_quality(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, seed: int = 11) -> QualityModel:
    """Fits rules to ``labelled``: ``STATISTICS`` and quality (0 or 1; other rows are ignored).

    Of more rows than ``sample_documents``, those are used whose statistics have a
    low hash. If only one label occurs, every text gets the same score: that label's
    share, one row of each label added.
    """
    rows = labelled.where("quality IN (0, 1)").select(F.col("quality").cast("double").alias("label"), *STATISTICS)
    n = rows.count()
    if n > sample_documents:
        rows = rows.where(F.pmod(F.xxhash64(*STATISTICS), F.lit(1_000_000)) < int(1_000_000 * sample_documents / n))
    # A checkpoint cuts the lineage: both fits read the sample many times.
    sample = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows).checkpoint()
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    good, poor = counts.get(1.0, 0), counts.get(0.0, 0)
    if not (good and poor):
        return QualityModel(float(np.log((good + 1) / (poor + 1))), {})

    balanced = sample.withColumn("weight", F.when(F.col("label") == 1, 1 / good).otherwise(1 / poor) * min(good, poor))
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, maxBins=64, minInstancesPerNode=5, weightCol="weight", seed=seed
    ).fit(balanced)
    found = {rule for tree in forest.trees for rule in tree_rules(tree._call_java("rootNode"))}
    rules = sorted(found, key=lambda rule: sorted(map(str, rule)))
    if not rules:
        return QualityModel(float(np.log(good / poor)), {})
    held = sample.select("label", array_to_vector(F.array(*map(_holds, rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=200, standardization=False).fit(held)
    weights = {rule: w for rule, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w}
    return QualityModel(lasso.intercept, weights)
