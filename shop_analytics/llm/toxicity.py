"""Toxic documents by maximum-scoring segments of word log-odds.

A word's score is the log-odds of toxic documents among those that hold it,
against the share of toxic documents at large. Its prior is the score of its
longest known prefix, and so on down to short ones, so new forms of an abusive
stem are known too. Every word also costs a little, so clean text adds up to a
loss. One scan per text finds every passage whose score no shorter or longer one
beats, and the scores of such passages in clean documents say how surprising a
passage is in a text of that length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shop_analytics.llm.batches import slices
from shop_analytics.sources.storage import run_dir

#: Labelled documents that a model is fitted to at most.
SAMPLE_DOCUMENTS = 60_000
#: Strength of the prior in documents.
PRIOR_DOCUMENTS = 4.0
PREFIXES = (4, 5, 6, 7)
#: Toxic documents that must hold a word or prefix before it scores.
LEAST_DOCUMENTS = 3
#: Documents that must hold a word before it speaks for a clean text.
COMMON_DOCUMENTS = 50
#: What every word takes from a passage, besides its log-odds.
DRIFT = 0.5
#: Word scores that one Python worker keeps.
CACHED_WORDS = 200_000

#: Evidence outside these bounds changes no decision.
LEAST_EVIDENCE, MOST_EVIDENCE = -12.0, 24.0

_WORD = re.compile(r"\w+")
PASSAGES = "array<struct<start: int, end: int, score: double>>"


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a sequence of word scores.

    They are the best segment of all, the best ones on either side of it, and so on.
    The scan is linear: each segment knows the nearest earlier one that starts from
    a lower sum, so no search visits a segment that an earlier search has passed.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    at = np.flatnonzero(scores > 0)
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, nearest lower
    for first, before, after in zip(at.tolist(), sums[at].tolist(), sums[at + 1].tolist(), strict=True):
        last, lower = first, len(found) - 1
        while lower >= 0 and found[lower][0] >= before:
            lower = found[lower][4]
        while lower >= 0 and found[lower][1] < after:  # the sum in between stays above where that one starts
            before, _, first, _, next_lower = found[lower]
            del found[lower:]
            lower = next_lower
        found.append((before, after, first, last, lower))
    return [(first, last, after - before) for before, after, first, last, _ in found]


@dataclass
class ToxicityModel:
    """Word and prefix scores with their calibration; a few megabytes at most."""

    scores: dict[str, float]
    decay: float = 1.0  # clean passages above a score thin out by exp(-decay * score)
    rate: float = 1.0  # and start at this many per word
    intercept: float = 0.0
    slope: float = 1.0
    cache: dict[str, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> float:
        """The log-odds of a word or of its longest prefix that has some, less what every word costs."""
        for part in (word, *(word[:n] for n in reversed(PREFIXES) if n < len(word))):
            if part in self.scores:
                return self.scores[part] - DRIFT
        return -DRIFT

    def segments(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and the maximal segments by word number."""
        words = _WORD.findall((text or "").lower())
        known = self.cache
        fresh = set(words).difference(known)
        for word in fresh:
            known[word] = self.word_score(word)
        scores = np.fromiter(map(known.__getitem__, words), float, len(words))
        if len(known) > CACHED_WORDS:
            known.clear()
        return len(words), maximal_segments(scores)

    def surprise(self, words: int, score: float) -> float:
        """Minus the log of the expected number of clean passages as good in so many words."""
        return self.decay * score - math.log(self.rate * max(words, 1))

    def evidence(self, words: int, segments: list[tuple[int, int, float]]) -> float:
        """Surprise of all significant passages together, or of the best one if none is."""
        each = [self.surprise(words, s[2]) for s in segments] or [self.surprise(words, 0.0)]
        significant = [x for x in each if x > 0]
        total = sum(significant) if significant else max(each)
        return min(MOST_EVIDENCE, max(LEAST_EVIDENCE, total))

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-self.intercept - self.slope * evidence))


def _parts(word: str) -> list[str]:
    return [word, *(word[:n] for n in PREFIXES if n < len(word))]


def _word_scores(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of common words, and of words and prefixes that toxic documents favour."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts: dict[str, list[int]] = {}
            whole: set[str] = set()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = set(_WORD.findall((text or "").lower()))
                whole |= words
                for part in {p for w in words for p in _parts(w)}:
                    counts.setdefault(part, [0, 0])[toxic] += 1
            values = np.array(list(counts.values()), np.int64).reshape(-1, 2)
            columns = {"clean": values[:, 0], "toxic": values[:, 1], "whole": [part in whole for part in counts]}
            yield pa.record_batch({"part": pa.array(counts, pa.string())} | columns)

    totals = labelled.agg(F.count("*"), F.sum("toxic")).first()
    share = ((totals[1] or 0) + 0.5) / (totals[0] + 1)
    parts = labelled.select("text", "toxic").mapInArrow(count, "part string, clean long, toxic long, whole boolean")
    parts = parts.groupBy("part").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.max("whole").alias("whole")
    )
    # The sample bounds this: a part needs several documents of it.
    every = F.col("clean") + F.col("toxic")
    favoured = (F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") > 2 * share * every)
    kept = parts.where(favoured | ((every >= COMMON_DOCUMENTS) & F.col("whole"))).drop("whole")
    rates: dict[str, float] = {}
    for part, clean, toxic in sorted(kept.collect(), key=lambda r: (len(r[0]), r[0])):  # prefixes first
        prior = next((rates[part[:n]] for n in reversed(PREFIXES) if n < len(part) and part[:n] in rates), share)
        rates[part] = (toxic + PRIOR_DOCUMENTS * prior) / (clean + toxic + PRIOR_DOCUMENTS)
    base = math.log(share / (1 - share))
    return {part: math.log(r / (1 - r)) - base for part, r in rates.items()}


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a one-variable logistic regression with a weak prior.

    A Newton step is halved until it lowers the loss, so the fit doesn't run in
    circles when nearly all evidence lies at two far ends.
    """
    design, prior = np.stack([np.ones_like(x), x], 1), np.array([0.0, 0.5])

    def loss(weights: np.ndarray) -> float:
        z = design @ weights
        return float(np.logaddexp(0, z).sum() - y @ z + 0.005 * ((weights - prior) ** 2).sum())

    weights, least = prior, loss(prior)
    for _ in range(200):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - y) + 0.01 * (weights - prior)
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        while (found := loss(weights - step)) > least and np.abs(step).max() > 1e-9:
            step = step / 2
        if found >= least:
            break
        weights, least = weights - step, found
    return float(weights[0]), max(0.01, float(weights[1]))


def _sample(docs: DataFrame, labels: DataFrame, sample_documents: int) -> DataFrame:
    """Text, label and hash of about ``sample_documents`` distinct labelled texts, on shared storage.

    Only ids and hashes of texts meet the labels. The few rows chosen by them are
    sent to where the texts are, so no text is shuffled.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "toxicity-sample")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("draw"))
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic IN (0, 1)")
    distinct = hashed.join(known, "doc_id").groupBy("draw", "toxic").agg(F.min("doc_id").alias("doc_id"))
    distinct.write.parquet(f"{path}/labelled")
    distinct = spark.read.schema("draw long, toxic int, doc_id long").parquet(f"{path}/labelled")
    highest = (sample_documents << 64) // max(1, distinct.count()) - (1 << 63)  # hashes are spread evenly
    chosen = distinct.where(F.col("draw") <= min(highest, (1 << 63) - 1))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("draw"))
    rows.join(F.broadcast(chosen), ["doc_id", "draw"]).drop("doc_id").write.parquet(f"{path}/texts")
    return spark.read.schema("draw long, text string, toxic int").parquet(f"{path}/texts")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fits a model to those ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    About ``sample_documents`` distinct texts are used at most, chosen by a hash of
    the text; four fifths teach word scores and the rest calibrates them. A text
    with both labels counts for both. Without any toxic document no word scores and
    every text gets the same low score.
    """
    rows = _sample(docs, labels, sample_documents)
    if rows.isEmpty():
        return ToxicityModel({}, intercept=-3.0)
    teaching, held = F.pmod(F.xxhash64("draw"), F.lit(5)) > 0, F.pmod(F.xxhash64("draw"), F.lit(5)) == 0
    model = ToxicityModel(_word_scores(rows.where(teaching)))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [shared.value.segments(t) for t in batch.column("text").to_pylist()]
            segments = pa.array([[s[2] for s in f[1]] for f in found], pa.list_(pa.float64()))
            yield pa.record_batch({"words": np.array([f[0] for f in found], np.int64), "scores": segments, "toxic": batch.column("toxic")})

    measured = rows.where(held).select("text", "toxic").mapInArrow(measure, "words long, scores array<double>, toxic int").collect()
    clean = [r for r in measured if not r.toxic]
    passages = np.array([s for r in clean for s in r.scores])
    if len(passages):
        # Above their median, scores of clean passages fall off exponentially.
        least = float(np.median(passages))
        above = passages[passages >= least] - least
        model.decay = min(2.0, 1 / max(float(above.mean()), 0.05))
        model.rate = len(above) * math.exp(model.decay * least) / max(1, sum(r.words for r in clean))
    else:
        model.rate = 1 / max(1, sum(r.words for r in clean))
    evidence = np.array([model.evidence(r.words, [(0, 0, s) for s in r.scores]) for r in measured])
    model.intercept, model.slope = _fit_logistic(evidence, np.array([r.toxic for r in measured], float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text): doc_id, score from 0 to 1 and toxic passages.

    ``passages`` holds the first and last character (exclusive) and the score of
    every significant passage; it is empty for most texts. A null text counts as
    empty, repeated rows are scored alike, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "text"):
            scores, passages = [], []
            for text in batch.column("text").to_pylist():
                words, segments = model.segments(text)
                scores.append(model.score(model.evidence(words, segments)))
                found = [s for s in segments if model.surprise(words, s[2]) > 0]
                spans = [m.span() for m in _WORD.finditer(text.lower())] if found else []
                passages.append([{"start": spans[a][0], "end": spans[b][1], "score": s} for a, b, s in found])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": scores, "passages": pa.array(passages, kind)})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, f"doc_id long, score double, passages {PASSAGES}")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([model.score(model.evidence(*model.segments(t))) < threshold for t in texts]))

    return docs.mapInArrow(keep, docs.schema)
