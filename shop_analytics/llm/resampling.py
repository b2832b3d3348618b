"""Importance resampling of documents towards a target collection.

Both collections are described by how often their word n-grams fall into each of
a fixed number of buckets. A bucket's gain is the log of how much more frequent
it is in the target; a document's weight is the mean gain of its n-grams. Adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement, in proportion to their likeness to the target.

N-grams repeat a lot, so each batch interns them in an open-addressed table of
NumPy arrays: every distinct n-gram is hashed to its bucket once, and occurrences
only refer to its slot.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shop_analytics.llm.batches import slices
from shop_analytics.sources.storage import run_dir

BUCKETS = 10_000
SEED = 2024
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20

#: Runs of ASCII digits and letters and of all characters beyond ASCII, in lower-cased UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SCORED = "doc_id long, n_words long, n_features long, weight long, score long"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, A-Z lower-cased; none for a null text."""
    return _WORD.findall((text or "").encode().lower())


def ngrams(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by one space."""
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return runs


class NgramTable:
    """The distinct n-grams of a batch in an open-addressed table.

    A slot holds an n-gram's bucket and its number of occurrences; ``slots`` gives
    the slot of every occurrence. Occurrences with equal 64-bit hashes share a slot
    only if their bytes are equal too; otherwise the later one moves to the next
    free slot.
    """

    def __init__(self, grams: list[bytes], buckets: int = BUCKETS) -> None:
        size = 1 << max(4, (2 * len(grams)).bit_length())
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        grams = np.array([*grams, b""], object)[:-1]  # also without n-grams an array of objects
        owner = np.full(size, -1, np.int64)  # the occurrence that took the slot
        self.slots = np.zeros(len(grams), np.int64)
        probe = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(grams))
        while len(waiting):
            at = probe[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]  # of several, one takes the slot
            there = owner[at]
            same = keys[there] == keys[waiting]
            same[same] = grams[there[same]] == grams[waiting[same]]
            self.slots[waiting[same]] = at[same]
            waiting = waiting[~same]
            probe[waiting] = (probe[waiting] + 1) & (size - 1)
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int64)
        taken = np.flatnonzero(owner >= 0)
        self.buckets[taken] = [zlib.crc32(g) % buckets for g in grams[owner[taken]]]


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts of ``docs`` fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            table = NgramTable([g for t in texts for g in ngrams(words_of(t), longest)], buckets)
            np.add.at(total, table.buckets, table.counts)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"bucket": seen, "n": total[seen]})

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect()  # one row per bucket at most
    counts = np.zeros(buckets, np.int64)
    for r in found:
        counts[r.bucket] = r.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over its share in the source, rounded down.

    One n-gram is added to each bucket, so that empty ones have a share too.
    """
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def gumbel(doc_id: int | None, seed: int = SEED) -> int:
    """1000 times a draw from the Gumbel distribution that depends on seed and id alone."""
    draw = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = SEED) -> DataFrame:
    """Weight and noisy score of every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in slices(batches, "text"):
            words = [words_of(t) for t in batch.column("text").to_pylist()]
            grams = [ngrams(w, longest) for w in words]
            lengths = np.array([len(g) for g in grams], np.int64)
            table = NgramTable([g for each in grams for g in each], len(gains))
            sums = np.concatenate([[0], np.cumsum(gains[table.buckets][table.slots])])
            ends = np.cumsum(lengths)
            weights = (sums[ends] - sums[ends - lengths]) // np.maximum(lengths, 1)
            noise = np.array([gumbel(d, seed) for d in batch.column("doc_id").to_pylist()], np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": np.array([len(w) for w in words], np.int64),
                    "n_features": lengths,
                    "weight": weights,
                    "score": weights + noise,
                }
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, SCORED)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """Draws ``percent`` of ``docs`` (doc_id, text) to resemble the texts of ``target``.

    Returns doc_id, n_features, weight, score and rank of every row; rank counts
    the drawn documents from 1 in descending score (ties: smaller doc_id first)
    and is null for the others. The share is taken of the documents with
    ``least_words`` or more. A null text has no words, an empty target still gives
    every bucket a share, repeated rows are drawn one by one, a null doc_id comes
    first among ties, and other columns are ignored.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    path = run_dir(spark, "resampling")
    score_documents(docs, gains, longest, seed).write.parquet(path)
    scored = spark.read.schema(SCORED).parquet(path)

    # A rank is the number of better scores plus the place among equal ones. Scores
    # are whole numbers of bounded size, so a row per score fits one task.
    eligible = scored.where(F.col("n_words") >= least_words)
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    steps = eligible.groupBy("score").agg(F.count("*").alias("n"))
    steps = steps.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("better"))
    drawn = eligible.count() * percent // 100
    among_equal = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = eligible.join(steps.where(F.col("better") < drawn), "score", "left")
    place = F.col("better") + among_equal
    ranked = ranked.withColumn("rank", F.when(place <= drawn, place))
    columns = ["doc_id", "n_features", "weight", "score"]
    others = scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, "rank").union(others)
