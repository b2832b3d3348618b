"""Periodic runs of words: stretches in which a phrase repeats over and over.

A run with period q is a stretch in which words q apart are identical, and which
no neighbouring word extends. Its first period and the same words one period
later start two equal stretches that differ both before and after: a maximal pair.
So runs are found by listing the maximal pairs that lie close together, from the
tree of all repeated word sequences (LCP intervals of the sorted suffixes),
bottom up. Every node keeps its occurrences by the word to their left, because
only occurrences with different left words make a pair that is maximal there too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shop_analytics.llm.batches import slices

#: Shortest run in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

_WORD = re.compile("[^\x20\x09-\x0d]+")
RUNS = "array<struct<start: long, length: long, period: long>>"
RUN_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def shared_start(least_words: int, least_periods: int) -> int:
    """Words that a run and the same run one period later have in common at least."""
    return min(max(least_words, least_periods * q) - q for q in range(1, least_words + 1))


class RepeatedSequences:
    """Equal word sequences within each of several documents.

    ``classes[k][i]`` is the same for two positions of a document exactly if the
    2**k words from there on are the same; a sequence that occurs once has a class
    of its own. Classes of longer sequences keep the order of shorter ones, so the
    last level sorts all suffixes by common beginnings.
    """

    def __init__(self, words: np.ndarray, document: np.ndarray) -> None:
        """Takes a number per word; documents end with a number that occurs nowhere else."""
        self.classes: list[np.ndarray] = []
        #: Per level: positions by class and in order, and where classes start.
        self.groups: list[tuple[np.ndarray, np.ndarray]] = []
        last, order, step = np.zeros(len(words), np.int32), np.arange(len(words)), 0
        key = document.astype(np.int64) << 32 | words
        while len(order):
            by_key = np.argsort(key, kind="stable")
            order, key = order[by_key], key[by_key]
            place = np.arange(len(order))
            old = last[order]
            # A class is numbered by the positions in classes before it, so it splits into numbers of its own.
            split = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, place, 0))
            new = np.diff(key, prepend=-1) != 0
            number = old + np.maximum.accumulate(np.where(new, place, 0)) - split
            last = last.copy()
            last[order] = number
            self.classes.append(last)
            self.groups.append((order, new))
            order = order[~(new & np.append(new[1:], True))]  # what occurs once needs no more words
            step = 2 * step or 1
            key = last[order].astype(np.int64) << 32 | last[order + step]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on are the same (different positions)."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.classes))):
            same = self.classes[k][a + length] == self.classes[k][b + length]
            length += same.astype(np.int64) << k
        return length

    def near_repeats(self, least: int, periods: int) -> np.ndarray:
        """Positions that may start one of two equal sequences close enough to make a run.

        Two such sequences of l words lie at most l / (periods - 1) apart. For some
        k, l is at least 2**k and less than twice that, so equal sequences of 2**k
        words must follow each other at least as closely.
        """
        near = np.zeros(len(self.classes[0]), bool)
        for k, (order, new) in enumerate(self.groups):
            if 2 << k > least:
                close = ~new[1:] & (np.diff(order) * (periods - 1) < 2 << k)
                near[order[1:][close]] = True
                near[order[:-1][close]] = True
        return np.flatnonzero(near)


class _Node:
    """Occurrences of one repeated sequence, in order: all, and by their left word."""

    __slots__ = ("all", "by_left")

    def __init__(self, position: int, left: int) -> None:
        self.all = [position]
        self.by_left = {left: [position]}


def _pairs(node: _Node, at: int, left: int, reach: int, words: np.ndarray) -> Iterator[int]:
    """Occurrences in ``node`` with another left word, at most ``reach`` words from ``at``.

    Equal sequences that overlap so much follow each other in equal steps, so all of
    them but the first have the same left word. The outermost one on the left and
    the nearest one on the right therefore show every class there is.
    """
    begin, here = bisect_left(node.all, at - reach), bisect_left(node.all, at)
    nearby = {int(words[node.all[i] - 1]) for i in (begin, here) if i < len(node.all) and node.all[i] <= at + reach}
    for other in nearby - {left}:
        positions = node.by_left[other]
        yield from positions[bisect_left(positions, at - reach) : bisect_right(positions, at + reach)]


def _merge(a: _Node, b: _Node, length: int, periods: int, words: np.ndarray) -> tuple[_Node, list[tuple[int, int]]]:
    """Joins two children of a node and lists their maximal pairs that are close enough."""
    if len(a.all) < len(b.all):
        a, b = b, a
    reach = length // (periods - 1)
    found = []
    for left, positions in b.by_left.items():
        for at in positions:
            found += [(min(at, other), max(at, other)) for other in _pairs(a, at, left, reach, words)]
    for left, positions in b.by_left.items():
        known = a.by_left.setdefault(left, [])
        for at in positions:
            insort(known, at)
            insort(a.all, at)
    return a, found


def periodic_runs(
    words: np.ndarray, document: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of documents in a row, sorted by start and period.

    ``words`` has a number per word, and one that occurs nowhere else before the
    first and after every document. ``document`` numbers the documents. A run has
    ``least_words`` words and ``least_periods`` periods at least (3 or more), and
    its period is the smallest one.
    """
    least = shared_start(least_words, least_periods)
    repeats = RepeatedSequences(words, document)
    positions = repeats.near_repeats(least, least_periods)
    if not len(positions):
        return []
    positions = positions[np.argsort(repeats.classes[-1][positions])]  # sorted suffixes
    common = np.append(repeats.common(positions[:-1], positions[1:]), 0).tolist()
    smallest: dict[tuple[int, int], int] = {}  # period by start and length
    stack: list[tuple[int, _Node]] = []  # open nodes with the words they share with the next suffix
    for position, shared in zip(positions.tolist(), common, strict=True):
        node = _Node(position, int(words[position - 1]))
        while stack and stack[-1][0] > shared:
            length, before = stack.pop()
            node, found = _merge(before, node, length, least_periods, words)
            for first, second in found:
                period = second - first
                if length + period >= max(least_words, least_periods * period):
                    run = (first, length + period)
                    smallest[run] = min(period, smallest.get(run, period))
        if shared >= least:
            stack.append((shared, node))
    return sorted((start, length, period) for (start, length), period in smallest.items())


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Periodic runs of words in every row of ``docs`` (doc_id, text).

    Words are what white space separates, numbered from 0. Returns doc_id, runs
    (start, length, period; by start, then period) and collapsed: the words that
    stay when every run keeps its first period only, joined by one space. A null or
    empty text has no runs and collapses to an empty one; repeated rows are kept,
    other columns ignored. A text is held in memory with some 200 bytes per word.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [_WORD.findall(t or "") for t in batch.column("text").to_pylist()]
            found, kept = _runs_of(texts, least_words, least_periods)
            columns = {"runs": pa.array(found, RUN_TYPE), "collapsed": pa.array(kept, pa.string())}
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | columns)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed string")


def _runs_of(texts: list[list[str]], least_words: int, least_periods: int) -> tuple[list[list[dict]], list[str]]:
    """Runs and collapsed text of each of several documents, given their words."""
    lengths = np.array([len(t) + 1 for t in texts])  # with the number that ends each document
    starts = np.cumsum(lengths) - lengths + 1
    every = [w for t in texts for w in t]
    number = {w: i for i, w in enumerate(dict.fromkeys(every))}
    words = len(number) + np.arange(lengths.sum() + 1)
    inside = np.ones(len(words), bool)
    inside[0] = inside[starts + lengths - 1] = False
    words[inside] = np.fromiter(map(number.__getitem__, every), np.int64, len(every))
    document = np.concatenate([[0], np.repeat(np.arange(len(texts)), lengths)])

    found: list[list[dict]] = [[] for _ in texts]
    dropped: dict[int, np.ndarray] = {}
    for first, length, period in periodic_runs(words, document, least_words, least_periods):
        at = int(document[first])
        start = first - int(starts[at])
        found[at].append({"start": start, "length": length, "period": period})
        dropped.setdefault(at, np.zeros(len(texts[at]), bool))[start + period : start + length] = True
    kept = [[w for w, drop in zip(t, dropped[i], strict=True) if not drop] if i in dropped else t for i, t in enumerate(texts)]
    return found, [" ".join(t) for t in kept]


def digest_runs(found: DataFrame) -> DataFrame:
    """Number of runs, the run repeated most and checksums, from what :func:`find_runs` returns.

    The run with the greatest length per period is given by start, length, period
    and exponent_milli (1000 times that ratio, rounded down); of equal ones the
    first, all null without runs.
    """
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]  # exact ratios
    most = F.aggregate("runs", none, lambda best, run: F.when(best.isNull() | more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
