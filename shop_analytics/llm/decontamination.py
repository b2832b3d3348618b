"""Benchmark passages in documents, found by CGK embedding and exact edit distance.

A random walk reads a window of words one step at a time and moves on to the next
word or stays, as a random bit of the word says. Two windows a few edits apart
soon walk in step again, so their walks agree in most steps: edit distance has
become Hamming distance, for which sampling a few steps is a locality-sensitive
hash. Every word of every document starts a window. A window whose sampled
words agree with those of a benchmark item, in one of several repetitions, is
compared with the whole item by exact edit distance. Repetitions are added until
edited copies of the items themselves are found as often as asked.

Short items leave a walk no room. They, and items that the repetitions miss too
often, are cut into one piece more than a match may have edits: one piece is then
always unchanged, and every occurrence of a piece is compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shop_analytics.llm.batches import slices

#: Share of an item's words that may not need an edit.
SIMILARITY = 0.8
#: Items from which windows of ``LEAST_WORDS`` are walked; shorter ones are found by their pieces.
WALKED_WORDS = 10
LEAST_WORDS = 5
TARGET_RECALL = 0.99
#: Repetitions after which pieces find the items still missed.
MOST_REPETITIONS = 48
#: Benchmark items searched for in one pass over the documents.
BLOCK_ITEMS = 10_000

SAMPLED_STEPS = 4
WALK_STEPS = 12

#: Scripts written without spaces, whose characters count as words: Thai and Lao, Burmese, Khmer, kana, Han.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any stretch of ``text``, and where that ends.

    Bit-parallel dynamic programming: one integer holds a column of differences.
    """
    at: dict[int, int] = {}
    for i, word in enumerate(item):
        at[word] = at.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best, end = edits, 0
    for i, word in enumerate(text, 1):
        equal = at.get(word, 0)
        diagonal = ((equal & up) + up ^ up) | equal | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
        if edits < best:
            best, end = edits, i
    return best, end


@dataclass
class _Repetition:
    steps: list[int]  # the sampled ones
    moves: np.ndarray  # per word, one bit per step
    anchors: dict[int, list[tuple[int, int]]]  # sampled words -> items and their window's first word
    seen: list[np.ndarray]  # after each sampled step, which hashes any item has


class ItemIndex:
    """Windows of benchmark items by the sampled words of their walks."""

    def __init__(self, items: list[tuple[int | None, str | None]], similarity: float, target_recall: float) -> None:
        self.similarity = similarity
        self.vocabulary: dict[str, int] = {}
        found = [(item_id, words_of(text)) for item_id, text in items]
        found = [(item_id, words) for item_id, words in found if words]
        self.ids = [item_id for item_id, _ in found]
        self.items = [[self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words] for _, words in found]
        self.distinct = [set(item) for item in self.items]
        self.other = len(self.vocabulary)  # any word that no item has
        self.repetitions: list[_Repetition] = []
        walked = [n for n, item in enumerate(self.items) if len(item) >= WALKED_WORDS]
        missed = self._add_repetitions(walked, target_recall) if walked else set()
        self._add_pieces([n for n, item in enumerate(self.items) if len(item) < WALKED_WORDS or n in missed])

    def _add_repetitions(self, walked: list[int], target: float) -> set[int]:
        """Walks until edited copies are found as often as asked; returns the items missed if they never are."""
        random = np.random.default_rng(7)
        source = (walked * -(-4000 // len(walked)))[: max(4000, len(walked))]
        joined, starts = self.joined([self._edited(random, self.items[n]) for n in source])
        document = np.repeat(np.arange(len(source)), np.diff([*starts, len(joined)]))
        missed = set(range(len(source)))
        while len(missed) > (1 - target) * len(source):
            if len(self.repetitions) == MOST_REPETITIONS:
                return {source[copy] for copy in missed}
            repetition = self._repetition(walked, random)
            self.repetitions.append(repetition)
            for place, hits in self._meet(joined, repetition):
                if any(item == source[document[place]] for item, _ in hits):
                    missed.discard(int(document[place]))
        return set()

    def _add_pieces(self, numbers: list[int]) -> None:
        """Finds items by stretches of their words, of which an allowed match leaves one unchanged."""
        by_length: dict[int, list[tuple[int, int]]] = {}
        for number in numbers:
            cuts = np.linspace(0, len(self.items[number]), self._allowed(self.items[number]) + 2).astype(int).tolist()
            for first, end in zip(cuts, cuts[1:], strict=False):
                by_length.setdefault(end - first, []).append((number, first))
        always = np.full(self.other + 1, (1 << 64) - 1, np.uint64)  # each step moves on to the next word
        for length, pieces in by_length.items():
            repetition = _Repetition(list(range(length)), always, {}, [np.zeros(1 << 16, bool) for _ in range(length)])
            for number, first in pieces:
                self._add_anchor(repetition, number, first)
            self.repetitions.append(repetition)

    def _allowed(self, item: list[int]) -> int:
        """Edits that a match of the item may take."""
        return int((1 - self.similarity) * len(item) + 1e-9)

    def _edited(self, random: np.random.Generator, item: list[int]) -> list[int]:
        """A copy with as many edits as the least similar match may have."""
        copy = list(item)
        for _ in range(self._allowed(item)):
            at, kind = int(random.integers(len(copy))), int(random.integers(3))
            copy[at : at + (kind < 2)] = [self.other] * (kind > 0)
        return copy

    def _repetition(self, walked: list[int], random: np.random.Generator) -> _Repetition:
        # The first repetition fits the shortest window; so exact copies always meet.
        later = range(1, LEAST_WORDS if not self.repetitions else WALK_STEPS)
        steps = [0, *sorted(random.choice(later, SAMPLED_STEPS - 1, replace=False).tolist())]
        moves = random.integers(0, 1 << WALK_STEPS, self.other + 1).astype(np.uint64)
        repetition = _Repetition(steps, moves, {}, [np.zeros(1 << 16, bool) for _ in steps])
        for number in walked:
            first = int(random.integers(len(self.items[number]) - LEAST_WORDS + 1)) if self.repetitions else 0
            self._add_anchor(repetition, number, first)
        return repetition

    def _add_anchor(self, repetition: _Repetition, number: int, first: int) -> None:
        """Enters the sampled words of an item's walk from its word ``first`` on, unless the item ends before."""
        item, at, key, keys = self.items[number], first, np.uint64(0), []
        for step in range(repetition.steps[-1] + 1):
            if at >= len(item):
                return
            if step in repetition.steps:
                key = self._next_key(key, np.array([item[at]]))[0]
                keys.append(key)
            at += int(repetition.moves[item[at]]) >> min(step, 63) & 1
        repetition.anchors.setdefault(int(key), []).append((number, first))
        for seen, k in zip(repetition.seen, keys, strict=True):
            seen[int(k) >> 48] = True

    @staticmethod
    def _next_key(key: np.ndarray, words: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return ((key ^ (words.astype(np.uint64) + np.uint64(1))) * _MIX) ^ (key >> np.uint64(29))

    def joined(self, documents: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """All documents' words in a row, each followed by a foreign word, and where each starts."""
        lengths = np.array([len(d) + 1 for d in documents], np.int64)
        row = np.fromiter((w for d in documents for w in (*d, self.other)), np.int32, int(lengths.sum()))
        return row, np.cumsum(lengths) - lengths

    def _meet(self, row: np.ndarray, repetition: _Repetition) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Windows of ``row`` whose sampled words some items share."""
        first = self._next_key(np.uint64(0), np.arange(self.other + 1))
        starts = np.flatnonzero(repetition.seen[0][(first >> np.uint64(48)).astype(np.int64)][row])
        at, key, sampled = starts, first[row[starts]], 1
        for step in range(1, repetition.steps[-1] + 1):
            move = (repetition.moves[row[at]] >> np.uint64(min(step - 1, 63))).astype(np.int64) & 1
            at = np.minimum(at + move, len(row) - 1)
            if step == repetition.steps[sampled]:
                key = self._next_key(key, row[at])
                stays = repetition.seen[sampled][(key >> np.uint64(48)).astype(np.int64)]
                starts, at, key, sampled = starts[stays], at[stays], key[stays], sampled + 1
        for place, k in zip(starts.tolist(), key.tolist(), strict=True):
            if k in repetition.anchors:
                yield place, repetition.anchors[k]

    def matches(self, texts: list[str | None]) -> dict[tuple[int, int], tuple[float, int]]:
        """Similarity and last word of each item's best match, by (text number, item number)."""
        known, other = self.vocabulary, self.other
        documents = [[known.get(w, other) for w in words_of(t)] for t in texts]
        row, starts = self.joined(documents)
        found: dict[tuple[int, int], tuple[float, int]] = {}
        tried: set[tuple[int, int, int]] = set()
        for repetition in self.repetitions:
            for place, hits in self._meet(row, repetition):
                document = int(np.searchsorted(starts, place, side="right")) - 1
                for number, first in hits:
                    item = self.items[number]
                    allowed = self._allowed(item)
                    spare = allowed + 1
                    begin = place - int(starts[document]) - first
                    if (document, number, begin) in tried:
                        continue
                    tried.add((document, number, begin))
                    begin = max(0, begin - spare)
                    window = documents[document][begin : begin + len(item) + 3 * spare]
                    if len(self.distinct[number].difference(window)) > allowed:
                        continue  # each missing word takes an edit
                    edits, end = best_match(item, window)
                    match = (1 - edits / len(item), begin + end - 1)
                    if edits <= allowed and match > found.get((document, number), (0.0, 0)):
                        found[document, number] = match
        return found


def _indexes(benchmark: DataFrame, similarity: float, target_recall: float) -> Iterator:
    """Broadcast indexes of all benchmark items, a bounded block of them at a time."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = -(-items.count() // BLOCK_ITEMS)
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = ItemIndex([tuple(r) for r in chosen.distinct().collect()], similarity, target_recall)
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Finds the items of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    Returns a row per document and item that it holds: doc_id, item_id, the
    similarity of the best match (1 less edits per word of the item, case and
    punctuation aside) and its last word's number in the document. Documents
    without a match give no row; repeated rows give one each. Items of fewer than
    five words must occur exactly. In scripts without spaces every character is a
    word. Null and wordless texts and items match nothing; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, similarity double, last_word long"

    def search(index) -> DataFrame:
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = index.value.matches(batch.column("text").to_pylist())
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array([d for d, _ in found], pa.int64())),
                        "item_id": pa.array([index.value.ids[i] for _, i in found], pa.int64()),
                        "similarity": pa.array([s for s, _ in found.values()], pa.float64()),
                        "last_word": pa.array([w for _, w in found.values()], pa.int64()),
                    }
                )

        return rows.mapInArrow(find, schema)

    out = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, similarity, target_recall):
        out = out.union(search(index))
    return out


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""

    def clean(docs: DataFrame, index) -> DataFrame:
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                hit = {d for d, _ in index.value.matches(batch.column("text").to_pylist())}
                yield batch.filter(pa.array([d not in hit for d in range(batch.num_rows)], pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)

    for index in _indexes(benchmark, similarity, target_recall):
        docs = clean(docs, index)
    return docs
