"""Token counts by a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton names every vocabulary piece inside a word, and one
pass over the places where pieces end keeps the best score up to there and the
number of pieces on the way. Equal scores are settled like the tokenizer does:
the path whose last piece starts first stays.

A vocabulary of merged pairs has merge ranks in place of log-probabilities. Its
pieces get theirs from how often they occur when the merges split all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shop_analytics.llm.batches import slices

WORD_START = "▁"
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts one Python worker keeps, and the longest of them.
CACHED_WORDS, CACHED_LENGTH = 700_000, 40
#: Distinct words that a task gathers before it splits them into pieces.
GATHERED_WORDS = 200_000
#: Occurrences that every piece has before any is counted.
PRIOR_COUNT = 0.5


def read_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, by id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def _words(text: str) -> list[str]:
    """The words of a text: every space starts one, and a mark counts as a space."""
    return text.replace(WORD_START, " ").removeprefix(" ").split(" ")  # the first space is the text's own first mark


def estimate_vocabulary(docs: DataFrame, model_path: str) -> list[tuple[str, float]]:
    """The text pieces of a SentencePiece model with their log-probabilities in ``docs`` (text).

    The model splits every word of every document, and a piece's share of all
    pieces is its probability. Control and byte pieces are left out: they stand for no text.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    shared = docs.sparkSession.sparkContext.broadcast(model.serialized_model_proto())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        totals = np.zeros(model.get_piece_size())
        words: Counter[str] = Counter()

        def split() -> None:
            totals[model.piece_to_id(WORD_START)] += words.pop("", 0)
            ids = model.encode(list(words), num_threads=1)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            times = np.repeat(np.fromiter(words.values(), np.int64, len(ids)), lengths)
            totals[:] += np.bincount(np.fromiter(chain.from_iterable(ids), np.int64, len(times)), times, len(totals))
            words.clear()

        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                if text:
                    words.update(_words(text))
            if len(words) > GATHERED_WORDS:
                split()
        split()
        seen = np.flatnonzero(totals)
        yield pa.record_batch({"id": seen, "n": totals[seen].astype(np.int64)})

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "id long, n long")
    counts = np.full(model.get_piece_size(), PRIOR_COUNT)
    for piece, n in counted.groupBy("id").agg(F.sum("n")).collect():  # a row per piece at most
        counts[piece] += n
    scores = np.log(counts / counts.sum()).tolist()
    textless = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    return [(model.id_to_piece(i), score) for i, score in enumerate(scores) if not textless(i)]


class PieceCounter:
    """Counts the pieces of the best segmentation; an unknown character counts one piece a byte."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.cache: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of one word, which follows a word-start mark."""
        text = WORD_START + word
        scores, counts = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
        origin = [0] * (len(text) + 1)
        at = 0  # ends up to here are final

        def finish(end: int) -> None:
            """An unknown character is the last resort of each place up to ``end``."""
            nonlocal at
            while at < end:
                at += 1
                char = text[at - 1]
                if char not in self.single and scores[at - 1] + self.unknown > scores[at]:
                    scores[at] = scores[at - 1] + self.unknown
                    counts[at] = counts[at - 1] + len(char.encode())

        for last, (length, score) in self.automaton.iter(text):
            end = last + 1
            finish(end - 1)
            start = end - length
            total = scores[start] + score
            if total > scores[end] or total == scores[end] and start < origin[end]:
                scores[end], counts[end], origin[end] = total, counts[start] + 1, start
        finish(len(text))
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a text, every space of which starts a word; none for an empty one."""
        if not text:
            return 0
        words = _words(text)
        known = self.cache
        fresh = {w: self.count_word(w) for w in set(words).difference(known)}
        known.update(fresh)
        total = sum(map(known.__getitem__, words))
        kept = max(0, CACHED_WORDS - len(known) + len(fresh))
        for i, word in enumerate(fresh):
            if i >= kept or len(word) > CACHED_LENGTH:
                del known[word]
        return total


_COUNTERS: dict[int, PieceCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens) of every row of ``docs`` (doc_id, text).

    A null or empty text has no tokens; other columns are ignored. A vocabulary has
    a fixed size of a few megabytes, so every task gets it whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tuple(shared.value))
        if key not in _COUNTERS:  # tasks that follow in the same worker share it
            _COUNTERS.clear()
            _COUNTERS[key] = PieceCounter(shared.value)
        for batch in slices(batches, "text"):
            counts = [_COUNTERS[key].count(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_tokens long")
