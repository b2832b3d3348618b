"""Cost-balanced packing of tokenized documents into training sequences.

Training on a sequence costs time in proportion to its length, plus attention
in proportion to the square of each piece's length. Documents are taken in
descending length, and each goes to the sequence with the lowest cost so far
that has room; what doesn't fit goes on to the next one. Each task packs windows
of documents as it reads them, so packing needs no shuffle and a bounded window
of memory, and every sequence but a few at a task's end is exactly full.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shop_analytics.llm.batches import binary_column, slices
from shop_analytics.llm.token_ids import encoder_of, tokenizer_definition

CAPACITY = 1024
#: Tokens that one packing window gathers before it is packed.
WINDOW_TOKENS = 1 << 20
#: Cost of a piece of n tokens: n + n * n / ATTENTION_TOKENS.
ATTENTION_TOKENS = 4096

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def room_of(tokens: int, capacity: int) -> list[int]:
    """Lengths of the sequences that hold exactly so many tokens.

    All are full but the last ones, whose lengths are descending powers of two,
    so that no sequence needs padding.
    """
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_window(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of one window's documents.

    Lengths are tokens per document. Every token lies in exactly one piece and
    every sequence of :func:`room_of` ends up full. Equal lengths and equal costs
    go by position.
    """
    rooms = room_of(sum(lengths), capacity)
    whole = [n // capacity if len(rooms) > 0 else 0 for n in lengths]
    pieces, sequence = [], 0
    for document, count in enumerate(whole):  # full stretches of long documents take a sequence each
        for k in range(count):
            pieces.append((document, k * capacity, capacity, sequence, 0))
            sequence += 1
    used = [0] * len(rooms)
    open_sequences = [(0.0, s) for s in range(sequence, len(rooms))]  # a heap by cost
    tails = sorted((-(n - w * capacity), d) for d, (n, w) in enumerate(zip(lengths, whole, strict=True)))
    for negative, document in tails:
        left, start = -negative, whole[document] * capacity
        while left:
            cost, s = heapq.heappop(open_sequences)
            length = min(left, rooms[s] - used[s])
            pieces.append((document, start, length, s, used[s]))
            used[s] += length
            start += length
            left -= length
            if used[s] < rooms[s]:
                heapq.heappush(open_sequences, (cost + length + length * length / ATTENTION_TOKENS, s))
    return pieces


def _pack_rows(rows: list[tuple[int | None, bytes]], first: int, capacity: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of a window of (doc_id, ids), its sequences numbered from ``first``."""
    pieces = pack_window([len(ids) // 4 for _, ids in rows], capacity)
    data = b"".join(rows[d][1][4 * a : 4 * (a + n)] for d, a, n, _, _ in pieces)
    table = np.array(pieces, np.int64).reshape(-1, 5)
    batch = pa.record_batch(
        {
            "doc_id": pa.array([rows[d][0] for d in table[:, 0]], pa.int64()),
            "start": table[:, 1],
            "length": table[:, 2],
            "doc_tokens": np.array([len(rows[d][1]) // 4 for d in table[:, 0]], np.int64),
            "sequence_id": table[:, 3] + first,
            "offset": table[:, 4],
            "ids": binary_column(data, np.cumsum(4 * table[:, 2])),
        }
    )
    return batch, int(table[:, 3].max(initial=-1)) + 1


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0, window_tokens: int = WINDOW_TOKENS
) -> DataFrame:
    """Packs the token ids of ``docs`` (doc_id, text) into sequences of at most ``capacity``.

    Each document's ids are followed by ``end_id``; a null or empty text is that
    id alone. Returns a row per piece: doc_id, start (the document's ids before
    it), length, doc_tokens (the document's ids with the end id), sequence_id,
    offset in the sequence (gapless from 0) and ids (little-endian unsigned
    32-bit). Sequences hold ``capacity`` ids; only the last few of a task are
    shorter, each as long as a power of two. Repeated rows are packed as often as
    they occur, a null doc_id stays null, other columns are ignored, and an empty
    table gives no rows.
    """
    definition = tokenizer_definition(docs.sparkSession, tokenizer_path)
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        sequence = TaskContext.get().partitionId() << 33  # room for this task's own numbers
        rows, tokens = [], 0
        for batch in slices(batches, "text"):
            found = encoder.encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), found, strict=True):
                rows.append((doc_id, ids + end))
                tokens += len(ids) // 4 + 1
            if tokens >= window_tokens:
                packed, count = _pack_rows(rows, sequence, capacity)
                yield packed
                sequence, rows, tokens = sequence + count, [], 0
        if rows:
            yield _pack_rows(rows, sequence, capacity)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
