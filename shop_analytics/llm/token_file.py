"""Compressed token-id tables: canonical Huffman codes in independent blocks.

A token table is a folder that Spark reads and writes:

``codes``      one row per id that occurs: ``id`` and ``bits``, its code length.
               Codes are canonical, so the lengths are all a reader needs.
``documents``  one row per document, files in ascending doc_id order: ``part``
               (which file), ``doc_id``, ``n_tokens``, ``ids_crc32`` (checksum
               of the ids), ``payload`` (the codes) and ``blocks`` (the bit at
               which each block of ``BLOCK_TOKENS`` ids starts, so that blocks
               can be decoded apart from each other).

Codes are fitted to the id counts of all documents and limited in length, so
that one table lookup decodes an id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shop_analytics.llm.batches import binary_column, slices
from shop_analytics.llm.token_ids import encoder_of, tokenizer_definition
from shop_analytics.sources.storage import remove_own_folder, run_dir

BLOCK_TOKENS = 256
#: Longest code; a lookup table has 2 ** MAX_BITS entries.
MAX_BITS = 16
#: Compressed bytes that one file of documents aims at, before coding.
PART_BYTES = 64 << 20
STAGED = "doc_id long, width int, ids binary, counts array<struct<id: long, n: long>>"
COUNTS = pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())]))


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits per symbol of the best prefix code with no code above ``max_bits``.

    Package-merge: each level pairs up the cheapest items of the level before and
    merges the pairs with the symbols; the number of symbols among the cheapest
    items of each level says how many symbols need one more bit.
    """
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols have no codes of {max_bits} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    items, from_symbols = weights, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([weights, pairs])
        by_weight = np.argsort(merged, kind="stable")
        items = merged[by_weight]
        from_symbols.append(by_weight < n)
    bits, take = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(from_symbols):
        symbols = int(level[:take].sum())
        bits[:symbols] += 1
        take = 2 * (take - symbols)
    lengths = np.empty(n, np.int64)
    lengths[order] = bits
    return lengths


class Codebook:
    """Canonical codes: shorter ones first, equal lengths by ascending id."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray, max_bits: int = MAX_BITS) -> None:
        order = np.lexsort((ids, bits))
        ids, bits = ids[order].astype(np.int64), bits[order].astype(np.int64)
        spans = 1 << (max_bits - bits)  # lookup entries that start with the code
        starts = np.cumsum(spans) - spans
        size = int(ids.max(initial=0)) + 1
        self.max_bits = max_bits
        self.code, self.bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[ids], self.bits[ids] = (starts >> (max_bits - bits)).astype(np.uint64), bits
        self.symbol_at = np.repeat(ids, spans).astype(np.uint32)
        self.bits_at = np.repeat(bits, spans)

    def encode(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of documents in a row: bytes, each one's last byte, and each id's bit in its document.

        Every document starts at a new byte.
        """
        bits = self.bits[ids]
        after = np.concatenate([[0], np.cumsum(bits)])
        ends = np.cumsum(lengths)
        own_start = after[ends - lengths]
        n_bytes = (after[ends] - own_start + 7) // 8
        in_document = after[:-1] - np.repeat(own_start, lengths)
        at = in_document + np.repeat(8 * (np.cumsum(n_bytes) - n_bytes), lengths)
        words = np.zeros(int(n_bytes.sum()) // 4 + 2, np.uint64)
        # A code lies in one 32-bit word or two; shifted within 64 bits it gives both halves.
        shifted = self.code[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        word = at >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        if len(ids):
            words[word[first]] |= np.bitwise_or.reduceat(shifted >> np.uint64(32), first)
            words[word[first] + 1] |= np.bitwise_or.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4").view(np.uint8), np.cumsum(n_bytes), in_document

    def decode(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of blocks that start at given bits and hold given numbers of ids, in a row."""
        out = np.zeros(int(counts.sum()), np.uint32)
        data = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
        window = data[:-2] << 16 | data[1:-1] << 8 | data[2:]  # the 24 bits from each byte on
        order = np.argsort(-counts, kind="stable")  # blocks that go on stay in front
        at, to = starts[order].copy(), (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), side="left")
        shift, mask = 24 - self.max_bits, (1 << self.max_bits) - 1
        for step, n in enumerate(active):
            here = at[:n]
            entry = window[here >> 3] >> (shift - (here & 7)).astype(np.uint32) & mask
            out[to[:n] + step] = self.symbol_at[entry]
            here += self.bits_at[entry]
        return out


def _add_counts(total: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """``total`` by id, with ``ids`` counted in."""
    found = np.bincount(ids, minlength=len(total))
    found[: len(total)] += total
    return found


def _stage_ids(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encodes every text once and keeps the ids on shared storage.

    They take two bytes each where all ids of a slice fit, which ``width`` says.
    Each task ends with a row of its own, which has no ids but counts them.
    """
    definition = tokenizer_definition(docs.sparkSession, tokenizer_path)
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = encoder_of(definition.value), np.zeros(0, np.int64)
        for batch in slices(batches, "text"):
            found = [x + end for x in encoder.encode(batch.column("text").to_pylist())]
            ids, ends = np.frombuffer(b"".join(found), "<u4"), np.cumsum([len(x) // 4 for x in found])
            total = _add_counts(total, ids)
            width = 2 if len(total) <= 1 << 16 else 4
            ids = binary_column(ids.astype(f"<u{width}"), ends * width)
            widths = pa.array(np.full(len(found), width), pa.int32())
            none = pa.nulls(len(found), COUNTS)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "width": widths, "ids": ids, "counts": none})
        found = np.flatnonzero(total)
        counts = pa.StructArray.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])
        empty = {"doc_id": pa.nulls(1, pa.int64()), "width": pa.nulls(1, pa.int32()), "ids": pa.nulls(1, pa.binary())}
        yield pa.record_batch(empty | {"counts": pa.ListArray.from_arrays([0, len(found)], counts)})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    staged = rows.mapInArrow(encode, STAGED)
    staged.write.option("compression", "zstd").parquet(path)


def _ids_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of staged documents in a row, and each document's number of ids."""
    data, widths = batch.column("ids").to_pylist(), batch.column("width").to_numpy()
    lengths = np.array([len(x) for x in data], np.int64) // widths
    if (widths == widths[0]).all():
        return np.frombuffer(b"".join(data), f"<u{widths[0]}"), lengths
    parts = [np.frombuffer(x, f"<u{w}").astype(np.uint32) for x, w in zip(data, widths, strict=True)]
    return np.concatenate(parts), lengths


def _count_ids(staged: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each id that occurs and its count; at most as many as the vocabulary has."""
    counts = staged.select(F.inline("counts")).groupBy("id").agg(F.sum("n").alias("n"))
    rows = sorted(counts.collect())
    return np.array([r.id for r in rows], np.int64), np.array([r.n for r in rows], np.int64)


def write_token_table(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Writes the ids of all ``docs`` (doc_id, text) as a new token table at ``path``.

    Each document's ids are followed by ``end_id``; a null or empty text is that
    id alone. Documents lie in ascending doc_id order, a null one first; rows that
    repeat a doc_id are all kept, shorter ones first. Other columns are ignored.
    """
    spark = docs.sparkSession
    staging = run_dir(spark, "token-ids")
    _stage_ids(docs, tokenizer_path, end_id, staging)
    staged = spark.read.schema(STAGED).parquet(staging)
    ids, counts = _count_ids(staged)
    staged = staged.where(F.col("width").isNotNull()).drop("counts")
    bits = code_lengths(counts)
    codes = spark.createDataFrame([(int(i), int(b)) for i, b in zip(ids, bits, strict=True)], "id long, bits long")
    codes.coalesce(1).write.parquet(f"{path}/codes")

    parts = max(1, spark.sparkContext.defaultParallelism, int(4 * counts.sum()) // PART_BYTES)
    shares = [k / parts for k in range(1, parts)]
    cuts = np.array(staged.approxQuantile("doc_id", shares, 0.1 / parts) if shares else [], np.float64)
    codebook = spark.sparkContext.broadcast((ids, bits))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(*codebook.value)
        for batch in slices(batches, "ids"):
            found, lengths = _ids_of(batch)
            codes, ends, bit = book.encode(found, lengths)
            plain, last = found.astype("<u4"), np.cumsum(lengths)
            checksums = [zlib.crc32(plain[b - n : b]) for b, n in zip(last, lengths, strict=True)]
            blocks = -(-lengths // BLOCK_TOKENS)
            first = np.concatenate([[0], np.cumsum(blocks)])
            token = np.arange(first[-1]) - np.repeat(first[:-1], blocks)
            token = token * BLOCK_TOKENS + np.repeat(np.cumsum(lengths) - lengths, blocks)
            doc_id = batch.column("doc_id")
            place = np.searchsorted(cuts, doc_id.fill_null(-(1 << 63)).to_numpy(), side="left")
            yield pa.record_batch(
                {
                    "part": pa.array(place, pa.int32()),
                    "doc_id": doc_id,
                    "n_tokens": lengths,
                    "ids_crc32": pa.array(checksums, pa.int64()),
                    "payload": binary_column(codes, ends),
                    "blocks": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(bit[token], pa.int64())),
                }
            )

    schema = "part int, doc_id long, n_tokens long, ids_crc32 long, payload binary, blocks array<long>"
    coded = staged.mapInArrow(encode, schema)
    ordered = coded.repartitionById(parts, "part").sortWithinPartitions("doc_id", "n_tokens", "ids_crc32")
    ordered.write.parquet(f"{path}/documents")
    remove_own_folder(spark, staging)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Decodes a token table: part, doc_id and ids (little-endian unsigned 32-bit) per document."""
    codes = spark.read.schema("id long, bits long").parquet(f"{path}/codes").collect()  # as large as the vocabulary
    ids, bits = (np.array([r[k] for r in codes], np.int64) for k in (0, 1))
    codebook = spark.sparkContext.broadcast((ids, bits))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(*codebook.value)
        for batch in slices(batches, "payload"):
            data = batch.column("payload").to_pylist()
            sizes = np.array([len(x) for x in data], np.int64)
            lengths = batch.column("n_tokens").to_numpy()
            blocks = -(-lengths // BLOCK_TOKENS)
            last = np.cumsum(blocks) - 1
            counts = np.full(int(blocks.sum()), BLOCK_TOKENS, np.int64)
            counts[last] = lengths - (blocks - 1) * BLOCK_TOKENS  # a document has one id at least
            starts = batch.column("blocks").flatten().to_numpy() + np.repeat(8 * (np.cumsum(sizes) - sizes), blocks)
            found = book.decode(np.frombuffer(b"".join(data), np.uint8), starts, counts)
            columns = {name: batch.column(name) for name in ("part", "doc_id")}
            yield pa.record_batch(columns | {"ids": binary_column(found.astype("<u4"), np.cumsum(4 * lengths))})

    schema = "part int, doc_id long, n_tokens long, payload binary, blocks array<long>"
    stored = spark.read.schema(schema).parquet(f"{path}/documents")
    return stored.mapInArrow(decode, "part int, doc_id long, ids binary")


def with_starts(documents: DataFrame, path: str) -> DataFrame:
    """Adds ``start``, the number of ids in the token table before each document.

    Takes part, doc_id, n_tokens and ids_crc32 of the table's documents. They are
    summed up within each part; what the parts before hold is a sum per part.
    """
    stored = documents.sparkSession.read.schema("part int, n_tokens long").parquet(f"{path}/documents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    sums = stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    sums = sums.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    inside = (
        Window.partitionBy("part")
        .orderBy("doc_id", "n_tokens", "ids_crc32")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running = documents.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return running.join(sums, "part").withColumn("start", F.col("part_start") + F.col("inside")).drop("part_start", "inside")
