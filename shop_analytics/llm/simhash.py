"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Two fingerprints that differ in at most d bits are cut into 2 * d + 1 segments
on a ring. Some segment then starts a chain whose differing bits stay within
their share of d at every length: its first two segments agree fully, the first
three differ in one bit at most, and so on. Pairs meet on two agreeing
segments, and the rest of the chain removes most of them before all bits are
counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shop_analytics.llm.batches import slices
from shop_analytics.llm.components import connected_components
from shop_analytics.sources.storage import run_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Fingerprints that may share two segments and still be compared in pairs.
PAIRED_BUCKET = 64

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LANES = np.uint64(0x0101010101010101)


def _shingle_hashes(text: str | None, words: int) -> list[int]:
    parts = (text or "").encode().translate(_LOWER).split()  # at the six ASCII white-space characters
    if not parts:
        return []
    joined, ends, at = b" ".join(parts), [], -1
    for part in parts:
        at += len(part) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[min(words, len(parts)) - 1 :])]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document, the bits set in over half of its hashes; zero without hashes.

    Eight one-bit lanes are summed at once in the bytes of a word, for runs of at
    most 255 hashes, so that no byte overflows.
    """
    runs = -(-lengths // 255)
    first_run = np.cumsum(runs) - runs
    inside = np.arange(int(runs.sum())) - np.repeat(first_run, runs)
    starts = np.repeat(np.cumsum(lengths) - lengths, runs) + 255 * inside
    full = np.flatnonzero(lengths)
    out = np.zeros(len(lengths), np.uint64)
    if not len(full):
        return out
    for bit in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & _LANES, starts).astype("<u8")
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run[full])
        bits = (2 * counts > lengths[full, None]).astype(np.uint8)
        out[full] |= bits.reshape(-1).view("<u8") << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row of ``docs`` (doc_id, text); null text counts as empty."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes = [_shingle_hashes(t, shingle_words) for t in batch.column("text").to_pylist()]
            lengths = np.array([len(h) for h in hashes], np.int64)
            bits = majority_bits(np.array([x for h in hashes for x in h], np.uint64), lengths)
            kept = {name: batch.column(name) for name in ("doc_id", "text_hash")}
            yield pa.record_batch(kept | {"fingerprint": bits.view(np.int64)})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def _segments(count: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment of a 64-bit ring."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(segments: list[tuple[int, int]]) -> int:
    bits = sum(((1 << width) - 1) << low for low, width in segments)
    return bits - (1 << 64) if bits >> 63 else bits


def _within(difference: Column, segments: list[tuple[int, int]], most: int) -> Column:
    return F.bit_count(difference.bitwiseAND(F.lit(_mask(segments)))) <= most


def _links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at ``max_distance`` or less."""
    ring = _segments(2 * max_distance + 1)
    chains = [[ring[(i + k) % len(ring)] for k in range(len(ring))] for i in range(len(ring))]
    keys = [
        F.struct(F.lit(i).alias("chain"), F.col("fingerprint").bitwiseAND(F.lit(_mask(c[:2]))).alias("shared"))
        for i, c in enumerate(chains)
    ]
    keyed = distinct.select("fingerprint", F.inline(F.array(*keys)))
    sizes = keyed.groupBy("chain", "shared").agg(F.count("*").alias("size")).where("size > 1")
    sized = keyed.join(sizes, ["chain", "shared"])

    small = sized.where(F.col("size") <= PAIRED_BUCKET).drop("size")
    left, right = (small.withColumnRenamed("fingerprint", name) for name in "ab")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    chained = F.lit(False)
    for i, chain in enumerate(chains):
        stays = [_within(difference, chain[:n], n * max_distance // len(ring)) for n in range(3, len(ring))]
        holds = F.col("chain") == i
        for condition in stays:
            holds = holds & condition
        chained = chained | holds
    pairs = left.join(right, ["chain", "shared"]).where(F.col("a") < F.col("b")).where(chained)
    pairs = pairs.where(F.bit_count(difference) <= max_distance).select("a", "b")

    # Where very many meet, pairs would grow with their square. Two fingerprints
    # differ in two bits at most exactly if one bit flipped in each, or none,
    # makes them equal; all that meet in such a point link to its smallest.
    crowded = sized.where(F.col("size") > PAIRED_BUCKET).select("fingerprint").distinct()
    flips = [F.lit(0).cast("long"), *(F.lit(_mask([(b, 1)])).cast("long") for b in range(64))]
    if max_distance == 1:  # equal but for one named bit
        points = [F.struct(F.lit(b).alias("bit"), F.col("fingerprint").bitwiseAND(F.bitwise_not(f)).alias("point"))
                  for b, f in enumerate(flips[1:])]
    else:
        points = [F.struct(F.lit(0).alias("bit"), F.col("fingerprint").bitwiseXOR(f).alias("point")) for f in flips]
    near = crowded.select("fingerprint", F.inline(F.array(*points)))
    lowest = near.groupBy("bit", "point").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    met = near.join(lowest, ["bit", "point"]).select(F.col("fingerprint").alias("a"), "b").where("a <> b")
    return pairs.union(met)


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Every row's doc_id, text_hash and fingerprint with its group's ``root`` and component_id."""
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    spark = docs.sparkSession
    path = run_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    found = spark.read.schema("doc_id long, text_hash long, fingerprint long").parquet(path)
    rooted = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    if max_distance == 0:
        rooted = rooted.withColumn("root", F.col("fingerprint"))
    else:
        components = connected_components(_links(rooted.select("fingerprint"), max_distance))
        rooted = rooted.join(components, F.col("fingerprint") == F.col("node"), "left")
        rooted = rooted.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    roots = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return found.join(rooted.join(roots, "root").drop("first_id"), "fingerprint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Groups documents whose fingerprints links of at most ``max_distance`` bits connect.

    Takes ``docs`` (doc_id, text) and returns a row per document: doc_id,
    fingerprint (long) and component_id, the smallest doc_id of its group. A null
    or empty text has fingerprint zero and links like any other. Equal
    fingerprints are compared once, however many documents share them. Rows that
    repeat a doc_id are all kept, and a null doc_id is returned as it is; a group
    of such rows alone has a null component_id. Other columns are ignored, and an
    empty table gives no rows. Distances from 0 to 2 are supported.
    """
    return _grouped(docs, shingle_words, max_distance).select("doc_id", "fingerprint", "component_id")


def keep_representatives(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row of ``docs`` per group of near duplicates, with all its columns.

    The row with the smallest doc_id stays, a null one before others; among rows
    that repeat doc_id and text, any one.
    """
    lowest = F.min(F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), "text_hash"))
    grouped = _grouped(docs, shingle_words, max_distance)
    chosen = grouped.groupBy("root").agg(lowest.alias("row")).select("row.*")
    # The keys' names must differ from every column of the documents.
    prefix = "_" * (1 + max(len(c) for c in docs.columns))
    keys = [prefix + "id", prefix + "text_hash"]
    text = F.xxhash64(F.col("text").cast("string"))
    keyed = docs.withColumns({keys[0]: F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), keys[1]: text})
    # Rows meet by these keys already, so repeated ones need no other shuffle.
    return keyed.join(chosen.toDF(*keys), keys, "left_semi").dropDuplicates(keys).drop(*keys)
