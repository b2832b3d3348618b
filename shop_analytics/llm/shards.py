"""Shards of bounded size by extendible hashing.

A document's hash is read bit by bit. All documents start in one bucket; a bucket
above the byte limit is split on the next bit, and only such buckets are, until
each fits. A shard is named by the bits its documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shop_analytics.sources.storage import run_dir

SHARD_BYTES = 32 << 20
#: Shards whose directory (20 MB at most) is sent to every task; a longer one is joined by shuffling.
BROADCAST_SHARDS = 1_000_000
#: Bits that one pass over oversized buckets looks ahead.
BITS_AT_ONCE = 12


def _prefix(bits: Column) -> Column:
    """The first ``bits`` bits of the hash as a number."""
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.expr("shiftrightunsigned(hash, 64 - bits)"))


def _name(prefix: Column, bits: Column) -> Column:
    return F.when(bits == 0, "").otherwise(F.lpad(F.bin(prefix), bits, "0"))


def _directory(hashes: DataFrame, limit: int, path: str) -> DataFrame:
    """The buckets that fit the limit while the one they were split from doesn't: bits, prefix, shard_bytes."""
    spark = hashes.sparkSession
    schema = "bits int, prefix long, shard_bytes long, fits boolean"
    waiting, first, passes = hashes, 0, []
    while True:
        last = min(64, first + BITS_AT_ONCE)
        levels = waiting.withColumn("bits", F.explode(F.sequence(F.lit(first), F.lit(last))))
        buckets = levels.groupBy("bits", _prefix(F.col("bits")).alias("prefix")).agg(
            F.sum("n_bytes").alias("shard_bytes"), (F.min("hash") == F.max("hash")).alias("single")
        )
        fits = (F.col("shard_bytes") <= limit) | F.col("single")
        passes.append(f"{path}/from-{first}")
        buckets.select("bits", "prefix", "shard_bytes", fits.alias("fits")).write.parquet(passes[-1])
        full = spark.read.schema(schema).parquet(passes[-1]).where(~F.col("fits") & (F.col("bits") == last))
        if full.isEmpty():
            break
        waiting = hashes.withColumn("bits", F.lit(last)).withColumn("prefix", _prefix(F.col("bits")))
        waiting = waiting.join(full.select("prefix"), "prefix", "left_semi").select("hash", "n_bytes")
        first = last + 1
    buckets = spark.read.schema(schema).parquet(*passes)
    split = buckets.where(~F.col("fits")).select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("parent"))
    parent = F.shiftright("prefix", 1)
    halves = buckets.where("fits").withColumn("parent", parent).join(split, ["bits", "parent"]).drop("parent")
    whole = buckets.where("fits AND bits = 0")
    return halves.unionByName(whole).select("bits", "prefix", "shard_bytes")


def _document_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")))


def _hashes(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, text_hash, n_bytes and hash of every document, on shared storage."""
    text = F.col("text").cast("string")
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), n_bytes, _document_hash().alias("hash"))
    rows.write.parquet(f"{path}/hashes")
    return docs.sparkSession.read.parquet(f"{path}/hashes")


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Gives each row of ``docs`` (doc_id, text) a shard of at most ``max_bytes`` of text.

    Returns doc_id, text_hash, n_bytes, shard (a string of bits) and shard_bytes. Only
    a single document above the limit, or copies that share id and text, can make a
    shard larger. A null text takes no bytes; other columns are ignored, and an empty
    table gives no rows.
    """
    path = run_dir(docs.sparkSession, "shards")
    hashes = _hashes(docs, path)
    shards = _directory(hashes.select("hash", "n_bytes"), max_bytes, path)
    depths = [r.bits for r in shards.select("bits").distinct().collect()]  # 65 at most
    at = hashes.withColumn("bits", F.explode(F.lit(depths).cast("array<int>"))).withColumn("prefix", _prefix(F.col("bits")))
    placed = at.join(shards, ["bits", "prefix"])
    return placed.select("doc_id", "text_hash", "n_bytes", _name(F.col("prefix"), F.col("bits")).alias("shard"), "shard_bytes")


def shard_column(docs: DataFrame) -> str:
    """The name of the column that tells written shards apart: ``shard``, or one that ``docs`` doesn't have."""
    name = "shard"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Writes ``docs`` with all columns to a new folder, one sub-folder ``shard=b<bits>`` each.

    Shards are those of :func:`assign_shards`. Texts move once, to the task that
    writes their shard; where they belong is looked up by the hash bits that all
    shards have in common.
    """
    staging, name = run_dir(docs.sparkSession, "shards"), shard_column(docs)
    shards = _directory(_hashes(docs, staging).select("hash", "n_bytes"), max_bytes, staging)
    common = shards.agg(F.min("bits")).first()[0] or 0
    to_common = F.col("prefix") if common == 0 else F.expr(f"shiftrightunsigned(prefix, bits - {common})")
    shards = shards.select(to_common.alias("common"), F.struct("bits", "prefix").alias("of"))
    if shards.count() <= BROADCAST_SHARDS:
        shards = F.broadcast(shards)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), _document_hash().alias("hash"))
    rows = rows.withColumn("common", F.lit(0).cast("long") if common == 0 else F.expr(f"shiftrightunsigned(hash, {64 - common})"))
    own = F.when(F.col("of.bits") == 0, F.lit(0).cast("long")).otherwise(F.expr("shiftrightunsigned(hash, 64 - of.bits)"))
    placed = rows.join(shards, "common").where(own == F.col("of.prefix"))
    shard = F.concat(F.lit("b"), _name(F.col("of.prefix"), F.col("of.bits")))
    placed.select("row.*", shard.alias(name)).repartition(name).write.partitionBy(name).parquet(path)
