"""Queries over the stored text tables, one function of (session, data folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shop_analytics.llm import decontamination, embeddings, packing, pages, quality, resampling, shards, simhash, token_counts, token_file, toxicity
from shop_analytics.sources.storage import run_dir
from shop_analytics.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def byte_bpe_path() -> str:
    """The vocabulary that ``TOKENIZER_DIR`` provides for token ids."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as a compressed token table and reads it back.

    Per document: its first id's position in the table, its number of ids with
    the end id, and the checksum of the ids as decoded.
    """
    path = run_dir(spark, "token-table")
    token_file.write_token_table(_table(spark, data_dir, "documents"), byte_bpe_path(), path)
    decoded = token_file.read_token_table(spark, path)
    digests = decoded.select(
        "part", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return token_file.with_starts(digests, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 1,024 ids; one row per piece with its ids' checksum."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), byte_bpe_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all documents by SimHash fingerprints of three-word shingles at most two bits apart."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def _held_out(doc_id: str = "doc_id"):
    """True for the fifth of documents that never teaches a model."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model of the labelled ones of ``docs`` that aren't held out."""
    labels = _table(spark, data_dir, "labels").where(~_held_out()).select("doc_id", "toxic")
    return toxicity.fit_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the toxicity of every document by a model that saw no held-out label."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir, docs))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", predicted.alias("predicted"), "passages")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, edited in a fifth of its words at most."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page with its length in code points."""
    texts = pages.extract_main_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links all embeddings of equal label with a cosine of 0.98 or more; one of each group is kept."""
    linked = embeddings.link_embeddings(_table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents in shards of 32 MB of text at most; the shard of every one, as read back."""
    docs, path = _table(spark, data_dir, "documents"), run_dir(spark, "document-shards")
    shards.write_shards(docs, path)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    written = spark.read.schema(f"doc_id long, text string, {shards.shard_column(docs)} string").parquet(path)
    written = written.select("doc_id", n_bytes, F.substr(shards.shard_column(docs), F.lit(2)).alias("shard"))
    sizes = written.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return written.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document by 32,000 pieces, scored by their frequency in all documents."""
    docs = _table(spark, data_dir, "documents")
    vocabulary = token_counts.estimate_vocabulary(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(docs, vocabulary)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the quality of every document by rules that saw no held-out label."""
    path = run_dir(spark, "quality")
    quality.document_statistics(_table(spark, data_dir, "documents")).write.parquet(path)
    measured = spark.read.parquet(path)
    labels = _table(spark, data_dir, "labels").where(~_held_out()).select("doc_id", "quality")
    model = quality.fit_quality(measured.join(labels, "doc_id"))
    scored = measured.select("doc_id", _held_out().alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of all documents so that their words resemble those of the benchmark."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
