"""From raw documents to packed training sequences.

Toxic documents go first, then all but one of each group of near duplicates,
then documents that hold benchmark passages; the rest is packed into training
sequences. Every stage takes the documents that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shop_analytics.llm import decontamination, packing, queries, simhash, toxicity
from shop_analytics.sources.storage import run_dir
from shop_analytics.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir, docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are close."""
    return simhash.keep_representatives(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1,024 token ids, a row per piece."""
    return packing.pack_documents(docs, queries.byte_bpe_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, keeping what each returns on shared storage."""
    path = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}-{name}")
        docs = spark.read.parquet(f"{path}/{number}-{name}")
    return docs
