"""The corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, draw string"  # the last two clash


def _store(spark, folder, rows, labels=(), benchmark=()):
    docs = spark.createDataFrame([(i, t, "en", None, len(t or ""), "x", None) for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_pipeline_of_no_documents(spark, scratch):
    _store(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_pipeline_drops_only_what_its_stages_find(spark, scratch):
    draw = random.Random(8)
    text = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    item = text(30)
    rows = [(i, text(80)) for i in range(400)]
    toxic = [(1000 + i, text(40) + " nastyish vilely nastyish vilely nastyish " + text(40)) for i in range(200)]
    leaks = [(2000 + i, text(40) + " " + item + " " + text(40)) for i in range(5)]
    copies = [(3000 + i, rows[7][1]) for i in range(6)]
    repeated_id = [(5, text(50)), (None, text(50)), (4000, None), (4001, "")]
    labels = [(i, 1, int(i >= 1000)) for i, _ in rows + toxic]
    _store(spark, scratch, rows + toxic + leaks + copies + repeated_id, labels, [(1, item), (None, None)])
    packed = corpus_pipeline.run(spark, scratch)
    kept = [r.doc_id for r in packed.where("start = 0").select("doc_id").collect()]
    clean = [i for i, _ in rows] + [5, None]
    assert sorted(i for i in kept if i is not None and i < 1000) == sorted(i for i in clean if i is not None)
    assert None in kept and sum(i in (4000, 4001) for i in kept) == 1  # texts without words are near duplicates
    assert not [i for i in kept if i is not None and 1000 <= i < 4000]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 1024


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_return_the_columns_of_documents(spark, scratch, stage):
    docs = _store(spark, scratch, [(1, "one two three four five"), (1, None)])
    assert stage(spark, docs, scratch).schema == docs.schema
