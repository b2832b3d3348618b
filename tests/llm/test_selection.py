"""Quality rules, resampling and periodic runs, held against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shop_analytics.llm import quality, resampling, runs

SCHEMA = "doc_id long, text string, score string, rank string"  # the last two clash with the operators' own names
LONG = " ".join(f"word{i % 997}" for i in range(30_000))
ODD = [
    None, "", " ", "a", "  two  spaces ", "A-B c3PO\x00x", "é ü 漢字 かな 🙂  x", "\n\n", "same text twice", "same text twice",
    LONG, "ha " * 5000, " ".join(f"only number {i}" for i in range(40)),
]


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, t, "x", None) for i, t in enumerate(ODD)] + [(None, "no id " * 20, None, "x"), (3, "repeated id", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def _plain_resampling(docs, targets, percent=10, longest=1, least_words=20):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    grams = lambda w: [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    bucket = lambda g: zlib.crc32(g.encode()) % 10_000
    source = Counter(bucket(g) for _, t in docs for g in grams(words(t)))
    target = Counter(bucket(g) for t in targets for g in grams(words(t)))
    s_all, t_all = source.total() + 10_000, target.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * s_all / ((source[b] + 1) * t_all)))
    rows = []
    for doc_id, text in docs:
        found = grams(words(text))
        weight = sum(gain(bucket(g)) for g in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, weight + noise, None, len(words(text))])
    eligible = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (60, 3)])
def test_resampling_equals_a_plain_version(spark, odd_documents, percent, longest):
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(60)}" for _ in range(draw.randrange(5, 60))) for _ in range(300)]
    rows = [(100 + i, t) for i, t in enumerate(texts)]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    targets = [" ".join(f"W{i % 20}" for i in range(400)), None, ""]
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    found = resampling.resample(docs, target, percent, longest).collect()
    want = _plain_resampling([tuple(r) for r in docs.collect()], targets, percent, longest)
    assert sorted(map(tuple, found), key=str) == want


def test_resampling_without_rows(spark, odd_documents):
    none = spark.createDataFrame([], "text string")
    assert resampling.resample(odd_documents.limit(0), none).count() == 0
    assert resampling.resample(odd_documents, none).count() == odd_documents.count()


def test_equal_hashes_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"aa", b"bb", b"aa", b"c", b"bb", b"bb", b"dd"]
    table = resampling.NgramTable(grams)
    assert len(set(table.slots)) == 4
    assert table.counts[table.slots].tolist() == [2, 3, 2, 1, 3, 3, 1]
    assert table.buckets[table.slots].tolist() == [zlib.crc32(g) % 10_000 for g in grams]


def _plain_runs(words, least_words, least_periods):
    found = {}
    for q in range(1, len(words) // least_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least_words, least_periods * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize(("least_words", "least_periods"), [(6, 4), (3, 3), (12, 5)])
def test_runs_equal_a_plain_search(spark, least_words, least_periods):
    draw = random.Random(least_words)
    texts = []
    for _ in range(400):
        letters, words = "abcde"[: draw.choice([1, 2, 3, 5])], []
        for _ in range(draw.randrange(12)):
            words += [draw.choice(letters) for _ in range(draw.randrange(1, 7))] * draw.choice([1, 1, 2, 4, 9])
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in runs.find_runs(docs, least_words, least_periods).collect():
        words = texts[row.doc_id].split()
        want = _plain_runs(words, least_words, least_periods)
        assert [tuple(r) for r in row.runs] == want
        dropped = {i for start, length, q in want for i in range(start + q, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_run_digests(spark, odd_documents):
    rows = {r.doc_id: r for r in runs.digest_runs(runs.find_runs(odd_documents.where("doc_id <> 3"))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(rows) == len(ODD) - 1
    assert tuple(rows[0])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert tuple(rows[11])[1:] == (1, 0, 5000, 1, 5_000_000, sha("0,5000,1\n"), sha("ha"))
    assert tuple(rows[10])[1:6] == (1, 0, 30_000, 997, 30_090)
    two = spark.createDataFrame([(1, "x y x y x y x y - b b b b b b b b " + "z " * 8)], "doc_id long, text string")
    assert tuple(runs.digest_runs(runs.find_runs(two)).first())[1:5] == (3, 9, 8, 1)  # the first of two equal ratios
    assert runs.find_runs(odd_documents.limit(0)).count() == 0


def _quality_texts(n, seed):
    """Plain sentences, and as poor ones: shouting, one word over and over, and tables of symbols."""
    draw = random.Random(seed)
    for i in range(n):
        words = [f"{draw.choice('abcdefgh')}{draw.randrange(500)}word" for _ in range(draw.randrange(30, 300))]
        good = i % 4 > 0
        if not good:
            kind = draw.randrange(3)
            words = [[w.upper() + "!!" for w in words], words[:1] * len(words), [w + " |" for w in words]][kind]
        yield i, " ".join(words), int(good)


def test_quality_is_learned_for_unseen_documents(spark, odd_documents):
    schema = "doc_id long, text string, quality int"
    known = spark.createDataFrame([*_quality_texts(800, 1), (-1, "unlabelled", None)], schema)
    measured = quality.document_statistics(known).join(known.select("doc_id", "quality"), "doc_id")
    model = quality.fit_quality(measured)
    assert 0 < len(model.weights) < 40
    fresh = spark.createDataFrame(list(_quality_texts(300, 2)), schema)
    scored = quality.document_statistics(fresh).withColumn("score", model.score()).select("doc_id", "score").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in scored) >= 290
    odd = quality.document_statistics(odd_documents).withColumn("score", model.score())
    assert odd.count() == odd_documents.count() and odd.where("score BETWEEN 0 AND 1").count() == odd_documents.count()
    one_label = quality.fit_quality(measured.where("quality = 1"))
    assert odd.select(one_label.score().alias("s")).distinct().count() == 1
    assert quality.fit_quality(measured.limit(0)).weights == {}


def test_rules_hold_where_their_tree_path_leads():
    paths = (quality.Condition("log_words", True, 2.0), quality.Condition("log_words", True, 3.0))
    assert quality._simplified(paths) == quality._simplified(paths[::-1]) == frozenset(paths[1:])
    below = tuple(quality.Condition("log_words", False, t) for t in (2.0, 3.0))
    assert quality._simplified(below) == frozenset(below[:1])


def test_statistics_of_a_text():
    found = dict(zip(quality.STATISTICS, quality.text_statistics("Ab ab ab 1!\nab é"), strict=True))
    assert found["log_words"] == pytest.approx(np.log1p(6)) and found["distinct_share"] == pytest.approx(4 / 6)
    assert found["stutter_share"] == pytest.approx(1 / 6) and found["symbol_end_share"] == pytest.approx(1 / 6)
    assert found["upper_share"] == pytest.approx(1 / 17) and found["other_share"] == pytest.approx(2 / 17)
    assert quality.text_statistics(None) == quality.text_statistics(" \n") == (0.0,) * len(quality.STATISTICS)
