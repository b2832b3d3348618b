"""Operators over documents, held against plain versions on small rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from shop_analytics.llm import decontamination, packing, queries, shards, simhash, token_counts, token_file, token_ids, toxicity

SCHEMA = "doc_id long, text string, ids string, part string"  # the last two clash with the operators' own names
LONG = " ".join(f"word{i % 997}" for i in range(30_000))
ODD = [
    None, "", " ", "a", "  two  spaces ", "tail ", "line\nbreak \n x", "x<|endoftext|> y z", "it's 12 o'clock!",
    "é ü 漢字 かな 🙂  x", "zero\0byte here", "same text twice", "same text twice", LONG,
]


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, t, "x", None) for i, t in enumerate(ODD)] + [(None, "no id", None, "x"), (3, "repeated id", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def byte_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_ids(odd_documents, byte_bpe):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(byte_bpe)
    rows = odd_documents.collect()
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in rows]


def _ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def _key(row):
    return (row[0] is not None, row[0] or 0, row[1])


def _encoder(byte_bpe):
    with open(byte_bpe, encoding="utf-8") as file:
        return token_ids.IdEncoder(file.read())


def test_known_parts_are_not_merged_again_beside_other_marks(byte_bpe):
    encoder, merged = _encoder(byte_bpe), []
    merge = encoder.merge
    encoder.merge = lambda part: merged.append(part) or merge(part)
    encoder.encode(["the quiet garden had (seven gates"])
    merged.clear()
    found = encoder.encode(["the garden, seven gates.\nA quiet"])
    assert _ids(found[0]) == encoder.tokenizer.encode("the garden, seven gates.\nA quiet", add_special_tokens=False).ids
    assert sorted(merged) == sorted([",", "Ġseven", ".", "Ċ", "A"])


def test_a_full_cache_keeps_what_is_used_again(byte_bpe, monkeypatch):
    monkeypatch.setattr(token_ids, "CACHED_PARTS", 100)
    encoder = _encoder(byte_bpe)
    for i in range(30):
        text = f"at noon, word{i} and other{i * i} things it's {ODD[i % len(ODD)]}"
        assert _ids(encoder.encode([text])[0]) == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder._forget()
    assert " noon" in encoder.numbers and len(encoder.numbers) <= 50


def test_token_table_round_trip(spark, odd_documents, odd_ids, byte_bpe, scratch):
    token_file.write_token_table(odd_documents, byte_bpe, f"{scratch}/tokens")
    decoded = token_file.read_token_table(spark, f"{scratch}/tokens").collect()
    assert sorted(((r.doc_id, _ids(r.ids)) for r in decoded), key=_key) == sorted(odd_ids, key=_key)
    order = [r.doc_id for r in sorted(decoded, key=lambda r: r.part)]
    assert [d is not None for d in order] == sorted(d is not None for d in order)


def test_token_table_of_no_documents(spark, odd_documents, byte_bpe, scratch):
    token_file.write_token_table(odd_documents.limit(0), byte_bpe, f"{scratch}/none")
    assert token_file.read_token_table(spark, f"{scratch}/none").count() == 0


def test_code_lengths_are_best_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert token_file.code_lengths(counts, 16).tolist() == [7, 7, 6, 5, 4, 3, 2, 1]
    limited = token_file.code_lengths(counts, 4)
    assert limited.max() == 4 and sum(2.0**-limited) <= 1


def test_packing_places_every_id_once(odd_documents, odd_ids, byte_bpe):
    pieces = packing.pack_documents(odd_documents, byte_bpe, capacity=64, window_tokens=500).collect()
    documents, sequences = {}, {}
    for p in pieces:
        assert len(_ids(p.ids)) == p.length
        documents.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, _ids(p.ids)))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    joined = [(d, [i for _, ids in sorted(found) for i in ids]) for (d, _), found in documents.items()]
    assert sorted(joined, key=_key) == sorted(odd_ids, key=_key)
    for found in sequences.values():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0


def _plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition(odd_documents):
    found = simhash.near_duplicates(odd_documents).collect()
    want = sorted(_plain_fingerprint(r.text) for r in odd_documents.collect())
    assert sorted(r.fingerprint % (1 << 64) for r in found) == want
    assert {r.component_id for r in found if r.fingerprint == 0} == {0}


@pytest.mark.parametrize("distance", [1, 2])
def test_fingerprint_links_connect_all_close_pairs(spark, distance, monkeypatch):
    from shop_analytics.llm.components import connected_components

    monkeypatch.setattr(simhash, "PAIRED_BUCKET", 8)  # so that crowded buckets occur among few rows
    draw = random.Random(distance)
    values = {draw.getrandbits(64) for _ in range(40)}
    for base in list(values)[:6]:
        values |= {base ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(25)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash._links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
    found = {r.node: r.component for r in connected_components(links).collect()}
    root = {v: v for v in signed}
    close = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= distance
    for _ in range(len(signed)):
        new = {a: min(root[b] for b in signed if close(a, b)) for a in signed}
        if new == root:
            break
        root = new
    assert {v: found.get(v, v) for v in signed} == root


def test_one_document_of_each_group_stays(odd_documents):
    distinct = odd_documents.where("text IS NULL OR text <> 'repeated id'")
    kept = simhash.keep_representatives(distinct)
    groups = {r.component_id for r in simhash.near_duplicates(distinct).collect()}
    assert kept.columns == odd_documents.columns and kept.count() == len(groups)
    assert simhash.keep_representatives(odd_documents).count() == len(groups) + 1
    assert simhash.keep_representatives(odd_documents.limit(0)).count() == 0


def _plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_best_match_equals_plain_edit_distance():
    draw = random.Random(1)
    for _ in range(500):
        item, text = ([draw.randrange(4) for _ in range(draw.randrange(low, 12))] for low in (1, 0))
        assert decontamination.best_match(item, text)[0] == _plain_edits(item, text)


def test_edited_benchmark_passages_are_found(spark, odd_documents):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [[draw.choice(vocabulary) for _ in range(draw.randrange(5, 60))] for _ in range(60)]
    around = lambda: [draw.choice(vocabulary) for _ in range(80)]
    documents = []
    for i, item in enumerate(items):
        copy = list(item)
        for _ in range(len(item) // 5):
            copy[draw.randrange(len(copy))] = "edited"
        documents.append((i, " ".join(around() + copy + around())))
    clean = [(1000 + i, " ".join(around() * 2)) for i in range(60)]
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items)] + [(None, None), (99, "too short")]
    docs = spark.createDataFrame(documents + clean, "doc_id long, text string")
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert sum((i, i) in found for i in range(60)) >= 57
    assert not any(doc >= 1000 for doc, _ in found)
    assert decontamination.drop_contaminated(docs, benchmark).count() == 120 - len({doc for doc, _ in found})
    assert decontamination.drop_contaminated(odd_documents, benchmark).count() == odd_documents.count()
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def _best_segments(scores, start=0):
    """The best segment, and those on either side of it."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    pairs = [(sums[j] - sums[i], -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(sums))]
    if not pairs or max(pairs)[0] <= 0:
        return []
    total, _, i, j = max(pairs)
    return [*_best_segments(scores[:i], start), (start + i, start + j - 1, total), *_best_segments(scores[j:], start + j)]


@pytest.mark.parametrize("length", [1, 3, 5, 6, 10, 13, 50])
def test_search_finds_what_a_plain_comparison_finds(length):
    """Copies with as many edits as allowed, against the edit distance of every item and text."""
    draw = random.Random(length)
    vocabulary = [f"w{i}" for i in range(2000)]
    items = [[draw.choice(vocabulary) for _ in range(length)] for _ in range(100)]
    index = decontamination.ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)], 0.8, 0.99)
    texts = []
    for k in range(400):
        copy = list(items[k % 100])
        for _ in range(length // 5 + (k >= 300)):  # the last hundred have an edit too many
            at, kind = draw.randrange(len(copy)), draw.randrange(3)
            copy[at : at + (kind < 2)] = ["edited"] * (kind > 0)
        around = [draw.choice(vocabulary) for _ in range(30)]
        texts.append(around[:15] + copy + around[15:])
    want = set()
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            if len(set(item) - set(text)) <= length // 5 and decontamination.best_match(
                [vocabulary.index(w) for w in item], [vocabulary.index(w) if w != "edited" else -1 for w in text]
            )[0] <= length // 5:
                want.add((t, i))
    found = index.matches([" ".join(t) for t in texts]).keys()
    assert found <= want and len(found) >= 0.99 * len(want) and len(want) >= 300


def test_scripts_without_spaces_are_compared_by_character():
    item = "\u6f22\u5b57\u306e\u6587\u7ae0\u3092\u8aad\u3080\u306e\u306f\u96e3\u3057\u3044"  # made-up sentence
    index = decontamination.ItemIndex([(1, item), (2, "")], 0.8, 0.99)
    texts = [item[3:] * 2 + item, item[:6] + "\u65b0" + item[7:], item[:6], "other words", None]
    assert {t for t, _ in index.matches(texts)} == {0, 1}


def test_segments_are_the_maximal_ones():
    assert toxicity.maximal_segments(np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])) == [
        (0, 0, 4.0), (2, 2, 3.0), (4, 10, 7.0)
    ]
    draw = np.random.default_rng(4)
    for _ in range(300):
        scores = draw.normal(draw.uniform(-1, 0.3), 1, draw.integers(0, 30))
        found, want = toxicity.maximal_segments(scores), _best_segments(scores)
        assert [s[:2] for s in found] == [s[:2] for s in want]
        assert np.allclose([s[2] for s in found], [s[2] for s in want])


def test_scattered_toxic_words_take_linear_time():
    import time

    scores = np.where(np.arange(1_000_000) % 10 == 0, 3.0, -0.5)
    scores[::10] -= np.arange(100_000) % 7  # some are outweighed by what surrounds them
    started = time.perf_counter()
    assert toxicity.maximal_segments(scores)
    assert time.perf_counter() - started < 2


def test_passages_of_words_said_before_are_found():
    model = toxicity.ToxicityModel({"nasty": 3.0, "vile": 3.0})
    calm = " calm" * 50
    words, segments = model.segments(f"nasty{calm} vile{calm} nasty vile nasty")
    assert (words, segments) == (105, [(0, 0, 2.5), (51, 51, 2.5), (102, 104, 7.5)])


def test_calibration_ends_at_the_best_fit():
    """Most clean texts are near zero; a few of them show as much evidence as nearly all toxic ones."""
    clean = {
        -5: 6, -4: 19, -3: 114, -2: 746, -1: 3381, 0: 3961, 1: 1555, 2: 663, 3: 224, 4: 127, 5: 57, 6: 33, 7: 14, 8: 4,
        9: 5, 10: 9, 11: 2, 12: 3, 13: 5, 14: 3, 15: 1, 16: 1, 17: 1, 18: 1, 21: 1, 22: 1, 23: 1, 24: 21,
    }
    evidence = np.repeat([*clean, 22, 24], [*clean.values(), 1, 1222]).astype(float)
    intercept, slope = toxicity._fit_logistic(evidence, np.repeat([0.0, 1.0], [sum(clean.values()), 1223]))
    model = toxicity.ToxicityModel({}, intercept=intercept, slope=slope)
    assert model.score(24.0) == pytest.approx(1222 / 1243, abs=0.01)
    assert model.score(4.0) < 0.01


def test_toxicity_is_learned_for_unseen_documents(spark, odd_documents):
    draw = random.Random(3)
    plain, harsh = [f"word{i}" for i in range(400)], ["nastyish", "nastyful", "vileness", "vilely"]

    def text(toxic: int) -> str:
        words = [draw.choice(plain) for _ in range(draw.randrange(20, 200))]
        for _ in range(3 * toxic):
            words[draw.randrange(len(words))] = draw.choice(harsh)
        return " ".join(words)

    labelled = [(text(i % 8 == 0), int(i % 8 == 0)) for i in range(1500)] + [(None, 0), ("unlabelled", None)]
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(labelled)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    fresh = spark.createDataFrame([(i, text(i % 2)) for i in range(200)], "doc_id long, text string")
    scored = toxicity.score_toxicity(fresh, model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored) >= 190
    assert all(r.passages for r in scored if r.score > 0.9)
    assert toxicity.drop_toxic(odd_documents, model).count() == odd_documents.count()
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd_documents, model).collect())


def test_toxicity_without_labels(spark, odd_documents):
    model = toxicity.fit_toxicity(odd_documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score < 0.5 for r in toxicity.score_toxicity(odd_documents, model).collect()} == {True}


def test_shards_fit_and_split_only_when_full(odd_documents, spark, scratch):
    docs = spark.createDataFrame([(i, "x" * (i % 90)) for i in range(2000)], "doc_id long, text string")
    rows = shards.assign_shards(docs, 2000).collect()
    sizes = {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
    assert len(rows) == 2000 and max(sizes.values()) <= 2000
    assert all(r.shard_bytes == sizes[r.shard] for r in rows)
    for shard in sizes:  # what a shard was split from was above the limit
        assert sum(n for s, n in sizes.items() if s.startswith(shard[:-1])) > 2000
    assert shards.assign_shards(odd_documents, 10).count() == odd_documents.count()
    assert shards.assign_shards(odd_documents.limit(0)).count() == 0
    shards.write_shards(docs, f"{scratch}/shards", 20_000)
    assert spark.read.parquet(f"{scratch}/shards").drop("shard").exceptAll(docs).count() == 0


def test_token_counts_equal_the_tokenizer(odd_documents):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    counted = sorted(r.n_tokens for r in token_counts.count_tokens(odd_documents, vocabulary).collect())
    assert counted == sorted(len(tokenizer.encode(r.text or "").ids) for r in odd_documents.collect())


def test_frequent_words_are_not_split_into_fragments(spark, scratch):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["The weather was good on that day.", "They walked  home through the old town.", "Nothing else happened\nthat day.", "<s>", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    counted = {r.doc_id: r.n_tokens for r in queries.unigram_token_counts(spark, scratch).collect()}
    assert counted == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}


def test_checksums_cover_decoded_ids(odd_documents, odd_ids, byte_bpe, spark, scratch):
    token_file.write_token_table(odd_documents, byte_bpe, f"{scratch}/sums")
    stored = spark.read.parquet(f"{scratch}/sums/documents").collect()
    assert sorted(r.ids_crc32 for r in stored) == sorted(zlib.crc32(np.array(i, "<u4").tobytes()) for _, i in odd_ids)


def test_starts_are_a_running_sum(spark, odd_documents, odd_ids, byte_bpe, scratch):
    distinct = odd_documents.where("doc_id IS NOT NULL AND (text IS NULL OR text <> 'repeated id')")
    distinct.write.parquet(f"{scratch}/documents.parquet")
    found = queries.token_table(spark, scratch).orderBy("doc_id").collect()
    sizes = [len(ids) for doc_id, ids in odd_ids if doc_id is not None][: len(ODD)]
    assert [r.n_tokens for r in found] == sizes
    assert [r.start for r in found] == [0, *np.cumsum(sizes)[:-1]]


def test_written_shards_keep_all_columns(spark, scratch):
    rows = [(i % 300, "x" * (i % 90) or None, i, f"s{i}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash long, shard string")
    shards.write_shards(docs, f"{scratch}/shards", 2000)
    written = spark.read.parquet(f"{scratch}/shards")
    assert written.columns == [*docs.columns, "shard_"]
    assert sorted(map(tuple, written.drop("shard_").collect()), key=str) == sorted(rows, key=str)
    names = {(r.doc_id, r.n_bytes): "b" + r.shard for r in shards.assign_shards(docs, 2000).collect()}
    assert {(r.doc_id, len(r.text or "")): r.shard_ for r in written.collect()} == names and len(set(names.values())) > 10
    shards.write_shards(docs.limit(0), f"{scratch}/none")


def test_shards_of_stored_documents(spark, odd_documents, scratch):
    odd_documents.write.parquet(f"{scratch}/documents.parquet")
    found = queries.document_shards(spark, scratch).collect()
    assert sorted(r.n_bytes for r in found) == sorted(len((r.text or "").encode()) for r in odd_documents.collect())
    assert {r.shard_bytes for r in found} == {sum(r.n_bytes for r in found)}
