"""Operators against plain-Python versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from roadwatch.llm import (
    bpe,
    components,
    edit_fingerprints,
    hashing,
    language_model,
    repeated_text,
    sharding,
    similarity_join,
    warc,
)
from roadwatch.llm.tables import new_folder
from tests.llm.conftest import words


def test_bpe_equals_tiktoken_and_decodes(documents, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    with open(path, "rb") as f:
        encoder = bpe.encoder(f.read())
    wanted = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=encoder.ranks,
                               special_tokens={})
    found = bpe.encode_texts(documents, "doc_id", "text", path).collect()
    assert Counter((r.doc_id, tuple(r.token_ids), bytes(r.decoded)) for r in found) == Counter(
        (i, tuple(wanted.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)
    assert bpe.encode_texts(empty, "doc_id", "text", path).count() == 0
    for text in ("ab" * 50_000, "\x1c\x85   x", "a" * 301):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == wanted.encode_ordinary(text)


def test_shards_are_even_and_hold_the_mixture(documents, empty):
    placed = sharding.interleave(documents, 4, "doc_id", "source").collect()
    sizes = Counter(r.shard for r in placed)
    assert len(placed) == documents.count() and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(4):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sizes[shard]))
    for source, n in Counter(r.source for r in placed).items():
        parts = Counter(r.shard for r in placed if r.source == source)
        assert all(abs(parts[s] - n / 4) <= 2 for s in range(4)), source
    again = sharding.interleave(documents.repartition(5), 4, "doc_id", "source").collect()
    key = lambda r: (str(r.doc_id), str(r.text), r.shard, r.slot)
    assert sorted(map(key, again)) == sorted(map(key, placed))
    assert sharding.interleave(empty, 4, "doc_id", "source").count() == 0


def test_repeated_strings_are_removed(documents, rows, empty):
    data = [(t or "").encode() for _, t in rows]
    n = repeated_text.LENGTH
    counts = Counter(d[k:k + n] for d in data for k in range(len(d) - n + 1))
    wanted = Counter()
    for (i, _), d in zip(rows, data):
        gone = np.zeros(len(d), dtype=bool)
        for k in range(len(d) - n + 1):
            if counts[d[k:k + n]] > 1:
                gone[k:k + n] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        wanted[i, kept, len(d), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())] += 1
    found = repeated_text.remove_repeats(documents).collect()
    assert Counter((r.doc_id, bytes(r.kept), *r[2:5]) for r in found) == wanted
    assert all(r.text == bytes(r.kept).decode(errors="ignore") for r in found)
    assert repeated_text.remove_repeats(empty).count() == 0


def test_frequent_passages_are_counted_exactly(documents, monkeypatch):
    key = lambda r: (str(r.doc_id), bytes(r.kept), r.n_spans)
    wanted = sorted(map(key, repeated_text.remove_repeats(documents).collect()))
    monkeypatch.setattr(repeated_text, "SORTED_TOGETHER", 1)
    assert sorted(map(key, repeated_text.remove_repeats(documents).collect())) == wanted


@pytest.mark.parametrize("block", [2, 512])
def test_similar_documents_are_joined(documents, rows, empty, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", block)

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [(i, shingles(t)) for i, t in rows]
    links, group = Counter(), {i: i for i, _ in rows}
    for (a, s), (b, t) in combinations([x for x in sets if x[0] is not None], 2):
        if s and t and len(s & t) >= 0.8 * len(s | t):
            links[a] += 1
            links[b] += a != b
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = similarity_join.join_similar(documents).collect()
    assert Counter(map(tuple, found)) == Counter((i, group[i], links[i]) for i, _ in rows)
    assert similarity_join.join_similar(empty).count() == 0


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 1), (20, 21), (5, 5)]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {
        (2, 1), (3, 1), (9, 1), (8, 1), (7, 1), (21, 20)}
    assert components.roots(5, np.array([4, 3]), np.array([3, 1])).tolist() == [0, 1, 2, 1, 1]


def test_archives_round_trip(spark, documents, rows, empty):
    pages = documents.withColumn("url", F.lit("http://a.example/x y\r\n"))
    index = warc.write_bundles(warc.with_revisits(pages, "doc_id", "url", "text"),
                               new_folder(spark, "test-archive"))
    found = warc.read_bundles(index).collect()
    assert Counter((r.record_id, r.payload_digest, r.payload_bytes) for r in found) == Counter(
        ("" if i is None else str(i), hashlib.sha1((t or "").encode()).hexdigest(),
         len((t or "").encode())) for i, t in rows)
    large = [r for r in found if r.record_type == "revisit"]
    assert all(r.payload is None and r.refers_to is not None for r in large)
    some = warc.fetch_records(index.where("record_id = '29'")).collect()
    assert [bytes(r.payload).decode() for r in some] == [t for i, t in rows if i == 29]
    none = warc.write_bundles(warc.with_revisits(empty, "doc_id", "source", "text"),
                              new_folder(spark, "test-archive"))
    assert warc.read_bundles(none).count() == 0


def test_equal_pages_refer_to_the_last(spark):
    pages = spark.createDataFrame([(1, "u", "x" * 1000), (5, "u", "x" * 1000), (3, "u", "x" * 1000),
                                   (4, "u", "y" * 999), (6, "u", "y" * 999)],
                                  "page_id long, url string, html string")
    found = warc.with_revisits(pages, "page_id", "url", "html").collect()
    assert {r.record_id: r.refers_to for r in found} == {
        "1": "5", "3": "5", "5": None, "4": None, "6": None}


def test_language_model_counts_and_beats_them(spark, documents, rows, empty):
    texts = [t for _, t in rows]
    model = language_model.train(documents.select("text"), order=3)
    tokens = [w for t in texts for w in [*re.findall(r"[^\x20\x09-\x0d]+", (t or "").lower()), None]]
    assert (model.words.total, model.words.entries) == (len(tokens), len(set(tokens)))
    scores = language_model.score_texts(documents.select("doc_id", "text"), model).collect()
    assert sum(r.n_tokens for r in scores) == len(tokens)
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores)
    nothing = language_model.train(empty.select("text"))
    assert nothing.score(["a b"])["n_tokens"].tolist() == [3]


def kneser_ney(texts: list[list[str]]):
    """P(word | previous) of the bigram model, from the textbook formulas."""
    ends = [[*t, "</s>"] for t in texts]
    pairs = Counter(p for t in ends for p in zip(["<s>", *t], t))
    before = Counter(w for _, w in pairs)

    def discounts(counts):
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        return [0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]

    high, low = discounts(pairs), discounts(before)
    total, known = sum(before.values()), len(before)
    spare = sum(low[min(c, 3)] for c in before.values()) / total

    def chance(word, previous):
        base = max(before[word] - low[min(before[word], 3)], 0) / total + spare / (known + 1)
        follow = {w: c for (p, w), c in pairs.items() if p == previous}
        if not follow:
            return base
        n, c = sum(follow.values()), pairs[previous, word]
        return (max(c - high[min(c, 3)], 0) + sum(high[min(x, 3)] for x in follow.values()) * base) / n

    return chance, [*before, "unseen"]


def test_bigram_model_follows_the_formulas(spark):
    rng = np.random.default_rng(4)
    texts = [[f"w{int(k)}" for k in rng.zipf(1.6, 12) % 40] for _ in range(60)]
    chance, vocabulary = kneser_ney(texts)
    assert math.isclose(sum(chance(w, "w1") for w in vocabulary), 1, rel_tol=1e-9)
    model = language_model.train(spark.createDataFrame([(" ".join(t),) for t in texts], "text string"),
                                 order=2)
    for text in [*texts[:5], ["w1", "unseen", "w2"], []]:
        wanted = sum(math.log10(chance(w, p)) for p, w in zip(["<s>", *text], [*text, "</s>"]))
        assert math.isclose(model.score([" ".join(text)])["score"][0], wanted, rel_tol=1e-5)


def test_documents_are_scored_by_two_words_of_context(spark, scratch):
    # The last word follows from the first one; after "then" alone both are equally likely.
    texts = [f"{a} then {b}" for a, b in (("sun", "day"), ("moon", "night")) for _ in range(40)]
    texts += ["sun then night", "moon then day"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet")
    scores = {r.doc_id: r.score for r in language_model.score_documents(spark, scratch).collect()}
    assert scores[0] > scores[80] + 0.5 and scores[40] > scores[81] + 0.5


def test_corpus_scores_equal_those_of_stored_tables(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SLICE", 100)
    rng = np.random.default_rng(7)
    rows = [(k, k % 4 == 1, " ".join(f"w{w % (90 if k % 4 == 1 else 70)}" for w in rng.zipf(1.5, k % 23)))
            for k in range(400)] + [(None, True, None), (None, False, None), (5, False, "same"), (5, False, "same")]
    texts = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string").repartition(3)
    learned = texts.where("not held_out").select("text")
    assert len(language_model.counted(learned, 32, 1).frequent) > 3  # these are dealt to several tasks
    wanted = language_model.score_texts(texts, language_model.train(learned)).collect()
    found = language_model.score_corpus(texts).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.held_out, r.n_tokens)
    assert len(found) == len(wanted) == len(rows)
    for a, b in zip(sorted(found, key=key), sorted(wanted, key=key)):
        assert key(a) == key(b) and a.n_known == b.n_known
        assert math.isclose(a.base_score, b.base_score, rel_tol=1e-9)
        assert math.isclose(a.score, b.score, rel_tol=1e-12)
    assert language_model.score_corpus(texts.limit(0)).count() == 0
    nothing = language_model.score_corpus(texts.where("doc_id = 1")).collect()
    assert [(r.n_known, r.train_tokens) for r in nothing] == [(0, 0)]


def test_edit_fingerprints(documents, rows, empty):
    found = edit_fingerprints.compare_with_next(documents).collect()
    assert len(found) == len(rows)
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    wanted = Counter()
    for (i, t), (_, u) in zip(order, [*order[1:], order[0]]):
        t, u = t or "", u or ""
        edited = t[:len(t) - len(t) // 2] + u[:len(t) // 2]
        wanted[i, len(t), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter(tuple(r[:3]) for r in found) == wanted
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[1] == prints[21] and edit_fingerprints.likeness(prints[0], prints[20]) > 0.6
    assert edit_fingerprints.likeness(prints[2], prints[3]) < 0.3
    classes = edit_fingerprints.near_classes(documents.sparkSession.createDataFrame(
        [(k, bytes.fromhex(v)) for k, v in prints.items() if k is not None],
        "doc_id long, fingerprint binary"), 0.5)
    assert {(21, 1), (20, 0)} <= {(r.doc_id, r.class_id) for r in classes.collect()}
    assert edit_fingerprints.compare_with_next(empty).count() == 0


def test_near_copies_share_a_class_wherever_they_are(spark, scratch):
    texts = {k: words(300 + k, 150) for k in range(12)}
    texts[20] = texts[2] + " more"
    texts[21] = texts[7]
    spark.createDataFrame([*texts.items(), (None, texts[5])], "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet")
    found = edit_fingerprints.fingerprint_documents(spark, scratch).collect()
    assert len(found) == 15
    assert {r.doc_id: r.class_id for r in found} == {
        **{k: k for k in range(12)}, 20: 2, 21: 7, None: 5}


def test_unlike_texts_do_not_hide_near_copies(spark):
    # Each band that the last two share is first held by a text unlike both.
    rng = np.random.default_rng(5)
    near = rng.bytes(128)
    rows = [(k, (other := rng.bytes(128))[:4 * k] + near[4 * k:4 * k + 4] + other[4 * k + 4:])
            for k in range(32)]
    rows += [(100, near), (101, bytes([near[0] ^ 255]) + near[1:])]
    found = edit_fingerprints.near_classes(
        spark.createDataFrame(rows, "doc_id long, fingerprint binary")).collect()
    assert {r.doc_id: r.class_id for r in found} == {**{k: k for k in range(32)}, 100: 100, 101: 100}


def test_span_hashes_do_not_depend_on_place():
    data = np.frombuffer(b"abcabcXabc", dtype=np.uint8)
    found = hashing.span_hashes(hashing.byte_sums(data), np.array([0, 3, 7, 1]), np.array([3, 6, 10, 4]))
    assert found[0] == found[1] == found[2] != found[3]


def test_texts_with_few_changed_words_are_found(spark):
    """At least nine in ten copies with 1 to 5 changed words share a class with the original."""
    rng, texts = random.Random(6), []
    for k in range(200):
        original = words(1000 + k, 150 if k % 2 else 500).split()
        changed = original.copy()
        for _ in range(1 + k // 2 % 5):
            changed[rng.randrange(len(changed))] = words(5000 + rng.randrange(10 ** 6), 1)
        texts += [(k, " ".join(original)), (10_000 + k, " ".join(changed))]
    found = edit_fingerprints.near_classes(edit_fingerprints.compared(
        spark.createDataFrame(texts, "doc_id long, text string"))).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert sum(classes[k] == classes[10_000 + k] for k in range(200)) >= 180
    assert len({classes[k] for k in range(200)}) == 200  # different texts stay apart
