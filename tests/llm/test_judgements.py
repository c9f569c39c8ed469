"""Operators that decide about texts: leaks, languages, personal data, and the pipeline."""

from __future__ import annotations

import random
import tracemalloc
import re

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import decontamination, language, personal_data
from tests.llm.conftest import words

ITEMS = "item_id long, question string, answer string"


def test_leaks_are_found_whole_and_in_long_texts(spark, documents, empty):
    items = [(k, words(100 + k, 25), words(200 + k, 3 + k)) for k in range(30)]
    items += [(30, None, None), (31, "same item", ""), (31, "same item", "")]
    leaked = [(1, f"{words(7, 900)} {items[4][1].upper()}, {items[4][2]}! {words(8, 900)}"),
              (2, f"{items[9][1]} {words(9, 20)}"), (3, words(10, 2000)), (4, items[5][2]),
              (5, None), (5, ""), (6, "the same item again")]
    texts = spark.createDataFrame(leaked, "doc_id long, text string")
    items = spark.createDataFrame(items, ITEMS)
    found = decontamination.find_leaks(texts, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 4), (2, 9), (6, 31)}
    whole = next(r for r in found if r.doc_id == 1)
    assert whole.question_overlap == whole.answer_overlap == 1 and whole.score == pytest.approx(1)
    assert decontamination.find_leaks(documents, items).count() == 0
    assert decontamination.find_leaks(empty, items).count() == 0
    assert decontamination.find_leaks(texts, items.limit(0)).count() == 0


def test_search_equals_scoring_every_item():
    rng = random.Random(1)
    vocabulary = words(11, 60).split()
    items = [(k, " ".join(rng.choices(vocabulary, k=12)), "") for k in range(50)]
    index = decontamination.ItemIndex(items)
    for _ in range(40):
        terms = sorted(rng.sample(range(len(index.terms)), 25))
        scores = {i: sum(w for t in terms for o, w in zip(*index.lists[t][:2]) if o == i)
                  for i in range(len(items))}
        found = [x for b in range(-(-len(items) // decontamination.BLOCK))
                 for x in index.search(terms, b)]
        assert {i: pytest.approx(s) for i, s in found} == {
            i: s for i, s in scores.items() if s >= decontamination.MIN_SCORE}


def test_last_sentence_is_the_answer(spark):
    items = spark.createDataFrame([(1, "What is it? A test."), (2, "One line"), (3, None), (4, "A.\nB. ")],
                                  "item_id long, text string")
    found = {r.item_id: (r.question, r.answer) for r in decontamination.split_items(items).collect()}
    assert found == {1: ("What is it?", "A test."), 2: ("", "One line"), 3: (None, None),
                     4: ("A.\n", "B.")}


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Two invented languages with letters of their own frequency.
    rng = random.Random(3)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    known = [(k, make("aeioklmnu"), "xa") for k in range(10, 50)] + [
        (k, make("brstzgdpe"), "xb") for k in range(50, 90)]
    languages, likelihood = language.fit(spark.createDataFrame(known, "id long, text string, label string"))
    assert languages == ["xa", "xb", language.UNKNOWN]
    texts = [(1, make("aeioklmnu"), "xb", "h1", "fr"), (2, make("brstzgdpe"), None, None, None),
             (3, "12 345 !!", "xa", "h1", "fr"), (4, None, None, "h2", "de"), (5, "k", "xa", "h1", "fr"),
             *((k, t, label, "h1", "fr") for k, t, label in known)]
    rows = spark.createDataFrame(texts, "id long, text string, declared string, host string, suffix string")
    found = {r.id: r.language for r in language.identify(rows.where("id < 10"), languages, likelihood)
             .collect()}
    assert {k: found[k] for k in (3, 4)} == {3: "und", 4: "und"}
    judged = language.identify(rows.where("id >= 10"), languages, likelihood).collect()
    assert all(r.language == ("xa" if r.id < 50 else "xb") for r in judged)


def test_every_label_is_learned(spark):
    rows = [(k, words(k, 5), f"x{k:03}") for k in range(130)]
    languages, likelihood = language.fit(spark.createDataFrame(rows, "id long, text string, label string"))
    assert languages == [*(f"x{k:03}" for k in range(130)), language.UNKNOWN]
    assert len(likelihood) == 131


def test_page_evidence(spark):
    pages = spark.createDataFrame(
        [(1, "https://u@www.a.example.fr:80/x?y", '<HTML dir=ltr LANG="fr-FR"><script>no</script><p>oui</p>'),
         (2, None, None)], "page_id long, url string, html string")
    first, second = language.page_evidence(pages).orderBy("id").collect()
    assert (first.text.split(), first.declared, first.host, first.suffix) == (
        ["oui"], "fr", "www.a.example.fr", "fr")
    assert second.text is None


def plain_patterns(text):
    """The patterns as regular expressions, one after the other."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    tests = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
              lambda m: all(int(p) <= 255 for p in m.group().split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+",
              lambda m: 13 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, good in tests
            for m in re.finditer(pattern, text) if good(m)]


def test_patterns_match_as_regular_expressions():
    # Random strings of the characters that the patterns are about.
    rng = random.Random(8)
    for alphabet in ("a1.@-", "0125.", "01 -", "+12 ().-", "4@.+ 1ab-"):
        for _ in range(1500):
            text = "".join(rng.choices(alphabet, k=rng.randint(1, 40)))
            assert personal_data.pattern_spans(text) == plain_patterns(text), text
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_model_adds_spans_and_keeps_those_of_patterns(documents, empty):
    # Invented numbers and names.
    secret = "0f" * 20
    text = f'é mail ann.li@mail.example.com token = "{secret}" 4111111111111111 4111111111111111, 12 men'
    base, spans = personal_data.all_spans(text, personal_data.span_model())
    assert [k for k, *_ in base] == ["email"] and set(base) <= set(spans)
    assert sorted((k, text[a:b]) for k, a, b in spans if k != "email") == [
        ("card", "4111111111111111")] * 2 + [("secret", secret)]
    assert personal_data.redact(text, spans) == 'é mail [EMAIL] token = "[SECRET]" [CARD] [CARD], 12 men'
    clean = personal_data.redact_documents(documents)
    assert clean.columns == documents.columns and clean.exceptAll(documents.withColumn(
        "n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")))).count() == 0
    assert personal_data.find_personal_data(empty, "doc_id", "text").count() == 0


def test_model_is_right_on_held_out_examples():
    model, right = personal_data.span_model(), 0
    for text, run, gold in personal_data.made_up_examples(100, seed=77):
        kinds = [personal_data.KINDS[k - 1] for _, k in sorted(gold.items()) if k]
        right += [s[0] for s in model.best(text, run)] == kinds
    assert right >= 95


def test_pipeline_keeps_clean_documents_once(spark, documents, scratch):
    import corpus_pipeline
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, words(14, 64) + ". Yes.")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    kept = [r.doc_id for r in found.select("doc_id").collect() if r.doc_id is not None]
    assert len(kept) == len(set(kept))
    # 4 holds the benchmark item; 20 and 21 are copies; 25 to 27 have no words.
    assert set(range(10)) - {4} <= set(kept) and not {4, 20, 21, 25, 26, 27} & set(kept)


def test_pipeline_decides_by_row_where_ids_repeat(spark, documents, scratch):
    import corpus_pipeline
    texts = {n: words(40 + n, 80) for n in range(4)}
    rows = [(1, texts[0]), (5, texts[0]), (5, texts[1]), (None, texts[2] + " " + words(14, 64) + ". Yes."), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, words(14, 64) + ". Yes.")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, scratch)
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(
        [(1, texts[0]), (5, texts[1]), (None, texts[3])], key=str)


def test_secrets_of_unseen_forms():
    """Invented secrets in forms that the training examples do not have."""
    rng, model = random.Random(3), personal_data.span_model()
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    forms = [lambda: "KEYX" + pick(upper, 16) + "7", lambda: "tok_" + pick(upper + upper.lower(), 35) + "8",
             lambda: "-".join(f"{rng.getrandbits(4 * n):0{n}x}" for n in (8, 4, 4, 4, 12)),
             lambda: pick(upper + upper.lower() + "/+", 42) + "3="]
    found = [any(kind == "secret" for kind, *_ in personal_data.all_spans(f"my password is {form()}, ok", model)[1])
             for form in forms for _ in range(25)]
    assert sum(found) >= 90


def test_long_tables_of_numbers_take_little_memory():
    model = personal_data.span_model()
    assert personal_data.all_spans("1.2.3." + "0" * 5000, model)[0] == [("ip", 0, 5006)]
    text = "7 12 305 " * 8000
    tracemalloc.start()
    personal_data.all_spans(text, model)
    assert tracemalloc.get_traced_memory()[1] < 30 * len(text)
    tracemalloc.stop()
