"""Corpus operators against brute force, on small made-up texts with odd rows among them.

All personal data, insults and URLs below are invented for the tests.
"""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from plantflow.llm import fingerprints, language_id, mixing, near_dedup, pii, quality_classifier, quality_rules, tokenizer, toxicity, url_filter
from plantflow.llm.common import without
from plantflow.llm.flat import small_batches
from plantflow.llm.queries import URL_RULES, piece_model
from plantflow.llm.text_statistics import text_statistics

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, t string, k int"
ODD = [None, "", " ", "\n\t", "a", "a b", "▁ ▁▁", "é" * 50, "x " * 3000, "日本 🙂\x00 z"]


def _words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeinorst") for _ in range(r.randint(2, 7))) for _ in range(n))


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, ("en", None)[i % 2], ("s1", "s2", None)[i % 3], None, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return _docs(spark, ODD + [_words(i, 80) for i in range(6)] * 2)


def test_text_statistics_equal_brute_force(spark):
    texts = ODD + ["a b c a b c\nx\nx\n \nx", "# * $ a b " * 100, *(" ".join(random.Random(i).choices("abc", k=i * 9)) for i in range(12))]
    for r in text_statistics(_docs(spark, texts)).collect():
        t = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen, repeated = Counter(zip(w, w[1:], w[2:])), set()
        for i in range(len(w) - 2):
            if seen[tuple(w[i : i + 3])] > 1:
                repeated |= {i, i + 1, i + 2}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_rules_and_scores_tell_poor_from_good(spark):
    texts = [_words(i, 90) if i % 3 else "".join(w + "### " for w in _words(i, 90).split()) for i in range(240)]
    docs = _docs(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 240, 2)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.quality_rules(docs, labels).collect()}
    assert len(kept) == docs.count() and all(kept[i] == (i % 3 > 0) for i in range(240))
    scores = {r.doc_id: r for r in quality_classifier.quality_scores(docs, labels).collect()}
    held = [i for i in range(240) if scores[i].held_out]
    assert np.mean([scores[i].predicted == (i % 3 > 0) for i in held]) > 0.95
    none = labels.limit(0)
    assert {r.score for r in quality_classifier.quality_scores(docs, none).collect()} == {0.5}


def test_url_rules_and_list(spark):
    urls = {
        "http://EXAMPLE.com/en/x": "block", "http://www.example.com/en/": "allow", "http://a.net/es/": "block", "http://b.org/p?utm_source=x#f": "block",
        "http://b.org/other": "allow", "no address": "allow", None: "allow", "http://a.com": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("address", F.lit(1))
    listed = spark.createDataFrame([("https://www.b.org/p/",), (None,)], "url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, listed, URL_RULES).collect()}
    assert [got[i].verdict for i in range(len(urls))] == list(urls.values())
    assert (got[0].host, got[0].path, got[0].rule) == ("example.com", "/en/x", "example.com/en/") and got[7].rule is None


def test_languages(spark, odd):
    texts = ["the house and the garden with that thing " * 4, "der hund und die katze nicht mit einer " * 4] * 40
    rows = [(i, t, None if i > 70 else ("en", "de")[i % 2], "h.example.org") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert all(got[i].language == ("en", "de")[i % 2] and got[i].identified for i in range(80))
    assert language_id.identify_languages(odd).count() == odd.count()


def test_texts_in_other_languages_are_rejected(spark):
    known = {
        "en": "all human beings are born free and equal in dignity and rights they are endowed with reason and conscience",
        "de": "alle menschen sind frei und gleich an würde und rechten geboren sie sind mit vernunft und gewissen begabt",
        "es": "todos los seres humanos nacen libres e iguales en dignidad y derechos dotados como están de razón y conciencia",
        "fr": "tous les êtres humains naissent libres et égaux en dignité et en droits ils sont doués de raison et de conscience",
    }
    other = [
        "questa macchina produce molti pezzi ogni giorno e gli operai lavorano nella fabbrica della città",
        "wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心",
        "все люди рождаются свободными и равными в своем достоинстве и правах",
    ]
    rows = [(t, k) for k, t in known.items() for _ in range(10)] + [(t, None) for t in other] + [(other[1], "pl")]
    docs = spark.createDataFrame([(i, t, k, None) for i, (t, k) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert all(got[i].identified and got[i].language == rows[i][1] for i in range(40))
    assert not any(got[i].identified or got[i].text_language for i in range(40, 45))


def test_phone_numbers_without_country_code(spark):
    """The numbers are made up for the test."""
    texts = [f"call +1 ({200 + i}) 555-{1000 + 37 * i} or ask room {i}" for i in range(60)] + [f"we sold {i} parts in {1990 + i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = pii.fit_field(docs)
    found = lambda text: [(kind, text[a:b]) for a, b, kind in pii.find_spans(text, field)[1]]
    assert found("call (017) 555-7713 or ask room 4") == [("phone", "(017) 555-7713")]
    for harmless in ("card 4000 1234 5678 9011", "order 4000123456789011", "on 2024-01-05 12", "we sold 1 234 567 890 parts", "in 1999 and 2004"):
        assert found(harmless) == [], harmless


def test_near_duplicates(spark):
    base = [_words(i, 200) for i in range(12)]
    edited = [" ".join(w if j != 100 + i else "changed" for j, w in enumerate(t.split())) for i, t in enumerate(base)]
    half = [" ".join(t.split()[:100]) + " " + _words(i + 99, 100) for i, t in enumerate(base)]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(_docs(spark, base + edited + half + base[:3] + ODD)).collect()}
    assert [got[i] for i in range(24)] == [*range(12)] * 2 and [got[i] for i in range(24, 36)] == [*range(24, 36)]
    assert [got[i] for i in (36, 37, 38)] == [0, 1, 2] and got[39] == got[40] != got[41]


def test_many_near_copies_of_one_text_form_one_class(spark):
    words = _words(5, 300).split()
    copies = [" ".join(w if j != i else f"new{i}" for j, w in enumerate(words)) for i in range(150)]
    assert near_dedup.near_duplicates(_docs(spark, copies)).select("class_id").distinct().count() == 1


def test_texts_of_pairs_are_aligned_few_at_a_time():
    """A big batch of pairs of made-up texts takes little more memory than a small one."""
    n, text = 6000, "one two three four " * 200
    texts = [pa.array([f"{text}{side} {i}" for i in range(n)]) for side in ("left", "right")]
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array(range(n)), *texts], names=["a", "b", "ta", "tb"])
    tracemalloc.start()
    try:
        found = sum(b.num_rows for b in near_dedup.aligned_pairs(iter([batch]), 0.8))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == n
    assert peak < batch.nbytes


def test_small_batches_keep_all_rows_in_order():
    texts = ["", None, "abc" * 30, "é" * 40, "x", "y" * 500, "", "z"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array(texts)], names=["k", "t"])
    parts = list(small_batches(iter([batch, batch.slice(0, 0)]), 1, size=100))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert len(parts) == 3


def test_near_duplicates_among_many_texts_with_one_long_passage(spark):
    passage = _words(1, 265)  # makes all texts 0.77 alike; ten more common words make 0.82
    texts = [f"{passage} {_words(1000 + i // 2, 10)} {_words(2000 + i, 29)}" for i in range(400)]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert [got[i] for i in range(400)] == [i - i % 2 for i in range(400)]


def test_near_duplicates_find_scattered_edits(spark):
    r, texts = random.Random(8), []
    for i in range(60):
        w = _words(i, 120).split()
        texts += [" ".join(w), " ".join(x if r.random() > 0.05 else "edited" for x in w)]
    alike = lambda a, b: near_dedup.aligned_share(*(near_dedup.word_hashes([t])[0] for t in (a, b)), 0.8) > 0
    pairs = [(i, j) for i in range(120) for j in range(i) if alike(texts[i], texts[j])]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert len(pairs) >= 55 and np.mean([got[i] == got[j] for i, j in pairs]) >= 0.9
    assert near_dedup.near_duplicates(_docs(spark, ["a b", "c"]).coalesce(1)).count() == 2


def test_columns_with_helper_names_stay_as_they_are(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("mine").alias("_block"), F.lit("own").alias("possible"), F.lit(1).alias("row"))
    left = without(docs, "doc_id", docs.select("doc_id").where("doc_id < 20"))
    assert left.columns == docs.columns and left.count() == 30
    assert {tuple(r)[1:] for r in left.collect()} == {("mine", "own", 1)}


def test_mixing_passes_every_document_or_refuses(spark):
    rows = [(i, _words(i, 50), "small" if i < 20 else "big", "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, possible string")
    mix = mixing.mix_sources(docs, budget_share=None, max_epochs=2.0, rows_per_block=30)
    got = Counter(r.doc_id for r in mixing.repeated(docs, mix).collect())
    assert all(got[i] == 1 for i in range(20, 200)) and {got[i] for i in range(20)} <= {1, 2} and sum(got[i] for i in range(20)) >= 38
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, budget_share=3.0, max_epochs=2.0)


def test_mixing_keeps_to_limits(spark):
    texts = [_words(i, 50) for i in range(400)]
    rows = [(i, t, None if i < 20 else "big") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, budget_share=0.9, max_epochs=1.0, rows_per_block=30).collect()
    assert len(got) == 400 and {r.copies for r in got} == {0, 1}
    assert 0.88 <= sum(r.copies * r.n_tokens for r in got) / sum(r.n_tokens for r in got) <= 0.9
    assert sum(r.copies for r in got if r.source is None) >= 19
    assert {r.copies for r in mixing.mix_sources(docs.withColumn("text", F.lit(None).cast("string"))).collect()} == {1}


def test_toxicity_chain(spark):
    texts = [_words(i, 60) + (" you IDIOT!" if i % 4 == 0 else "") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(_docs(spark, texts + ODD), labels).collect()}
    assert all(got[i].is_toxic == (i % 4 == 0) for i in range(300)) and got[0].p_insult > 0.5
    assert not any(r.is_toxic for r in toxicity.toxicity(_docs(spark, ODD), labels.limit(0)).collect())


def test_tokens_equal_the_library(spark):
    r = random.Random(4)
    texts = ODD + ["aaaa" * 40, " " * 37 + "a", "=====  ----"] + ["".join(r.choices("ab  e-=\n.thin▁é日", k=r.randint(1, 60))) for _ in range(300)]
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    for row in tokenizer.tokenise(_docs(spark, texts), piece_model()).collect():
        ids = model.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.ids == ids and row.decoded == model.decode(ids)


def test_words_with_equal_polynomial_hashes_are_encoded_apart():
    flip = str.maketrans("ab", "ba")
    one = "a"
    for _ in range(10):
        one += one.translate(flip)
    texts = [one, one.translate(flip)]
    table, model = tokenizer.PieceTable.load(piece_model()), sentencepiece.SentencePieceProcessor(model_file=piece_model())
    ids, starts = tokenizer.encode(table, texts)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [model.encode(t, add_eos=True) for t in texts]


def test_fingerprints_follow_key_order(spark):
    texts = ODD + [_words(i, 40 + i) for i in range(30)]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(_docs(spark, texts).repartition(5), rows_per_range=7).collect()}
    for i, t in enumerate(texts):
        t, following = t or "", texts[(i + 1) % len(texts)] or ""
        edited = t[: len(t) - len(t) // 2] + following[: len(t) // 2]
        found, _ = fingerprints.fingerprints([edited])
        assert got[i].edited_fingerprint == "".join(f"{int(v) & 0xFFFFFFFF:08x}" for v in found) and got[i].n_chars == len(t)
    assert got[0].fingerprint == got[1].fingerprint == "" and got[15].near_edited > got[15].near_next


def test_fingerprints_of_short_texts_find_the_half_they_share():
    texts = [_words(i, 60)[: 30 + i] for i in range(270)]
    edited = [t[: len(t) - len(t) // 2] + _words(1000 + i, 60)[: len(t) // 2] for i, t in enumerate(texts)]
    near = fingerprints.likeness(*fingerprints.fingerprints(texts), *fingerprints.fingerprints(edited))
    parts = lambda t: {t[i : i + 12] for i in range(len(t) - 11)}
    share = [len(parts(t) & parts(e)) / min(len(parts(t)), len(parts(e))) for t, e in zip(texts, edited)]
    assert near.min() > 0 and np.abs(near - share).mean() < 0.1


def test_personal_data(spark):
    text = "Mail jo.x@example.com from 10.0.0.1 or 999.1.1.1, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    docs = _docs(spark, [text] * 40 + ODD + ["+1 (555) 010-9999 4111111111111111 now"])
    field = pii.fit_field(docs)
    got = {r.doc_id: r for r in pii.personal_data(docs, field).collect()}
    assert [text[s.start : s.end] for s in got[0].certain] == ["jo.x@example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert set(got[0].certain) <= set(got[0].spans) and not got[41].spans
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs, field).collect()}
    assert "example.com" not in masked[0] and masked[40] is None


def test_personal_data_patterns_equal_plain_ones():
    email, ip, r = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+){3}", random.Random(6)
    for _ in range(20_000):
        text = "".join(r.choices("ab1.@%- ", k=r.randint(0, 25)))
        assert list(pii.email_spans(text)) == [m.span() for m in re.finditer(email, text)]
        valid = [m.span() for m in re.finditer(ip, text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(a, b) for a, b, kind in pii.certain_spans(text)[0] if kind == "ip"] == valid
    assert pii.find_spans("a1" * 500_000 + "@", pii.SpanField()) == ([], [])  # takes seconds, not hours


def test_empty_tables(spark):
    docs = _docs(spark, ODD).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        quality_rules.quality_rules(docs, labels), quality_classifier.quality_scores(docs, labels), language_id.identify_languages(docs),
        near_dedup.near_duplicates(docs), mixing.mix_sources(docs), toxicity.toxicity(docs, labels), tokenizer.tokenise(docs, piece_model()),
        fingerprints.compare_with_edits(docs), pii.personal_data(docs, pii.fit_field(docs)), without(docs, "doc_id", docs.select("doc_id")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert os.environ["TOKENIZER_DIR"]
