"""Periodic runs, token files and collocations against brute force, on small made-up texts."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantflow.llm import collocations, periodic_runs, queries, token_files
from plantflow.llm.common import running_total

ODD = [None, "", " ", "\n\t", "a", "a b", "x " * 700, "é" * 50, "日本 🙂\x00 z", "a <|endoftext|> b", "a <|endoftext|> b"]


def _docs(spark, texts, langs=("en",)):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, langs[i % len(langs)], "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, t string, k int")


def _runs(w, least):
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i + q - start >= max(least, 2 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_brute_force():
    r = random.Random(2)
    for _ in range(600):
        texts = []
        for _ in range(r.randint(0, 4)):
            w = [r.randrange(r.choice([1, 2, 5, 30])) for _ in range(r.randint(0, 50))]
            texts.append(w + (w[-r.randint(1, 9) :] * 9)[: r.randint(0, 40)])
        first, least = np.cumsum([0, *map(len, texts)]), r.choice([2, 5, 12])
        got = periodic_runs.find_runs(np.array([x for w in texts for x in w], np.int64), first, least)
        want = [(a + s, n, q) for a, w in zip(first, texts) for s, n, q in sorted(_runs(w, least), key=lambda x: (x[0], x[2]))]
        assert list(zip(*got)) == want


def test_runs_are_cut_to_one_period(spark):
    docs = _docs(spark, [*ODD, "see " + "this and that " * 5 + "end"])
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(got) == len(ODD) + 1 and got[0].runs == [] and got[0].collapsed == ""
    assert got[6].collapsed == "x" and [tuple(r) for r in got[6].runs] == [(0, 700, 1)]
    assert got[11].collapsed == "see this and that end" and [tuple(r) for r in got[11].runs] == [(1, 15, 3)]
    row = {r.doc_id: r for r in queries.word_run_digests(docs).collect()}[11]
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 1, 15, 3, 5000)
    assert row.runs_sha256 == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 32])
def test_packed_ids_can_be_read_in_part(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 9001, dtype=np.uint64).astype(np.uint32)
    content = token_files.file_bytes(np.array([4, 9, 9]), np.array([0, 5000, 4001]), ids, bits)
    found = token_files.TokenFile(content + b"\n")
    assert (found.document(1) == ids[:5000]).all() and (found.document(2) == ids[5000:]).all() and not len(found.document(0))
    assert (found.ids(4090, 4100) == ids[4090:4100]).all() and len(content) < 9001 * bits / 8 + 500


def test_token_files_give_back_the_librarys_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    r = random.Random(3)
    texts = ODD + ["".join(r.choices("abAÉéΣσς İ'’sS \n\t́　.,(!14é日한", k=r.randint(0, 60))) for _ in range(400)]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _docs(spark, texts).repartition(7).withColumn("doc_id", F.nullif("doc_id", F.lit(0)))
    token_files.write_token_files(docs, f"{tmp_path}/ids", model, end_id=1)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_path}/ids").collect()}
    start = 0
    for i, e in enumerate(Tokenizer.from_file(model).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert (got[i or None].start, got[i or None].ids) == (start, [*e.ids, 1])
        start += len(e.ids) + 1
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", model, end_id=1)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_accented_words_are_encoded_once_whatever_marks_follow():
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = token_files.WordEncoder(open(model, encoding="utf-8").read())
    letters = "".join(map(chr, range(0xC0, 0x180)))
    texts = ["Été, été. (été)", "a×b ÷c é÷, É́t", letters, " ".join(letters), "ß-ÿ", "", "l'été's"]
    ids, sizes = encoder.encode(texts, 1)
    own = [[*e.ids, 1] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert ids.tolist() == sum(own, []) and sizes.tolist() == [len(i) for i in own]
    assert "été,".encode() not in encoder.known and "été".encode() in encoder.known


def test_running_totals_over_stretches(spark):
    rows = [(g, p, p % 7) for g in ("a", None) for p in range(50)]
    got = running_total(spark.createDataFrame(rows, "g string, p long, v long"), ["g"], "p", "v", 8).collect()
    assert len(got) == 100 and all(r.before == sum(p % 7 for p in range(r.p)) for r in got)


def _phrases(rows, least, top):
    f, n, out = Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            f.update((lang or "und", *w[i : i + m]) for m in range(1, 5) for i in range(len(w) - m + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i : i + m]) for p, a in frequent.items() for m in range(2, len(p) - 1) for i in range(1, len(p) - m + 1) if 100 * a >= 80 * f[(p[0], *p[i : i + m])]}
    for p in frequent.keys() - inside:
        cuts = [(f[p[: k + 1]], f[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
        score, _, left, right = min((2_000_000 * f[p] // (a + b), k, a, b) for k, (a, b) in enumerate(cuts))
        out[p[0]].append((-score, -f[p], " ".join(p[1:]).encode(), left, right))
    return sorted((lang, k + 1, p.decode(), -a, x, y, n[lang], -s) for lang, found in out.items() for k, (s, a, p, x, y) in enumerate(sorted(found)[:top]))


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_HELD", 500)
    r = random.Random(5)
    texts = ODD + [" ".join(r.choices(["the", "The", "of", "new", "york", "new york city", "a.", "é", "b,c", "\n"], k=r.randint(1, 80))) for _ in range(200)]
    docs = _docs(spark, texts, ("en", None, "de"))
    rows = [(x.lang, x.text) for x in docs.collect()]
    got = collocations.collocations(docs, least=5, top=40).collect()
    assert sorted(map(tuple, got)) == _phrases(rows, 5, 40)
    assert collocations.collocations(docs.limit(0)).count() == 0
