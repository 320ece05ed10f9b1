"""Recurring phrases against a plain count, on made-up texts of random words."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from covera.llm import phrases
from covera.llm.phrases import collocations


def expected(rows, least, top, most=4):
    """All phrases by dictionaries of tuples."""
    f, n = {}, Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, most + 1):
                f.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def texts(rng):
    names = ["the", "The", "of", "état", "New", "york", "a\x85b", "x y", "日本"]
    rows = []
    for k in range(120):
        words = [rng.choice(names) if rng.random() < 0.8 else f"w{rng.randrange(40)}" for _ in range(rng.randrange(60))]
        if k % 3 == 0:
            words += "in the middle of nowhere".split()
        rows.append((k % 100, "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", ".", "\r"]) for w in words), rng.choice(["en", "fr", None, "und"])))
    return rows + [(None, None, "en"), (None, "", None), (7, " \n", "en"), (8, "one", "de"), rows[0], rows[0]]


def test_collocations_equal_a_plain_count(spark):
    rows = texts(random.Random(4))
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, lang string, block string, row string")
    for least, top in ((5, 2000), (3, 7)):
        got = sorted(tuple(r) for r in collocations(docs, least=least, top=top).collect())
        assert got == expected(rows, least, top)
        assert len(got) > 20


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_equal_fingerprints_of_different_phrases(monkeypatch):
    whole = phrases.Grams.prints
    monkeypatch.setattr(phrases.Grams, "prints", lambda self, n, at, which=0: whole(self, n, at, which) << np.uint64(0 if which else 58))
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(50)) for _ in range(20)]
    table = pa.table({"block": pa.array([3] * 20, pa.int32()), "lang": ["en"] * 20, "text": texts})
    counts = phrases._frequent(1)(phrases._counted(2, 1)(table))
    assert len(np.unique(counts.column("print").to_numpy())) < len(counts)
    got = {(r["n"], r["phrase"]): r["count"] for r in phrases._spelled(2)(table, counts).to_pylist()}
    want = Counter((n, " ".join(w[i:i + n])) for w in map(str.split, texts) for n in (1, 2) for i in range(len(w) - n + 1))
    assert got == {**want, (0, ""): 1000}


def test_second_fingerprints_take_two_bytes():
    grams = phrases.Grams([b"one two three four"], ["en"])
    assert grams.checks(2, grams.starts(2)).max() < 2**16
