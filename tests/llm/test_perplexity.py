"""Kneser-Ney perplexities against a plain calculation, on made-up texts with odd rows."""

import math
import random
from collections import Counter
from functools import partial

from covera.llm import common, perplexity
from pyspark.sql import functions as F

ORDER = 3


def runs_of(text):
    data = [255] * (ORDER - 1) + list((text or "").encode()) + [255]
    return [tuple(data[k : k + ORDER]) for k in range(len(data) - ORDER + 1)]


def plain_model(texts):
    counts = {ORDER: Counter(run for t in texts for run in runs_of(t))}
    for length in range(ORDER - 1, 0, -1):
        counts[length] = Counter(run[1:] for run in counts[length + 1])
    cuts = {}
    for length, table in counts.items():
        n = Counter(table.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        cuts[length] = [0.0] + [min(k, max(0.1, k - (k + 1) * y * n[k + 1] / n[k])) if n[k] else 0.5 * k for k in (1, 2, 3)]

    def chance(run):
        if not run:
            return 1 / 257
        table, cut = counts[len(run)], cuts[len(run)]
        same = [c for other, c in table.items() if other[:-1] == run[:-1]]
        if not same:
            return chance(run[1:])
        left = sum(cut[min(c, 3)] for c in same) / sum(same)
        return (table[run] - cut[min(table[run], 3)]) / sum(same) + left * chance(run[1:])

    return chance


def test_perplexities_equal_a_plain_model(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcde é", k=rng.randrange(60))) for _ in range(40)] + [None, "", "zz", texts_tail := "abc" * 30, texts_tail]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    chance = plain_model(texts[:25])
    got = perplexity.score_perplexity(docs, F.col("doc_id") < 25, ["doc_id"], ORDER).collect()
    assert len(got) == len(texts)
    for r in got:
        runs = runs_of(texts[r.doc_id])
        want = 2 ** (-sum(math.log2(chance(run)) for run in runs) / len(runs))
        assert r.n_bytes == len(runs) - 1 and math.isclose(r.perplexity, want, rel_tol=1e-9)


def test_odd_text_is_told_from_trusted_text(spark):
    rng = random.Random(9)
    words = ["the", "cat", "sat", "on", "mat", "and", "dog", "ran"]
    good = [(k, " ".join(rng.choices(words, k=200)), "aa" if k % 2 else None, k) for k in range(200)]
    # The last words of long texts count too: "wxyz" stands behind the first 12,000 characters.
    late = [(k, " ".join(rng.choices(words, k=3000)) + " wxyz" * 400, "aa", k) for k in range(200, 240)]
    odd = [(900, None, "aa", 0), (901, "", None, 0), (902, "".join(chr(rng.randrange(33, 127)) for _ in range(500)), "aa", 0), (903, " wxyz" * 100, "bb", 0)]
    docs = spark.createDataFrame(good + late + odd + odd[:1], "doc_id long, text string, lang string, n long")
    trusted = spark.createDataFrame([(k,) for k in range(240)] + [(None,), (3,)], "doc_id long")
    rows = perplexity.judge_quality(docs, trusted).collect()
    got = {r.doc_id: r.kept for r in rows}
    assert len(rows) == docs.count() and sum(got[k] for k in range(240)) >= 225
    assert (got[900], got[901], got[902], got[903]) == (False, False, False, True)
    assert perplexity.judge_quality(docs.where("false"), trusted).count() == 0
    assert {r.kept for r in perplexity.judge_quality(docs.where("doc_id < 5"), trusted.where("false")).collect()} == {True}


def test_byte_runs_of_many_blocks_are_stored_once(spark, monkeypatch):
    rng = random.Random(10)
    docs = spark.createDataFrame([(k, "".join(rng.choices("abc ", k=40))) for k in range(30)], "doc_id long, text string").cache()

    def scores():
        return [r.perplexity for r in perplexity.score_perplexity(docs, F.col("doc_id") < 20, ["doc_id"], ORDER).orderBy("doc_id").collect()]

    whole, tables = scores(), []
    monkeypatch.setattr(perplexity, "in_blocks", partial(common.in_blocks, size=300))
    monkeypatch.setattr(perplexity, "stored", lambda df, name: tables.append(common.stored(df, name)) or tables[-1])
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(whole, scores(), strict=True))
    assert tables and all(t.count() == t.select("key").distinct().count() for t in tables)
