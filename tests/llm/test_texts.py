"""Operators that judge each text, on small made-up tables with odd rows."""

import math
import random
from collections import Counter

import pytest

from covera.llm import context_tree, decontamination, language, licenses, mixing, repetition, tokens
from pyspark.sql import functions as F

ODD = [(900, None), (901, ""), (902, "... 12"), (902, "... 12")]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, block string, n_words string")


def test_languages_of_held_out_texts(spark):
    vocabulary = {"aa": "bado kune mira tolu sefi".split(), "bb": "xoqz wryk pljd vghn czzt".split()}
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choices(vocabulary[lang], k=30)), lang) for k, lang in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.learn(docs.where("doc_id < 20"))
    got = {r.doc_id: r for r in language.detect_languages(docs.unionByName(table(spark, ODD).select("doc_id", "text", F.lit(None).cast("string").alias("lang"))), samples).collect()}
    assert all(got[k].lang_pred == lang and 0 <= got[k].score <= 1 for k, _, lang in rows)
    assert {got[i].lang_pred for i, _ in ODD} == {"und"}


def test_one_labelled_language(spark):
    docs = spark.createDataFrame([(1, "bado kune", "aa"), (2, "x y z", None), (3, None, None)], "doc_id long, text string, lang string")
    samples = language.learn(docs)
    assert {r.doc_id: r.lang_pred for r in language.detect_languages(docs, samples).collect()} == {1: "aa", 2: "aa", 3: "und"}
    assert language.keep_known_languages(docs, language.learn(docs.where("false"))).count() == 3


def test_phrases_are_the_fewest_that_a_sample_holds():
    rng = random.Random(1)
    sample = "".join(rng.choices("abc ", k=60))
    automaton = language.SuffixAutomaton(sample)
    for _ in range(300):
        text, count, at = "".join(rng.choices("abcd ", k=12)), 0, 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at : end + 1] in sample:
                end += 1
            count, at = count + 1, end
        assert automaton.phrases(text) == count


def test_language_samples_count_copies_once(spark):
    texts = [f"{a}{b} {b}{a}{a}" for a in "abcdefghij" for b in "klmnopqrst"]
    docs = spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string").crossJoin(spark.range(200)).drop("id")
    assert set(language.learn(docs)["aa"].split()) == set(" ".join(texts).split())


def test_token_counts_match_best_segmentation(spark):
    pieces = {bytes([b]): -6.0 for b in range(256)} | {b"ab": -7.0, b"abc": -7.5, b" ab": -8.0, b"cab": -7.2}
    got = {r.doc_id: r.n_tokens for r in tokens.count_tokens(table(spark, [(1, "abcab"), (2, "ab ab"), (3, "x"), *ODD]), pieces).collect()}
    assert (got[1], got[2], got[3], got[900], got[901]) == (2, 2, 1, 0, 0)


def test_text_scores(spark):
    texts = [(k, "the cat sat on the mat " * 5) for k in range(6)] + [(10, "The cat"), (11, "zq vx jk"), *ODD]
    got = {r.doc_id: r for r in context_tree.score_texts(table(spark, texts), F.col("doc_id") < 6).collect()}
    n, distinct = 6 * 31, 6
    assert got[10].train_tokens == n and (got[10].n_tokens, got[10].n_known) == (3, 3)
    assert math.isclose(got[10].base_score, sum(math.log10((c + 1) / (n + distinct + 1)) for c in (60, 30, 6)))
    assert got[11].score / 9 < got[10].score / 8 < 0
    assert got[900].n_tokens == 1


def test_benchmark_leaks(spark):
    rng = random.Random(4)
    item = [f"q{rng.randrange(900)}" for _ in range(40)]
    near = item[:-1] + ["other"]
    filler = [f"f{k}" for k in range(300)]
    texts = [(1, " ".join(filler + item + filler)), (2, " ".join(near).upper()), (3, " ".join(filler)), (4, " ".join(item[:20])), (5, " ".join(item[:-1])), *ODD]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()} == {(1, 7), (2, 7), (5, 7)}
    kept = decontamination.without_leaks(table(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 900, 901, 902, 902]


def test_benchmark_leaks_with_a_changed_beginning_or_end(spark):
    rng = random.Random(5)
    items = [[f"q{rng.randrange(90_000)}" for _ in range(rng.randrange(40, 200))] for _ in range(200)]
    texts = []
    for k, item in enumerate(items):
        n = (len(item) - 4) // 9
        other = [f"r{k}-{i}" for i in range(n)]
        texts.append((k, " ".join(other + item[n:] if k % 2 else item[:-n] + other)))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()}
    assert got == {(k, k) for k in range(200)}


def test_license_phrases(spark):
    texts = [(1, "The MIT License, and the Apache-License. mit license"), (2, "GNU General Public License"), (3, "permit license"), *ODD]
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert got[1] == (9, 3, 1, 7, "apache,mit") and got[2] == (4, 1, 1, 1, "gpl")
    assert got[3] == (2, 0, None, None, "") and got[900] == (0, 0, None, None, "")


def test_repetition_figures(spark):
    lines = "a b c\na b c\n\n\n# d"
    fine = " ".join(f"w{k}" for k in range(80))
    got = {r.doc_id: r for r in repetition.repetition_rules(table(spark, [(1, lines), (2, fine), (3, fine + " " + fine), *ODD])).collect()}
    assert tuple(got[1][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")) == (8, 8, 1, 1, 6, True, False)
    assert got[2].kept and not got[3].kept and not got[900].kept


def test_targets():
    assert mixing.fill_targets({"a": 100, "b": 100, None: 100}) == pytest.approx({"a": 187.5, "b": 75, None: 37.5})
    full = mixing.fill_targets({"a": 10, "b": 1000})
    assert full == pytest.approx({"a": 30, "b": 980})


def test_source_mix(spark):
    rows = [(k, " ".join(["w"] * (5 + k % 30)), "abc"[k % 3] if k % 7 else None) for k in range(3000)] + [(9000, None, "a"), (9001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r["size"] for r in got)
    for source_size, target in {(r.source_size, r.target) for r in got}:
        assert abs(sum(r.taken for r in got if (r.source_size, r.target) == (source_size, target)) - target) < 0.05 * target
    assert sorted(got) == sorted(mixing.mix_sources(docs).collect())


def test_mixed_texts_stay_whole(spark):
    rows = [(k, " ".join([f"w{k}"] * (5 + k % 300)), "aab"[k % 3] if k % 7 else None, k, "x") for k in range(1200)] + [(9000, None, "a", 0, None), (None, "no id here", "a", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int, `row` string")
    mix = mixing.Mixture(docs, shard_words=20_000)
    mixed = mix.texts(docs)
    assert mixed.columns == [*docs.columns, "_shard"]
    texts, got = {r[0]: r[1] for r in rows}, mixed.collect()
    cut = [r.source for r in got if r.text != texts[r.doc_id]]
    assert len(cut) == len(set(cut)) and all(texts[r.doc_id].startswith(r.text) for r in got)
    assert len({r._shard for r in got}) == mix.shards > 5
    words = Counter()
    for r in got:
        words[r.doc_id] += len(r.text.split())
    taken = mix.taken().collect()
    assert {r.doc_id: r.taken for r in taken if r.taken} == words
    for source in ("a", "b", None):
        target = next(r.target for r in taken if texts[r.doc_id] and (rows[r.doc_id][2] if r.doc_id is not None else "a") == source)
        assert sum(len(r.text.split()) for r in got if r.source == source) == round(target)
    assert mixing.Mixture(docs.where("false")).texts(docs.where("false")).count() == 0
