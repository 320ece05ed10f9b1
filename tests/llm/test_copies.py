"""Repeated passages and near copies against brute force, on made-up texts of random words."""

import hashlib
import random
from itertools import combinations

from covera.llm.near_copies import near_copy_groups
from covera.llm.passages import remove_repeats

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one"), (905, "ONE")]
SCHEMA = "doc_id long, text string, block string, id string, n string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "b", "i", "n") for i, t in texts], SCHEMA)


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_repeated_passages(spark):
    rng = random.Random(1)
    shared = [words(rng, n) for n in (49, 50, 51, 120)]
    texts = [(k, " ".join(words(rng, 30) + shared[k % 4] + words(rng, 10) + shared[k % 3])) for k in range(24)]
    texts += [(50, texts[3][1]), (51, "same " * 200), (52, "same " * 120)] + ODD
    rng.shuffle(texts)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(table(spark, texts)).collect()}
    first = {}
    for i, text in sorted(texts, key=lambda row: row[0]):
        tokens = (text or "").split()
        for at in range(len(tokens) - 49):
            first.setdefault(tuple(tokens[at:at + 50]), i)
    for i, text in texts:
        tokens, gone = (text or "").split(), set()
        for at in range(len(tokens) - 49):
            if first[tuple(tokens[at:at + 50])] < i:
                gone.update(range(at, at + 50))
        kept = " ".join(t for k, t in enumerate(tokens) if k not in gone)
        assert got[i] == (len(tokens), len(gone), hashlib.sha256(kept.encode()).hexdigest()), i
    assert remove_repeats(table(spark, [])).count() == 0


def test_near_copies(spark):
    rng = random.Random(2)
    texts = list(ODD)
    for group in range(12):
        base = words(rng, 60 + 20 * group)
        for copy in range(5):
            changed = list(base)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = "changed"
            texts.append((10 * group + copy, " ".join(changed)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(table(spark, texts)).collect()}
    sets = {}
    for i, text in texts:
        tokens = (text or "").lower().split()
        sets[i] = {tuple(tokens[k:k + 5]) for k in range(max(len(tokens) - 4, 1))} if tokens else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_that_share_words_with_many_other_texts(spark):
    rng = random.Random(8)
    base = [f"b{k}" for k in range(100)]
    texts = [(k, " ".join(rng.sample(base, 48) + [f"p{k}-{n}" for n in range(52)])) for k in range(4000)]
    texts += [(4000, " ".join(base)), (4001, " ".join(base[:-10] + [f"other{n}" for n in range(10)]))]
    got = near_copy_groups(table(spark, texts), shingle=1).where("component_id < doc_id").collect()
    assert [(r.doc_id, r.component_id) for r in got] == [(4001, 4000)]
