"""Near duplicates against all pairs of shingle sets, on made-up texts of random words."""

import random
from itertools import combinations

import pytest

from covera.llm.collisions import near_duplicates


def expected(texts, k, percent=80):
    sets = {}
    for i, text in texts:
        tokens = (text or "").lower().split()
        sets[i] = {tuple(tokens[x:x + k]) for x in range(max(len(tokens) - k + 1, 1))} if tokens else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in sets)


@pytest.mark.parametrize("block", [4_000, 7])
def test_near_duplicates_equal_all_pairs(spark, block):
    rng = random.Random(2)
    texts = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one"), (905, "ONE"), (906, "one two"), (907, "One two"), (908, "one two three")]
    for group in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(40 + 20 * group)]
        for copy in range(9):
            changed = list(base)
            for _ in range(copy * (2 + group % 3)):
                changed[rng.randrange(len(changed))] = f"c{rng.randrange(9)}"
            texts.append((10 * group + copy, " ".join(changed)))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(*t, "k", 1) for t in texts], "doc_id long, text string, key string, total int")
    want = expected(texts, 2)
    assert 12 < sum(not row[3] for row in want) < 90
    assert sorted(tuple(r) for r in near_duplicates(docs, block=block).collect()) == want


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (5, "a b c"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(None, 2, None, True), (1, 2, 1, True), (1, 2, 1, True), (5, 2, 1, False), (None, 0, None, True)]))
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
