"""Aligned tokenizers against a byte-by-byte comparison of their tokens."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np

from covera.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PAIRS = open(os.path.join(FOLDER, "byte_bpe_50k.json"), "rb").read()
PIECES = open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb").read()


def tokens_of(text):
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_str(PAIRS.decode()), alignment.Pieces(PIECES)
    a_side.encode_special_tokens = True
    a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = b_side.encode(text) if text else []
    known = alignment.BytePairs(PAIRS).pieces
    spelled = [[known[i] for i in a], [b_side.pieces[i] for i in b]]
    return (a, b, *spelled) if text and all(b"".join(s) == f" {text}".encode() for s in spelled) else ([], [], [], [])


def compared(text):
    """Groups and links by the owner of every single byte."""
    a, b, spelled_a, spelled_b = tokens_of(text)
    owner_a = [i for i, s in enumerate(spelled_a) for _ in s]
    owner_b = [j for j, s in enumerate(spelled_b) for _ in s]
    links = sorted(set(zip(owner_a, owner_b)))
    groups, first = [], 0
    for at in range(1, len(owner_a) + 1):
        if at == len(owner_a) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
            ids = [sorted(set(o[first:at])) for o in (owner_a, owner_b)]
            groups.append(",".join(str(a[i]) for i in ids[0]) + "|" + ",".join(str(b[j]) for j in ids[1]))
            first = at
    return len(a), len(b), groups, [(a[i], b[j]) for i, j in links]


def test_alignment_equals_a_comparison_of_bytes(spark):
    rng = random.Random(3)
    words = ["the", "état", "日本語", "🙂", "don't", "  ", "\n\n", "\t", "1234567", "<|endoftext|>", "</s>", "xqzzkj", "Ünïcödé", "—", " "]
    texts = [None, "", " ", "a", "a"] + ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 80))) for _ in range(60)]
    texts += ["a ▁ b", "▁"]  # The piece model takes this sign for a space, so these texts are not its own.
    docs = spark.createDataFrame([(k % 50, t, 0, "x") for k, t in enumerate(texts)], "doc_id long, text string, chunk int, links string")
    want = [compared(t) for t in texts]
    counts = Counter(link for *_, links in want for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = sorted((k % 50, n_a, n_b, len(groups), sha256(";".join(groups).encode()).hexdigest() if n_a else "", ";".join(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for k, (n_a, n_b, groups, links) in enumerate(want))
    assert sum(r[1] > 0 for r in rows) > 30 and any("," in part for r in rows for part in r[5].split("|"))
    assert sorted(tuple(r) for r in alignment.align_tokenizers(docs, PAIRS, PIECES, with_groups=True).collect()) == rows
    assert alignment.align_tokenizers(docs.limit(0), PAIRS, PIECES).collect() == []


def test_cuts_over_stretches(monkeypatch):
    monkeypatch.setattr(alignment, "_STRETCH", 3)
    rng = np.random.default_rng(1)
    for share in (0.9, 0.3, 0.05):
        ends = [np.append(np.flatnonzero(rng.random(500) < share) + 1, 600) for _ in "ab"]
        common = np.intersect1d(*ends)
        assert alignment.cuts(*ends) == tuple([int(np.searchsorted(e, c)) + 1 for c in common] for e in ends)


def test_long_tables_are_aligned_in_small_chunks(spark):
    context = spark.sparkContext
    encode = alignment._encoded("doc_id", context.broadcast(PAIRS), context.broadcast(PIECES), False)
    docs = spark.range(0, 80, 1, 1).selectExpr("id AS doc_id", "repeat('some words of a text ', 5000) AS text")
    schema = "chunk long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, groups string, links array<int>, ids array<long>, counts array<long>"
    assert docs.mapInArrow(encode, schema).select("chunk").distinct().count() > 1
