"""Quality rules on repetition inside a text, from suffix arrays.

The word suffixes of each text are sorted by prefix doubling.  Neighbours in that order share
the longest common prefixes, so they give the longest repeat that starts at every word.  The
union of the repeats of at least `min_words` words and the longest of them decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from covera.llm.common import parts, sums, type_of, utf8, word_hashes

SYMBOLS = b"#*$%&|<>"
_KIND = np.zeros(256, np.int64)
_KIND[list(range(0x80, 0xC0))] = 2
_KIND[list(b" \t\n\v\f\r")] = 2
_KIND[list(SYMBOLS)] = 1


def repeat_lengths(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on also stand elsewhere in the same text."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    ends = begins[1:][text]
    order = np.lexsort((words, text))
    new = np.concatenate([[True], (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])])
    ranks, size = [_ranked(order, new, n)], 1
    active = _tied(order, new)
    while len(active):
        last = ranks[-1]
        # Suffixes that end within the compared length come first; no two of them tie.
        after = np.where(active + size < ends[active], last[np.minimum(active + size, n - 1)] + 1, 0)
        by = np.lexsort((after, last[active]))
        active, after = active[by], after[by]
        new = np.concatenate([[True], (after[1:] != after[:-1]) | (last[active][1:] != last[active][:-1])])
        group = last[active]
        first = np.concatenate([[True], group[1:] != group[:-1]])
        at = np.arange(len(active))
        within = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(first, at, 0))
        rank = last.copy()
        rank[active] = group + within
        ranks.append(rank)
        active, size = _tied(active, new), size * 2
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    pairs = np.flatnonzero(ranks[0][a] == ranks[0][b])
    a, b, common = a[pairs], b[pairs], np.zeros(len(pairs), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = (a < n) & (b < n)
        same = np.zeros(len(a), bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        common += same << level
        a, b = a + (same << level), b + (same << level)
    out = np.zeros(n, np.int64)
    np.maximum.at(out, order[:-1][pairs], common)
    np.maximum.at(out, order[1:][pairs], common)
    return out


def _ranked(order: np.ndarray, new: np.ndarray, n: int) -> np.ndarray:
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    return rank


def _tied(order: np.ndarray, new: np.ndarray) -> np.ndarray:
    alone = new & np.concatenate([new[1:], [True]])
    return order[~alone]


def covered(lengths: np.ndarray, begins: np.ndarray, least: int) -> np.ndarray:
    """Words of each text in the union of repeats of at least `least` words."""
    n = len(lengths)
    ends = np.maximum.accumulate(np.where(lengths >= least, np.arange(n) + lengths, 0)) if n else lengths
    return sums((ends > np.arange(n)).astype(np.int64), begins)


def repetition_rules(docs: DataFrame, id_column: str = "doc_id", min_words: int = 10, max_share: float = 0.3, max_repeat: int = 200) -> DataFrame:
    """Repetition and size figures of every text, with a verdict.

    Columns: n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words in three-word windows that occur
    twice or more), base_failed (under 50 words, or over half of them in such windows),
    repeat_share (share of words in repeats of at least min_words), longest_repeat (words),
    kept.  A text is kept if base_failed is false, repeat_share is at most max_share and
    longest_repeat at most max_repeat.  Null and empty texts have zeros and are not kept.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "repeat_share", "longest_repeat", "kept"]

    def rules(batches):
        for batch in parts(batches):
            texts = utf8(batch)
            bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
            kinds = _KIND[np.frombuffer(b"".join(texts), np.uint8)]
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
            words, begins = word_hashes(texts)
            lengths = repeat_lengths(words, begins)
            n = np.diff(begins)
            windows = covered(np.minimum(lengths, 3), begins, 3)
            failed = (n < 50) | (100 * windows > 50 * n)
            share = covered(lengths, begins, min_words) / np.maximum(n, 1)
            longest = np.zeros(len(n), np.int64)
            np.maximum.at(longest, np.repeat(np.arange(len(n)), n), lengths)
            values = [n, sums((kinds != 2).astype(np.int64), bounds), sums((kinds == 1).astype(np.int64), bounds), np.array([len(x) - len(set(x)) for x in lines], np.int64),
                      windows, failed, share, longest, ~failed & (share <= max_share) & (longest <= max_repeat)]
            yield pa.RecordBatch.from_arrays([batch.column(id_column), *map(pa.array, values)], [id_column, *names])

    types = ["long"] * 5 + ["boolean", "double", "long", "boolean"]
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, types))
    return docs.select(id_column, "text").mapInArrow(rules, f"`{id_column}` {type_of(docs, id_column)}, {schema}")
