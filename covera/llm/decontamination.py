"""Benchmark leaks: passages of the documents that are nearly an item of a benchmark.

Windows as long as the items slide over every text; a shorter text is one window.  A window can only reach the similarity when
enough of its shingles occur in the benchmark at all; the others are passed over.  An item can
only be reached when the text holds enough of its shingles, by weight, which an index from
shingles to items tells.  The weighted Jaccard similarity of the word shingles, rare ones
counting more, then decides.  Neither filter loses a leak.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covera.llm.common import parts, run_hashes, type_of, utf8, word_hashes

_SHINGLE = 5


class ItemIndex:
    """Benchmark items by shingle."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.threshold = threshold
        self.ids, runs = [], []
        for item, text in items:
            hashes, _ = word_hashes([(text or "").encode().lower()])
            if len(hashes) >= _SHINGLE:
                self.ids.append(item)
                runs.append((len(hashes), np.unique(run_hashes(hashes, _SHINGLE))))
        self.runs = runs
        self.sizes = np.unique([n for n, _ in runs]).astype(np.int64)
        held = np.unique(np.concatenate([r for _, r in runs]), return_counts=True) if runs else (np.zeros(0, np.uint64), np.zeros(0))
        self.shingles, self.weights = pd.Index(held[0]), np.log1p(len(runs) / np.maximum(held[1], 1))
        self.rarest = math.log1p(len(runs))
        codes = self.shingles.get_indexer(np.concatenate([r for _, r in runs])) if runs else np.zeros(0, np.int64)
        items = np.repeat(np.arange(len(runs)), [len(r) for _, r in runs])
        self.totals = np.bincount(items, self.weights[codes], len(runs))
        self.holders = items[np.argsort(codes, kind="stable")]
        self.begins = np.concatenate([[0], np.cumsum(held[1])]).astype(np.int64)

    def _reachable(self, runs: np.ndarray) -> np.ndarray:
        """Items of whose shingles, by weight, the given ones hold at least the threshold."""
        codes = np.unique(self.shingles.get_indexer(runs))
        n = self.begins[codes + 1] - self.begins[codes]
        items = self.holders[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.begins[codes], n)]
        found, own = np.unique(items, return_inverse=True)
        return found[np.bincount(own, np.repeat(self.weights[codes], n), len(found)) >= self.threshold * self.totals[found] - 1e-9]

    def _weights(self, runs: np.ndarray) -> np.ndarray:
        at = self.shingles.get_indexer(runs)
        return np.where(at >= 0, self.weights[at], self.rarest)

    def _best(self, item: int, starts: np.ndarray, ends: np.ndarray, runs: np.ndarray, weights: np.ndarray) -> tuple[float, int, int]:
        """Similarity and place of the window that is most like an item.

        Running sums give every window's similarity at once, exact unless a shingle repeats in
        the window; so windows are compared exactly in that order until no better one can follow.
        """
        own = self.runs[item][1]
        total = self._weights(own).sum()
        whole, shared = (np.concatenate([[0.0], np.cumsum(w)]) for w in (weights, weights * np.isin(runs, own)))
        both = np.minimum(shared[ends] - shared[starts], total)
        most = both / np.maximum(total, whole[ends] - whole[starts] - (shared[ends] - shared[starts]) + total)
        best = (0.0, 0, 0)
        able = np.flatnonzero(most >= self.threshold - 1e-9)
        for k in able[np.lexsort((ends[able], starts[able], -np.round(most[able], 12)))]:
            if most[k] < max(best[0], self.threshold) - 1e-9 or best[0] > most[k] - 1e-9:
                break
            window, first = np.unique(runs[starts[k] : ends[k]], return_index=True)
            weight = weights[starts[k] : ends[k]][first]
            common = weight[np.isin(window, own, assume_unique=True)].sum()
            best = max(best, (float(common / (weight.sum() + total - common)), -int(starts[k]), int(ends[k] - starts[k])))
        return best

    def leaks(self, runs: np.ndarray, known: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of each item that a text holds, where it fits best.

        known marks the text's shingles that occur in the benchmark.
        """
        hits = np.concatenate([[0], np.cumsum(known)])
        lengths = np.unique(np.minimum(self.sizes - _SHINGLE + 1, len(runs))).tolist()
        places = [np.flatnonzero(hits[n:] - hits[:-n] >= self.threshold * n - 1e-9) for n in lengths]
        starts = np.concatenate([np.zeros(0, np.int64), *places])
        ends = np.concatenate([np.zeros(0, np.int64), *[p + n for p, n in zip(places, lengths)]])
        if not len(starts):
            return []
        weights, out = self._weights(runs), []
        for item in self._reachable(runs[known]).tolist():
            share, start, n = self._best(item, starts, ends, runs, weights)
            if share >= self.threshold - 1e-9:
                out.append((self.ids[item], -start, n + _SHINGLE - 1, min(share, 1.0)))
        return out

    def search(self, texts: list[bytes]) -> list[list[tuple[int, int, int, float]]]:
        hashes, begins = word_hashes([t.lower() for t in texts])
        runs = run_hashes(hashes, _SHINGLE)
        known = self.shingles.get_indexer(runs) >= 0 if len(self.ids) else np.zeros(len(runs), bool)
        totals = np.concatenate([[0], np.cumsum(known)])
        ends = np.maximum(begins[1:] - _SHINGLE + 1, begins[:-1]).clip(max=len(runs))
        return [self.leaks(runs[a:e], known[a:e]) if e > a and totals[e] > totals[a] else [] for a, e in zip(begins[:-1], ends)]


def _passes(benchmark: DataFrame, threshold: float, items_per_pass: int):
    """Shared indexes of at most about items_per_pass items each, which bounds what is sent out."""
    items = benchmark.select("item_id", "text").where("text is not null")
    n = -(-items.count() // items_per_pass)
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows], threshold))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, items_per_pass: int = 20_000, id_column: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item that it holds: id, item_id, first_word, n_words, similarity.

    A-Z count as a-z.  Items and texts with fewer than five words match nothing, nor do null ones.
    A text shorter than an item is compared as a whole.  Of equally good places the first counts.  Repeated documents and items
    each give their rows; an empty table gives none.
    """
    schema = f"`{id_column}` {type_of(docs, id_column)}, item_id {type_of(benchmark, 'item_id')}, first_word long, n_words long, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in _passes(benchmark, threshold, items_per_pass):

        def search(batches, shared=shared):
            for batch in parts(batches):
                rows = [(k, *leak) for k, leaks in enumerate(shared.value.search(utf8(batch))) for leak in leaks]
                if rows:
                    at, *columns = map(pa.array, zip(*rows))
                    yield pa.RecordBatch.from_arrays([batch.column(id_column).take(at), *columns], [id_column, "item_id", "first_word", "n_words", "similarity"])

        found = found.unionByName(docs.select(id_column, "text").mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, items_per_pass: int = 20_000) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; see find_leaks."""
    for shared in _passes(benchmark, threshold, items_per_pass):

        def clean(batches, shared=shared):
            for batch in parts(batches):
                yield batch.filter(pa.array([not leaks for leaks in shared.value.search(utf8(batch))], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
