"""Scoring of texts by context-tree weighting, and by single words.

Each byte is coded as eight binary decisions.  Every decision has a tree of contexts: the 0,
1, ... `depth` bytes before it.  A node holds the Krichevsky-Trofimov estimate of its counts
in the training texts, and the tree mixes the estimates of all depths, each node against its
subtrees by how well they code the training texts.  A text's score is its log10 probability.

Counts of words and byte runs come from all training texts.  The tables grow with the corpus,
so they are never sent out whole: each block of documents gets the entries that occur in it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covera.llm.common import ByteGrams, distinct_sums, in_blocks, looked_up, parts, stored, sums, type_of, utf8, word_hashes

_WORDS, _BYTES = 0, 1


def _log_gamma(x, log):
    """Logarithm of the gamma function for x > 0: Stirling's series at x + 7, then stepped down."""
    y = x + 7
    steps = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6)
    return (y - 0.5) * log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - log(steps)


def _estimate(zeros, ones, log):
    """Log-probability of a node's decisions, from the counts of zeros and ones."""
    return _log_gamma(zeros + 0.5, log) + _log_gamma(ones + 0.5, log) - math.log(math.pi) - _log_gamma(zeros + ones + 1, log)


class _Subtrees:
    """The nodes below contexts of `top` bytes, for all runs that end such a context.

    A node is one integer: its context, then the decision's place in the byte.  `levels` goes
    from the longest contexts to those of `top` bytes; each level has its nodes, their counts
    of zeros and ones, `code` (mixed log-probability), `own` (the share of the node's own
    estimate) and `up` (where the level below finds its parent).
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray, depth: int, top: int):
        bits, byte = np.arange(8), (keys & 255)[:, None]
        self.one = ((byte >> (7 - bits)) & 1).ravel().astype(bool)
        up, nodes = pd.factorize((((keys >> 8) << 8)[:, None] | (1 << bits) | (byte >> (8 - bits))).ravel())
        n = np.repeat(n, 8)
        zeros, ones = (np.bincount(up, n * chosen, len(nodes)) for chosen in (~self.one, self.one))
        code, own = _estimate(zeros, ones, np.log), np.ones(len(nodes))
        self.levels = [(nodes, zeros, ones, code, own, up)]
        for length in range(depth - 1, top - 1, -1):
            up, nodes = pd.factorize(nodes & (256 ** (length + 1) - 1))
            zeros, ones, below = (np.bincount(up, x, len(nodes)) for x in (zeros, ones, code))
            alone = _estimate(zeros, ones, np.log)
            code, own = np.logaddexp(below, alone) - math.log(2), 1 / (1 + np.exp(np.minimum(below - alone, 700)))
            self.levels.append((nodes, zeros, ones, code, own, up))

    def chances(self, p: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """log10 probability of each run's last byte.

        p and rest belong to the nodes of the last level: the chance of a one as mixed down to
        there, and the share that is left to longer contexts.
        """
        up = self.levels[-1][-1]
        for _, zeros, ones, _, own, next_up in reversed(self.levels[:-1]):
            p, rest = p[up] + rest[up] * own * (ones + 0.5) / (zeros + ones + 1), rest[up] * (1 - own)
            up = next_up
        return np.log10(np.where(self.one, p[up], 1 - p[up])).reshape(-1, 8).sum(axis=1)


def context_tree(grams: DataFrame, depth: int, task_runs: int = 250_000) -> DataFrame:
    """log10 probability `value` of the last byte of every run `key`, given the others.

    grams: key (runs of depth + 1 bytes) and n, their count in the training texts, 0 for runs
    that only have to be scored.  Runs are dealt by the last three bytes of their context, about
    task_runs to a task, which holds whole subtrees.  Contexts of up to three bytes are few, and
    are mixed as tables.
    """
    top = min(3, depth)
    tasks = F.lit(-(-grams.count() // task_runs) or 1)

    def task(context: Column) -> Column:
        return F.pmod(F.xxhash64(context), tasks).cast("int").alias("task")

    dealt = grams.select("key", "n", task(F.shiftright("key", 8).bitwiseAND(256**top - 1)))

    def roots(table: pa.Table) -> pa.Table:
        nodes, zeros, ones, code, own, _ = _Subtrees(table.column("key").to_numpy(), table.column("n").to_numpy(), depth, top).levels[-1]
        return pa.table({"context": nodes >> 8, "place": nodes & 255, "zeros": zeros, "ones": ones, "code": code, "own": own})

    levels = {top: stored(dealt.groupBy("task").applyInArrow(roots, "context long, place long, zeros double, ones double, code double, own double"), "context-tree")}
    for d in range(top - 1, -1, -1):
        above = levels[d + 1].groupBy(F.col("context").bitwiseAND(256**d - 1).alias("context"), "place").agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("code").alias("below"))
        alone = above.withColumn("alone", _estimate(F.col("zeros"), F.col("ones"), F.log))
        apart = F.col("below") - F.col("alone")
        mixed = F.greatest("below", "alone") + F.log1p(F.exp(-F.abs(apart))) - math.log(2)
        levels[d] = stored(alone.select("context", "place", "zeros", "ones", mixed.alias("code"), (1 / (1 + F.exp(F.least(apart, F.lit(700.0))))).alias("own")), "context-tree")
    path = None
    for d in range(top + 1):
        ones = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
        node = levels[d].select("context", "place", (F.col("own") * ones).alias("p"), (1 - F.col("own")).alias("rest"))
        if path is not None:
            parent = path.select(F.col("context").alias("up"), F.col("place").alias("up_place"), F.col("p").alias("up_p"), F.col("rest").alias("up_rest"))
            joined = node.join(parent, (F.col("context").bitwiseAND(256 ** (d - 1) - 1) == F.col("up")) & (F.col("place") == F.col("up_place")))
            node = joined.select("context", "place", (F.col("up_p") + F.col("up_rest") * F.col("p")).alias("p"), (F.col("up_rest") * F.col("rest")).alias("rest"))
        path = node

    def chances(table: pa.Table, mixed: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        trees = _Subtrees(keys, table.column("n").to_numpy(), depth, top)
        at = pd.Index((mixed.column("context").to_numpy() << 8) | mixed.column("place").to_numpy()).get_indexer(trees.levels[-1][0])
        return pa.table({"key": keys, "value": trees.chances(mixed.column("p").to_numpy()[at], mixed.column("rest").to_numpy()[at])})

    shared = path.select("context", "place", "p", "rest", task(F.col("context")))
    return dealt.groupBy("task").cogroup(shared.groupBy("task")).applyInArrow(chances, "key long, value double")


def _features(depth: int):
    """Distinct words and byte runs of a block, with their counts in its training texts."""

    def count(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        found = dict.fromkeys((_WORDS, _BYTES), (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        for batch in parts(table.to_batches(), 1_000_000):
            texts, learns = [t.lower() for t in utf8(batch)], batch.column("learns").to_numpy(zero_copy_only=False).astype(np.int64)
            words, begins = word_hashes(texts)
            grams = ByteGrams(texts, depth + 1)
            # Merged part by part, so that only distinct keys stay in memory.
            for kind, keys, begins in ((_WORDS, words.view(np.int64), begins), (_BYTES, grams.keys, grams.begins)):
                n = np.repeat(learns, np.diff(begins))
                found[kind] = distinct_sums(*map(np.concatenate, zip(found[kind], (keys, n))))
        tables = []
        for kind, (keys, n) in found.items():
            tables.append(pa.table({"block": np.full(len(keys), block, np.int32), "kind": np.full(len(keys), kind, np.int32), "key": keys, "n": n}))
        return pa.concat_tables(tables)

    return count


def score_texts(docs: DataFrame, learns: Column, depth: int = 5, carry: dict[str, Column] | None = None, id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, carried columns, n_tokens, n_known, train_tokens, base_score, score.

    learns says which documents the model learns from.  A-Z count as a-z; a null text is empty.
    Tokens are the words and one end.  base_score adds up log10((c + 1) / (N + V + 1)), with c
    the token's count, N all and V distinct training tokens.  score is the log10 probability of
    the text's bytes and its end by context-tree weighting.  Without training texts every byte
    costs eight even decisions.  Repeated rows each get their row; an empty table gives none.
    """
    carry = carry or {}
    names = [id_column, *carry]
    blocks = in_blocks(docs, [id_column, "text", F.coalesce(learns, F.lit(False)).alias("learns"), *[c.alias(k) for k, c in carry.items()]])
    features = stored(blocks.select("text", "learns", "block").groupBy("block").applyInArrow(_features(depth), "block int, kind int, key long, n long"), "features")
    totals = stored(features.groupBy("kind", "key").agg(F.sum("n").alias("n")), "totals")
    words = totals.where(F.col("kind") == _WORDS)
    grams = totals.where(F.col("kind") == _BYTES).select("key", "n")
    ends = docs.where(learns).count()
    n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.expr("if(n > 0, 1, null)"))).first()
    n, distinct = n + ends, distinct + (ends > 0)
    values = words.select("kind", "key", F.col("n").cast("double").alias("value")).unionByName(context_tree(grams, depth).select(F.lit(_BYTES).alias("kind"), "key", "value"))
    entries = features.select("block", "kind", "key").join(values, ["kind", "key"])

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        kind = known.column("kind").to_numpy()
        tables = {k: tuple(known.column(c).to_numpy()[kind == k] for c in ("key", "value")) for k in (_WORDS, _BYTES)}
        out = []
        for batch in parts(table.to_batches()):
            texts = [t.lower() for t in utf8(batch)]
            hashes, begins = word_hashes(texts)
            counts = looked_up(*tables[_WORDS], hashes.view(np.int64))
            grams = ByteGrams(texts, depth + 1)
            sizes = np.diff(begins)
            base = sums(np.log10(counts + 1), begins) + math.log10(ends + 1) - (sizes + 1) * math.log10(n + distinct + 1)
            values = [sizes + 1, sums((counts > 0).astype(np.int64), begins) + (ends > 0), np.full(len(sizes), n, np.int64), base, sums(looked_up(*tables[_BYTES], grams.keys), grams.begins)]
            out.append(pa.Table.from_arrays([pa.chunked_array([batch.column(c)]) for c in names] + [pa.chunked_array([v]) for v in values], [*names, *_FIGURES]))
        return pa.concat_tables(out) if out else None

    kept = ", ".join(f"`{c}` {type_of(blocks, c)}" for c in names)
    return blocks.groupBy("block").cogroup(entries.groupBy("block")).applyInArrow(score, f"{kept}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


_FIGURES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
