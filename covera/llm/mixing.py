"""Mixing sources to target weights.

The documents of a source, in random order, form a stream that is repeated and ended so that it
has as many words as its target.  Documents stay whole, but for the one where the stream ends.
Blocks of equal length divide the streams; a document belongs to the block that it begins in.
A tree splits the vector of the sources' numbers of blocks over the output shards, each node by
one multivariate hypergeometric draw, so every shard gets a random share of every source and the
totals stay exact.  A shard then takes its blocks from a permutation of each source, disjoint
from those of other shards, and shuffles their documents.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from covera.llm.common import WORD

_BUCKET = 2_000
_MOST_BROADCAST = 100_000
_SPLIT = re.compile(WORD)


def fill_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> dict[str | None, float]:
    """Words wanted of each source: shares of the total by weight, at most `most` times its size.

    Weights repeat over the sources in code point order, null last.  What a source cannot take
    goes to the others by weight, until no target is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets, left, free = {}, float(sum(sizes.values())), set(order)
    while free:
        scale = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * scale > most * sizes[s]}
        targets |= {s: most * sizes[s] if full else weight[s] * scale for s in full or free}
        left -= sum(targets[s] for s in full)
        free = free - full if full else set()
    return targets


def split_quotas(quotas: list[int], shards: int, seed: int):
    """A function from a shard to its (first draws, numbers of draws), one entry per source."""

    @lru_cache(256)
    def node(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        if (low, high) == (0, shards):
            return np.zeros(len(quotas), np.int64), np.array(quotas, np.int64)
        size = 1 << (shards - 1).bit_length()
        bottom, top = 0, shards
        while size:
            middle = (bottom + top) // 2
            if (low, high) in ((bottom, middle), (middle, top)):
                break
            bottom, top = (bottom, middle) if high <= middle else (middle, top)
        starts, counts = node(bottom, top)
        total = int(counts.sum())
        rng = np.random.default_rng([seed, bottom, top])
        part = rng.multivariate_hypergeometric(counts, total * (middle - bottom) // (top - bottom), method="marginals") if total else counts
        return (starts, part) if low == bottom else (starts + part, counts - part)

    def shard(k: int) -> tuple[np.ndarray, np.ndarray]:
        low, high = 0, shards
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if k < middle else (middle, high)
        return node(low, high)

    return shard


class Mixture:
    """One mix: its `documents` (a row each), the `pieces` of the streams and the `draws` of blocks."""

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, shard_words: int = 4_000_000, block_words: int = 500, seed: int = 17, id_column: str = "doc_id"):
        spark, self.id = docs.sparkSession, id_column
        key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
        rows = docs.select(F.col(id_column).alias("id"), key.alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                           F.xxhash64("text").alias("digest"))
        totals = {r["key"]: (r["words"], r["n"]) for r in rows.groupBy("key").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
        names = {k: None if k == "-" else k[1:] for k in totals}
        targets = fill_targets({names[k]: words for k, (words, _) in totals.items()}, weights, most)
        total = sum(words for words, _ in totals.values())
        self.block_words = max(block_words, total // 100_000_000)
        plan = []
        for k, (words, n) in sorted(totals.items()):
            wanted = round(targets[names[k]])
            blocks = -(-wanted // self.block_words)
            step = next(s for s in range(int(blocks * 0.618) + 1, 2 * blocks + 3) if math.gcd(s, blocks) == 1)
            plan.append((k, words, targets[names[k]], wanted, blocks, step, -(-n // _BUCKET)))
        self.shards = max(1, -(-total // shard_words))
        sources = spark.createDataFrame(plan, "key string, source_size long, target double, wanted long, blocks long, step long, buckets long")
        sources = F.broadcast(sources) if len(plan) <= _MOST_BROADCAST else sources
        self.documents = self._in_order(rows.join(sources, "key"), seed)
        self.draws = self._drawn(spark, plan, seed)

    @staticmethod
    def _in_order(rows: DataFrame, seed: int) -> DataFrame:
        """Each document with `first`, its first word's place in the shuffled stream of its source."""
        order = F.xxhash64("id", "digest", F.lit(seed))
        dealt = rows.withColumn("order", order).withColumn("bucket", F.pmod("order", "buckets"))
        before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        starts = dealt.groupBy("key", "bucket").agg(F.sum("size").alias("words")).select("key", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
        inside = Window.partitionBy("key", "bucket").orderBy("order", "id", "digest")
        placed = dealt.withColumn("rank", F.row_number().over(inside)).withColumn("first", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        return placed.join(starts, ["key", "bucket"]).withColumn("first", F.col("first") + F.col("start")).drop("start")

    def _drawn(self, spark, plan: list[tuple], seed: int) -> DataFrame:
        """One row per block: key, block and the shard that takes it."""
        shards, quotas = self.shards, [p[4] for p in plan]

        def leaves(frames):
            shard = split_quotas(quotas, shards, seed)
            for frame in frames:
                for k in frame["id"]:
                    starts, counts = shard(int(k))
                    yield pd.DataFrame({"key": [p[0] for p in plan], "blocks": [p[4] for p in plan], "step": [p[5] for p in plan], "shard": k, "start": starts, "n": counts})

        quota = spark.range(shards).mapInPandas(leaves, "key string, blocks long, step long, shard long, start long, n long").where("n > 0")
        draws = quota.select("*", F.explode(F.expr("sequence(start, start + n - 1)")).alias("draw"))
        return draws.select("key", F.expr("draw * step % blocks").alias("block"), "shard")

    @property
    def pieces(self) -> DataFrame:
        """Each time that a stream reaches a document: pass, block and n_words, its first words that are taken.

        Documents that are never reached have a row without a pass, in a block that nobody draws.
        """
        reached = F.expr("if(size > 0 and first < wanted, sequence(0L, (wanted - 1 - first) div source_size), null)")
        place = F.col("pass") * F.col("source_size") + F.col("first")
        block = F.coalesce(F.floor(place / self.block_words), -1 - F.col("bucket"))
        return self.documents.select("*", F.explode_outer(reached).alias("pass")).withColumn("block", block).withColumn("n_words", F.least("size", F.col("wanted") - place))

    def taken(self) -> DataFrame:
        """One row per document: id, size, source_size, target and taken, in words."""
        row = ["key", "bucket", "rank", "id", "size", "source_size", "target"]
        words = F.sum(F.when(F.col("shard").isNotNull(), F.col("n_words")))
        counted = self.pieces.join(self.draws, ["key", "block"], "left").groupBy(row).agg(F.coalesce(words, F.lit(0)).cast("long").alias("taken"))
        return counted.select(F.col("id").alias(self.id), "size", "source_size", "target", "taken")

    def texts(self, docs: DataFrame) -> DataFrame:
        """The mix itself, in shards: the columns of docs, and shard.

        Each shard lies whole in one partition, in a random order.  At most one text of a source is
        cut.  If docs has a column named shard, the new one is named _shard, and so on.
        """
        names, shard = docs.columns, "shard"
        while shard.lower() in {n.lower() for n in names}:
            shard = f"_{shard}"
        rows = docs.select(F.struct(F.col(self.id).alias("id"), F.xxhash64("text").alias("digest")).alias("which"), F.struct(*[F.col(f"`{n}`") for n in names]).alias("row"))
        once = rows.groupBy("which").agg(F.first("row").alias("row"))
        drawn = self.pieces.join(self.draws, ["key", "block"]).select(
            F.struct("id", "digest").alias("which"), F.when(F.col("n_words") < F.col("size"), F.col("n_words")).alias("cut"), "shard", F.xxhash64("id", "rank", "pass", F.lit("order")).alias("order"))
        both = once.join(drawn, "which").select("row", "shard", "order", _cut(F.when(F.col("cut").isNotNull(), F.col("row.text")), "cut").alias("start"))
        placed = both.repartition(self.shards, "shard").sortWithinPartitions("shard", "order")
        return placed.select(*[F.coalesce("start", "row.text").alias(n) if n == "text" else F.col(f"row.`{n}`").alias(n) for n in names], F.col("shard").alias(shard))


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, counts: pd.Series) -> pd.Series:
    """The first words of each text, with the white space between them; null for null texts."""
    return pd.Series([None if text is None else text[: next(islice(_SPLIT.finditer(text), int(n) - 1, None)).end()] for text, n in zip(texts, counts)], dtype=object)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Words taken of every document by a mix of the sources; see Mixture for the options.

    A null text has size 0 and is not taken.  A null source is a source of its own.  Repeated
    rows each get their row.  An empty table gives no rows.
    """
    return Mixture(docs, **options).taken()
