"""Quality by perplexity: an interpolated modified Kneser-Ney model of trusted text.

The model predicts each byte from the `order - 1` bytes before it, and learns from whole texts.
It grows with them, so it is never sent out whole: the byte runs of all documents are joined with
the counts, and each block of documents gets the chances of the runs that occur in it.  A document
passes if its perplexity is no higher than that of nearly all trusted documents of its language
that the model has not learned from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covera.llm.common import ByteGrams, distinct_sums, in_blocks, looked_up, parts, stored, sums, type_of, utf8

_SYMBOLS = 257
_MOST_BROADCAST_IDS = 5_000_000


def _runs(order: int):
    """Distinct byte runs of a block, with their counts in its training texts."""

    def count(table: pa.Table) -> pa.Table:
        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in parts(table.to_batches(), 1_000_000):
            grams = ByteGrams(utf8(batch), order)
            learns = np.repeat(batch.column("learns").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(grams.begins))
            keys, n = distinct_sums(np.concatenate([keys, grams.keys]), np.concatenate([n, learns]))
        return pa.table({"block": np.full(len(keys), table.column("block")[0].as_py(), np.int32), "key": keys, "n": n})

    return count


def _discounts(runs: DataFrame) -> Column:
    """What is taken off a count of one, two, and three or more, from the numbers of such counts."""
    ones, twos, threes, fours = runs.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    y = ones / (ones + 2 * twos) if ones else 0.5
    cut = [min(k, max(0.1, k - (k + 1) * y * more / less)) if less else 0.5 * k for k, less, more in ((1, ones, twos), (2, twos, threes), (3, threes, fours))]
    return F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])


def kneser_ney(runs: DataFrame, order: int = 5) -> DataFrame:
    """The chance `p` of the last byte of every run `key`, given the bytes before it.

    runs: key (runs of `order` bytes) and n, their count in the training texts, 0 for runs that only
    have to be scored.  Shorter runs count the different bytes seen before them.  A chance is the
    discounted share of the run, plus what the discounts leave times the chance of the run without its first
    byte; an unseen context leaves everything.  Without training texts all 257 symbols are equally likely.
    """
    levels = {order: runs.select("key", "n")}
    for length in range(order - 1, 0, -1):
        short = F.col("key").bitwiseAND(256**length - 1).alias("key")
        levels[length] = stored(levels[length + 1].groupBy(short).agg(F.count_if(F.col("n") > 0).alias("n")), "byte-runs")
    shorter = None
    for length in range(1, order + 1):
        cut = _discounts(levels[length])
        level = levels[length].withColumn("context", F.shiftright("key", 8))
        contexts = level.groupBy("context").agg(F.sum("n").alias("all"), F.sum(cut).alias("cut"))
        seen = F.col("all") > 0
        joined = level.join(contexts, "context").select(
            "key", F.when(seen, (F.col("n") - cut) / F.col("all")).otherwise(0.0).alias("own"), F.when(seen, F.col("cut") / F.col("all")).otherwise(1.0).alias("left"))
        if shorter is None:
            scored = joined.select("key", (F.col("own") + F.col("left") / _SYMBOLS).alias("p"))
        else:
            low = shorter.select(F.col("key").alias("low"), F.col("p").alias("low_p"))
            scored = joined.join(low, F.col("key").bitwiseAND(256 ** (length - 1) - 1) == F.col("low")).select("key", (F.col("own") + F.col("left") * F.col("low_p")).alias("p"))
        shorter = stored(scored, "byte-chances") if length < order else scored
    return shorter


def score_perplexity(docs: DataFrame, learns: Column, columns: list[str], order: int = 5) -> DataFrame:
    """The given columns, n_bytes and perplexity (per byte, the end included) of every text.

    learns says which rows the model learns from, with their whole texts.  A null text is empty.
    """
    blocks = in_blocks(docs, [*columns, "text", F.coalesce(learns, F.lit(False)).alias("learns")])
    found = blocks.select("text", "learns", "block").groupBy("block").applyInArrow(_runs(order), "block int, key long, n long")
    # Each run is kept once, with the list of its blocks, which takes much less room than a row per block.
    runs = stored(found.groupBy("key").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")), "byte-runs")
    entries = runs.select("key", "blocks").join(kneser_ney(runs, order), "key").select(F.explode("blocks").alias("block"), "key", "p")

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        keys, bits = known.column("key").to_numpy(), np.log2(known.column("p").to_numpy())
        out = []
        for batch in parts(table.to_batches()):
            grams = ByteGrams(utf8(batch), order)
            n = np.diff(grams.begins)
            values = [n - 1, 2.0 ** (-sums(looked_up(keys, bits, grams.keys), grams.begins) / n)]
            out.append(pa.Table.from_arrays([pa.chunked_array([batch.column(c)]) for c in columns] + [pa.chunked_array([v]) for v in values], [*columns, "n_bytes", "perplexity"]))
        return pa.concat_tables(out) if out else None

    kept = ", ".join(f"`{c}` {type_of(blocks, c)}" for c in columns)
    return blocks.groupBy("block").cogroup(entries.groupBy("block")).applyInArrow(score, f"{kept}, n_bytes long, perplexity double")


def judge_quality(docs: DataFrame, trusted: DataFrame, held_back: float = 0.3, quantile: float = 0.99, order: int = 5) -> DataFrame:
    """One row per document: doc_id, lang, n_bytes, perplexity, threshold and kept.

    trusted holds the ids (doc_id) of good documents.  The model learns from the whole texts of all of them
    but a share, held_back, chosen by a hash of the id.  The threshold of a language is the given quantile
    over its documents in that share, or over those of all languages where it has none; without any,
    everything but empty text is kept.  Null and empty texts are not kept.  A null language is one
    of its own.  Repeated rows each get their row; an empty table gives none.
    """
    apart = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < int(held_back * 1_000_000)
    ids = stored(trusted.where("doc_id is not null").select(F.col("doc_id").alias("_id"), apart.alias("_apart")).distinct(), "trusted")
    # Up to this many ids take some 100 MB; beyond, the texts are shuffled to meet them.
    few = ids.count() <= _MOST_BROADCAST_IDS
    marked = docs.select("doc_id", "lang", "text").join(F.broadcast(ids) if few else ids, F.col("doc_id") == F.col("_id"), "left")
    scores = stored(score_perplexity(marked, ~F.col("_apart"), ["doc_id", "lang", "_apart"], order), "perplexity")
    others = scores.where("_apart and n_bytes > 0")
    level = F.percentile_approx("perplexity", quantile, 10_000)
    limits = others.groupBy(F.col("lang").alias("_lang")).agg(level.alias("own"))
    joined = scores.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").crossJoin(F.broadcast(others.agg(level.alias("overall"))))
    threshold = F.coalesce("own", "overall")
    return joined.select("doc_id", "lang", "n_bytes", "perplexity", threshold.alias("threshold"), ((F.col("n_bytes") > 0) & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))).alias("kept"))
