"""Phrases that recur: every n-gram is fingerprinted, only frequent ones are ever spelled out.

1. Documents are dealt into blocks.  Each block counts the Rabin-Karp fingerprints of its n-grams,
   which come from prefix polynomials over all word codes at once.
2. The counts are added up by fingerprint.  Each frequent one points to a block that has it.
3. That block finds the fingerprint again and reads the phrase from its text.

Different n-grams with the same fingerprint are told apart by a second one, from other word codes
and another polynomial; together they have 80 bits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from covera.llm.common import in_blocks, parts, stored, utf8

_BREAK = b"\xff"  # No UTF-8 text has this byte.
_LETTERS = bytes(0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def split_words(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with a break after each piece between punctuation marks.

    Only space and tab part words.
    """
    return text.translate(_LETTERS).replace(_BREAK, b" \xff ").split() + [_BREAK]


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Grams:
    """Fingerprints of all n-grams of a list of texts, by prefix polynomials modulo 2**64.

    The prefix value of position i is the sum of code[j] * base**j below i; the difference of two
    prefix values, scaled to a common power, is the fingerprint of the words between them.
    """

    def __init__(self, texts: list[bytes], languages: list[str]):
        words = [split_words(t) for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        self.words = list(chain.from_iterable(words))
        self.begins = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        flat = b"".join(map(xxh3_128_digest, self.words))
        self.codes = np.frombuffer(flat, np.uint64).reshape(-1, 2)
        ends = np.frombuffer(xxh3_128_digest(_BREAK), np.uint64)
        self.text = np.repeat(np.arange(len(texts)), sizes)
        places = np.arange(len(self.codes))
        breaks = np.flatnonzero((self.codes == ends).all(axis=1))
        self.room = breaks[np.searchsorted(breaks, places)] - places if len(places) else places
        own = np.frombuffer(b"".join(xxh3_128_digest(x.encode()) for x in languages), np.uint64).reshape(-1, 2)
        self.languages = own[self.text]
        with np.errstate(over="ignore"):
            self.powers = [_powers(len(places), base) for base in _BASES]
            self.inverse = [_powers(len(places), np.uint64(pow(int(base), -1, 2**64))) for base in _BASES]
            self.prefix = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes[:, k] * self.powers[k], dtype=np.uint64)]) for k in (0, 1)]

    def starts(self, n: int) -> np.ndarray:
        """Where n words follow one another without a break."""
        return np.flatnonzero(self.room >= n)

    def prints(self, n: int, at: np.ndarray, which: int = 0) -> np.ndarray:
        """Fingerprints of the n-grams at these positions, different for every language and n."""
        with np.errstate(over="ignore"):
            raw = (self.prefix[which][at + n] - self.prefix[which][at]) * self.inverse[which][at]
            mixed = (raw ^ (raw >> np.uint64(32)) ^ self.languages[at, which]) * (_BASES[which] + np.uint64(2 * n))
            return mixed ^ (mixed >> np.uint64(29))

    def checks(self, n: int, at: np.ndarray) -> np.ndarray:
        """A second, independent fingerprint of 16 bits."""
        return (self.prints(n, at, 1) >> np.uint64(48)).astype(np.uint32)


def _read(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, Grams]]:
    for batch in parts(table.to_batches(), 1_500_000):
        yield batch, Grams(utf8(batch), batch.column("lang").to_pylist())


def _packed(values: np.ndarray) -> bytes:
    """The values byte by byte: first all lowest bytes, at last all highest ones.

    High bytes of small numbers are zero, so shuffled data shrinks to what the numbers need.
    """
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(b, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel() for b in column.to_pylist()]


def _counted(most: int, shares: int):
    """Counts all n-grams of a block; one row per share of the fingerprints."""
    limits = (np.arange(1, shares, dtype=object) * 2**64 // shares).astype(np.uint64)

    def count(table: pa.Table) -> pa.Table:
        found = [(g.prints(n, at := g.starts(n)), g.checks(n, at)) for _, g in _read(table) for n in range(1, most + 1)]
        prints, checks = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(prints)
        prints, checks = prints[order], checks[order]
        new = np.flatnonzero(np.concatenate([[True], (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])])[: len(prints)])
        counts = np.diff(np.append(new, len(prints))).astype(np.uint32)
        prints, checks = prints[new], checks[new]
        cuts = [0, *np.searchsorted(prints, limits).tolist(), len(prints)]
        rows = [(k, _packed(np.diff(prints[a:b], prepend=np.uint64(0))), _packed(checks[a:b]), _packed(counts[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        block = table.column("block")[0].as_py()
        columns = zip(*rows) if rows else [[]] * 4
        return pa.table({"block": pa.array([block] * len(rows), pa.int32()), **{c: pa.array(x, t) for c, x, t in zip(("share", "prints", "checks", "counts"), columns, (pa.int32(), *[pa.binary()] * 3))}})

    return count


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end of the last one."""
    changed = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(keys[0])]]) if len(keys[0]) else np.zeros(1, np.int64)


def _frequent(least: int):
    """The fingerprints of a share with enough occurrences over all blocks, each with one block that has it."""

    def find(table: pa.Table) -> pa.Table:
        prints = [np.cumsum(x, dtype=np.uint64) for x in _unpacked(table.column("prints"), np.uint64)]
        blocks = np.repeat(table.column("block").to_numpy(), [len(x) for x in prints])
        rows = [np.concatenate(prints), *(np.concatenate(_unpacked(table.column(c), np.uint32)) for c in ("checks", "counts")), blocks]
        order = np.argsort(rows[0])
        begins = _runs(rows[0][order])
        enough = np.add.reduceat(rows[2][order].astype(np.int64), begins[:-1]) >= least
        # Only the few that are left are sorted by both fingerprints.
        prints, checks, counts, blocks = (x[order[np.repeat(enough, np.diff(begins))]] for x in rows)
        order = np.lexsort((blocks, checks, prints))
        begins = _runs(prints[order], checks[order])
        totals = np.add.reduceat(counts[order].astype(np.int64), begins[:-1]) if len(order) else np.zeros(0, np.int64)
        chosen = order[begins[:-1][totals >= least]]
        return pa.table({"block": blocks[chosen], "print": prints[chosen].view(np.int64), "check": checks[chosen].view(np.int32), "count": totals[totals >= least]})

    return find


def _spelled(most: int):
    """Reads the phrases of which a block has been asked for; also counts its words by language."""

    def spell(table: pa.Table, asked: pa.Table) -> pa.Table | None:
        if not len(table):
            return None
        prints, checks, counts = (asked.column(c).to_numpy() for c in ("print", "check", "count"))
        prints, checks = prints.view(np.uint64), checks.view(np.uint32)
        # Rows with the same fingerprint take turns, so that each turn's fingerprints are unique.
        turn = pd.Series(prints).groupby(prints).cumcount().to_numpy()
        turns = [(rows := np.flatnonzero(turn == t), pd.Index(prints[rows])) for t in range(turn.max(initial=-1) + 1)]
        missing, out, sizes = np.ones(len(prints), bool), [], Counter()
        for batch, grams in _read(table):
            languages = batch.column("lang").to_pylist()
            for lang, size in zip(languages, np.bincount(grams.text[grams.starts(1)], minlength=len(languages)).tolist()):
                sizes[lang] += size
            for n, (rows, wanted) in product(range(1, most + 1), turns):
                at = grams.starts(n)
                place = wanted.get_indexer(grams.prints(n, at))
                at, place = at[place >= 0], rows[place[place >= 0]]
                new = missing[place] & (grams.checks(n, at) == checks[place])
                place, first = np.unique(place[new], return_index=True)
                missing[place] = False
                for k, begin in zip(place.tolist(), at[new][first].tolist()):
                    out.append((languages[grams.text[begin]], n, b" ".join(grams.words[begin : begin + n]).decode(), int(counts[k])))
        out += [(lang, 0, "", size) for lang, size in sizes.items()]
        return pa.table({name: pa.array(c, t) for name, c, t in zip(("lang", "n", "phrase", "count"), zip(*out), (pa.string(), pa.int64(), pa.string(), pa.int64()))})

    return spell


def frequent_phrases(docs: DataFrame, least: int = 30, most: int = 4, lang_column: str = "lang") -> DataFrame:
    """Every phrase of 1 to `most` words with at least `least` occurrences in its language.

    Columns: lang, n (its words), phrase, count.  One more row per language, with n = 0, counts all
    its words.  Words are in lower case and parted by spaces and tabs; phrases do not reach over
    punctuation or line ends.  A null language is `und`; null and empty texts hold nothing.
    """
    source = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), "text", "doc_id")
    # Both passes take the same columns of the blocks, so that one shuffle of the texts serves them.
    blocks = in_blocks(source, ["lang", "text"], 6_000_000)
    shares = -(-(blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // 4_000_000)
    packed = blocks.groupBy("block").applyInArrow(_counted(most, shares), "block int, share int, prints binary, checks binary, counts binary")
    found = packed.groupBy("share").applyInArrow(_frequent(least), "block int, print long, check int, count long")
    spelled = blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_spelled(most), "lang string, n long, phrase string, count long")
    return spelled.groupBy("lang", "n", "phrase").agg(F.sum("count").alias("count"))


def collocations(docs: DataFrame, least: int = 30, most: int = 4, covered: int = 80, top: int = 2_000, lang_column: str = "lang") -> DataFrame:
    """The words of each language that keep company: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to `most` words that occurs a >= `least` times is cut in two where that scores
    lowest: 2,000,000 a / (l + r), rounded down, with l and r the occurrences of the two parts; the
    first of equal cuts counts.  A phrase is left out if a longer one holds it in `covered` percent
    of its occurrences or more.  The first `top` phrases of each language are returned, by score,
    then a (both largest first), then by the phrase's bytes; n counts all words of the language.
    Repeated documents count again.  Texts without frequent phrases, or no rows, give no rows.
    """
    found = stored(frequent_phrases(docs, least, most, lang_column), "phrases")
    counts = found.where("n > 0").select("lang", "phrase", "count")
    phrases = found.where("n > 1").select("lang", "n", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, n - 1)")))
    for part, words in (("l", "slice(words, 1, k)"), ("r", "slice(words, k + 1, n - k)")):
        known = counts.select("lang", F.col("phrase").alias(f"{part}_phrase"), F.col("count").alias(part))
        cuts = cuts.withColumn(f"{part}_phrase", F.expr(f"array_join({words}, ' ')")).join(known, ["lang", f"{part}_phrase"])
    exact = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.withColumn("score", exact).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("n > 2").withColumn("size", F.explode(F.expr("sequence(2, n - 1)"))).withColumn("k", F.explode(F.expr("sequence(1, n - size + 1)")))
    longer = inner.groupBy("lang", F.expr("array_join(slice(words, k, size), ' ')").alias("phrase")).agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered}"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = found.where("n = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
