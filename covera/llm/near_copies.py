"""Near copies: groups of documents linked by the Jaccard similarity of their word shingles.

Documents with the same shingles are one class from the start.  Min-hash keys bring the classes
together that may be similar: two sets of similarity 0.8 miss each other in all 40 keys with a
chance of about one in ten million.  All classes that share a key are held against each other
by the minima they have in common, unless they are in one family already.  Families are what
that joins; a family's texts meet in one task, or block by block in several if it is large.

There a signature tree compares them exactly.  A leaf holds a few documents of similar size; each
node has the OR of its documents' shingle bitmaps and the range of their sizes.  Two nodes are
followed down together only while their bitmaps share enough bits for a link, and only while
they hold documents that are not connected yet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from xxhash import xxh3_64_intdigest

from covera.llm.common import parts, run_hashes, stored, type_of, utf8, word_hashes
from covera.llm.components import connected_components

_BANDS, _ROWS, _BITS, _LEAF, _BLOCK = 40, 5, 2048, 16, 1500
# Two sets of similarity 0.8 have fewer than this many of their 200 minima in common with a chance of about one in ten million.
_ALIKE = 128
_FILTER = 2**24
_RNG = np.random.default_rng(5)
_FACTORS = _RNG.integers(0, 2**31, (_BANDS * _ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _RNG.integers(0, 2**32, (_BANDS * _ROWS, 1), np.uint32)
_WEIGHTS = _RNG.integers(0, 2**63, (_BANDS, _ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes], k: int) -> list[np.ndarray]:
    """The sorted distinct k-word shingles of each text; a shorter text is one shingle."""
    hashes, begins = word_hashes([t.lower() for t in texts])
    runs = run_hashes(hashes, k)
    return [np.unique(runs[a : b - k + 1]) if b - a >= k else run_hashes(hashes[a:b], int(b - a))[:1] if b > a else hashes[:0] for a, b in zip(begins[:-1], begins[1:])]


def _minima(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    pieces = [((short[i : i + 4096] ^ _MASKS) * _FACTORS).min(axis=1) for i in range(0, len(short), 4096)]
    return np.minimum.reduce(pieces)


def _signatures(k: int):
    def sign(batches):
        for batch in parts(batches):
            rows = []
            for shingles in shingle_sets(utf8(batch), k):
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                least = _minima(shingles)
                keys = (least.reshape(_BANDS, _ROWS) * _WEIGHTS).sum(axis=1, dtype=np.uint64)
                keys ^= keys >> np.uint64(29)
                rows.append((len(shingles), np.uint64(xxh3_64_intdigest(shingles.tobytes())).astype(np.int64), (keys + np.arange(_BANDS, dtype=np.uint64)).view(np.int64), (least & 255).astype(np.uint8).tobytes()))
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c, t) for c, t in zip(zip(*rows), types)]], ["id", "n", "digest", "keys", "sketch"])

    return sign


class SignatureTree:
    """A binary tree over shingle sets, sorted by size; see the module's description."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        self.bits = np.zeros((len(sets), _BITS // 64), np.uint64)
        for row, s in zip(self.bits, sets):
            flags = np.zeros(_BITS, np.uint8)
            flags[(s & np.uint64(_BITS - 1)).astype(np.int64)] = 1
            row[:] = np.packbits(flags).view(np.uint64)
        self.spare = self.sizes - np.bitwise_count(self.bits).sum(axis=1)
        self.parent = np.arange(len(sets))
        self.nodes: dict[tuple[int, int], tuple] = {}

    def _node(self, low: int, high: int) -> tuple:
        """Bitmap, smallest and largest size, and most shingles that share a bit with others."""
        if (low, high) not in self.nodes:
            if high - low <= _LEAF:
                bits = np.bitwise_or.reduce(self.bits[low:high])
                self.nodes[low, high] = bits, self.sizes[low], self.sizes[high - 1], self.spare[low:high].max()
            else:
                a, b = self._node(low, (low + high) // 2), self._node((low + high) // 2, high)
                self.nodes[low, high] = a[0] | b[0], a[1], b[2], max(a[3], b[3])
        return self.nodes[low, high]

    def _root(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def _joined(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        first = self._root(a[0])
        return all(self._root(k) == first for low, high in (a, b) for k in range(low, high))

    def links(self) -> list[tuple[int, int]]:
        """Links that connect whatever any links connect; sets must come sorted by size."""
        found, stack = [], [((0, len(self.sets)),) * 2] if self.sets else []
        share = self.percent / (100 + self.percent)
        while stack:
            a, b = stack.pop()
            (bits, a_min, a_max, a_spare), (other, b_min, b_max, b_spare) = self._node(*a), self._node(*b)
            most = np.bitwise_count(bits & other).sum() + min(a_spare, b_spare)
            if 100 * a_max < self.percent * b_min or most < share * (a_min + b_min) - 1e-6 or self._joined(a, b):
                continue
            if a[1] - a[0] <= _LEAF and b[1] - b[0] <= _LEAF:
                found += self._compare(a, b)
                continue
            halves = [[(low, (low + high) // 2), ((low + high) // 2, high)] if high - low > _LEAF else [(low, high)] for low, high in (a, b)]
            stack += [(x, y) for x in halves[0] for y in halves[1] if x <= y]
        return found

    def _compare(self, a: tuple[int, int], b: tuple[int, int]) -> list[tuple[int, int]]:
        found = []
        for i in range(*a):
            for j in range(max(i + 1, b[0]), b[1]):
                if self._root(i) != self._root(j) and 100 * self.sizes[i] >= self.percent * self.sizes[j]:
                    both = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                    if 100 * both >= self.percent * (self.sizes[i] + self.sizes[j] - both):
                        self.parent[self._root(j)] = self._root(i)
                        found.append((i, j))
        return found


def _compare(k: int, percent: int):
    """Links inside every family of a bundle of families."""

    def links(table: pa.Table) -> pa.Table:
        family, ids = table.column("family").to_numpy(), table.column("id").to_numpy()
        sets = [s for batch in parts(table.to_batches()) for s in shingle_sets(utf8(batch), k)]
        order = np.lexsort((ids, [len(s) for s in sets], family))
        cuts = np.flatnonzero(np.concatenate([[True], family[order][1:] != family[order][:-1], [True]]))
        found = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            own = order[low:high]
            found += [(ids[own[i]], ids[own[j]]) for i, j in SignatureTree([sets[x] for x in own], percent).links()]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return links


@F.pandas_udf(BooleanType())
def _alike(sketches: pd.Series, others: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (sketches, others))
    return pd.Series((a == b).sum(axis=1) >= _ALIKE)


def _meet(table: pa.Table) -> pa.Table:
    """Links between the groups of alike classes that share a key."""
    key, group = table.column("key").to_numpy(), table.column("group").to_numpy()
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(key), -1)
    order = np.lexsort((group, key))
    cuts = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1], [True]]))
    found = set()
    for low, high in zip(cuts[:-1], cuts[1:]):
        own = order[low:high]
        names, joined = group[own], group[own].copy()
        for k in range(len(own) - 1):
            others = k + 1 + np.flatnonzero(joined[k + 1 :] != joined[k])
            near = others[(sketches[own[others]] == sketches[own[k]]).sum(axis=1) >= _ALIKE]
            if len(near):
                found.update((int(names[k]), int(name)) for name in names[near])
                joined[np.isin(joined, joined[near])] = joined[k]
    a, b = np.array(sorted(found), np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _dealt(members: DataFrame, by: str, bundles: int) -> DataFrame:
    """Members of groups (column by, with its size) for every pair of blocks that has to meet."""
    placed = members.withColumn("blocks", F.ceil(F.col("size") / _BLOCK)).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    every = placed.select("*", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
    return every.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other"), "bundle": F.pmod(F.xxhash64(by), F.lit(bundles))}).drop("blocks", "own", "other", "size")


def _families(classes: DataFrame) -> DataFrame:
    """Classes that are alike and share a min-hash key, directly or through others: id and family.

    First every class meets the smallest id of each of its keys, which settles most keys.  Where
    a key still holds several groups, all its classes meet.
    """
    keys = classes.select("id", F.explode("keys").alias("key"))
    first = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("size")).where("first < last").drop("last")
    shared = stored(keys.join(first, "key"), "shared-keys")
    pairs = shared.where("first < id").select("first", "id").distinct()
    sketch = classes.select("id", "sketch")
    both = pairs.join(sketch, "id").join(sketch.select(F.col("id").alias("first"), F.col("sketch").alias("other")), "first")
    near = connected_components(both.where(_alike("sketch", "other")).select(F.col("id").alias("a"), F.col("first").alias("b")))
    grouped = shared.where("size > 2").join(near, "id", "left").select("id", "key", "size", F.coalesce("component", "id").alias("group"))
    unsettled = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    members = stored(grouped.join(unsettled, "key"), "unsettled-keys")
    meeting = _dealt(members, "key", max(1, members.count() // _BLOCK)).join(sketch, "id")
    more = meeting.groupBy("bundle", "i", "j").applyInArrow(_meet, "a long, b long")
    return connected_components(near.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more)).withColumnRenamed("component", "family")


def maybe_among(source: DataFrame, members: DataFrame) -> DataFrame:
    """The rows whose id is in members, and few others: a Bloom filter of 2 MB, whatever the size.

    It spares most texts the shuffle of the exact join that follows.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(_FILTER))
    words = members.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    marked = source.withColumn("_bit", bit)
    hit = (F.expr("_bit div 64") == F.col("word")) & (F.expr("shiftright(bits, cast(_bit % 64 as int)) & 1") == 1)
    return marked.join(F.broadcast(words), hit, "left_semi").drop("_bit")


def near_copy_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, n_shingles and component_id.

    Two documents are linked when percent / 100 of all their distinct word shingles are common
    to both; A-Z count as a-z, and a text with fewer words than a shingle is one shingle.
    component_id is the smallest id that links lead to, the document's own included.  A text
    without words (or a null) has no shingles and no links.  Rows that share an id count as one
    document; a null id is never linked and has a null component.  Ids must be whole numbers.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    signed = stored(source.mapInArrow(_signatures(shingle), "id long, n long, digest long, keys array<long>, sketch binary"), "signatures")
    able = signed.where("n > 0 and id is not null")
    classes = stored(able.groupBy("digest", "n").agg(F.min("id").alias("id"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch")), "classes")
    families = stored(_families(classes), "families")
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    bundles = max(1, families.count() // _BLOCK)
    place = _dealt(families.join(sizes, "family"), "family", bundles)
    together = maybe_among(source, families).join(place, "id")
    links = together.groupBy("bundle", "i", "j").applyInArrow(_compare(shingle, percent), "a long, b long")
    same = able.join(classes.select("digest", "n", F.col("id").alias("b")), ["digest", "n"]).select(F.col("id").alias("a"), "b")
    found = connected_components(links.unionByName(same.where("a != b")))
    return signed.join(found, "id", "left").select(F.col("id").cast(type_of(docs, id_column)).alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
