"""Near duplicates by an inverted index of min-hash signatures.

A signature has 64 coordinates; two texts agree in each with the chance of their similarity.
Documents are posted under their coordinate-value pairs, and pairs that collide often enough are
held against each other word by word.

Two signatures that share 34 values must share one of the 31 rarest of each.  So only those are
posted (a prefix filter), which leaves out the long lists of common values; what else a pair
shares is counted on the signatures themselves, without merging the skipped lists.  Texts of
similarity 0.8 have fewer than 34 common values with a chance of about 3 in ten million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from covera.llm.common import parts, stored, type_of, utf8
from covera.llm.components import connected_components
from covera.llm.near_copies import maybe_among, shingle_sets

_SLOTS, _MATCHES, _BITS = 64, 34, 2048
_RNG = np.random.default_rng(12)
_FACTORS = _RNG.integers(0, 2**31, (_SLOTS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _RNG.integers(0, 2**32, (_SLOTS, 1), np.uint32)


def _signed(k: int):
    """Number of shingles, digest of the set, and the least value of every hash function."""

    def sign(batches):
        for batch in parts(batches):
            rows = []
            for shingles in shingle_sets(utf8(batch), k):
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                least = [((short[i : i + 4096] ^ _MASKS) * _FACTORS).min(axis=1) for i in range(0, len(short), 4096)]
                rows.append((len(shingles), xxh3_128_digest(shingles.tobytes()), np.minimum.reduce(least).view(np.int32) if least else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n", "digest", "slots"])

    return sign


def _postings(classes: DataFrame) -> DataFrame:
    """id and key of the rarest values of every signature, as far as others have them too."""
    keys = classes.select("id", F.posexplode("slots").alias("slot", "value")).select("id", F.xxhash64("slot", "value").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    listed = keys.join(shared, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("size", "key"))).alias("found"))
    # Values that no other signature has are the rarest of all: they take up places of the prefix.
    room = F.size("found") - F.lit(_MATCHES - 1)
    return listed.where(room > 0).select("id", F.explode(F.slice("found", F.lit(1), room)).alias("post")).select("id", "post.key")


def _dealt(members: DataFrame, by: str, block: int) -> DataFrame:
    """Members of groups, once for every pair of blocks of the group that has to meet.

    Columns of members: id, the group (by) and `total`, its weight; a group has total / block blocks.
    """
    placed = members.withColumn("blocks", F.ceil(F.col("total") / block)).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    every = placed.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    return every.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("blocks", "own", "other", "total")


def _runs(groups: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(groups, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(groups[order])) + 1) if len(order) else []


def _colliding(table: pa.Table) -> pa.Table:
    """Links members of a list that share enough values, unless other links connect them already."""
    ids, group = table.column("id").to_numpy(), table.column("group").to_numpy().copy()
    slots = table.column("slots").combine_chunks().flatten().to_numpy().reshape(len(ids), _SLOTS)
    found = []
    for own in _runs(table.column("key").to_numpy()):
        for at, k in enumerate(own[:-1].tolist()):
            others = own[at + 1 :][group[own[at + 1 :]] != group[k]]
            near = others[(slots[others] == slots[k]).sum(axis=1) >= _MATCHES]
            for other in near.tolist():
                if group[other] != group[k]:
                    found.append((ids[k], ids[other]))
                    group[group == group[other]] = group[k]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _families(classes: DataFrame, block: int) -> DataFrame:
    """Signatures that collide often enough, directly or through others: id and family."""
    posted = stored(_postings(classes), "postings")
    lists = posted.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("total")).where("total > 1")
    shared = stored(posted.join(lists, "key"), "shared-postings")
    slots = classes.select("id", "slots")
    # Most lists are settled once everyone in them has met the first one.
    pairs = shared.where("first < id").select("first", "id").distinct().join(slots, "id").join(slots.select(F.col("id").alias("first"), F.col("slots").alias("others")), "first")
    matches = F.size(F.filter(F.zip_with("slots", "others", lambda x, y: x == y), lambda same: same))
    near = connected_components(pairs.where(matches >= _MATCHES).select(F.col("id").alias("a"), F.col("first").alias("b")))
    grouped = shared.join(near, "id", "left").select("id", "key", "total", F.coalesce("component", "id").alias("group"))
    open_lists = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    meeting = _dealt(grouped.join(open_lists, "key"), "key", block).join(slots, "id")
    bundles = F.pmod(F.xxhash64("key"), F.lit(shared.count() // 20_000 + 1))
    more = meeting.withColumn("bundle", bundles).groupBy("bundle", "i", "j").applyInArrow(_colliding, "a long, b long")
    return connected_components(near.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more)).withColumnRenamed("component", "family")


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of which `percent` of all elements are common, as many as connect them.

    Bitmaps of the elements bound what two sets can share; only pairs within the bound are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order], np.int64)
    bits = np.zeros((len(sets), _BITS // 8), np.uint8)
    for row, k in zip(bits, order):
        flags = np.zeros(_BITS, np.uint8)
        flags[(sets[k] % np.uint64(_BITS)).astype(np.int64)] = 1
        row[:] = np.packbits(flags)
    bits = bits.view(np.uint64)
    spare = sizes - np.bitwise_count(bits).sum(axis=1)
    group, found = np.arange(len(sets)), []
    for a in range(len(sets)):
        others = np.arange(a + 1, np.searchsorted(sizes, sizes[a] * 100 // percent, "right"))
        others = others[group[others] != group[a]]
        most = np.bitwise_count(bits[others] & bits[a]).sum(axis=1) + np.minimum(spare[others], spare[a])
        for b in others[(100 + percent) * most >= percent * (sizes[others] + sizes[a])].tolist():
            if group[a] != group[b]:
                both = len(np.intersect1d(sets[order[a]], sets[order[b]], assume_unique=True))
                if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                    found.append((int(order[a]), int(order[b])))
                    group[group == group[b]] = group[a]
    return found


def _confirmed(k: int, percent: int):
    """Links of the families of a bundle, from their whole texts."""

    def confirm(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = [s for batch in parts(table.to_batches()) for s in shingle_sets(utf8(batch), k)]
        found = [(ids[own[a]], ids[own[b]]) for own in _runs(table.column("family").to_numpy()) for a, b in similar_sets([sets[x] for x in own], percent)]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return confirm


def near_duplicates(docs: DataFrame, shingle: int = 2, percent: int = 80, id_column: str = "doc_id", block: int = 4_000) -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Documents are linked if `percent` of all their distinct word shingles are common to both; A-Z
    count as a-z, and a text with fewer words than a shingle is one shingle.  component_id is the
    smallest id that links lead to, and kept is true for the document that has it.

    A null text, or one without words, has no shingles and no links.  Rows that share an id count as
    one document.  A null id is never linked: its component is null and it is kept.  An empty table
    gives no rows.  Families of more than `block` texts are compared in several tasks, each text
    once for every `block` members.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    signed = stored(source.mapInArrow(_signed(shingle), "id long, n long, digest binary, slots array<int>"), "signatures")
    able = signed.where("n > 0 and id is not null")
    classes = stored(able.groupBy("digest", "n").agg(F.min("id").alias("id"), F.first("slots").alias("slots")), "classes")
    families = stored(_families(classes, 5 * block), "families")
    sizes = families.groupBy("family").agg(F.count("*").alias("total"))
    place = _dealt(families.join(sizes, "family"), "family", block).withColumn("bundle", F.pmod(F.xxhash64("family"), F.lit(families.count() // 1_000 + 1)))
    links = maybe_among(source, families).join(place, "id").groupBy("bundle", "i", "j").applyInArrow(_confirmed(shingle, percent), "a long, b long")
    same = able.join(classes.select("digest", "n", F.col("id").alias("b")), ["digest", "n"]).select(F.col("id").alias("a"), "b").where("a != b")
    found = connected_components(links.unionByName(same))
    component = F.coalesce("component", "id")
    own = F.col("id").cast(type_of(docs, id_column)).alias(id_column)
    return signed.join(found, "id", "left").select(own, F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
