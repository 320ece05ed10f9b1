"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

A byte-level BPE (tokens a) and a piece model (tokens b) read the same text.  Wherever tokens of
both end at the same byte, the two lists are cut; what lies between two cuts is a group.  Inside a
group every a token is linked to the b tokens whose bytes it overlaps.  How often two ids are
linked over all documents tells how well they translate into each other.

Links are counted per chunk of documents before they are shuffled, so a pair of ids sends one row
a chunk, however common it is.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covera.llm.common import parts, stored, type_of
from covera.llm.tokens import PRE_TOKEN

_STRETCH, _CHUNK = 50_000, 4_000_000


class BytePairs:
    """A byte-level BPE read from a `tokenizer.json` file: ids, and the bytes of every id.

    Special tokens are left out, so their names inside a text are plain text.  The order in which
    pairs merge must be the order of their ids, as in all vocabularies of this kind.
    """

    def __init__(self, definition: bytes):
        found = json.loads(definition)
        special = {t["content"] for t in found["added_tokens"]}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
        ranks = {bytes(map(letters.__getitem__, piece)): i for piece, i in found["model"]["vocab"].items() if piece not in special}
        self.encode = tiktoken.Encoding("pairs", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.pieces = {i: piece for piece, i in ranks.items()}


class Pieces:
    """A sentencepiece model; it puts a space before each text itself."""

    def __init__(self, model: bytes):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode = loaded.encode
        names = map(loaded.id_to_piece, range(loaded.get_piece_size()))
        self.pieces = {i: bytes([int(p[3:5], 16)]) if loaded.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)}


@lru_cache(maxsize=2)
def _loaded(pairs: bytes, pieces: bytes) -> tuple:
    a, b = BytePairs(pairs), Pieces(pieces)
    lengths = [np.array([len(x.pieces.get(i, b"")) for i in range(max(x.pieces) + 1)]) for x in (a, b)]
    return a, b, *lengths, *[list(map(str, range(len(x)))) for x in lengths]


def cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[int]]:
    """How many a and b tokens lie before each byte at which tokens of both end.

    Both lists must end at the same byte.  Ends are looked up a stretch at a time, which bounds the
    dictionaries; a stretch without a common end is made longer.
    """
    found_a, found_b = [0], [0]
    width = _STRETCH
    while (i := found_a[-1]) < len(ends_a):
        j, stop = found_b[-1], min(i + width, len(ends_a))
        most = int(np.searchsorted(ends_b, ends_a[stop - 1], "right"))
        at_a = dict(zip(ends_a[i:stop].tolist(), range(i + 1, stop + 1)))
        at_b = dict(zip(ends_b[j:most].tolist(), range(j + 1, most + 1)))
        common = sorted(at_a.keys() & at_b.keys())
        width = _STRETCH if common else 2 * width
        found_a += map(at_a.__getitem__, common)
        found_b += map(at_b.__getitem__, common)
    return found_a[1:], found_b[1:]


def align(a: list[int], b: list[int], ends_a: np.ndarray, ends_b: np.ndarray, names: tuple[list[str], list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The groups as text (`a1,a2|b1`), and the positions of linked a and b tokens.

    Within a group, the bytes between two neighbouring ends of any token belong to one a and one b
    token; these are linked.
    """
    name_a, name_b = names
    last_a, last_b = cuts(ends_a, ends_b)
    groups = [
        f"{name_a[a[i]]}|{name_b[b[j]]}" if k - i == 1 == m - j else f"{','.join([name_a[x] for x in a[i:k]])}|{','.join([name_b[x] for x in b[j:m]])}"
        for i, k, j, m in zip([0, *last_a], last_a, [0, *last_b], last_b)
    ]
    ends = np.union1d(ends_a, ends_b)
    return groups, np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


def _encoded(id_column: str, pairs, pieces, with_groups: bool):
    """Chunks of documents with their links, each followed by a row that counts its id pairs."""

    def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        a_side, b_side, size_a, size_b, *names = _loaded(pairs.value, pieces.value)
        for text in batch.column("text").to_pylist():
            spaced = f" {text}".encode() if text else b""
            a, b = (a_side.encode(f" {text}"), b_side.encode(text)) if text else ([], [])
            if b"".join(map(a_side.pieces.__getitem__, a)) != spaced or b"".join(map(b_side.pieces.__getitem__, b)) != spaced:
                a, b = [], []
            ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
            groups, left, right = align(a, b, np.cumsum(size_a[ids_a]), np.cumsum(size_b[ids_b]), names)
            spelled = ";".join(groups)
            yield len(a), len(b), len(groups), sha256(spelled.encode()).hexdigest() if a else "", spelled if with_groups else None, ids_a[left] << 32 | ids_b[right]

    def finish(chunk: int, ids: list[pa.Array], rows: list[tuple]) -> pa.RecordBatch:
        *figures, links = zip(*rows)
        codes, found = pd.factorize(np.concatenate(links))
        begins = np.concatenate([[0], np.cumsum([len(x) for x in links])]).astype(np.int32)
        nothing = [None]
        listed = pa.ListArray.from_arrays(pa.array(begins), pa.array(codes.astype(np.int32)))
        columns = [pa.concat_arrays([*ids, pa.nulls(1, ids[0].type)]), *[pa.array([*x, None], t) for x, t in zip(figures, (pa.int64(),) * 3 + (pa.string(),) * 2)], pa.concat_arrays([listed, pa.array(nothing, listed.type)])]
        counted = [pa.array([*[None] * len(rows), x], pa.list_(pa.int64())) for x in (found, np.bincount(codes, minlength=len(found)))]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(rows) + 1, chunk, np.int64)), *columns, *counted], [f"c{k}" for k in range(10)][: 1 + len(columns) + 2])

    def encode(batches):
        chunk, size, ids, rows = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in parts(batches):
            ids.append(batch.column(id_column))
            rows += rows_of(batch)
            size += batch.column("text").nbytes
            if size >= _CHUNK:
                yield finish(chunk, ids, rows)
                chunk, size, ids, rows = chunk + 1, 0, [], []
        if rows:
            yield finish(chunk, ids, rows)

    return encode


def _summed(names: list[str]):
    """Adds up what the links of each document of a chunk count over all documents."""

    def add(docs: pa.Table, totals: pa.Table) -> pa.Table:
        places = totals.column("place").to_numpy()
        total, best = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        total[places], best[places] = totals.column("total").to_numpy(), totals.column("best").to_numpy(zero_copy_only=False)
        links = docs.column("links").combine_chunks()
        begins = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())]).astype(np.int64)
        used = links.flatten().to_numpy()
        sums = [np.diff(np.concatenate([[0], np.cumsum(x[used])])[begins]) for x in (best, total)]
        return docs.select(names).append_column("n_links", pa.array(np.diff(begins))).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    return add


def align_tokenizers(docs: DataFrame, pairs: bytes, pieces: bytes, id_column: str = "doc_id", with_groups: bool = False) -> DataFrame:
    """One row per document: how the tokens of two tokenizers line up.

    pairs is the content of a byte-level BPE's `tokenizer.json`, pieces that of a sentencepiece
    model.  n_a and n_b count tokens, n_groups the groups and n_links the linked token pairs; a
    pair of ids counts as often as it is linked in all documents.  count_sum adds that up over the
    links, n_best counts the links to the a id that the b id is linked with most often (ties
    included).  groups_sha256 is the SHA-256 of the groups, written `a1,a2|b1;a3|b2,b3`; with_groups
    adds them as the column `groups`.

    A text that is null or empty, or that either tokenizer changes (so that its tokens do not spell
    the text after a space), has no tokens: zeros and an empty digest.  Repeated rows each count and
    each give a row; an empty table gives none.  Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    names = [id_column, "n_a", "n_b", "n_groups", "groups_sha256", *(["groups"] if with_groups else [])]
    kind = f"`{id_column}` {type_of(docs, id_column)}, n_a long, n_b long, n_groups long, groups_sha256 string"
    encode = _encoded(id_column, context.broadcast(pairs), context.broadcast(pieces), with_groups)
    schema = f"chunk long, {kind}, groups string, links array<int>, ids array<long>, counts array<long>"
    encoded = stored(docs.select(id_column, "text").mapInArrow(encode, schema), "aligned")
    linked = encoded.where("ids is not null").select("chunk", F.posexplode(F.arrays_zip("ids", "counts")).alias("place", "pair")).select("chunk", "place", F.col("pair.ids").alias("id_pair"), F.col("pair.counts").alias("count"))
    totals = stored(linked.groupBy("id_pair").agg(F.sum("count").alias("total")).withColumn("b", F.expr("id_pair & 4294967295")), "pair-counts")
    # One row per b id: no more than the piece model has.
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    judged = totals.join(F.broadcast(highest), "b").select("id_pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    places = linked.join(judged, "id_pair").select("chunk", "place", "total", "best")
    rows = encoded.where("ids is null").select(F.col("chunk").alias("own_chunk"), "links", *[F.col(f"`{n}`") for n in names])
    out = f"{kind}{', groups string' if with_groups else ''}, n_links long, n_best long, count_sum long"
    return rows.groupBy("own_chunk").cogroup(places.groupBy("chunk")).applyInArrow(_summed(names), out)
