"""Removal of passages that an earlier document already has, with repeated-phrase automata.

A passage counts as repeated when `window` words in a row also start in a document with a
smaller id.  Three passes over the documents find them:

1. Of each window, the phrase of eight words with the smallest code is noted.  A passage that
   two documents share has the same phrases in both, so phrases found in one document only
   can be forgotten.
2. The phrases that recur are compiled into one Aho-Corasick automaton per block of documents
   and all texts of the block run through it.  Only windows around an occurrence are compared
   further, and the smallest id of each confirmed window is kept.
3. Words inside a window with a smaller first document are removed.

Every step sends at most one row per phrase or window and block, however many copies exist.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covera.llm.common import in_blocks, looked_up, parts, run_hashes, type_of, utf8, whole_runs, word_hashes

_PHRASE = 8
_LAST = np.iinfo(np.int64).max
_GAPS = re.compile(rb"([\x20\x09-\x0D]+)")


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("_id").fill_null(_LAST).to_numpy(zero_copy_only=False)


def _least_in(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` values in a row."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _codes(hashes: np.ndarray) -> np.ndarray:
    """Phrases as eight word codes of 16 bits each, in two integers, and their order."""
    short = hashes & np.uint64(0xFFFF)
    n = max(len(short) - _PHRASE + 1, 0)
    halves = [sum((short[k + j : k + j + n] << np.uint64(16 * j) for j in range(4)), np.zeros(n, np.uint64)) for k in (0, 4)]
    return np.stack([h.view(np.int64) for h in halves], axis=1)


def _spelled(codes: np.ndarray) -> str:
    """Two letters for each 16-bit word code, of 256 each: small nodes keep an automaton fast.

    First and second letters differ, so phrases are only found where a word begins.
    """
    return np.stack([codes >> 8, (codes & 255) + 256], axis=-1).astype("<u2").tobytes().decode("utf-16-le")


def _phrases(window: int):
    """For each document, the phrase with the smallest hash of every window."""

    def find(batches):
        for batch in parts(batches):
            hashes, begins = word_hashes(utf8(batch))
            if len(hashes) < window:
                continue
            order = run_hashes(hashes, _PHRASE)
            starts = whole_runs(begins, window)
            least = _least_in(order, window - _PHRASE + 1)[starts]
            text = np.repeat(np.arange(len(begins) - 1), np.maximum(np.diff(begins) - window + 1, 0))
            new = np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])])[: len(least)]
            # The phrase lies inside the first window that chose it; look for it there.
            at, text, least = starts[new].copy(), text[new], least[new]
            missing = order[at] != least
            while missing.any():
                at[missing] += 1
                missing = order[at] != least
            codes = _codes(hashes)[at]
            yield pa.RecordBatch.from_arrays([batch.column("block").take(pa.array(text)), pa.array(codes[:, 0]), pa.array(codes[:, 1]), pa.array(_ids(batch)[text])], ["block", "a", "b", "low"])

    return find


def _recurring(found: DataFrame, key: list[str]) -> DataFrame:
    """Keys that occur in two documents or more: block, key, largest id there, smallest and largest anywhere."""
    whole = Window.partitionBy(*key)
    spread = found.select("block", *key, "high", F.min("low").over(whole).alias("first"), F.max("high").over(whole).alias("last"))
    return spread.where("first < last")


def _windows(window: int):
    """Windows of the block around recurring phrases, with the smallest and largest id of each."""

    def find(table: pa.Table, phrases: pa.Table) -> pa.Table:
        keys, lows, highs = [], [], []
        if len(phrases) and len(table):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            spelled = _spelled(np.stack([phrases.column(c).to_numpy() for c in "ab"], axis=1).copy().view(np.uint16).ravel())
            for begin in range(0, len(spelled), 2 * _PHRASE):
                automaton.add_word(spelled[begin : begin + 2 * _PHRASE])
            automaton.make_automaton()
            for batch in parts(table.to_batches()):
                hashes, begins = word_hashes(utf8(batch))
                ends = np.fromiter((end for end, _ in automaton.iter(_spelled(hashes.astype(np.uint16)))), np.int64) // 2
                near = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(near, np.maximum(ends - window + 1, 0), 1)
                np.add.at(near, np.minimum(ends - _PHRASE + 2, len(hashes)), -1)
                starts = whole_runs(begins, window)
                chosen = np.cumsum(near)[starts] > 0
                keys.append(run_hashes(hashes, window)[starts[chosen]].view(np.int64))
                owner = np.repeat(_ids(batch), np.maximum(np.diff(begins) - window + 1, 0))[chosen]
                lows.append(owner)
        key, owner = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, lows))
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
        last = np.concatenate([first[1:], [len(key)]])[: len(first)] - 1
        block = table.column("block")[0].as_py() if len(table) else 0
        return pa.table({"block": np.full(len(first), block, np.int32), "key": key[first], "low": owner[first], "high": owner[last]})

    return find


def _remove(window: int, names: list[str]):
    """Cuts the repeated words out of each text of a block."""

    def cut(table: pa.Table, known: pa.Table) -> pa.Table | None:
        keys, firsts = known.column("key").to_numpy(), known.column("first").to_numpy()
        out = []
        for batch in parts(table.to_batches()):
            texts = utf8(batch)
            hashes, begins = word_hashes(texts)
            starts = whole_runs(begins, window)
            ids = np.repeat(_ids(batch), np.maximum(np.diff(begins) - window + 1, 0))
            again = starts[looked_up(keys, firsts, run_hashes(hashes, window)[starts].view(np.int64), _LAST) < ids] if len(keys) else starts[:0]
            marks = np.zeros(len(hashes) + 1, np.int64)
            marks[again] += 1
            np.add.at(marks, again + window, -1)
            gone = np.cumsum(marks)[:-1] > 0
            kept, digests, removed = [], [], []
            for text, low, high in zip(texts, begins[:-1], begins[1:]):
                drop = gone[low:high]
                n = int(drop.sum())
                words = text.split()
                digests.append(hashlib.sha256(b" ".join([w for w, d in zip(words, drop.tolist()) if not d] if n else words)).hexdigest())
                kept.append(_without(text, drop.tolist()) if n else text)
                removed.append(n)
            text = pa.array(kept, pa.binary()).cast(pa.string())
            figures = [text, pa.array(np.diff(begins)), pa.array(removed, pa.int64()), pa.array(digests)]
            out.append(pa.Table.from_arrays([batch.column(n) for n in names] + figures, [*names, "kept_text", "n_words", "n_removed", "kept_sha256"]))
        return pa.concat_tables(out) if out else None

    return cut


def _without(text: bytes, drop: list[bool]) -> bytes:
    """The text without the marked words; each leaves with the white space before it."""
    pieces = _GAPS.split(text)
    skip = 0 if pieces[0] else 1
    gap, words = [b""] * (1 - skip) + pieces[1::2], pieces[0::2][skip:]
    return b"".join(g + w for g, w, d in zip(gap, words, drop) if not d).lstrip()


def remove_repeats(docs: DataFrame, window: int = 50, carry: list[str] | None = None, id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, carried columns, kept_text, n_words, n_removed, kept_sha256.

    Every word goes that lies in a run of `window` words which also starts in a document with a
    smaller id; runs are judged on the input.  kept_sha256 is the SHA-256 of the kept words,
    joined by single spaces.  Texts without such runs stay as they are; a null text becomes
    empty.  Documents with the same id never count as earlier than each other; a null id counts
    as the largest.  An empty table gives no rows.
    """
    names = [id_column, *(carry or [])]
    blocks = in_blocks(docs.withColumnRenamed(id_column, "doc_id"), [F.col("doc_id").cast("long").alias("_id"), F.col("doc_id").alias(id_column), "text", *[F.col(c) for c in names[1:]]])
    phrases = blocks.select("block", "_id", "text").mapInArrow(_phrases(window), "block int, a long, b long, low long").groupBy("a", "b", "block").agg(F.min("low").alias("low"), F.max("low").alias("high"))
    # Both cogroups take the same columns of the documents, so that one shuffle of the texts serves both.
    windows = blocks.groupBy("block").cogroup(_recurring(phrases, ["a", "b"]).select("block", "a", "b").groupBy("block")).applyInArrow(_windows(window), "block int, key long, low long, high long")
    kept = ", ".join(f"`{c}` {type_of(docs, c)}" for c in names)
    schema = f"{kept}, kept_text string, n_words long, n_removed long, kept_sha256 string"
    repeated = _recurring(windows, ["key"]).where("first < high").select("block", "key", "first")
    return blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(_remove(window, names), schema)
