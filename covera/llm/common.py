"""Words, rolling hashes and Arrow helpers shared by the text operators.

A word is a run of characters other than ASCII white space.  Hashes have 64 bits: two
different words or word sequences are taken for equal with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from covera.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to a fresh shared folder and read it back: computed once, safe from lost executors."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def remainder(column: str, modulus: int) -> Column:
    """A reproducible fold number of a row: CRC-32 of the column as text, modulo modulus."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % modulus, F.lit(0))


def parts(batches: Iterable[pa.RecordBatch], size: int = 3_000_000, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about `size` bytes of text each; one longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = done = 0
        while start < len(ends):
            end = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, end - start)
            start, done = end, ends[end - 1]


def utf8(batch: pa.RecordBatch | pa.Table, column: str = "text") -> list[bytes]:
    """The texts as UTF-8, nulls as empty ones."""
    return pc.fill_null(batch.column(column), "").cast(pa.binary()).to_pylist()


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin, with the total at the end."""
    words = [t.split() for t in texts]
    begins = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)]).astype(np.int64)
    return np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, int(begins[-1])), begins


def run_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of k consecutive values, by doubling the length."""
    if len(values) < k:
        return values[:0]
    out, have, block, size, power = None, 0, values, 1, _ODD
    with np.errstate(over="ignore"):
        while True:
            if k & size:
                tail = block[have:]
                out = tail if out is None else out[: len(tail)] * power + tail
                have += size
            if have == k:
                break
            block = block[:-size] * power + block[size:]
            power, size = power * power, size * 2
        out = (out ^ (out >> np.uint64(31))) * _ODD
    return out ^ (out >> np.uint64(32))


def whole_runs(begins: np.ndarray, k: int) -> np.ndarray:
    """Positions at which a run of k words lies within one text."""
    counts = np.maximum(np.diff(begins) - k + 1, 0)
    skipped = np.repeat(begins[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return np.arange(int(counts.sum())) + skipped


def sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The sum of each text's values; texts without values give 0."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values, dtype=None if values.dtype.kind == "f" else np.int64)])
    return total[begins[1:]] - total[begins[:-1]]


def in_blocks(docs: DataFrame, columns: list[str | Column], size: int = 48_000_000) -> DataFrame:
    """The given columns and `block`: documents dealt into blocks of about `size` bytes of text.

    A block is what one task holds at a time.  Copies of a text fall into different blocks
    unless their ids agree too.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.select(*columns, F.pmod(F.xxhash64("doc_id", "text"), F.lit(-(-total // size) or 1)).cast("int").alias("block"))


def distinct_sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of the values of each."""
    codes, found = pd.factorize(keys)
    return found, np.bincount(codes, values, len(found)).astype(np.int64)


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float = 0) -> np.ndarray:
    """The value of every wanted key, or default."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    at = pd.Index(keys).get_indexer(wanted)
    return np.where(at >= 0, values[at], default)


class ByteGrams:
    """The runs of `order` bytes that end at each byte of the texts, and at each text's end.

    Texts are set apart by `order - 1` bytes 0xFF, which UTF-8 never uses; the first of them
    is the end mark.  A run is one integer with its last byte lowest.
    """

    def __init__(self, texts: list[bytes], order: int):
        gap = b"\xff" * (order - 1)
        data = np.frombuffer(gap + gap.join([*texts, b""]), np.uint8).astype(np.int64)
        keys = np.zeros(len(data) - order + 1, np.int64)
        for back in range(order):
            keys |= data[order - 1 - back : len(data) - back] << 8 * back
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        ends = np.cumsum(sizes + order - 2) - (order - 2)
        asked = np.ones(len(keys), bool)
        for after in range(order - 2):
            inside = ends + after
            asked[inside[inside < len(keys)]] = False
        self.keys = keys[asked]
        self.begins = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
