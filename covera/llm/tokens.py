"""Token counts of a unigram tokenizer over shared prefixes.

Texts are split into pre-tokens.  Distinct pre-tokens go into a trie, and the best score of
every prefix (the forward pass of the unigram model) is computed once, whatever number of
pre-tokens share it; the node of a whole pre-token then holds its number of tokens.
"""

from __future__ import annotations

import base64
import math

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from covera.llm.common import parts, type_of

PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Log-probabilities of byte pieces from a ranked vocabulary file (`base64 rank` lines).

    Ranked files hold no probabilities; by Zipf's law the piece of rank r gets 1 / (r + 1),
    scaled to sum to one.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    scale = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(r + 1) - scale for piece, r in ranks.items()}


class PrefixTrie:
    """Forward scores and token counts of all prefixes seen so far; each prefix is a node."""

    def __init__(self, pieces: dict[bytes, float], max_nodes: int = 400_000):
        self.pieces, self.max_nodes = pieces, max_nodes
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}
        self.nodes: dict[bytes, tuple[float, int]] = {b"": (0.0, 0)}

    def count(self, pre_token: str) -> int:
        found = self.counts.get(pre_token)
        if found is None:
            found = self.counts[pre_token] = self._insert(pre_token.encode())
        return found

    def _insert(self, word: bytes) -> int:
        nodes, pieces = self.nodes, self.pieces
        known = len(word)
        while word[:known] not in nodes:
            known -= 1
        for end in range(known + 1, len(word) + 1):
            score, tokens = nodes[word[: end - 1]]
            best = (score + pieces.get(word[end - 1 : end], self.unknown), -tokens - 1)
            for start in range(max(0, end - self.longest), end - 1):
                piece = pieces.get(word[start:end])
                if piece is not None:
                    score, tokens = nodes[word[:start]]
                    best = max(best, (score + piece, -tokens - 1))
            nodes[word[:end]] = (best[0], -best[1])
        return nodes[word][1]

    def trim(self) -> None:
        """Forget all nodes when there are too many; they are computed again when needed."""
        if len(self.nodes) + len(self.counts) > self.max_nodes:
            self.nodes, self.counts = {b"": (0.0, 0)}, {}


def count_tokens(docs: DataFrame, pieces: dict[bytes, float], id_column: str = "doc_id", max_run: int = 2_000) -> DataFrame:
    """One row per document: id, n_pretokens and n_tokens.

    A null or empty text has none of either.  Of equally likely segmentations the one with
    fewer tokens counts.  Pre-tokens longer than max_run characters (unbroken strings) are
    segmented in pieces of that length, which bounds the trie; at most one token per cut differs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    split = regex.compile(PRE_TOKEN)

    def count(batches):
        trie = PrefixTrie(shared.value)
        for batch in parts(batches):
            sizes, tokens = [], []
            for text in batch.column("text").to_pylist():
                found = split.findall(text or "")
                sizes.append(len(found))
                if found and len(max(found, key=len)) > max_run:
                    found = [w[i : i + max_run] for w in found for i in range(0, len(w), max_run)]
                tokens.append(sum(map(trie.count, found)))
                trie.trim()
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], [id_column, "n_pretokens", "n_tokens"])

    return docs.select(id_column, "text").mapInArrow(count, f"`{id_column}` {type_of(docs, id_column)}, n_pretokens long, n_tokens long")
