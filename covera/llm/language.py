"""Language identification by cross-parsing.

For every language a suffix automaton holds the words of a labelled sample.  A text is cut,
word by word, into the longest phrases that the automaton knows; the language that needs the
fewest phrases per character wins (a cross-entropy estimate that needs no probabilities).
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covera.llm.common import parts, type_of

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_FIELD = 40
_workers: dict[str, "Parser"] = {}


class SuffixAutomaton:
    """Recognises every substring of a text; state 0 is the empty string."""

    def __init__(self, text: str):
        self.moves: list[dict[str, int]] = [{}]
        links, lengths, last = [-1], [0], 0
        for char in text:
            new = len(self.moves)
            self.moves.append({})
            lengths.append(lengths[last] + 1)
            links.append(0)
            at = last
            while at >= 0 and char not in self.moves[at]:
                self.moves[at][char] = new
                at = links[at]
            if at >= 0:
                to = self.moves[at][char]
                if lengths[to] > lengths[at] + 1:
                    copy = len(self.moves)
                    self.moves.append(dict(self.moves[to]))
                    lengths.append(lengths[at] + 1)
                    links.append(links[to])
                    while at >= 0 and self.moves[at].get(char) == to:
                        self.moves[at][char] = copy
                        at = links[at]
                    links[to] = to = copy
                links[new] = to
            last = new

    def phrases(self, text: str) -> int:
        """Number of longest-match phrases that make up text; an unknown character is a phrase."""
        moves, start, state, count = self.moves, self.moves[0], 0, 0
        for char in text:
            step = moves[state].get(char)
            if step is None:
                count += state > 0
                step = start.get(char, 0)
                count += step == 0
            state = step
        return count + (state > 0)


class Parser:
    """Phrase counts of words for several languages at once, packed into one integer."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        automata = [SuffixAutomaton(samples[x]) for x in self.languages]

        def cost(word: str) -> int:
            padded = f" {word} "
            return sum(a.phrases(padded) << _FIELD * k for k, a in enumerate(automata))

        self._cost, self._cached = cost, lru_cache(200_000)(cost)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, confidence (the lead over the second best) and phrases per character."""
        words = _LETTERS.findall((text or "").lower())
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, 1.0
        packed = sum(self._cached(w) if len(w) < 40 else self._cost(w) for w in words)
        counts = [packed >> _FIELD * k & (1 << _FIELD) - 1 for k in range(len(self.languages))]
        best = min(counts)
        # A single language is compared with two phrases per character, more than any text needs.
        second = sorted(counts)[1] if len(counts) > 1 else max(best, 2 * sum(map(len, words)) + 2)
        return self.languages[counts.index(best)], 1 - best / second, best / (sum(map(len, words)) + len(words))


def worker_parser(key: str, samples: dict[str, str]) -> Parser:
    """The automata, built once in each Python worker."""
    if key not in _workers:
        _workers.clear()
        _workers[key] = Parser(samples)
    return _workers[key]


def learn(labelled: DataFrame, texts_per_language: int = 300, sample_chars: int = 60_000) -> dict[str, str]:
    """Distinct words of a sample of whole texts per language, from rows with `text` and `lang`.

    The sample is bounded: at most texts_per_language distinct texts with sample_chars characters in all,
    and at least one text.  Texts are taken in the order of their hash, those longer than a tenth
    of sample_chars last, so reruns agree.  Rows with a null in either column are left out.
    """
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    order = F.xxhash64("text", F.lit(7))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(order).alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 4 * texts_per_language / n))])
    few = rows.where(F.pmod(order, F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()
    turn = Window.partitionBy("lang").orderBy(F.length("text") > sample_chars // 10, order)
    ranked = few.withColumn("rank", F.row_number().over(turn)).withColumn("chars", F.sum(F.length("text")).over(turn))
    sample = ranked.where((F.col("rank") == 1) | (F.col("rank") <= texts_per_language) & (F.col("chars") <= sample_chars))
    words: dict[str, dict[str, None]] = {lang: {} for lang in sizes}
    for row in sorted(sample.select("lang", "rank", "text").collect(), key=lambda r: (r["lang"], r["rank"])):
        words[row["lang"]].update(dict.fromkeys(_LETTERS.findall(row["text"].lower())))
    return {lang: f" {' '.join(found)} " for lang, found in words.items() if found}


def detect_languages(docs: DataFrame, samples: dict[str, str], id_column: str = "doc_id", carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: id, carried columns, lang_pred, score and phrases_per_char.

    lang_pred is a language of the samples, or `und` for a null text or one without a letter
    (score 0).  Equal counts go to the language that comes first by name, with score 0.
    Repeated rows each get their row; an empty table gives none.
    """
    carry = carry or {}
    source = docs.select(id_column, "text", *[c.alias(k) for k, c in carry.items()])
    key = str(hash(tuple(sorted(samples.items()))))
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    names = [id_column, *carry]

    def predict(batches):
        parser = worker_parser(key, shared.value)
        for batch in parts(batches):
            found = [parser.predict(t) for t in batch.column("text").to_pylist()]
            columns = [batch.column(n) for n in names] + [pa.array(x, t) for x, t in zip(zip(*found), (pa.string(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score", "phrases_per_char"])

    kept = ", ".join(f"`{n}` {type_of(source, n)}" for n in names)
    return source.mapInArrow(predict, f"{kept}, lang_pred string, score double, phrases_per_char double")


def keep_known_languages(docs: DataFrame, samples: dict[str, str], max_phrases_per_char: float = 0.7) -> DataFrame:
    """Documents written in one of the sampled languages, with all their columns.

    Texts without a letter go, and so do texts of which hardly two characters in a row occur
    in any sample (another script, random strings).  Without any sample all documents stay.
    """
    if not samples:
        return docs
    key = str(hash(tuple(sorted(samples.items()))))
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    @F.pandas_udf("boolean")
    def known(texts: "pd.Series") -> "pd.Series":
        parser = worker_parser(key, shared.value)
        found = (parser.predict(t) for t in texts)
        return pd.Series([lang != UNKNOWN and phrases <= max_phrases_per_char for lang, _, phrases in found], dtype=bool)

    return docs.where(known("text"))
