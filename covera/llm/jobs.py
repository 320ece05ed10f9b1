"""Jobs over the stored `documents`, `benchmark` and `labels` tables: f(spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.llm import alignment, collisions, context_tree, decontamination, language, licenses, mixing, near_copies, passages, perplexity, phrases, repetition, tokens
from covera.llm.common import remainder


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the labels is held out for measuring."""
    docs = _documents(spark, base_dir)
    held_out = remainder("doc_id", 3) == 1
    samples = language.learn(docs.where(~held_out))
    return language.detect_languages(docs, samples, carry={"held_out": held_out})


def count_tokens(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Unigram token counts of every document, by a ranked byte-piece vocabulary file."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return tokens.count_tokens(_documents(spark, base_dir), tokens.read_vocabulary(path))


def _tokenizer(name: str, path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def align_tokenizers(spark: SparkSession, base_dir: str, pairs: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model line up in every document."""
    files = _tokenizer("byte_bpe_50k.json", pairs), _tokenizer("piece_bpe_32k.model", pieces)
    return alignment.align_tokenizers(_documents(spark, base_dir), *files)


def mine_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return phrases.collocations(_documents(spark, base_dir))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1, ... takes."""
    return mixing.mix_sources(_documents(spark, base_dir))


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan_licenses(_documents(spark, base_dir))


def check_repetition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition figures and a keep-or-drop verdict for every document."""
    return repetition.repetition_rules(_documents(spark, base_dir))


def score_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from learning."""
    held_out = remainder("doc_id", 7) == 2
    return context_tree.score_texts(_documents(spark, base_dir), ~held_out, carry={"held_out": held_out})


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and a verdict."""
    trusted = spark.read.parquet(f"{base_dir}/labels.parquet").where("quality = 1")
    return perplexity.judge_quality(_documents(spark, base_dir), trusted)


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return passages.remove_repeats(_documents(spark, base_dir)).drop("kept_text")


def group_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copy_groups(_documents(spark, base_dir))


def drop_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with nearly the same word pairs, and the one to keep of each."""
    return collisions.near_duplicates(_documents(spark, base_dir))


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that stand, nearly word for word, in a document."""
    return decontamination.find_leaks(_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
