"""The corpus pipeline: from raw documents to a mix of clean texts, ready for training.

Every stage takes (spark, docs, base_dir) and returns a DataFrame; its result is written as
Parquet and read again as the next stage's documents.  All stages but the last return the
columns of the documents they got.  base_dir holds the `documents` and `benchmark` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.llm import decontamination, language, mixing, near_copies, passages
from covera.llm.common import stored


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents without letters or in no language that the labelled texts show."""
    return language.keep_known_languages(docs, language.learn(docs))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies.

    Documents with a null id are kept; rows that repeat an id and its text count once.
    """
    groups = near_copies.near_copy_groups(docs)
    dropped = groups.where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has; emptied documents go."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row")
    cut = passages.remove_repeats(docs.select("doc_id", "text", row), carry=["_row"]).where("n_removed = 0 or n_removed < n_words")
    columns = {c: F.col(f"_row.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("kept_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(columns["n_chars"]).cast("long")
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draws the training mix: document parts in shards, sources by target weight."""
    mixed = mixing.Mixture(docs).texts(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark leaks", without_benchmark_items),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of base_dir, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
