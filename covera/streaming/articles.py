"""Incremental article loading: only URLs never stored before are inserted.

The stream keeps every URL that it has seen in its state, so a batch is compared with that
state alone and the article table is never read.  The state has no time limit: a seen URL can
never come back.  It grows with the number of URLs; clusters keep it in RocksDB, on disk.

A batch is written to a folder of its own, and a report naming that folder is written last.
`read_articles` follows the reports, so what a broken attempt left behind is ignored, and a
batch that comes again after its report changes neither the articles nor the first count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.functions.text import strip_all
from covera.operators import articles as A
from covera.operators.ranking import id_bucket, number_rows
from covera.sources import files

RAW_SCHEMA = ("seq bigint, titre string, url_source string, nom_source string, resume string, image_url string, "
              "date_publication_str string, scraped_at timestamp_ntz")
RAW_COLUMNS = [c.split()[0] for c in RAW_SCHEMA.split(", ")]

ARTICLE_SCHEMA = ("article_id bigint, url_source string, seq bigint, titre string, nom_source string, resume string, "
                  "image_url string, date_publication timestamp_ntz, date_scraping timestamp_ntz")
ARTICLE_COLUMNS = [c.split()[0] for c in ARTICLE_SCHEMA.split(", ")]


def _first_record(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The earliest record of a URL that no earlier batch had, and nothing for other URLs."""
    if state.exists:
        return
    first = None
    for frame in frames:
        row = frame.loc[[frame["seq"].idxmin()], RAW_COLUMNS]
        if first is None or row["seq"].iloc[0] < first["seq"].iloc[0]:
            first = row
    state.update((True,))
    yield first


def unseen_records(stream: DataFrame) -> DataFrame:
    """A stream of the first loadable raw record of every URL, each URL once in the stream's life."""
    return (A.loadable(stream).select(strip_all(F.col("url_source")).alias("_url"), *RAW_COLUMNS).groupBy("_url")
            .applyInPandasWithState(_first_record, RAW_SCHEMA, "seen boolean", "append", "NoTimeout"))


def store_batch(records: DataFrame, batch_id: int, table: str, reports: str) -> None:
    """Clean and number the records of a batch, write them, then report their count.

    Batches come in order, so one that is not above the last reported batch is already stored.
    """
    spark, last_batch, last_id = records.sparkSession, None, 0
    if files.table_exists(spark, reports):
        last_batch, last_id = spark.read.parquet(reports).agg(F.max("batch_id"), F.max("last_id")).first()
    if last_batch is not None and batch_id <= last_batch:
        return
    cleaned = A.clean_articles(records).withColumnRenamed("scraped_at", "date_scraping").persist()
    numbered = number_rows(cleaned, [F.col("seq").asc(), F.col("url_source").asc()], id_bucket("seq"), name="_k")
    folder = f"{table}/{batch_id}-{uuid.uuid4().hex[:12]}"
    n = files.write_new(numbered.withColumn("article_id", F.col("_k") + F.lit(last_id)).select(*ARTICLE_COLUMNS), folder)
    cleaned.unpersist()
    report = spark.createDataFrame([(batch_id, n, last_id + n, folder)], "batch_id long, inserted long, last_id long, folder string")
    report.coalesce(1).write.mode("append").parquet(reports)


def read_articles(spark: SparkSession, reports: str) -> DataFrame:
    """The stored articles of all reported batches."""
    folders = [r["folder"] for r in spark.read.parquet(reports).select("folder").collect()] if files.table_exists(spark, reports) else []
    return spark.read.schema(ARTICLE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], ARTICLE_SCHEMA)


def run_article_stream(spark: SparkSession, landing_dir: str, table: str, archive_dir: str, report_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Archive every landed file not processed yet as JSON, then load its new articles, then stop."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(landing_dir)
    (landed.writeStream.format("json").option("path", archive_dir).option("encoding", "UTF-8")
     .option("checkpointLocation", f"{checkpoint_dir}/archive").trigger(availableNow=True).start().awaitTermination())
    (unseen_records(landed).writeStream.foreachBatch(lambda records, batch_id: store_batch(records, batch_id, table, report_dir))
     .option("checkpointLocation", f"{checkpoint_dir}/articles").trigger(availableNow=True).start().awaitTermination())
