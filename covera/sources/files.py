"""File and database sources and sinks.

Sinks never overwrite their input: each run writes to its own folder or appends to a
target table.  Row counts come from a write-time ``Observation`` rather than a second pass.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def contents(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, or a file's own name; nothing if the path is missing."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hadoop)] if fs.exists(hadoop) else []


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored here.  Folders with nothing but markers or temporary files hold none."""
    return any(not name.startswith(("_", ".")) for name in contents(spark, path))


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """CSV with a declared schema (no inference pass); a missing path is an error."""
    return spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE").csv(path)


def records_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small caller-supplied list of records as a joinable table (it is broadcast by size)."""
    return spark.createDataFrame(rows, schema)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """A whole external table, read in parallel ranges of a numeric key when one is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def read_json_landing(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Landed JSON documents with a declared schema; unparsable records keep their raw text."""
    return (spark.read.schema(f"{schema}, _corrupt_record string")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record").json(path))


def archive_json(df: DataFrame, path: str) -> None:
    """Write the raw records of one load as UTF-8 JSON lines, before loading, to a folder of their own."""
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    df.write.mode("error").option("encoding", "UTF-8").json(f"{path}/load={started}-{uuid.uuid4().hex[:8]}")


def append_rows(df: DataFrame, path: str) -> int:
    """Append without deduplication; returns the number of rows written."""
    obs = Observation("append")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(path)
    return int(obs.get["n"])


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write a new data set (the path must not exist); returns the number of rows written."""
    obs = Observation("write")
    w = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("error")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return int(obs.get["n"])


def max_id(spark: SparkSession, path: str, column: str) -> int:
    """Largest id stored in a table, 0 when the table is missing or empty."""
    if not table_exists(spark, path):
        return 0
    v = spark.read.parquet(path).agg(F.max(column)).first()[0]
    return int(v or 0)


def insert_if_absent(spark: SparkSession, df: DataFrame, path: str, key: str) -> int:
    """Append rows whose key is not stored yet; stored rows win.  Returns rows inserted."""
    if table_exists(spark, path):
        df = df.join(spark.read.parquet(path).select(key), key, "left_anti")
    return append_rows(df, path)


def load_if_empty(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Write ``df`` only when the target has no rows; returns rows written (0 when skipped)."""
    if table_exists(spark, path) and not spark.read.parquet(path).isEmpty():
        return 0
    return append_rows(df, path)
