"""Reading the stored tables of a book.

Every table is one Parquet data set ``<base_dir>/<name>.parquet``.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOOK_TABLES = (
    "regions", "policyholders", "predictions", "contrats", "insurance_raw", "portfolio",
    "weather_landing", "stats_landing", "raw_articles", "landed_pages", "holder_updates",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(base_dir, name))


class Book:
    """Lazy accessor for the tables of one book folder: ``Book(spark, d).policyholders``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
