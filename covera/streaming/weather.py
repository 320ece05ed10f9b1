"""Incremental weather loading.

Landed reply files are read as a file stream in arrival order.  Each micro-batch is parsed
with the batch loader's rules and written to ``<sink>/batch_id=<n>`` by overwriting that one
folder, so a batch replayed after a failure replaces its own output instead of adding to it;
together with the checkpoint this gives exactly-once results across stops and restarts.
No watermark is set: late readings are never dropped and keep their own collection time.

The latest reading of each region is a streaming aggregate: every batch updates one small state
row per region, so the readings stored before are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.operators import weather as W

LANDING_SCHEMA = "landing_id bigint, batch_ts timestamp_ntz, nom_region string, payload string, collected_at timestamp_ntz"


def _landed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_weather_stream(spark: SparkSession, landing_dir: str, regions: DataFrame, sink_dir: str,
                       quarantine_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every landed file not processed yet, then stop (available-now trigger)."""
    stream = _landed(spark, landing_dir, max_files_per_trigger)
    regions = regions.select("region_id", "nom_region")

    def load(batch: DataFrame, batch_id: int) -> None:
        readings, quarantine = W.weather_readings(batch, regions)
        readings.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")

    q = (stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_weather_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The loaded readings (the batch id folder column dropped)."""
    return spark.read.parquet(sink_dir).drop("batch_id").select(*W.READING_COLUMNS)


def run_latest_weather_stream(spark: SparkSession, landing_dir: str, regions: DataFrame, table: str,
                              checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Bring the latest reading per region up to date with every landed file not processed yet.

    Each batch appends the regions as they stand after it, a row each, under its batch id.
    """
    readings, _ = W.weather_readings(_landed(spark, landing_dir, max_files_per_trigger), regions.select("region_id", "nom_region"))

    def store(latest: DataFrame, batch_id: int) -> None:
        latest.withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1).write.mode("append").parquet(table)

    (W.latest_weather(readings, regions).writeStream.outputMode("complete").foreachBatch(store)
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())


def read_latest_weather(spark: SparkSession, table: str) -> DataFrame:
    """One row per region, from the last stored batch; a batch stored twice counts once."""
    stored = spark.read.parquet(table)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == last).drop("batch_id").dropDuplicates(["region_id"])
