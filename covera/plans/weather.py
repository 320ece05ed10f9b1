"""Weather and regional-indicator loading jobs and the regional context report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.operators import weather as W
from covera.operators.prepare import page_regional_stats as page_stats
from covera.session import new_run_dir
from covera.sources import files
from covera.sources.tables import Book


class NothingLoaded(RuntimeError):
    """Raised when a load finds no line that can be loaded."""


def _report(spark: SparkSession, path: str, appended: int, rejected: int) -> None:
    """Add one load's counts to the report table."""
    counts = spark.range(1).select(F.current_timestamp().alias("loaded_at"), F.lit(appended).cast("long").alias("appended"),
                                   F.lit(rejected).cast("long").alias("rejected"))
    counts.write.mode("append").parquet(path)


def run_weather_load(spark: SparkSession, landing: DataFrame, regions: DataFrame, target: str,
                     quarantine_path: str, archive_path: str, report_path: str) -> int:
    """Archive raw replies, append the readings to ``target``, quarantine the rest and report both counts."""
    files.archive_json(landing, archive_path)
    start = files.max_id(spark, target, "meteo_id")
    readings, quarantine = W.load_weather_readings(landing, regions, start)
    n = files.append_rows(readings, target)
    _report(spark, report_path, n, files.append_rows(quarantine, quarantine_path))
    if n == 0:
        raise NothingLoaded("no weather reply could be loaded")
    return n


def load_weather_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Book(spark, base_dir)
    out = out_dir or new_run_dir(spark, "load_weather_readings")
    run_weather_load(spark, t.weather_landing, t.regions, f"{out}/donnees_meteo", f"{out}/quarantine",
                     f"{out}/archive", f"{out}/report")
    return spark.read.parquet(f"{out}/donnees_meteo")


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return W.weather_readings(t.weather_landing, t.regions)[0]


def latest_weather(spark: SparkSession, base_dir: str, region: str | None = None,
                   saison: str | None = None) -> DataFrame:
    return W.latest_weather(_readings(spark, base_dir), Book(spark, base_dir).regions, region, saison)


def weather_history(spark: SparkSession, base_dir: str, region: str | None = None,
                    saison: str | None = None) -> DataFrame:
    return W.weather_history(_readings(spark, base_dir), Book(spark, base_dir).regions, region, saison)


def load_regional_stats(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the external indicator table whole, map names to ids, append the valid rows and report their count."""
    t = Book(spark, base_dir)
    out = out_dir or new_run_dir(spark, "load_regional_stats")
    target = f"{out}/stats_regionales"
    ok, rejected = W.load_regional_stats(t.stats_landing, t.regions, files.max_id(spark, target, "stats_id"))
    n = files.append_rows(ok, target)
    _report(spark, f"{out}/report", n, files.append_rows(rejected, f"{out}/rejected"))
    return spark.read.parquet(target)


def page_regional_stats(spark: SparkSession, base_dir: str, region: str | None = None, skip: int = 0, limit: int = 100) -> DataFrame:
    t = Book(spark, base_dir)
    return page_stats(W.valid_regional_stats(t.stats_landing, t.regions)[0], t.regions, region, skip, limit)


def regional_context(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return W.regional_context(t.portfolio, _readings(spark, base_dir), t.stats_landing, t.regions)
