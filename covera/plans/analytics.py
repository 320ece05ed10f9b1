"""Portfolio analytics jobs over ``<base_dir>/portfolio.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covera.operators import portfolio as P
from covera.sources.tables import read_table


def _pf(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "portfolio")


def cost_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.cost_by_region(_pf(spark, base_dir))


def bmi_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.bmi_by_region(_pf(spark, base_dir))


def smokers_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.smokers_by_region(_pf(spark, base_dir))


def cost_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.cost_by_age_band(_pf(spark, base_dir))


def cost_by_smoker(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.cost_by_smoker(_pf(spark, base_dir))


def cost_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.cost_histogram(_pf(spark, base_dir))


def cost_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.cost_percentiles(_pf(spark, base_dir))


def approx_cost_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_cost_quantiles(_pf(spark, base_dir))


def cost_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.cost_by_age(_pf(spark, base_dir))


def cost_by_bmi_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.cost_by_bmi_bin(_pf(spark, base_dir))


def portfolio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.portfolio_summary(_pf(spark, base_dir))


def top_risk_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.top_risk_profiles(_pf(spark, base_dir))


def rate_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.rate_portfolio(_pf(spark, base_dir))


def region_report_fr(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.region_report_fr(_pf(spark, base_dir))


DASHBOARD_PANELS = {
    "cost_by_region": P.cost_by_region, "bmi_by_region": P.bmi_by_region,
    "smokers_by_region": P.smokers_by_region, "cost_by_smoker": P.cost_by_smoker,
    "cost_histogram": P.cost_histogram, "cost_by_age": P.cost_by_age,
    "portfolio_summary": P.portfolio_summary, "top_risk_profiles": P.top_risk_profiles,
    "cost_by_age_band": P.cost_by_age_band,
}


def portfolio_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analytics page: nine result sets and the regional context from one portfolio read.

    The pruned portfolio columns are cached once and every panel aggregates the cached copy;
    each result row is returned as JSON with its panel name and position.
    """
    from pyspark.sql import functions as F
    from covera.operators import weather as W
    from covera.sources.tables import Book

    t = Book(spark, base_dir)
    pf = t.portfolio.select("age", "sexe", "imc", "enfants", "fumeur", "region", "cout_predit", "score_risque").cache()
    try:
        panels = dict(DASHBOARD_PANELS)
        readings = W.weather_readings(t.weather_landing, t.regions)[0]
        results = {name: fn(pf) for name, fn in panels.items()}
        results["regional_context"] = W.regional_context(pf, readings, t.stats_landing, t.regions)
        rows = []
        for name, df in results.items():
            rows += [(name, i + 1, r) for i, r in enumerate(df.toJSON().collect())]
        return spark.createDataFrame(rows, "panel string, position int, row string")
    finally:
        pf.unpersist()
