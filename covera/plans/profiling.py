"""Profiling and statistics jobs over the portfolio and the labelled sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covera.operators import maintenance as M
from covera.operators import ml
from covera.operators import profiling as P
from covera.operators.ols import ols_summary as _ols
from covera.sources.tables import Book


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.profile_columns(Book(spark, base_dir).insurance_raw)


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.box_stats(Book(spark, base_dir).portfolio)


def cost_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.cost_density(Book(spark, base_dir).portfolio)


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.value_counts(Book(spark, base_dir).portfolio)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.correlation_matrix(Book(spark, base_dir).portfolio)


def segment_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.segment_means(Book(spark, base_dir).portfolio)


def group_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.group_trends(Book(spark, base_dir).portfolio)


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.standardize(ml.feature_table(Book(spark, base_dir).insurance_raw)[0])


def ols_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ols(spark, ml.feature_table(Book(spark, base_dir).insurance_raw)[0])


def fit_sample_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return P.fit_sample_distributions(M.accepted_sample(t.insurance_raw, t.regions)[0])
