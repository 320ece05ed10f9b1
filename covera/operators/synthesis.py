"""Synthetic portfolio generation fitted to the labelled sample.

Every random draw is a pure function of (seed, stream, row id): a uniform from a 64-bit hash,
normals by Box-Muller.  The rows therefore do not depend on partitioning or on the number of
executors, and the whole table is one narrow stage from ``spark.range`` to the Parquet write.
The fitted parameters are a table of a few dozen rows; they become literal expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.functions import rules
from covera.functions.numeric import half_up

# Portfolio cost model: coefficients of age, BMI, children, smoking and being female, the
# intercept, the noise deviation and the clipping range.
COST_COEFS = {"age": 256.0, "imc": 339.0, "enfants": 475.0, "fumeur": 23800.0, "femme": -130.0}
COST_INTERCEPT = -12500.0
COST_NOISE = 4500.0
COST_RANGE = (1121.0, 63770.0)
AGE_RANGE = (18, 64)
BMI_RANGE = (15.96, 53.13)
# Mean severity score per risk class and its noise deviation.
SCORE_BASE = {"faible": 0.15, "moyen": 0.37, "eleve": 0.63, "critique": 0.85}
SCORE_NOISE = 0.05
SEX_LABELS = {"male": "homme", "female": "femme"}


def _uniform(seed: int, stream: int, key: Column) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(stream), key)
    # (h mod 2^53 + 0.5) / 2^53 lies strictly inside (0, 1).
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def _normal(seed: int, stream: int, key: Column) -> Column:
    u1, u2 = _uniform(seed, stream, key), _uniform(seed, stream + 1, key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def _categorical(u: Column, levels: list[tuple[object, float]]) -> Column:
    """The first level whose cumulative frequency exceeds u."""
    total = sum(p for _, p in levels)
    expr, acc = None, 0.0
    for value, p in levels[:-1]:
        acc += p / total
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    last = F.lit(levels[-1][0])
    return last if expr is None else expr.otherwise(last)


def _by_region(region: Column, values: dict[str, float]) -> Column:
    expr = None
    for name, v in values.items():
        expr = F.when(region == name, F.lit(v)) if expr is None else expr.when(region == name, F.lit(v))
    return expr


def synthesize(spark: SparkSession, params: DataFrame, n: int = 5_000_000, seed: int = 42,
               num_partitions: int | None = None) -> DataFrame:
    """A portfolio of exactly n rows drawn from the fitted parameters (fit_sample_distributions)."""
    p = [r.asDict() for r in params.collect()]

    def one(measure):
        return next(r["value"] for r in p if r["measure"] == measure)

    def freqs(measure):
        return sorted(((r["level"], r["value"]) for r in p if r["measure"] == measure), key=lambda t: str(t[0]))

    def regional(measure):
        return {r["region"]: r["value"] for r in p if r["measure"] == measure}

    key = F.col("id")
    df = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    age = F.floor(F.least(F.greatest(F.lit(one("age_mean")) + F.lit(one("age_std")) * _normal(seed, 1, key),
                                     F.lit(float(AGE_RANGE[0]))), F.lit(float(AGE_RANGE[1])))).cast("int")
    sexe = _categorical(_uniform(seed, 3, key), [(SEX_LABELS[k], v) for k, v in freqs("sex_freq")])
    region = _categorical(_uniform(seed, 4, key), freqs("region_freq"))
    enfants = _categorical(_uniform(seed, 5, key), [(int(k), v) for k, v in freqs("children_freq")]).cast("int")
    df = df.select(key, age.alias("age"), sexe.alias("sexe"), region.alias("region"), enfants.alias("enfants"))
    bmi = (_by_region(F.col("region"), regional("bmi_mean"))
           + _by_region(F.col("region"), regional("bmi_std")) * _normal(seed, 6, key))
    imc = half_up(F.least(F.greatest(bmi, F.lit(BMI_RANGE[0])), F.lit(BMI_RANGE[1])), 2)
    fumeur = _uniform(seed, 8, key) < _by_region(F.col("region"), regional("smoker_rate"))
    df = df.withColumn("imc", imc).withColumn("fumeur", fumeur)
    c = COST_COEFS
    raw = (F.lit(c["age"]) * F.col("age") + F.lit(c["imc"]) * F.col("imc") + F.lit(c["enfants"]) * F.col("enfants")
           + F.lit(c["fumeur"]) * F.col("fumeur").cast("double")
           + F.lit(c["femme"]) * (F.col("sexe") == "femme").cast("double") + F.lit(COST_INTERCEPT)
           + F.lit(COST_NOISE) * _normal(seed, 9, key))
    cost = half_up(F.least(F.greatest(raw, F.lit(COST_RANGE[0])), F.lit(COST_RANGE[1])), 2)
    df = df.withColumn("cout_predit", cost).withColumn("categorie_risque", rules.risk_category(F.col("cout_predit")))
    base = rules.coefficient(F.col("categorie_risque"), SCORE_BASE)
    score = half_up(F.least(F.greatest(base + F.lit(SCORE_NOISE) * _normal(seed, 11, key), F.lit(0.0)), F.lit(1.0)), 4)
    return df.select(
        "age", "sexe", F.col("imc").cast("float").alias("imc"), "enfants", "fumeur", "region",
        F.col("cout_predit").cast("float").alias("cout_predit"), "categorie_risque",
        rules.decision(F.col("categorie_risque")).alias("decision"),
        rules.premium(F.col("cout_predit"), F.col("categorie_risque"), rules.PORTFOLIO_TARIFF).cast("float").alias("prime"),
        score.cast("float").alias("score_risque"),
        rules.log_cost(F.col("cout_predit")).cast("float").alias("cout_log"),
        rules.age_band(F.col("age")).alias("tranche_age"), rules.bmi_band(F.col("imc")).alias("categorie_imc"))


def write_portfolio(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write the portfolio as one Parquet data set; text columns are dictionary-encoded."""
    w = df.write.mode("error").option("parquet.enable.dictionary", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
