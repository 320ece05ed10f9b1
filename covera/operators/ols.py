"""Ordinary least squares with standard errors, t tests and confidence intervals.

The moment matrix X'X and the vector X'y are one distributed aggregation of fixed size
(p x p sums), so the fit scales with the rows while the solve is a p x p system.  Residual
sums are a second pass with the fitted coefficients.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.operators.profiling import t_quantile, t_sf2

MODELS = {
    "full": ["age", "sexe", "imc", "enfants", "fumeur", "region_northwest", "region_southeast", "region_southwest"],
    "small": ["age", "imc", "enfants"],
}


def _fit(df: DataFrame, y: str, xs: list[str]):
    cols = ["const", *xs]
    terms = {"const": F.lit(1.0), **{x: F.col(x).cast("double") for x in xs}}
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y).cast("double")).alias("sy"),
            F.sum(F.col(y).cast("double") ** 2).alias("syy")]
    for i, a in enumerate(cols):
        aggs.append(F.sum(terms[a] * F.col(y).cast("double")).alias(f"xy_{i}"))
        for j in range(i, len(cols)):
            aggs.append(F.sum(terms[a] * terms[cols[j]]).alias(f"xx_{i}_{j}"))
    r = df.agg(*aggs).first()
    p = len(cols)
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
    xty = np.array([r[f"xy_{i}"] for i in range(p)])
    beta = np.linalg.solve(xtx, xty)
    pred = sum((F.lit(float(b)) * terms[c] for b, c in zip(beta, cols)), F.lit(0.0))
    e = F.col(y).cast("double") - pred
    rss = df.agg(F.sum(e * e)).first()[0]
    n = r["n"]
    tss = r["syy"] - r["sy"] ** 2 / n
    return cols, beta, np.linalg.inv(xtx), rss, tss, n


def ols_summary(spark: SparkSession, df: DataFrame, y: str = "charges", models: dict = MODELS) -> DataFrame:
    """One row per (model, term): coefficient, standard error, t, p value, 95% interval and fit."""
    rows = []
    for name, xs in models.items():
        cols, beta, inv, rss, tss, n = _fit(df, y, xs)
        p = len(cols)
        dof = n - p
        sigma2 = rss / dof
        r2 = 1.0 - rss / tss
        adj = 1.0 - (1.0 - r2) * (n - 1) / dof
        q = t_quantile(0.975, dof)
        for i, c in enumerate(cols):
            se = math.sqrt(sigma2 * inv[i, i])
            t = float(beta[i]) / se
            rows.append((name, c, float(beta[i]), se, t, t_sf2(t, dof), float(beta[i]) - q * se,
                         float(beta[i]) + q * se, r2, adj, n))
    return spark.createDataFrame(rows, "model string, term string, coef double, std_err double, t double, "
                                       "p_value double, ci_low double, ci_high double, r2 double, adj_r2 double, "
                                       "n bigint")
