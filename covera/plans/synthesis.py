"""Portfolio synthesis job: fit the labelled sample, draw n rows, write them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covera.operators import maintenance as M
from covera.operators import profiling as P
from covera.operators import synthesis as S
from covera.session import new_run_dir
from covera.sources.tables import Book


def synthesize_portfolio(spark: SparkSession, base_dir: str, n: int = 5_000_000, seed: int = 42,
                         out_dir: str | None = None) -> DataFrame:
    t = Book(spark, base_dir)
    params = P.fit_sample_distributions(M.accepted_sample(t.insurance_raw, t.regions)[0])
    out = out_dir or new_run_dir(spark, "synthesize_portfolio")
    S.write_portfolio(S.synthesize(spark, params, n, seed), f"{out}/portfolio")
    return spark.read.parquet(f"{out}/portfolio")
