"""Has the insured population moved away from the sample that the models learned from?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covera.functions import rules

LEAST_SHARE = 0.0001


def _levels(inputs: DataFrame, name: str) -> DataFrame:
    """Rows of one side at every level of every model input."""
    level = {"age": rules.age_band(F.col("age")), "imc": rules.bmi_band(F.col("imc")), "region": F.col("region")}
    level |= {c: F.col(c).cast("string") for c in ("enfants", "sexe", "fumeur")}
    pairs = F.array(*[F.struct(F.lit(k).alias("variable"), v.alias("niveau")) for k, v in level.items()])
    return inputs.select(F.explode(pairs).alias("l")).groupBy("l.variable", "l.niveau").agg(F.count("*").alias(name))


def drift_report(sample: DataFrame, book: DataFrame) -> DataFrame:
    """Share of every level on both sides, and the population stability index per level and input.

    Both tables have age, sexe, imc, enfants, fumeur (coded as the models take them) and region.
    A share under 0.0001 counts as that much in the index, so that empty levels stay finite.
    """
    both = _levels(sample, "nb_echantillon").join(_levels(book, "nb_portefeuille"), ["variable", "niveau"], "full")
    sides = ("echantillon", "portefeuille")
    variable = Window.partitionBy("variable")
    counts = both.select("variable", "niveau", *[F.coalesce(f"nb_{s}", F.lit(0).cast("long")).alias(f"nb_{s}") for s in sides])
    shares = counts.select("*", *[F.coalesce(F.try_divide(F.col(f"nb_{s}"), F.sum(f"nb_{s}").over(variable)), F.lit(0.0)).alias(f"part_{s}") for s in sides])
    e, p = (F.greatest(f"part_{s}", F.lit(LEAST_SHARE)) for s in sides)
    return shares.withColumn("psi", (p - e) * F.log(p / e)).withColumn("psi_variable", F.sum("psi").over(variable))
