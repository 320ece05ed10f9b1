"""Column preparation of the labelled sample and small table lookups.

These are the building blocks behind the feature table: renaming the English sample
columns, binary and one-hot encodings with fixed levels, region lookups, and paging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covera.functions import rules
from covera.operators import book
from covera.operators.ranking import page_rows

# English sample column names and their French names; other columns are kept.
RENAMES = {"sex": "sexe", "bmi": "imc", "children": "enfants", "smoker": "fumeur"}

# Binary label codes, case-sensitive as the encoder expects.
SEX_CODES = {"female": 1, "femme": 1, "male": 0, "homme": 0}
SMOKER_CODES = {"yes": 1, "oui": 1, "no": 0, "non": 0}


def rename_columns(df: DataFrame) -> DataFrame:
    """sex, bmi, children, smoker to their French names; other columns unchanged."""
    return df.withColumnsRenamed({k: v for k, v in RENAMES.items() if k in df.columns})


def _strict_code(c: Column, table: dict, what: str) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr.otherwise(F.raise_error(F.concat(F.lit(f"unknown {what} label: "), F.coalesce(c, F.lit("null")))))


def encode_binary(df: DataFrame) -> DataFrame:
    """Sex and smoker labels (either column naming) to 0/1; an unknown label fails the job."""
    sex = "sexe" if "sexe" in df.columns else "sex"
    smoker = "fumeur" if "fumeur" in df.columns else "smoker"
    return (df.withColumn(sex, _strict_code(F.col(sex), SEX_CODES, "sex"))
            .withColumn(smoker, _strict_code(F.col(smoker), SMOKER_CODES, "smoker")))


def encode_one_hot(df: DataFrame, column: str = "region", levels=rules.REGION_FLAG_LEVELS) -> DataFrame:
    """Replace ``column`` by 0/1 flags over fixed levels; the omitted level is all zeros."""
    return df.select(*[c for c in df.columns if c != column],
                     *[(F.col(column) == lv).cast("int").alias(f"{column}_{lv}") for lv in levels])


def region_name(region_id: Column) -> Column:
    """Region id to name; an unknown id passes through as text."""
    m = F.create_map(*[x for k, v in rules.REGION_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, region_id.cast("int")), region_id.cast("string"))


def region_id(name: Column) -> Column:
    """Region name to id; an unknown name fails the job."""
    m = F.create_map(*[x for k, v in rules.REGION_NAMES.items() for x in (F.lit(v), F.lit(k))])
    rid = F.try_element_at(m, name)
    return F.when(rid.isNotNull(), rid.cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("unknown region: "), F.coalesce(name, F.lit("null")))))


def page_clients(policyholders: DataFrame, skip: int = 0, limit: int = 100, active_only: bool = True) -> DataFrame:
    """One page of clients by id, at most 100 of them."""
    clients = book.active(policyholders) if active_only else policyholders
    return page_rows(clients, "client_id", skip, limit).select("position", *policyholders.columns)


def page_contracts(contrats: DataFrame, client_id: int | None = None, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of contracts by id, of all clients or of one."""
    kept = contrats if client_id is None else contrats.where(F.col("client_id") == client_id)
    return page_rows(kept, "contrat_id", skip, limit).select("position", *contrats.columns)


def page_regional_stats(stats: DataFrame, regions: DataFrame, region: str | None = None, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of loaded health indicators by source_stats_id, of all regions or of one by its exact name."""
    if region is not None:
        stats = stats.join(regions.where(F.col("nom_region") == region).select("region_id"), "region_id", "left_semi")
    return page_rows(stats, "source_stats_id", skip, limit).select("position", *[c for c in stats.columns if c != "stats_id"])
