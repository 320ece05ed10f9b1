"""Who is who in the client table: people entered more than once, and clients who stand alone."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from covera.functions.text import collapse_spaces, strip_all
from covera.operators.book import active
from covera.session import new_run_dir

ATTRIBUTES = ("age", "sexe", "imc", "enfants", "fumeur", "region_id")
CONTACT = ("nom", "prenom", "email", "telephone")


@F.pandas_udf(StringType())
def _plain_letters(names: pd.Series) -> pd.Series:
    """Names without case, accents or other marks on letters."""
    def plain(name):
        return "".join(c for c in unicodedata.normalize("NFD", name.casefold()) if not unicodedata.combining(c))

    return names.map(plain, na_action="ignore")


def _filled(value: Column) -> Column:
    return F.when(F.length(value) > 0, value)


def match_keys(clients: DataFrame) -> DataFrame:
    """(client_id, key): clients that share a key have the same names and one more thing in common.

    That is the email, the last nine digits of the phone, or age, sex and region together.
    """
    digits = F.regexp_replace("telephone", "[^0-9]", "")
    profile = F.when(F.length(strip_all(F.col("sexe"))) > 0, F.to_json(F.array(F.col("age").cast("string"), F.col("sexe"), F.col("region_id").cast("string"))))
    shared = {"email": _filled(F.lower(collapse_spaces(F.col("email")))), "telephone": F.when(F.length(digits) >= 9, F.right(digits, F.lit(9))),
              "profil": F.when(F.col("age").isNotNull() & F.col("region_id").isNotNull(), profile)}
    named = clients.select("client_id", *[_filled(_plain_letters(collapse_spaces(F.col(c)))).alias(f"_{c}") for c in ("nom", "prenom")],
                           *[v.alias(k) for k, v in shared.items()]).where("_nom is not null and _prenom is not null")
    keys = F.array(*[F.when(F.col(k).isNotNull(), F.to_json(F.array(F.lit(k), F.col("_nom"), F.col("_prenom"), F.col(k)))) for k in shared])
    return named.select("client_id", F.explode(F.array_compact(keys)).alias("key"))


def _written(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "duplicate-clients")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def duplicate_clients(policyholders: DataFrame) -> DataFrame:
    """Per active client: personne_id, the smallest client_id of that person, and nb_fiches, their records.

    Matches carry over from client to client.  Every round gives each client the smallest id known
    around its keys and then the one that this id has found, until nothing changes.
    """
    clients = active(policyholders)
    keys = match_keys(clients)
    keys = _written(keys.join(keys.groupBy("key").agg(F.count_distinct("client_id").alias("n")).where("n > 1").drop("n"), "key").distinct())
    known = keys.select("client_id", F.col("client_id").alias("personne_id")).distinct()
    while True:
        least = keys.join(known, "client_id").groupBy("key").agg(F.min("personne_id").alias("least"))
        near = _written(keys.join(least, "key").groupBy("client_id").agg(F.min("least").alias("near")))
        found = near.select(F.col("client_id").alias("near"), F.col("near").alias("personne_id"))
        known, before = _written(near.join(found, "near").select("client_id", "personne_id")), known
        if not known.join(before, ["client_id", "personne_id"], "left_anti").head(1):
            break
    person = clients.select("client_id").join(known, "client_id", "left").withColumn("personne_id", F.coalesce("personne_id", "client_id"))
    sizes = person.groupBy("personne_id").agg(F.count("*").alias("nb_fiches"))
    return person.join(sizes, "personne_id").select("client_id", "personne_id", "nb_fiches")


def anonymity_check(policyholders: DataFrame) -> DataFrame:
    """For every subset of the attributes that anonymous clients keep: how many of them stand alone.

    Anonymous clients have no name and no contact data.  Equal clients are counted together
    before the subsets are formed.  taille_min is null without anonymous clients.
    """
    spark, k = policyholders.sparkSession, len(ATTRIBUTES)
    nameless = policyholders.where(" and ".join(f"coalesce({c}, '') = ''" for c in CONTACT))
    profiles = nameless.groupBy(*ATTRIBUTES).agg(F.count("*").alias("n"))
    groups = profiles.cube(*ATTRIBUTES).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    found = groups.groupBy("left_out").agg(F.count("*").alias("nb_groupes"), F.count_if(F.col("n") == 1).alias("nb_uniques"), F.min("n").alias("taille_min"), F.sum("n").alias("nb_clients"))
    subsets = [(bits, ",".join(a for i, a in enumerate(ATTRIBUTES) if not bits >> k - 1 - i & 1)) for bits in range(2**k - 1)]
    names = spark.createDataFrame(subsets, "left_out long, attributs string")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("nb_clients", "nb_groupes", "nb_uniques")]
    return names.join(found, "left_out", "left").select("attributs", *counts, "taille_min")
