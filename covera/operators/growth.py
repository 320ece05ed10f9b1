"""How the book develops: margins per region, and clients, contracts and premiums per month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covera.functions.numeric import mean_half_up, ratio_half_up
from covera.operators.book import active


def region_margins(policyholders: DataFrame, regions: DataFrame, predictions: DataFrame, contrats: DataFrame) -> DataFrame:
    """Per region: profile of its active clients, and income and expected costs of the insured ones.

    Insured are clients with an active contract whose latest prediction has a cost.  Predictions
    and contracts are summed per client before they meet, so every client counts once.
    """
    scored = predictions.groupBy("client_id").agg(F.count("*").alias("scorings"), F.max_by("cout_predit", "prediction_id").alias("cost"))
    income = contrats.where("statut = 'actif'").groupBy("client_id").agg((F.sum("prime_mensuelle") * 12).alias("income"))
    clients = (active(policyholders).select("client_id", "region_id", "age", "imc", "enfants", "fumeur")
               .join(scored, "client_id", "left").join(income, "client_id", "left"))
    insured = F.col("income").isNotNull() & F.col("cost").isNotNull()
    sums = clients.groupBy("region_id").agg(
        F.count("*").alias("nb_clients"), mean_half_up(F.col("age"), 1, 0).alias("age_moyen"), mean_half_up(F.col("imc"), 2, 2).alias("imc_moyen"),
        mean_half_up(F.col("enfants"), 2, 0).alias("enfants_moyen"), ratio_half_up(F.count_if("fumeur") * 100, F.count("*"), 1).alias("pct_fumeurs"),
        F.sum("scorings").alias("nb_predictions"), F.count_if(insured).alias("nb_assures"),
        F.sum(F.when(insured, F.col("income"))).alias("primes_annuelles"), F.sum(F.when(insured, F.col("cost"))).alias("couts_attendus"))
    zero = {"nb_clients": "bigint", "nb_predictions": "bigint", "nb_assures": "bigint", "primes_annuelles": "decimal(22,2)", "couts_attendus": "decimal(20,2)"}
    out = regions.select("region_id", "nom_region").join(sums, "region_id", "left").drop("region_id")
    out = out.select(*[F.coalesce(c, F.lit(0)).cast(zero[c]).alias(c) if c in zero else F.col(c) for c in out.columns])
    return out.withColumn("ratio", F.try_divide(F.col("couts_attendus").cast("double"), F.col("primes_annuelles").cast("double")))


def book_by_month(policyholders: DataFrame, contrats: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Gains, losses and the state of the book at the end of every month that is over at ``as_of``.

    Months run from the first client's on.  Each client and contract becomes two events, summed per
    month; only this table, a row per month, is then summed up over time.  What ends before it
    begins was never part of the book, though its events still count in their months.
    """
    def month(c):
        return F.trunc(c, "month")

    def events(df, start, end, amount, names):
        """Both events of each row, and the months in which it joins and leaves the running totals."""
        gained, lost, held, total = names
        rows = [(start, {gained: 1, held: 1, total: amount}), (end, {lost: 1}), (F.when(end.isNotNull(), F.greatest(start, end)), {held: -1, total: -amount})]
        return df.select(F.explode(F.array(*[
            F.struct(month(when).alias("mois"), *[F.lit(found.get(n, 0)).cast("decimal(20,2)").alias(n) if n == total else F.lit(found.get(n, 0)).cast("long").alias(n) for n in names])
            for when, found in rows])).alias("e")).select("e.*").where("mois is not null").groupBy("mois").agg(*[F.sum(n).alias(n) for n in names])

    clients = events(policyholders, F.col("date_creation"), F.col("date_suppression"), F.lit(0), ["clients_gagnes", "clients_perdus", "clients_fin", "_none"]).drop("_none")
    contracts = events(contrats, F.col("date_debut"), F.col("date_fin"), F.col("prime_mensuelle"), ["contrats_debutes", "contrats_finis", "contrats_en_cours", "primes_en_cours"])
    ends = policyholders.agg(month(F.min("date_creation")).alias("first")).withColumn("last", F.add_months(month(F.lit(as_of)), -1))
    months = ends.where("first <= last").select("first", "last", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("mois"))

    counts = [c for c in (*clients.columns, *contracts.columns) if c != "mois"]
    every = months.select("mois").unionByName(clients, allowMissingColumns=True).unionByName(contracts, allowMissingColumns=True)
    by_month = every.groupBy("mois").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    so_far = Window.orderBy("mois").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = {"clients_fin": "bigint", "contrats_en_cours": "bigint", "primes_en_cours": "decimal(20,2)"}
    run = by_month.select("mois", *[F.sum(c).over(so_far).cast(state[c]).alias(c) if c in state else F.col(c) for c in counts])
    return run.join(months.select("mois"), "mois", "left_semi")
