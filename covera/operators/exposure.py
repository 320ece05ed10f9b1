"""Premiums earned and costs expected, day for day, under the contracts and scorings of each day.

Every start, end and scoring of a client is an event on a day.  Running totals over a client's
events give the periods in which nothing changes; only these periods are split by month.  Events
are first reduced to one row per client and day, so a client with very many scorings still has no
more rows than there are days.  Rows are dealt by client and day before that, so that a task's
memory depends on the size of a shuffle partition, not on how the tables are cut into files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def covered_periods(contrats: DataFrame, predictions: DataFrame, as_of: dt.date) -> DataFrame:
    """Periods in which a client is covered and nothing changes: client_id, debut, fin, prime, cout.

    fin is the first day after the period, prime the sum of the monthly premiums and cout the latest
    predicted annual cost, null before the first scoring.  Contracts that end before they start cover no day.
    """
    end = F.least("date_fin", F.lit(as_of))
    money = F.coalesce("prime_mensuelle", F.lit(0)).cast("decimal(18,2)")
    cover = contrats.select("client_id", "date_debut", end.alias("fin"), money.alias("prime")).where("date_debut < fin")
    none = F.lit(None)
    changes = cover.select("client_id", F.explode(F.array(
        F.struct(F.col("date_debut").alias("jour"), F.lit(1).alias("n"), F.col("prime").alias("prime")),
        F.struct(F.col("fin").alias("jour"), F.lit(-1).alias("n"), (-F.col("prime")).alias("prime")))).alias("e")).select("client_id", "e.*").repartition("client_id", "jour")
    scored = predictions.where("cout_predit is not null and date_prediction is not null").select(
        "client_id", F.to_date("date_prediction").alias("jour"), "cout_predit", "date_prediction", "prediction_id").repartition("client_id", "jour")
    latest = (scored.groupBy("client_id", "jour")
              .agg(F.max_by("cout_predit", F.struct("date_prediction", "prediction_id")).alias("cout")))
    events = (changes.groupBy("client_id", "jour").agg(F.sum("n").alias("n"), F.sum("prime").alias("prime"))
              .withColumn("cout", none.cast(latest.schema["cout"].dataType))
              .unionByName(latest.where(F.col("jour") < F.lit(as_of)), allowMissingColumns=True))
    days = events.groupBy("client_id", "jour").agg(F.sum("n").alias("n"), F.sum("prime").alias("prime"), F.max("cout").alias("cout"))
    order = Window.partitionBy("client_id").orderBy("jour")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.select("client_id", F.col("jour").alias("debut"), F.lead("jour").over(order).alias("fin"), F.sum("n").over(upto).alias("n"),
                        F.sum("prime").over(upto).alias("prime"), F.last("cout", ignorenulls=True).over(upto).alias("cout"))
            .where("n > 0").drop("n"))


def earned_premiums(policyholders: DataFrame, regions: DataFrame, contrats: DataFrame, predictions: DataFrame,
                    as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Per month and region: covered client-days, those scored, premiums earned, and expected costs.

    A contract earns its monthly premium evenly over the days of a month.  Costs are compared with the
    premiums of scored client-days only.  region is null for an unknown client or region.
    """
    month = F.explode(F.sequence(F.trunc("debut", "month"), F.trunc(F.date_sub("fin", 1), "month"), F.expr("interval 1 month")))
    split = covered_periods(contrats, predictions, as_of).select("*", month.alias("mois"))
    after = F.add_months("mois", 1)
    days = F.datediff(F.least("fin", after), F.greatest("debut", "mois")).cast("long")
    share = F.col("jours") / F.datediff(after, F.col("mois"))
    premium = F.col("prime").cast("double") * share
    per_client = split.withColumn("jours", days).withColumn("scored", F.col("cout").isNotNull()).groupBy("client_id", "mois").agg(
        F.sum("jours").alias("jours"), F.sum(F.when(F.col("scored"), F.col("jours")).otherwise(0)).alias("jours_scores"),
        F.sum(premium).alias("primes"), F.sum(F.when(F.col("scored"), premium).otherwise(0.0)).alias("primes_scores"),
        F.sum(F.coalesce(F.col("cout").cast("double") / 12 * share, F.lit(0.0))).alias("couts"))
    place = policyholders.select("client_id", "region_id").join(regions.select("region_id", F.col("nom_region").alias("region")), "region_id")
    sums = per_client.join(place, "client_id", "left").groupBy("mois", "region").agg(
        *[F.sum(c).alias(c) for c in ("jours", "jours_scores", "primes", "primes_scores", "couts")])
    return sums.withColumn("ratio", F.when(F.col("primes_scores") != 0, F.col("couts") / F.col("primes_scores")))
