"""Portfolio analytics: fixed aggregate reports over the analytics book.

The portfolio has one row per synthetic policy (age, sexe, imc, enfants, fumeur, region,
cout_predit, score_risque).  Every report is one scan with map-side partial aggregation and
one shuffle of at most a few rows per group key; only the tiny results leave the executors.
Float columns are widened to double before any arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covera.functions import rules
from covera.functions.numeric import half_up
from covera.operators.quantiles import exact_quantiles

PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)
PERCENTILE_NAMES = ("p10", "p25", "p50", "p75", "p90", "p95", "p99")


def _cost(df: DataFrame) -> DataFrame:
    return df.withColumn("cout_predit", F.col("cout_predit").cast("double"))


def _cost_stats(df: DataFrame, key: str) -> DataFrame:
    """Count, mean, median, sample deviation, min and max of cost per key, rounded.

    The moments are one partial aggregation; the exact median comes from the distributed
    quantile operator, so no task ever holds all the costs of a group.
    """
    c = F.col("cout_predit")
    moments = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("nb"), F.avg(c).alias("_m"), F.stddev_samp(c).alias("_s"),
        F.min(c).alias("_lo"), F.max(c).alias("_hi"))
    med = exact_quantiles(df, "cout_predit", [0.5], [key], out="_q").drop("n")
    return moments.join(med, key, "left").select(
        key, "nb", half_up(F.col("_m"), 2).alias("cout_moy"), half_up(F.col("_q")[0], 2).alias("cout_med"),
        half_up(F.col("_s"), 2).alias("cout_std"), half_up(F.col("_lo"), 2).alias("cout_min"),
        half_up(F.col("_hi"), 2).alias("cout_max"))


def cost_by_region(portfolio: DataFrame) -> DataFrame:
    """Count, mean, median, sample deviation, min and max of predicted cost per region."""
    return _cost_stats(_cost(portfolio), "region").orderBy(F.desc("cout_moy"), "region")


COST_BY_REGION_SQL = """
SELECT region, count(*) AS nb,
       floor(avg(cout_predit::DOUBLE) * 100 + 0.5) / 100 AS cout_moy,
       floor(median(cout_predit::DOUBLE) * 100 + 0.5) / 100 AS cout_med,
       floor(stddev_samp(cout_predit::DOUBLE) * 100 + 0.5) / 100 AS cout_std,
       floor(min(cout_predit::DOUBLE) * 100 + 0.5) / 100 AS cout_min,
       floor(max(cout_predit::DOUBLE) * 100 + 0.5) / 100 AS cout_max
FROM portfolio GROUP BY region ORDER BY cout_moy DESC, region
"""


def bmi_by_region(portfolio: DataFrame) -> DataFrame:
    """Mean BMI per region, highest first."""
    return (portfolio.groupBy("region")
            .agg(half_up(F.avg(F.col("imc").cast("double")), 2).alias("imc_moy"))
            .orderBy(F.desc("imc_moy"), "region"))


BMI_BY_REGION_SQL = """
SELECT region, floor(avg(imc::DOUBLE) * 100 + 0.5) / 100 AS imc_moy
FROM portfolio GROUP BY region ORDER BY imc_moy DESC, region
"""


def smokers_by_region(portfolio: DataFrame) -> DataFrame:
    """Smoker count per region; regions without smokers are absent."""
    return (portfolio.where(F.col("fumeur")).groupBy("region")
            .agg(F.count(F.lit(1)).alias("nb_fumeurs"))
            .orderBy(F.desc("nb_fumeurs"), "region"))


SMOKERS_BY_REGION_SQL = """
SELECT region, count(*) AS nb_fumeurs FROM portfolio WHERE fumeur
GROUP BY region ORDER BY nb_fumeurs DESC, region
"""


def cost_by_age_band(portfolio: DataFrame) -> DataFrame:
    """The cost statistics per age band, in business order."""
    order = F.array(*[F.lit(b) for b in rules.AGE_BAND_ORDER])
    banded = _cost(portfolio).withColumn("tranche_age", rules.age_band(F.col("age")))
    return _cost_stats(banded, "tranche_age").orderBy(F.array_position(order, F.col("tranche_age")))


COST_BY_AGE_BAND_SQL = """
WITH b AS (
  SELECT CASE WHEN age <= 30 THEN 'jeune' WHEN age <= 45 THEN 'adulte'
              WHEN age <= 55 THEN 'senior' ELSE 'senior+' END AS tranche_age,
         cout_predit::DOUBLE AS c FROM portfolio)
SELECT tranche_age, count(*) AS nb,
       floor(avg(c) * 100 + 0.5) / 100 AS cout_moy,
       floor(median(c) * 100 + 0.5) / 100 AS cout_med,
       floor(stddev_samp(c) * 100 + 0.5) / 100 AS cout_std,
       floor(min(c) * 100 + 0.5) / 100 AS cout_min,
       floor(max(c) * 100 + 0.5) / 100 AS cout_max
FROM b GROUP BY tranche_age
ORDER BY list_position(['jeune', 'adulte', 'senior', 'senior+'], tranche_age)
"""


def cost_by_smoker(portfolio: DataFrame) -> DataFrame:
    """Count, mean cost and mean severity score of smokers and non-smokers."""
    return (portfolio.groupBy("fumeur").agg(
        F.count(F.lit(1)).alias("nb"),
        half_up(F.avg(F.col("cout_predit").cast("double")), 2).alias("cout_moy"),
        half_up(F.avg(F.col("score_risque").cast("double")), 4).alias("score_risque_moy"))
        .orderBy("fumeur"))


COST_BY_SMOKER_SQL = """
SELECT fumeur, count(*) AS nb,
       floor(avg(cout_predit::DOUBLE) * 100 + 0.5) / 100 AS cout_moy,
       floor(avg(score_risque::DOUBLE) * 10000 + 0.5) / 10000 AS score_risque_moy
FROM portfolio GROUP BY fumeur ORDER BY fumeur
"""


def cost_histogram(portfolio: DataFrame, width: int = 5000) -> DataFrame:
    """Row counts of predicted cost in [bin_min, bin_max) bins of a fixed width."""
    b = (F.floor(F.col("cout_predit").cast("double") / F.lit(float(width))) * F.lit(width)).cast("int")
    return (portfolio.select(b.alias("bin_min")).groupBy("bin_min")
            .agg(F.count(F.lit(1)).alias("nb"))
            .select("bin_min", (F.col("bin_min") + F.lit(width)).alias("bin_max"), "nb")
            .orderBy("bin_min"))


COST_HISTOGRAM_SQL = """
SELECT bin_min, bin_min + 5000 AS bin_max, count(*) AS nb FROM (
  SELECT (floor(cout_predit::DOUBLE / 5000.0) * 5000)::INTEGER AS bin_min FROM portfolio)
GROUP BY bin_min ORDER BY bin_min
"""


def cost_percentiles(portfolio: DataFrame, probs=PERCENTILES, names=PERCENTILE_NAMES) -> DataFrame:
    """Exact, linearly interpolated percentiles of predicted cost in one row."""
    q = exact_quantiles(portfolio, "cout_predit", probs, out="p")
    return q.select(*[half_up(F.col("p")[i], 2).alias(n) for i, n in enumerate(names)])


COST_PERCENTILES_SQL = """
WITH q AS (SELECT quantile_cont(cout_predit::DOUBLE, [0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]) AS p
           FROM portfolio)
SELECT floor(p[1] * 100 + 0.5) / 100 AS p10, floor(p[2] * 100 + 0.5) / 100 AS p25,
       floor(p[3] * 100 + 0.5) / 100 AS p50, floor(p[4] * 100 + 0.5) / 100 AS p75,
       floor(p[5] * 100 + 0.5) / 100 AS p90, floor(p[6] * 100 + 0.5) / 100 AS p95,
       floor(p[7] * 100 + 0.5) / 100 AS p99 FROM q
"""


def approx_cost_quantiles(portfolio: DataFrame, probs=PERCENTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of cost per region and overall (region null).

    A mergeable quantile sketch per group keeps memory bounded by ``accuracy`` whatever the
    group size; the relative rank error is 1 / accuracy, far inside 1%.  One scan feeds both
    the per-region rows and the grand total through a rollup.
    """
    c = F.col("cout_predit").cast("double")
    q = F.percentile_approx(c, [float(x) for x in probs], accuracy)
    names = ["q" + n[1:] for n in PERCENTILE_NAMES]
    out = (portfolio.rollup("region").agg(F.count(F.lit(1)).alias("nb"), q.alias("q"), F.grouping("region").alias("g"))
           .select("region", "nb", *[F.col("q")[i].alias(n) for i, n in enumerate(names)], "g"))
    return out.orderBy("g", "region").drop("g")


def cost_by_age(portfolio: DataFrame) -> DataFrame:
    """Mean predicted cost for each age."""
    return (portfolio.groupBy("age").agg(half_up(F.avg(F.col("cout_predit").cast("double")), 2).alias("cout_moy"))
            .orderBy("age"))


COST_BY_AGE_SQL = """
SELECT age, floor(avg(cout_predit::DOUBLE) * 100 + 0.5) / 100 AS cout_moy
FROM portfolio GROUP BY age ORDER BY age
"""


def cost_by_bmi_bin(portfolio: DataFrame) -> DataFrame:
    """Mean predicted cost per two-point BMI bin."""
    b = (F.floor(F.col("imc").cast("double") / F.lit(2.0)) * F.lit(2)).cast("int")
    return (portfolio.groupBy(b.alias("imc_bin"))
            .agg(half_up(F.avg(F.col("cout_predit").cast("double")), 2).alias("cout_moy"))
            .orderBy("imc_bin"))


COST_BY_BMI_BIN_SQL = """
SELECT (floor(imc::DOUBLE / 2.0) * 2)::INTEGER AS imc_bin,
       floor(avg(cout_predit::DOUBLE) * 100 + 0.5) / 100 AS cout_moy
FROM portfolio GROUP BY imc_bin ORDER BY imc_bin
"""


def portfolio_summary(portfolio: DataFrame) -> DataFrame:
    """One row: size, mean cost, mean score, mean age and smoker percentage."""
    return portfolio.agg(
        F.count(F.lit(1)).alias("nb_total"),
        half_up(F.avg(F.col("cout_predit").cast("double")), 2).alias("cout_moy"),
        half_up(F.avg(F.col("score_risque").cast("double")), 4).alias("score_risque_moy"),
        half_up(F.avg(F.col("age").cast("double")), 1).alias("age_moy"),
        half_up(F.avg(F.col("fumeur").cast("double")) * F.lit(100.0), 2).alias("pct_fumeurs"))


PORTFOLIO_SUMMARY_SQL = """
SELECT count(*) AS nb_total,
       floor(avg(cout_predit::DOUBLE) * 100 + 0.5) / 100 AS cout_moy,
       floor(avg(score_risque::DOUBLE) * 10000 + 0.5) / 10000 AS score_risque_moy,
       floor(avg(age::DOUBLE) * 10 + 0.5) / 10 AS age_moy,
       floor(avg(fumeur::INTEGER::DOUBLE) * 100.0 * 100 + 0.5) / 100 AS pct_fumeurs
FROM portfolio
"""


def with_bands(portfolio: DataFrame) -> DataFrame:
    return (portfolio.withColumn("tranche_age", rules.age_band(F.col("age")))
            .withColumn("categorie_imc", rules.bmi_band(F.col("imc"))))


def top_risk_profiles(portfolio: DataFrame, k: int = 10) -> DataFrame:
    """The k (age band, BMI band, smoker) groups with the highest rounded mean score."""
    return (with_bands(portfolio).groupBy("tranche_age", "categorie_imc", "fumeur")
            .agg(half_up(F.avg(F.col("score_risque").cast("double")), 4).alias("score_risque_moy"),
                 F.count(F.lit(1)).alias("nb"))
            .orderBy(F.desc("score_risque_moy"), "tranche_age", "categorie_imc", "fumeur")
            .limit(k))


TOP_RISK_PROFILES_SQL = """
WITH b AS (
  SELECT CASE WHEN age <= 30 THEN 'jeune' WHEN age <= 45 THEN 'adulte'
              WHEN age <= 55 THEN 'senior' ELSE 'senior+' END AS tranche_age,
         CASE WHEN imc::DOUBLE < 18.5 THEN 'sous-poids' WHEN imc::DOUBLE < 25 THEN 'normal'
              WHEN imc::DOUBLE < 30 THEN 'surpoids' ELSE 'obese' END AS categorie_imc,
         fumeur, score_risque::DOUBLE AS s FROM portfolio)
SELECT tranche_age, categorie_imc, fumeur,
       floor(avg(s) * 10000 + 0.5) / 10000 AS score_risque_moy, count(*) AS nb
FROM b GROUP BY ALL
ORDER BY score_risque_moy DESC, tranche_age, categorie_imc, fumeur LIMIT 10
"""


def rate_portfolio(portfolio: DataFrame, tariff=rules.PORTFOLIO_TARIFF) -> DataFrame:
    """Per row: risk class, decision, portfolio-tariff premium, log cost, age and BMI bands."""
    df = portfolio.select(
        "age", "sexe", F.col("imc").cast("double").alias("imc"), "enfants", "fumeur", "region",
        F.col("cout_predit").cast("double").alias("cout_predit"),
        F.col("score_risque").cast("double").alias("score_risque"))
    cat = rules.risk_category(F.col("cout_predit"))
    return (df.withColumn("categorie_risque", cat)
            .withColumn("decision", rules.decision(F.col("categorie_risque")))
            .withColumn("prime", rules.premium(F.col("cout_predit"), F.col("categorie_risque"), tariff))
            .withColumn("cout_log", rules.log_cost(F.col("cout_predit")))
            .withColumn("tranche_age", rules.age_band(F.col("age")))
            .withColumn("categorie_imc", rules.bmi_band(F.col("imc"))))


RATE_PORTFOLIO_SQL = """
WITH p AS (SELECT age, sexe, imc::DOUBLE AS imc, enfants, fumeur, region,
                  cout_predit::DOUBLE AS cout_predit, score_risque::DOUBLE AS score_risque FROM portfolio),
c AS (SELECT *, CASE WHEN cout_predit < 5000 THEN 'faible' WHEN cout_predit < 15000 THEN 'moyen'
                     WHEN cout_predit < 30000 THEN 'eleve' ELSE 'critique' END AS categorie_risque FROM p)
SELECT *, CASE categorie_risque WHEN 'faible' THEN 'accepter' WHEN 'moyen' THEN 'accepter'
                                WHEN 'eleve' THEN 'examiner' ELSE 'refuser' END AS decision,
       floor(cout_predit * CASE categorie_risque WHEN 'faible' THEN 1.00 WHEN 'moyen' THEN 1.15
                                WHEN 'eleve' THEN 1.35 ELSE 1.60 END::DOUBLE * 100 + 0.5) / 100 AS prime,
       ln(1.0 + cout_predit) AS cout_log,
       CASE WHEN age <= 30 THEN 'jeune' WHEN age <= 45 THEN 'adulte'
            WHEN age <= 55 THEN 'senior' ELSE 'senior+' END AS tranche_age,
       CASE WHEN imc < 18.5 THEN 'sous-poids' WHEN imc < 25 THEN 'normal'
            WHEN imc < 30 THEN 'surpoids' ELSE 'obese' END AS categorie_imc
FROM c
"""


def _fr_number(x, decimals: int):
    return F.translate(F.format_number(x, decimals), ",.", " ,")


def region_report_fr(portfolio: DataFrame) -> DataFrame:
    """cost_by_region formatted for a French export: labels, space-grouped digits, decimal comma."""
    s = cost_by_region(portfolio)
    return s.select(
        "region", rules.region_label_fr(F.col("region")).alias("libelle"),
        F.translate(F.format_number(F.col("nb"), 0), ",", " ").alias("nb_fr"),
        _fr_number(F.col("cout_moy"), 2).alias("cout_moy_fr"),
        _fr_number(F.col("cout_med"), 2).alias("cout_med_fr"))


REGION_REPORT_FR_SQL = """
WITH s AS (""" + COST_BY_REGION_SQL + """)
SELECT region,
       coalesce(CASE lower(trim(region)) WHEN 'northeast' THEN 'Nord-Est' WHEN 'northwest' THEN 'Nord-Ouest'
                WHEN 'southeast' THEN 'Sud-Est' WHEN 'southwest' THEN 'Sud-Ouest' END, region) AS libelle,
       replace(format('{:,}', nb), ',', ' ') AS nb_fr,
       translate(format('{:,.2f}', cout_moy), ',.', ' ,') AS cout_moy_fr,
       translate(format('{:,.2f}', cout_med), ',.', ' ,') AS cout_med_fr
FROM s ORDER BY cout_moy DESC, region
"""
