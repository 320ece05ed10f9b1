"""Profiling and statistics jobs: the numbers behind exploration plots, computed in Spark.

Each job is one or two aggregation passes.  Anything per row stays a native expression;
only fixed-size results (a few dozen rows, or a 9 x 9 moment matrix) reach the driver.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covera.functions import rules
from covera.operators.quantiles import exact_quantiles

_NUMERIC = ("bigint", "int", "double", "float", "smallint", "tinyint")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, row count, real non-null count and, for numbers, moments and quartiles."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in df.schema.fields:
        c, t = F.col(f.name), f.dataType.simpleString()
        aggs.append(F.count(c).alias(f"{f.name}__nn"))
        if t in _NUMERIC:
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"{f.name}__mean"), F.stddev_samp(x).alias(f"{f.name}__std"),
                     F.min(x).alias(f"{f.name}__min"), F.max(x).alias(f"{f.name}__max")]
    numeric = [f.name for f in df.schema.fields if f.dataType.simpleString() in _NUMERIC]
    one = df.agg(*aggs)
    if numeric:
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x"))
                                             for c in numeric])).alias("_e")).select("_e.c", "_e.x")
        quart = exact_quantiles(long, "x", [0.25, 0.5, 0.75], ["c"], out="q").collect()
        qmap = {r["c"]: r["q"] for r in quart}
        for c in numeric:
            qv = qmap.get(c)
            one = one.withColumn(f"{c}__q", F.array(*[F.lit(None if qv is None else v).cast("double")
                                                     for v in (qv or [None] * 3)]))
    rows = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        num = t in _NUMERIC
        def g(s, i=None):
            if not num:
                return F.lit(None).cast("double")
            col = F.col(f"{f.name}__{s}")
            return col[i] if i is not None else col
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(t).alias("data_type"),
                             F.col("_n").alias("nb_rows"), F.col(f"{f.name}__nn").alias("non_null"),
                             g("mean").alias("mean"), g("std").alias("std"), g("min").alias("min"),
                             g("q", 0).alias("q25"), g("q", 1).alias("q50"), g("q", 2).alias("q75"),
                             g("max").alias("max")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


PROFILE_COLUMNS_SQL = """
WITH c AS (SELECT unnest(['line_no', 'age', 'sex', 'bmi', 'children', 'smoker', 'region', 'charges']) AS column_name)
SELECT 'line_no' AS column_name, 'bigint' AS data_type, count(*) AS nb_rows, count(line_no) AS non_null,
  avg(line_no::DOUBLE) AS mean, stddev_samp(line_no::DOUBLE) AS std, min(line_no)::DOUBLE AS min,
  quantile_cont(line_no::DOUBLE, 0.25) AS q25, quantile_cont(line_no::DOUBLE, 0.5) AS q50,
  quantile_cont(line_no::DOUBLE, 0.75) AS q75, max(line_no)::DOUBLE AS max FROM insurance_raw
UNION ALL SELECT 'age', CASE typeof(any_value(age)) WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' ELSE 'double' END, count(*), count(age), avg(age::DOUBLE), stddev_samp(age::DOUBLE), min(age)::DOUBLE,
  quantile_cont(age::DOUBLE, 0.25), quantile_cont(age::DOUBLE, 0.5), quantile_cont(age::DOUBLE, 0.75), max(age)::DOUBLE FROM insurance_raw
UNION ALL SELECT 'sex', 'string', count(*), count(sex), NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM insurance_raw
UNION ALL SELECT 'bmi', 'double', count(*), count(bmi), avg(bmi), stddev_samp(bmi), min(bmi),
  quantile_cont(bmi, 0.25), quantile_cont(bmi, 0.5), quantile_cont(bmi, 0.75), max(bmi) FROM insurance_raw
UNION ALL SELECT 'children', CASE typeof(any_value(children)) WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' ELSE 'double' END,
  count(*), count(children), avg(children), stddev_samp(children), min(children),
  quantile_cont(children, 0.25), quantile_cont(children, 0.5), quantile_cont(children, 0.75), max(children) FROM insurance_raw
UNION ALL SELECT 'smoker', 'string', count(*), count(smoker), NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM insurance_raw
UNION ALL SELECT 'region', 'string', count(*), count(region), NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM insurance_raw
UNION ALL SELECT 'charges', 'double', count(*), count(charges), avg(charges), stddev_samp(charges), min(charges),
  quantile_cont(charges, 0.25), quantile_cont(charges, 0.5), quantile_cont(charges, 0.75), max(charges) FROM insurance_raw
"""


def _dimensions(portfolio: DataFrame, value: Column) -> DataFrame:
    """Long form (dimension, level, x): each row once overall and once per grouping column."""
    dims = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("level")),
        F.struct(F.lit("fumeur").alias("dimension"), F.col("fumeur").cast("string").alias("level")),
        F.struct(F.lit("region").alias("dimension"), F.col("region").alias("level")),
        F.struct(F.lit("sexe").alias("dimension"), F.col("sexe").alias("level")))
    return portfolio.select(value.alias("x"), F.explode(dims).alias("d")).select("d.dimension", "d.level", "x")


_NO_LEVEL = "\u0000"


def box_stats(portfolio: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of cost overall and by smoker, region, sex."""
    long = _dimensions(portfolio, F.col("cout_predit").cast("double"))
    keyed = long.withColumn("_lvl", F.coalesce(F.col("level"), F.lit(_NO_LEVEL)))
    q = (exact_quantiles(keyed, "x", [0.25, 0.5, 0.75], ["dimension", "_lvl"])
         .select("dimension", F.when(F.col("_lvl") != _NO_LEVEL, F.col("_lvl")).alias("level"),
                 F.col("n").alias("nb"), F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
         .withColumn("iqr", F.col("q3") - F.col("q1")))
    lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    fences = q.select(F.col("dimension").alias("_d"), F.col("level").alias("_l"), lo.alias("lo"), hi.alias("hi"))
    w = (long.join(fences, (F.col("dimension") == F.col("_d")) & F.col("level").eqNullSafe(F.col("_l")), "inner")
         .groupBy(F.col("_d"), F.col("_l"))
         .agg(F.min(F.when(F.col("x") >= F.col("lo"), F.col("x"))).alias("whisker_low"),
              F.max(F.when(F.col("x") <= F.col("hi"), F.col("x"))).alias("whisker_high"),
              F.count_if((F.col("x") < F.col("lo")) | (F.col("x") > F.col("hi"))).alias("nb_outliers")))
    return (q.join(w, (F.col("dimension") == F.col("_d")) & F.col("level").eqNullSafe(F.col("_l")), "inner")
            .select("dimension", "level", "nb", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
                    "nb_outliers"))


BOX_STATS_SQL = """
WITH l AS (SELECT 'all' AS dimension, NULL::VARCHAR AS level, cout_predit::DOUBLE AS x FROM portfolio
           UNION ALL SELECT 'fumeur', fumeur::VARCHAR, cout_predit::DOUBLE FROM portfolio
           UNION ALL SELECT 'region', region, cout_predit::DOUBLE FROM portfolio
           UNION ALL SELECT 'sexe', sexe, cout_predit::DOUBLE FROM portfolio),
q AS (SELECT dimension, level, count(*) AS nb, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM l GROUP BY ALL)
SELECT q.dimension, q.level, nb, q1, median, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS nb_outliers
FROM q JOIN l ON l.dimension = q.dimension AND l.level IS NOT DISTINCT FROM q.level
GROUP BY q.dimension, q.level, nb, q1, median, q3
"""

HIST_BINS = 50
KDE_POINTS = 200


MOMENTS = 14


def _hermite(terms: int) -> list[list[int]]:
    """Coefficients, from the constant up, of the first Hermite polynomials He_0, He_1, ..."""
    found = [[1], [0, 1]]
    while len(found) < terms:
        last, before = [0, *found[-1]], found[-2]
        found.append([c - (len(found) - 1) * (before[k] if k < len(before) else 0) for k, c in enumerate(last)])
    return found[:terms]


def cost_density(portfolio: DataFrame, bins: int = HIST_BINS, points: int = KDE_POINTS) -> DataFrame:
    """Equal-width histogram and Gaussian kernel density of cost, overall and by smoking.

    One scan finds the range and spread of each group, at once; a second one sums costs per cell,
    at most a quarter of a bandwidth wide.  A cell keeps the powers of its costs' distances to its middle,
    which give its part of the kernel sum at any point: exp(-(t - s)^2 / 2) is exp(-t^2 / 2) times
    the sum of He_p(t) s^p / p!.  With s up to 1/8, the terms left out add less than 1e-16 a row.

    A group whose costs are all equal has no density (null); a group without costs is absent.
    """
    smoker = F.coalesce(F.col("fumeur"), F.lit(False))
    df = portfolio.select(F.col("cout_predit").cast("double").alias("x"), smoker.alias("smoker")).where("x is not null")
    members = {"all": F.lit(True), "fumeur=true": F.col("smoker"), "fumeur=false": ~F.col("smoker")}
    figures = [f(F.when(m, F.col("x"))) for m in members.values() for f in (F.count, F.min, F.max, F.stddev_samp)]
    found = df.agg(*[f.alias(str(i)) for i, f in enumerate(figures)]).first()
    stats = []
    for i, grp in enumerate(members):
        n, low, high, spread = found[4 * i:4 * i + 4]
        if n:
            stats.append((grp, n, low, high, (high - low) / bins, spread * n ** -0.2 if spread else None))
    groups = df.sparkSession.createDataFrame(stats, "grp string, n long, x_min double, x_max double, w double, h double")
    width = min((s[5] for s in stats if s[5]), default=4.0) / 4

    def bin_of(grp: str) -> Column:
        low, w = next(((s[2], s[4]) for s in stats if s[0] == grp), (0.0, 0.0))
        return F.least(F.floor((F.col("x") - low) / w), F.lit(bins - 1)).cast("int") if w > 0 else F.lit(0)

    place = F.col("x") / width
    cells = df.groupBy("smoker", F.rint(place).alias("cell"), bin_of("all").alias("bin"),
                       F.when(F.col("smoker"), bin_of("fumeur=true")).otherwise(bin_of("fumeur=false")).alias("own_bin")).agg(
        F.count(F.lit(1)).alias("m0"), *[F.sum(F.pow(place - F.rint(place), F.lit(p))).alias(f"m{p}") for p in range(1, MOMENTS)])
    own = F.when(F.col("smoker"), F.lit("fumeur=true")).otherwise(F.lit("fumeur=false"))
    both = F.array(F.struct(F.lit("all").alias("grp"), F.col("bin")), F.struct(own.alias("grp"), F.col("own_bin").alias("bin")))
    parts = cells.withColumn("_g", F.explode(both)).withColumn("grp", F.col("_g.grp")).withColumn("bin", F.col("_g.bin")).join(F.broadcast(groups), "grp")

    powers = [F.col(f"m{p}") * F.pow(F.lit(width) / F.col("h"), F.lit(p)) / F.lit(float(math.factorial(p))) for p in range(MOMENTS)]
    hermite = _hermite(MOMENTS)
    factors = [sum((powers[p] * float(hermite[p][k]) for p in range(k, MOMENTS) if hermite[p][k]), F.lit(0.0)) for k in range(MOMENTS)]
    step = (F.col("x_max") - F.col("x_min")) / F.lit(float(points - 1))
    spots = F.explode(F.concat(F.array(F.struct(F.lit("hist").alias("kind"), F.col("bin").alias("idx"))),
                               F.transform(F.sequence(F.lit(0), F.lit(points - 1)), lambda j: F.struct(F.lit("kde").alias("kind"), j.alias("idx")))))
    spread_out = (parts.select("grp", "m0", "h", "x_min", (F.col("cell") * width).alias("middle"), step.alias("step"), *[f.alias(f"f{k}") for k, f in enumerate(factors)], spots.alias("_s"))
                  .withColumn("t", (F.col("x_min") + F.col("_s.idx") * F.col("step") - F.col("middle")) / F.col("h")))
    series = F.col(f"f{MOMENTS - 1}")
    for k in reversed(range(MOMENTS - 1)):
        series = series * F.col("t") + F.col(f"f{k}")
    kernel = F.when(F.abs("t") < 30, F.exp(-F.col("t") * F.col("t") / 2) * series).when(F.col("t").isNotNull(), 0.0)
    sums = spread_out.groupBy("grp", "_s.kind", "_s.idx").agg(F.sum("m0").alias("count"), F.sum(kernel).alias("kernels"))

    hist, kde = F.col("kind") == "hist", F.col("kind") == "kde"
    grid = groups.select("*", F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(k).alias("size")) for kind, k in (("hist", bins), ("kde", points))])).alias("_k"))
    grid = grid.select("*", "_k.kind", F.explode(F.sequence(F.lit(0), F.col("_k.size") - 1)).alias("idx"))
    count = F.when(hist, F.coalesce("count", F.lit(0)))
    return grid.join(sums, ["grp", "kind", "idx"], "left").select(
        "grp", "kind", "idx", (F.col("x_min") + F.col("idx") * F.when(kde, step).otherwise(F.col("w"))).alias("x"), count.cast("long").alias("count"),
        F.when(hist, F.try_divide(count.cast("double"), F.col("n") * F.col("w")))
        .otherwise(F.greatest(F.col("kernels"), F.when(F.col("kernels").isNotNull(), 0.0)) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def value_counts(portfolio: DataFrame) -> DataFrame:
    """Count and share of each level of the categorical columns and the cost-based risk class."""
    items = F.array(
        F.struct(F.lit("sexe").alias("column_name"), F.col("sexe").alias("level")),
        F.struct(F.lit("fumeur").alias("column_name"), F.col("fumeur").cast("string").alias("level")),
        F.struct(F.lit("region").alias("column_name"), F.col("region").alias("level")),
        F.struct(F.lit("enfants").alias("column_name"), F.col("enfants").cast("string").alias("level")),
        F.struct(F.lit("categorie_risque").alias("column_name"),
                 rules.risk_category(F.col("cout_predit")).alias("level")))
    counts = (portfolio.select(F.explode(items).alias("i")).select("i.*")
              .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("nb")))
    total = F.sum("nb").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("nb") / total)


VALUE_COUNTS_SQL = """
WITH l AS (SELECT 'sexe' AS column_name, sexe AS level FROM portfolio
           UNION ALL SELECT 'fumeur', fumeur::VARCHAR FROM portfolio
           UNION ALL SELECT 'region', region FROM portfolio
           UNION ALL SELECT 'enfants', enfants::VARCHAR FROM portfolio
           UNION ALL SELECT 'categorie_risque', CASE WHEN cout_predit::DOUBLE < 5000 THEN 'faible'
             WHEN cout_predit::DOUBLE < 15000 THEN 'moyen' WHEN cout_predit::DOUBLE < 30000 THEN 'eleve' ELSE 'critique' END FROM portfolio)
SELECT column_name, level, count(*) AS nb, count(*) / (SELECT count(*) FROM portfolio) AS share FROM l GROUP BY ALL
"""

CORR_VARS = ("age", "imc", "enfants", "sexe", "fumeur", "cout_predit")


def _corr_inputs(portfolio: DataFrame) -> DataFrame:
    return portfolio.select(
        F.col("age").cast("double").alias("age"), F.col("imc").cast("double").alias("imc"),
        F.col("enfants").cast("double").alias("enfants"),
        F.when(F.col("sexe") == "femme", 1.0).otherwise(0.0).alias("sexe"),
        F.when(F.col("fumeur"), 1.0).otherwise(0.0).alias("fumeur"),
        F.col("cout_predit").cast("double").alias("cout_predit"))


def correlation_matrix(portfolio: DataFrame, variables=CORR_VARS) -> DataFrame:
    """Pearson correlation of every ordered pair, null when either variable is constant."""
    df = _corr_inputs(portfolio)
    aggs = [F.stddev_samp(v).alias(f"sd_{v}") for v in variables]
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    aggs += [F.covar_samp(a, b).alias(f"cv_{a}_{b}") for a, b in pairs]
    one = df.agg(*aggs)
    out = []
    for a in variables:
        for b in variables:
            if a == b:
                r = F.when(F.col(f"sd_{a}") > 0, F.lit(1.0))
            else:
                x, y = (a, b) if variables.index(a) < variables.index(b) else (b, a)
                r = F.when((F.col(f"sd_{x}") > 0) & (F.col(f"sd_{y}") > 0),
                           F.col(f"cv_{x}_{y}") / (F.col(f"sd_{x}") * F.col(f"sd_{y}")))
            out.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
    return one.select(F.explode(F.array(*out)).alias("p")).select("p.*")


AGE_GROUPS = (("18-25", 25), ("26-35", 35), ("36-45", 45), ("46-55", 55), ("56-65", 65))


def age_group(age: Column) -> Column:
    """Right-closed age groups (0, 25], (25, 35], ... (55, 65]; outside gives null."""
    expr = F.when(age <= 0, F.lit(None).cast("string"))
    for label, upper in AGE_GROUPS:
        expr = expr.when(age <= upper, F.lit(label))
    return expr


def segment_means(portfolio: DataFrame) -> DataFrame:
    """Smoker rate by region and by sex x age group, and mean children by age x sex."""
    smoke = F.col("fumeur").cast("double")
    a = (portfolio.groupBy("region").agg(F.count(F.lit(1)).alias("nb"), F.avg(smoke).alias("value"))
         .select(F.lit("smoker_by_region").alias("segment"), F.col("region").alias("level_1"),
                 F.lit(None).cast("string").alias("level_2"), "nb", "value"))
    b = (portfolio.withColumn("g", age_group(F.col("age"))).where(F.col("g").isNotNull())
         .groupBy("g", "sexe").agg(F.count(F.lit(1)).alias("nb"), F.avg(smoke).alias("value"))
         .select(F.lit("smoker_by_age_sex").alias("segment"), F.col("g").alias("level_1"),
                 F.col("sexe").alias("level_2"), "nb", "value"))
    c = (portfolio.groupBy("age", "sexe").agg(F.count(F.lit(1)).alias("nb"),
                                              F.avg(F.col("enfants").cast("double")).alias("value"))
         .select(F.lit("children_by_age_sex").alias("segment"), F.col("age").cast("string").alias("level_1"),
                 F.col("sexe").alias("level_2"), "nb", "value"))
    return a.unionByName(b).unionByName(c)


SEGMENT_MEANS_SQL = """
SELECT 'smoker_by_region' AS segment, region AS level_1, NULL::VARCHAR AS level_2, count(*) AS nb,
       avg(fumeur::INTEGER::DOUBLE) AS value FROM portfolio GROUP BY region
UNION ALL
SELECT 'smoker_by_age_sex', g, sexe, count(*), avg(fumeur::INTEGER::DOUBLE) FROM (
  SELECT *, CASE WHEN age <= 0 THEN NULL WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
                 WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' WHEN age <= 65 THEN '56-65' END AS g
  FROM portfolio) WHERE g IS NOT NULL GROUP BY g, sexe
UNION ALL
SELECT 'children_by_age_sex', age::VARCHAR, sexe, count(*), avg(enfants::DOUBLE) FROM portfolio GROUP BY age, sexe
"""


def _trend(df: DataFrame, fit: str, grp: str, x: Column, y: Column) -> DataFrame:
    d = df.select(F.col(grp).cast("string").alias("grp"), x.cast("double").alias("x"), y.cast("double").alias("y"))
    agg = d.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    return agg.select(
        F.lit(fit).alias("fit"), "grp", "n", slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when((F.col("vx") > 0) & (F.col("vy") > 0),
               F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"))


def group_trends(portfolio: DataFrame) -> DataFrame:
    """Least-squares lines per group: cost on age by region, BMI on age by sex."""
    return (_trend(portfolio, "cost_on_age", "region", F.col("age"), F.col("cout_predit"))
            .unionByName(_trend(portfolio, "bmi_on_age", "sexe", F.col("age"), F.col("imc"))))


def standardize(df: DataFrame, columns=("age", "imc", "enfants", "charges"), key: str = "line_no") -> DataFrame:
    """Z-scores with the population standard deviation; 0 when the deviation is 0."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns])
    j = df.crossJoin(stats)
    return j.select(key, *[F.when(F.col(f"s_{c}") > 0, (F.col(c).cast("double") - F.col(f"m_{c}")) / F.col(f"s_{c}"))
                           .otherwise(F.lit(0.0)).alias(f"{c}_z") for c in columns])


def fit_sample_distributions(accepted: DataFrame) -> DataFrame:
    """Distribution parameters of the accepted sample lines (see maintenance.accepted_sample).

    Rows (measure, region, level, value): age moments, frequencies of children, sex and
    region, and per region the BMI moments and smoker rate.
    """
    overall = accepted.agg(F.avg(F.col("age").cast("double")).alias("m"),
                           F.stddev_samp(F.col("age").cast("double")).alias("s"))
    ages = overall.select(F.explode(F.array(
        F.struct(F.lit("age_mean").alias("measure"), F.col("m").alias("value")),
        F.struct(F.lit("age_std").alias("measure"), F.col("s").alias("value")))).alias("r")).select(
        "r.measure", F.lit(None).cast("string").alias("region"), F.lit(None).cast("string").alias("level"), "r.value")
    total = accepted.agg(F.count(F.lit(1)).alias("_total"))
    freqs = freq_from(accepted.withColumn("_children", F.col("children").cast("int")), total)
    per_region = accepted.groupBy("region_name").agg(
        F.avg("bmi").alias("bm"), F.stddev_samp("bmi").alias("bs"),
        F.avg(F.when(F.col("smoker_label") == "yes", 1.0).otherwise(0.0)).alias("sr"))
    reg = per_region.select(F.explode(F.array(
        F.struct(F.lit("bmi_mean").alias("measure"), F.col("bm").alias("value")),
        F.struct(F.lit("bmi_std").alias("measure"), F.col("bs").alias("value")),
        F.struct(F.lit("smoker_rate").alias("measure"), F.col("sr").alias("value")))).alias("r"),
        F.col("region_name").alias("region")).select(
        "r.measure", "region", F.lit(None).cast("string").alias("level"), "r.value")
    return ages.unionByName(freqs).unionByName(reg)


def freq_from(src: DataFrame, total: DataFrame) -> DataFrame:
    def freq(measure, col):
        return (src.groupBy(col).agg(F.count(F.lit(1)).alias("c")).crossJoin(total)
                .select(F.lit(measure).alias("measure"), F.lit(None).cast("string").alias("region"),
                        F.col(col).cast("string").alias("level"), (F.col("c") / F.col("_total")).alias("value")))
    return (freq("children_freq", "_children").unionByName(freq("sex_freq", "sex_label"))
            .unionByName(freq("region_freq", "region_name")))


def t_sf2(t: float, dof: float) -> float:
    """Two-sided tail probability P(|T| > |t|) of Student's t.

    With t = sqrt(dof) tan(angle) the density becomes a power of the cosine, which is integrated
    from the angle of t to where it has fallen by twenty orders of magnitude.
    """
    power, start = dof - 1.0, math.atan(abs(t) / math.sqrt(dof))
    stop = math.acos(math.cos(start) * math.exp(-46.0 / power)) if power > 0 else math.pi / 2
    nodes, weights = np.polynomial.legendre.leggauss(100)
    angles = start + (stop - start) * (nodes + 1) / 2
    scale = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(math.pi) / 2
    return float((stop - start) * (weights * np.exp(power * np.log(np.cos(angles)) + scale)).sum())


def t_quantile(p: float, dof: float) -> float:
    """Quantile of Student's t for p in (0.5, 1), by bisection on the tail probability."""
    lo, hi = 0.0, 1e3
    target = 2.0 * (1.0 - p)
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_sf2(mid, dof) > target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0
