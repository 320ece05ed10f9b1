"""Weather and regional health-indicator loading, and the regional context report.

Landed weather replies are one JSON text per line (``payload``) with the region name.  The
loader parses them with ``from_json`` against a declared schema (no inference pass), keeps
the lines that load and sends every other line to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covera.functions import rules
from covera.functions.numeric import half_up, ratio_half_up
from covera.operators.ranking import id_bucket, number_rows, number_sorted

PAYLOAD_SCHEMA = "struct<main:struct<temp:double,humidity:double>,rain:struct<`1h`:double>>"

READING_COLUMNS = ["landing_id", "region_id", "temperature_moy", "humidite_moy", "precipitations", "saison",
                   "date_collecte"]


def _is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object; Spark's own readers ignore what follows it."""
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def parse_weather(landing: DataFrame, regions: DataFrame) -> DataFrame:
    """Every landing line with its parsed reading and, when it cannot load, a reason."""
    names = regions.select(F.col("nom_region").alias("_name"), "region_id")
    p = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    df = (landing.join(names, landing["nom_region"] == names["_name"], "left").drop("_name")
          .withColumn("_p", p)
          .withColumn("_obj", _is_json_object(F.col("payload"))))
    temp, hum, rain = F.col("_p.main.temp"), F.col("_p.main.humidity"), F.col("_p.rain.`1h`")
    reason = (F.when(F.col("region_id").isNull(), F.lit("unknown region"))
              .when(F.col("payload").isNull(), F.lit("missing payload"))
              .when(~F.col("_obj"), F.lit("invalid json"))
              .when(temp.isNull(), F.lit("missing main.temp"))
              .when(hum.isNull(), F.lit("missing main.humidity"))
              .when((temp < -50) | (temp > 60), F.lit("temperature out of range"))
              .when((hum < 0) | (hum > 100), F.lit("humidity out of range"))
              .when(rain < 0, F.lit("negative rain"))
              .when(half_up(rain, 2) >= 1000, F.lit("rain out of range")))
    when_ = F.coalesce(F.col("collected_at"), F.col("batch_ts"))
    return df.select(
        "landing_id", "batch_ts", "nom_region", "payload", "collected_at", "region_id",
        half_up(temp, 2).try_cast("decimal(5,2)").alias("temperature_moy"),
        half_up(hum, 2).try_cast("decimal(5,2)").alias("humidite_moy"),
        half_up(F.coalesce(rain, F.lit(0.0)), 2).try_cast("decimal(5,2)").alias("precipitations"),
        rules.season(when_).alias("saison"), when_.alias("date_collecte"), reason.alias("reason"))


def weather_readings(landing: DataFrame, regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine): one reading per loading line, copies included."""
    parsed = parse_weather(landing, regions)
    readings = parsed.where(F.col("reason").isNull()).select(*READING_COLUMNS)
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "landing_id", "batch_ts", "nom_region", "payload", "collected_at", "reason")
    return readings, quarantine


def with_new_ids(df: DataFrame, id_col: str, order_col: str, start: int = 0, bucket_width: int = 1 << 14) -> DataFrame:
    """Number rows start+1, start+2, ... in ``order_col`` order into ``id_col``."""
    out = number_rows(df, [F.col(order_col).asc()], id_bucket(order_col, bucket_width), name="_pos")
    return out.withColumn(id_col, (F.col("_pos") + F.lit(start)).cast("long")).drop("_pos")


def load_weather_readings(landing: DataFrame, regions: DataFrame, start_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """(readings with a new meteo_id, quarantine)."""
    readings, quarantine = weather_readings(landing, regions)
    return with_new_ids(readings, "meteo_id", "landing_id", start_id).select("meteo_id", *READING_COLUMNS), quarantine


_READINGS_SQL = """
WITH l AS (SELECT w.*, r.region_id, try(json(w.payload)) AS j FROM weather_landing w
           JOIN regions r ON r.nom_region = w.nom_region),
v AS (SELECT *, try_cast(json_extract(j, '$.main.temp') AS DOUBLE) AS t,
             try_cast(json_extract(j, '$.main.humidity') AS DOUBLE) AS h,
             try_cast(json_extract(j, '$.rain."1h"') AS DOUBLE) AS r1,
             coalesce(collected_at, batch_ts) AS d
      FROM l WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
readings AS (
  SELECT landing_id, region_id,
         (floor(t * 100 + 0.5) / 100)::DECIMAL(5,2) AS temperature_moy,
         (floor(h * 100 + 0.5) / 100)::DECIMAL(5,2) AS humidite_moy,
         (floor(coalesce(r1, 0.0) * 100 + 0.5) / 100)::DECIMAL(5,2) AS precipitations,
         CASE WHEN month(d) IN (12, 1, 2) THEN 'hiver' WHEN month(d) IN (3, 4, 5) THEN 'printemps'
              WHEN month(d) IN (6, 7, 8) THEN 'ete' ELSE 'automne' END AS saison,
         d AS date_collecte
  FROM v WHERE t IS NOT NULL AND h IS NOT NULL AND t BETWEEN -50 AND 60 AND h BETWEEN 0 AND 100
         AND coalesce(r1, 0) >= 0)
"""

LOAD_WEATHER_READINGS_SQL = _READINGS_SQL + """
SELECT row_number() OVER (ORDER BY landing_id) AS meteo_id, * FROM readings
"""

WEATHER_READINGS_SQL = _READINGS_SQL + "SELECT * FROM readings"


def latest_weather(readings: DataFrame, regions: DataFrame, region: str | None = None,
                   saison: str | None = None) -> DataFrame:
    """The latest reading per region (by date_collecte, then larger landing_id), after filters."""
    df = readings.join(regions.select("region_id", "nom_region"), "region_id", "inner")
    if region is not None:
        df = df.where(F.col("nom_region") == region)
    if saison is not None:
        df = df.where(F.col("saison") == saison)
    cols = ["nom_region", "landing_id", "temperature_moy", "humidite_moy", "precipitations", "saison", "date_collecte"]
    s = F.max_by(F.struct(*cols), F.struct("date_collecte", "landing_id"))
    return df.groupBy("region_id").agg(s.alias("_l")).select("region_id", "_l.*")


def latest_weather_sql(saison: str | None = None) -> str:
    cond = "" if saison is None else f"WHERE saison = '{saison}'"
    return WEATHER_READINGS_SQL.replace("SELECT * FROM readings", "") + f"""
SELECT region_id, nom_region, landing_id, temperature_moy, humidite_moy, precipitations, saison, date_collecte
FROM (SELECT x.*, g.nom_region, row_number() OVER (PARTITION BY x.region_id ORDER BY date_collecte DESC, landing_id DESC) AS rn
      FROM readings x JOIN regions g USING (region_id) {cond}) WHERE rn = 1
"""


def weather_history(readings: DataFrame, regions: DataFrame, region: str | None = None,
                    saison: str | None = None) -> DataFrame:
    """Readings newest first, numbered from 1, optionally for one region name and season."""
    df = readings
    if region is not None:
        df = df.join(regions.where(F.col("nom_region") == region).select("region_id"), "region_id", "left_semi")
    if saison is not None:
        df = df.where(F.col("saison") == saison)
    out = number_sorted(df.select(*READING_COLUMNS), [F.col("date_collecte").desc(), F.col("landing_id").desc()])
    return out.select("position", *READING_COLUMNS)


def valid_regional_stats(stats: DataFrame, regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(indicator rows with region ids, rejected rows with a reason).

    Rejected rows keep their values as they came.  Unknown or differently written region names are dropped without error.
    """
    named = stats.join(regions.select("nom_region", "region_id"), "nom_region", "inner")
    rates = ["taux_obesite", "taux_tabagisme", "taux_diabete", "taux_non_assures"]
    r2 = {c: half_up(F.col(c), 2) for c in rates + ["esperance_vie", "medecins_pour_100k"]}
    bad = [F.when((r2[c] < 0) | (r2[c] > 100), F.lit(f"{c} outside 0-100")) for c in rates]
    bad += [F.when(r2["esperance_vie"] <= 0, F.lit("esperance_vie not above 0")),
            F.when(r2["medecins_pour_100k"] <= 0, F.lit("medecins_pour_100k not above 0"))]
    bad += [F.when(r2[c] >= limit, F.lit(f"{c} too large")) for c, limit in (("esperance_vie", 1000), ("medecins_pour_100k", 10000))]
    checked = named.withColumn("failed", F.array_compact(F.array(*bad)))
    rejected = checked.where(F.size("failed") > 0).withColumnRenamed("stats_id", "source_stats_id")
    ok = checked.where(F.size("failed") == 0).select(
        F.col("stats_id").alias("source_stats_id"), "region_id",
        *[r2[c].try_cast("decimal(5,2)").alias(c) for c in ["taux_obesite", "taux_tabagisme", "esperance_vie", "taux_diabete"]],
        r2["medecins_pour_100k"].try_cast("decimal(6,2)").alias("medecins_pour_100k"),
        r2["taux_non_assures"].try_cast("decimal(5,2)").alias("taux_non_assures"),
        "date_extraction")
    return ok, rejected


def load_regional_stats(stats: DataFrame, regions: DataFrame, start_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """(valid indicator rows with a new stats_id, rejected rows with a reason)."""
    ok, rejected = valid_regional_stats(stats, regions)
    out = with_new_ids(ok, "stats_id", "source_stats_id", start_id)
    return out.select("stats_id", "source_stats_id", "region_id", "taux_obesite", "taux_tabagisme", "esperance_vie",
                      "taux_diabete", "medecins_pour_100k", "taux_non_assures", "date_extraction"), rejected


LOAD_REGIONAL_STATS_SQL = """
WITH s AS (SELECT s.stats_id AS source_stats_id, r.region_id,
  floor(taux_obesite * 100 + 0.5) / 100 AS o, floor(taux_tabagisme * 100 + 0.5) / 100 AS t,
  floor(esperance_vie * 100 + 0.5) / 100 AS e, floor(taux_diabete * 100 + 0.5) / 100 AS d,
  floor(medecins_pour_100k * 100 + 0.5) / 100 AS m, floor(taux_non_assures * 100 + 0.5) / 100 AS n, date_extraction
  FROM stats_landing s JOIN regions r ON r.nom_region = s.nom_region),
ok AS (SELECT * FROM s WHERE coalesce(o BETWEEN 0 AND 100, true) AND coalesce(t BETWEEN 0 AND 100, true)
       AND coalesce(d BETWEEN 0 AND 100, true) AND coalesce(n BETWEEN 0 AND 100, true)
       AND coalesce(e > 0, true) AND coalesce(m > 0, true))
SELECT row_number() OVER (ORDER BY source_stats_id) AS stats_id, source_stats_id, region_id,
       o::DECIMAL(5,2) AS taux_obesite, t::DECIMAL(5,2) AS taux_tabagisme, e::DECIMAL(5,2) AS esperance_vie,
       d::DECIMAL(5,2) AS taux_diabete, m::DECIMAL(6,2) AS medecins_pour_100k, n::DECIMAL(5,2) AS taux_non_assures,
       date_extraction FROM ok
"""

INDICATORS = ["taux_obesite", "taux_tabagisme", "esperance_vie", "taux_diabete", "medecins_pour_100k",
              "taux_non_assures"]


def latest_indicators(stats: DataFrame, regions: DataFrame) -> DataFrame:
    """Latest landed indicators per region name (by date_extraction, then larger stats_id), unrounded."""
    named = stats.join(regions.select("nom_region"), "nom_region", "left_semi")
    s = F.max_by(F.struct(*INDICATORS), F.struct("date_extraction", "stats_id"))
    return named.groupBy("nom_region").agg(s.alias("_s")).select(F.col("nom_region").alias("region"), "_s.*")


def regional_context(portfolio: DataFrame, readings: DataFrame, stats: DataFrame, regions: DataFrame) -> DataFrame:
    """Portfolio figures per region with the latest weather and health indicators.

    Both sides are reduced to one row per region before the joins, so nothing multiplies.
    """
    pf = portfolio.groupBy("region").agg(
        F.count(F.lit(1)).alias("nb"),
        half_up(F.avg(F.col("cout_predit").cast("double")), 2).alias("cout_moy"),
        half_up(F.avg(F.col("imc").cast("double")), 2).alias("imc_moy"),
        ratio_half_up(F.count_if(F.col("fumeur")) * 100, F.count(F.lit(1)), 2).alias("taux_fumeurs"))
    w = latest_weather(readings, regions).select(
        F.col("nom_region").alias("region"), "temperature_moy", "humidite_moy", "precipitations", "saison")
    return (pf.join(w, "region", "inner").join(latest_indicators(stats, regions), "region", "inner")
            .orderBy("region"))


REGIONAL_CONTEXT_SQL = WEATHER_READINGS_SQL.replace("SELECT * FROM readings", "") + """,
pf AS (SELECT region, count(*) AS nb, floor(avg(cout_predit::DOUBLE) * 100 + 0.5) / 100 AS cout_moy,
              floor(avg(imc::DOUBLE) * 100 + 0.5) / 100 AS imc_moy,
              ((20000 * count(*) FILTER (WHERE fumeur) + count(*)) - ((20000 * count(*) FILTER (WHERE fumeur) + count(*)) % (2 * count(*)) + 2 * count(*)) % (2 * count(*))) // (2 * count(*)) / 100.0 AS taux_fumeurs
       FROM portfolio GROUP BY region),
w AS (SELECT g.nom_region AS region, temperature_moy, humidite_moy, precipitations, saison FROM (
        SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY date_collecte DESC, landing_id DESC) AS rn FROM readings) x
      JOIN regions g USING (region_id) WHERE rn = 1),
s AS (SELECT nom_region AS region, taux_obesite, taux_tabagisme, esperance_vie, taux_diabete, medecins_pour_100k, taux_non_assures
      FROM (SELECT *, row_number() OVER (PARTITION BY nom_region ORDER BY date_extraction DESC, stats_id DESC) AS rn
            FROM stats_landing WHERE nom_region IN (SELECT nom_region FROM regions)) WHERE rn = 1)
SELECT * FROM pf JOIN w USING (region) JOIN s USING (region) ORDER BY region
"""
