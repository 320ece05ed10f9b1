"""Values that do not fit are rejected with a reason; made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from covera.functions.numeric import ratio_half_up
from covera.operators import weather as W


def test_weather_replies_that_do_not_load(spark):
    good = '{"main": {"temp": 20.5, "humidity": 40}, "rain": {"1h": 1.5}}'
    payloads = [good, good + " trailing", good + "," + good, good.replace("1.5", "5000"), good.replace("20.5", "2e9"), "[1]", None]
    now = dt.datetime(2024, 1, 5)
    landing = spark.createDataFrame([(k, now, "north", p, now) for k, p in enumerate(payloads)],
                                    "landing_id long, batch_ts timestamp_ntz, nom_region string, payload string, collected_at timestamp_ntz")
    readings, quarantine = W.weather_readings(landing, spark.createDataFrame([(1, "north")], "region_id int, nom_region string"))
    assert [r.landing_id for r in readings.collect()] == [0]
    assert {r.landing_id: r.reason for r in quarantine.collect()} == {
        1: "invalid json", 2: "invalid json", 3: "rain out of range", 4: "temperature out of range", 5: "invalid json", 6: "missing payload"}


def test_indicators_that_do_not_fit(spark):
    names = ["taux_obesite", "taux_tabagisme", "esperance_vie", "taux_diabete", "medecins_pour_100k", "taux_non_assures"]
    rows = [(1, "north", 30.0, 20.0, 80.0, 9.0, 250.0, 8.0), (2, "north", 3100.0, 20.0, 80.0, 9.0, 250.0, 8.0), (3, "north", 30.0, 20.0, 8e4, 9.0, 250.0, 8.0)]
    stats = spark.createDataFrame(rows, "stats_id long, nom_region string, " + ", ".join(f"{n} double" for n in names)).withColumn("date_extraction", F.lit("2024-01-01").cast("date"))
    ok, rejected = W.load_regional_stats(stats, spark.createDataFrame([(1, "north")], "region_id int, nom_region string"))
    assert [r.source_stats_id for r in ok.collect()] == [1]
    assert {r.source_stats_id: (r.taux_obesite, r.failed) for r in rejected.collect()} == {
        2: (3100.0, ["taux_obesite outside 0-100"]), 3: (30.0, ["esperance_vie too large"])}


def test_mean_of_a_very_large_sum(spark):
    row = spark.createDataFrame([(5 * 10**16 + 1, 10**9)], "s long, n long").select(ratio_half_up(F.col("s"), F.col("n"), 2, 2).alias("m")).first()
    assert row.m == 500000.0
