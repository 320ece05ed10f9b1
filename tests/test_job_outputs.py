"""What jobs write beside the rows that they return."""

import csv
import datetime as dt
import glob
import json
from covera.plans import book, weather

EXPORT = ("client_id long, age int, sexe string, imc decimal(5,2), enfants int, fumeur boolean, region string, email string, telephone string, "
          "contrats array<struct<type_couverture:string,statut:string,prime_mensuelle:decimal(10,2),prime_annuelle:decimal(12,2),date_debut:date>>")


def test_rejected_predictions_and_load_reports_are_written(spark, sf01, tmp_path):
    priced = book.price_predictions(spark, sf01, f"{tmp_path}/prices")
    rejected = spark.read.parquet(f"{tmp_path}/prices/rejected")
    assert priced.count() + rejected.count() == spark.read.parquet(f"{sf01}/predictions.parquet").count()
    assert rejected.where("reason is null").count() == 0
    for job in (weather.load_weather_readings, weather.load_regional_stats):
        for loads in (1, 2):
            table = job(spark, sf01, f"{tmp_path}/{job.__name__}")
            report = spark.read.parquet(f"{tmp_path}/{job.__name__}/report")
            assert report.count() == loads and table.count() == sum(r["appended"] for r in report.collect())
    assert len(glob.glob(f"{tmp_path}/load_weather_readings/archive/load=*")) == 2
