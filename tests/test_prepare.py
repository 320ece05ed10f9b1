import pytest
from pyspark.errors import PySparkException

from covera.operators import prepare as R


def test_rename_and_encode(spark):
    # Made-up sample lines for the test.
    df = spark.createDataFrame([(1, "female", 27.9, 0, "yes", "southwest"), (2, "homme", 33.0, 1, "non", "northeast")],
                               "line_no long, sex string, bmi double, children int, smoker string, region string")
    out = R.encode_one_hot(R.encode_binary(R.rename_columns(df))).orderBy("line_no").collect()
    assert out[0]["sexe"] == 1 and out[0]["fumeur"] == 1 and out[0]["region_southwest"] == 1
    assert out[1]["sexe"] == 0 and out[1]["fumeur"] == 0
    assert (out[1]["region_northwest"], out[1]["region_southeast"], out[1]["region_southwest"]) == (0, 0, 0)
    assert "imc" in out[0].asDict() and "bmi" not in out[0].asDict()


def test_encode_unknown_label_fails(spark):
    df = spark.createDataFrame([("Female", "yes")], "sex string, smoker string")
    with pytest.raises(PySparkException):
        R.encode_binary(df).collect()


def test_region_lookups(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, "northeast"), (9, "southwest")], "id long, name string")
    out = df.select(R.region_name(F.col("id")).alias("n"), R.region_id(F.col("name")).alias("i")).collect()
    assert (out[0]["n"], out[0]["i"]) == ("southwest", 4) and (out[1]["n"], out[1]["i"]) == ("9", 1)
    bad = spark.createDataFrame([("midland",)], "name string")
    with pytest.raises(PySparkException):
        bad.select(R.region_id(F.col("name"))).collect()


def test_page_clients(spark, sf01):
    from covera.sources.tables import read_table
    ph = read_table(spark, sf01, "policyholders")
    ids = sorted(r[0] for r in ph.where("date_suppression IS NULL").select("client_id").collect())
    page = R.page_clients(ph, skip=30, limit=500).collect()
    assert [r["client_id"] for r in page] == ids[30:130]
