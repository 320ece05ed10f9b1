import pytest

from conftest import assert_same, duck, sf_dir
from covera.operators import weather as W
from covera.plans import weather as J


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_weather_readings(spark, folder, tmp_path):
    d = sf_dir(folder)
    assert_same(J.load_weather_readings(spark, d, out_dir=str(tmp_path / "w")), d, W.LOAD_WEATHER_READINGS_SQL,
                ordered=False)
    q = spark.read.parquet(str(tmp_path / "w" / "quarantine"))
    total = duck(d, "SELECT count(*) FROM weather_landing")[0][0]
    assert q.count() + spark.read.parquet(str(tmp_path / "w" / "donnees_meteo")).count() == total
    assert q.where("reason IS NULL").count() == 0


def test_load_appends_with_fresh_ids(spark, sf01, tmp_path):
    out = str(tmp_path / "w")
    J.load_weather_readings(spark, sf01, out_dir=out)
    n1 = spark.read.parquet(out + "/donnees_meteo").count()
    J.load_weather_readings(spark, sf01, out_dir=out)
    df = spark.read.parquet(out + "/donnees_meteo")
    assert df.count() == 2 * n1 and df.select("meteo_id").distinct().count() == 2 * n1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("saison", [None, "hiver"])
def test_latest_weather(spark, folder, saison):
    d = sf_dir(folder)
    assert_same(J.latest_weather(spark, d, saison=saison), d, W.latest_weather_sql(saison), ordered=False)


@pytest.mark.parametrize("region,saison", [("southeast", "ete"), (None, None)])
def test_weather_history(spark, sf01, region, saison):
    out = J.weather_history(spark, sf01, region=region, saison=saison).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, len(out) + 1))
    keys = [(r["date_collecte"], r["landing_id"]) for r in out]
    assert keys == sorted(keys, reverse=True)
    cond = []
    if saison:
        cond.append(f"saison = '{saison}'")
    if region:
        cond.append(f"region_id = (SELECT region_id FROM regions WHERE nom_region = '{region}')")
    where = ("WHERE " + " AND ".join(cond)) if cond else ""
    assert len(out) == duck(sf01, W.WEATHER_READINGS_SQL.replace("SELECT * FROM readings",
                                                                 f"SELECT count(*) FROM readings {where}"))[0][0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_regional_stats(spark, folder, tmp_path):
    d = sf_dir(folder)
    assert_same(J.load_regional_stats(spark, d, out_dir=str(tmp_path / "s")), d, W.LOAD_REGIONAL_STATS_SQL,
                ordered=False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regional_context(spark, folder):
    d = sf_dir(folder)
    assert_same(J.regional_context(spark, d), d, W.REGIONAL_CONTEXT_SQL)
