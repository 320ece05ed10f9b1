import pytest

from conftest import assert_same
from covera.operators import portfolio as P
from covera.plans import analytics as A

CASES = [
    (A.cost_by_region, P.COST_BY_REGION_SQL),
    (A.bmi_by_region, P.BMI_BY_REGION_SQL),
    (A.smokers_by_region, P.SMOKERS_BY_REGION_SQL),
    (A.cost_by_age_band, P.COST_BY_AGE_BAND_SQL),
    (A.cost_by_smoker, P.COST_BY_SMOKER_SQL),
    (A.cost_histogram, P.COST_HISTOGRAM_SQL),
    (A.cost_percentiles, P.COST_PERCENTILES_SQL),
    (A.cost_by_age, P.COST_BY_AGE_SQL),
    (A.cost_by_bmi_bin, P.COST_BY_BMI_BIN_SQL),
    (A.portfolio_summary, P.PORTFOLIO_SUMMARY_SQL),
    (A.top_risk_profiles, P.TOP_RISK_PROFILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_rate_portfolio(spark, sf01):
    assert_same(A.rate_portfolio(spark, sf01), sf01, P.RATE_PORTFOLIO_SQL, ordered=False)


def test_approx_quantiles_rank_error(spark, sf01):
    import duckdb, os
    out = {r["region"]: r for r in A.approx_cost_quantiles(spark, sf01).collect()}
    con = duckdb.connect()
    path = os.path.join(sf01, "portfolio.parquet")
    for region, r in out.items():
        where = "" if region is None else f"WHERE region = '{region}'"
        vals = sorted(x[0] for x in con.execute(f"SELECT cout_predit::DOUBLE FROM '{path}' {where}").fetchall())
        n = len(vals)
        assert r["nb"] == n
        prev = None
        for p, name in zip((0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99), ("q10", "q25", "q50", "q75", "q90", "q95", "q99")):
            q = r[name]
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and any(abs(k - p * n) <= 0.01 * n + 1e-9 for k in ranks)
            assert prev is None or q >= prev
            prev = q


def test_region_report_fr_sql(spark, sf01):
    assert_same(A.region_report_fr(spark, sf01), sf01, P.REGION_REPORT_FR_SQL)


def test_french_number_format(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1250000, 14848.07), (3814, 980.5), (7, -1234.5)], "nb long, x double")
    out = df.select(F.translate(F.format_number("nb", 0), ",", " ").alias("n"),
                    P._fr_number(F.col("x"), 2).alias("x")).collect()
    assert [(r["n"], r["x"]) for r in out] == [("1 250 000", "14 848,07"), ("3 814", "980,50"), ("7", "-1 234,50")]


def test_dashboard_panels(spark, sf01):
    import json
    out = A.portfolio_dashboard(spark, sf01).collect()
    panels = {r["panel"] for r in out}
    assert len(panels) == 10 and "regional_context" in panels
    direct = A.cost_by_region(spark, sf01).collect()
    got = sorted((r for r in out if r["panel"] == "cost_by_region"), key=lambda r: r["position"])
    assert [json.loads(r["row"])["region"] for r in got] == [r["region"] for r in direct]


def test_region_report_fr(spark, sf01):
    rows = A.region_report_fr(spark, sf01).collect()
    assert {r["libelle"] for r in rows} <= {"Nord-Est", "Nord-Ouest", "Sud-Est", "Sud-Ouest"}
    for r in rows:
        assert "," in r["cout_moy_fr"] and "." not in r["cout_moy_fr"]
