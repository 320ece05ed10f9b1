import math

import numpy as np
import pandas as pd
import pytest

from conftest import assert_same, duck, sf_dir
from covera.operators import profiling as P
from covera.plans import profiling as J


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_columns(spark, folder):
    d = sf_dir(folder)
    assert_same(J.profile_columns(spark, d), d, P.PROFILE_COLUMNS_SQL, ordered=False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_box_stats(spark, folder):
    d = sf_dir(folder)
    assert_same(J.box_stats(spark, d), d, P.BOX_STATS_SQL, ordered=False)


@pytest.mark.parametrize("sql,job", [(P.VALUE_COUNTS_SQL, J.value_counts), (P.SEGMENT_MEANS_SQL, J.segment_means)])
def test_counts(spark, sf01, sql, job):
    assert_same(job(spark, sf01), sf01, sql, ordered=False)


def _pf(d):
    df = pd.read_parquet(f"{d}/portfolio.parquet")
    return pd.DataFrame({"age": df.age.astype(float), "imc": df.imc.astype(float), "enfants": df.enfants.astype(float),
                         "sexe": (df.sexe == "femme").astype(float), "fumeur": df.fumeur.astype(float),
                         "cout_predit": df.cout_predit.astype(float), "region": df.region, "sexe_s": df.sexe})


def test_correlation(spark, sf01):
    pf = _pf(sf01)
    want = pf[list(P.CORR_VARS)].corr()
    got = J.correlation_matrix(spark, sf01).collect()
    assert len(got) == 36
    for r in got:
        assert math.isclose(r["r"], want.loc[r["col_a"], r["col_b"]], rel_tol=1e-9, abs_tol=1e-12)


def test_group_trends(spark, sf01):
    pf = _pf(sf01)
    got = {(r["fit"], r["grp"]): r for r in J.group_trends(spark, sf01).collect()}
    for (fit, g), r in got.items():
        sub = pf[pf.region == g] if fit == "cost_on_age" else pf[pf.sexe_s == g]
        y = sub.cout_predit if fit == "cost_on_age" else sub.imc
        slope, icpt = np.polyfit(sub.age, y, 1)
        assert r["n"] == len(sub)
        assert math.isclose(r["slope"], slope, rel_tol=1e-7) and math.isclose(r["intercept"], icpt, rel_tol=1e-7)
        assert math.isclose(r["r2"], np.corrcoef(sub.age, y)[0, 1] ** 2, rel_tol=1e-7)


def test_cost_density(spark, sf01):
    pf = _pf(sf01)
    out = J.cost_density(spark, sf01).collect()
    for grp, sub in (("all", pf), ("fumeur=true", pf[pf.fumeur == 1]), ("fumeur=false", pf[pf.fumeur == 0])):
        x = sub.cout_predit.to_numpy()
        n, m, M, s = len(x), x.min(), x.max(), x.std(ddof=1)
        h = s * n ** -0.2
        hist = sorted((r for r in out if r["grp"] == grp and r["kind"] == "hist"), key=lambda r: r["idx"])
        counts, _ = np.histogram(x, bins=50, range=(m, M))
        assert [r["count"] for r in hist] == counts.tolist()
        kde = sorted((r for r in out if r["grp"] == grp and r["kind"] == "kde"), key=lambda r: r["idx"])
        assert len(kde) == 200
        for j in (0, 57, 199):
            xj = m + j * (M - m) / 199
            f = np.exp(-(((xj - x) / h) ** 2) / 2).sum() / (n * h * math.sqrt(2 * math.pi))
            assert math.isclose(kde[j]["density"], f, rel_tol=1e-9)


def _encoded(d):
    raw = pd.read_parquet(f"{d}/insurance_raw.parquet")
    ok = (raw.notna().all(axis=1) & raw.sex.isin(["female", "femme", "male", "homme"])
          & raw.smoker.isin(["yes", "oui", "no", "non"]) & raw.region.isin(["southwest", "southeast", "northwest", "northeast"]))
    e = raw[ok]
    return pd.DataFrame({"line_no": e.line_no, "age": e.age.astype(float), "sexe": e.sex.isin(["female", "femme"]).astype(float),
                         "imc": e.bmi, "enfants": e.children.astype(float), "fumeur": e.smoker.isin(["yes", "oui"]).astype(float),
                         "region_northwest": (e.region == "northwest").astype(float),
                         "region_southeast": (e.region == "southeast").astype(float),
                         "region_southwest": (e.region == "southwest").astype(float), "charges": e.charges})


def test_ols_against_lstsq(spark, sf01):
    e = _encoded(sf01)
    got = {(r["model"], r["term"]): r for r in J.ols_summary(spark, sf01).collect()}
    from covera.operators.ols import MODELS
    for name, xs in MODELS.items():
        X = np.column_stack([np.ones(len(e)), e[xs].to_numpy()])
        beta, *_ = np.linalg.lstsq(X, e.charges.to_numpy(), rcond=None)
        resid = e.charges.to_numpy() - X @ beta
        sigma2 = resid @ resid / (len(e) - X.shape[1])
        se = np.sqrt(np.diag(sigma2 * np.linalg.inv(X.T @ X)))
        for i, term in enumerate(["const", *xs]):
            r = got[(name, term)]
            assert math.isclose(r["coef"], beta[i], rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(r["std_err"], se[i], rel_tol=1e-6)
            assert r["ci_low"] < r["coef"] < r["ci_high"] and 0 <= r["p_value"] <= 1


def test_t_distribution():
    assert math.isclose(P.t_quantile(0.975, 10), 2.2281388519649385, rel_tol=1e-6)
    assert math.isclose(P.t_sf2(2.2281388519649385, 10), 0.05, rel_tol=1e-6)
    assert math.isclose(P.t_quantile(0.975, 1e6), 1.959966, rel_tol=1e-5)


def test_standardize(spark, sf01):
    e = _encoded(sf01)
    got = pd.DataFrame([r.asDict() for r in J.standardize(spark, sf01).collect()]).set_index("line_no").sort_index()
    for c in ("age", "imc", "enfants", "charges"):
        z = (e.set_index("line_no")[c] - e[c].mean()) / e[c].std(ddof=0)
        assert np.allclose(got[f"{c}_z"].to_numpy(), z.sort_index().to_numpy())
        assert abs(got[f"{c}_z"].mean()) < 1e-9 and abs(got[f"{c}_z"].std(ddof=0) - 1) < 1e-9


def test_fit_sample_distributions(spark, sf01):
    out = J.fit_sample_distributions(spark, sf01).collect()
    for m in ("children_freq", "sex_freq", "region_freq"):
        assert abs(sum(r["value"] for r in out if r["measure"] == m) - 1) < 1e-9
    assert {r["measure"] for r in out} >= {"age_mean", "age_std", "bmi_mean", "bmi_std", "smoker_rate"}
    raw = pd.read_parquet(f"{sf01}/insurance_raw.parquet")
    lab = raw.assign(sx=raw.sex.str.strip().str.lower(), sm=raw.smoker.str.strip().str.lower(),
                     rg=raw.region.str.strip().str.lower())
    ok = lab[lab.sx.isin(["male", "female"]) & lab.sm.isin(["yes", "no"])
             & lab.rg.isin(["southwest", "southeast", "northwest", "northeast"]) & lab.age.notna()
             & lab.bmi.notna() & lab.children.notna() & lab.age.between(18, 120)
             & (np.floor(lab.bmi * 100 + 0.5) / 100).between(10, 80) & (lab.children >= 0)]
    age_mean = [r["value"] for r in out if r["measure"] == "age_mean"][0]
    assert math.isclose(age_mean, ok.age.mean(), rel_tol=1e-9)


def test_cost_density_of_equal_costs(spark):
    costs = spark.createDataFrame([(100.0, True), (100.0, True), (50.0, False), (80.0, False)], "cout_predit double, fumeur boolean")
    rows = P.cost_density(costs).where("grp = 'fumeur=true'").collect()
    assert rows and all(r["density"] is None for r in rows)
    assert sum(r["count"] for r in rows if r["kind"] == "hist") == 2


def test_cost_density_at_every_point(spark):
    rng = np.random.default_rng(5)
    rows = [(float(x), True) for x in rng.normal(40_000, 3_000, 400)] + [(float(x), None) for x in rng.gamma(2, 2_000, 600)] + [(1e6, False), (None, True)]
    out = P.cost_density(spark.createDataFrame(rows, "cout_predit double, fumeur boolean")).where("kind = 'kde'").collect()
    for grp, want in (("all", (True, None, False)), ("fumeur=true", (True,)), ("fumeur=false", (None, False))):
        x = np.array([c for c, f in rows if c is not None and f in want])
        h = x.std(ddof=1) * len(x) ** -0.2
        at = x.min() + np.arange(200) * (x.max() - x.min()) / 199
        exact = np.exp(-(((at[:, None] - x) / h) ** 2) / 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        got = [r["density"] for r in sorted((r for r in out if r["grp"] == grp), key=lambda r: r["idx"])]
        assert np.abs(np.array(got) - exact).max() < 1e-9 * exact.max()
