import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, sf_dir
from covera.operators import ml
from covera.plans import ml as J


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metrics_match_sql(spark, folder):
    d = sf_dir(folder)
    assert_same(J.regression_metrics(spark, d), d, ml.REGRESSION_METRICS_SQL)
    assert_same(J.classification_metrics(spark, d), d, ml.CLASSIFICATION_METRICS_SQL)


def test_feature_table_export(spark, sf01, tmp_path):
    back = J.export_feature_table(spark, sf01, out_dir=str(tmp_path / "f"))
    n = duck(sf01, ml.REGRESSION_METRICS_SQL.split("SELECT count(*)")[0] + "SELECT count(*) FROM e")[0][0]
    assert back.count() == n
    assert back.select("categorie_risque").distinct().count() == 4


def test_feature_check_fails_on_bad_table(spark):
    df = spark.createDataFrame([(1, "faible"), (2, "moyen")], "line_no long, categorie_risque string")
    with pytest.raises(ValueError):
        ml.check_feature_table(df, 2)


def test_split_independent_of_partitioning(spark, sf01):
    enc = J.encoded(spark, sf01)
    a = {r[0]: r[1] for r in ml.split_holdout(enc.repartition(1)).select("line_no", "in_test").collect()}
    b = {r[0]: r[1] for r in ml.split_holdout(enc.repartition(7, "age")).select("line_no", "in_test").collect()}
    c = {r[0]: r[1] for r in ml.split_holdout(enc, seed=7).select("line_no", "in_test").collect()}
    assert a == b and a != c
    share = sum(a.values()) / len(a)
    assert abs(share - 0.2) <= 0.05


def test_stratified_split(spark, sf01):
    enc = J.encoded(spark, sf01)
    a = ml.split_stratified(enc.repartition(3)).select("line_no", "categorie_risque", "in_test").collect()
    b = ml.split_stratified(enc.repartition(1)).select("line_no", "categorie_risque", "in_test").collect()
    assert sorted(a) == sorted(b)
    from collections import Counter
    n, t = Counter(r[1] for r in a), Counter(r[1] for r in a if r[2])
    for c in n:
        assert abs(t[c] - 0.2 * n[c]) <= 1


def test_consecutive_folds(spark, sf01):
    enc = J.encoded(spark, sf01)
    rows = sorted(ml.consecutive_folds(enc).select("line_no", "fold").collect())
    n = len(rows)
    sizes = [sum(1 for r in rows if r[1] == k) for k in range(1, 6)]
    assert sizes == [n // 5 + (1 if k < n % 5 else 0) for k in range(5)]
    assert [r[1] for r in rows] == sorted(r[1] for r in rows)
    strat = ml.consecutive_folds(enc, by="categorie_risque").select("line_no", "categorie_risque", "fold").collect()
    for c in {r[1] for r in strat}:
        sub = sorted((r[0], r[2]) for r in strat if r[1] == c)
        assert [f for _, f in sub] == sorted(f for _, f in sub)


def test_promotion_gate(spark):
    out = {r["model"]: r for r in ml.promotion_gate(spark, {"cout": 0.90, "risque": 0.88}, {"cout": 0.88, "risque": 0.88}).collect()}
    assert out["cout"]["promote"] and not out["risque"]["promote"] and out["risque"]["meets_target"]
    out = {r["model"]: r for r in ml.promotion_gate(spark, {"cout": 0.85, "risque": 0.80}, None).collect()}
    assert out["cout"]["promote"] and out["cout"]["champion"] is None and not out["risque"]["meets_target"]
    low = {r["model"]: r for r in ml.promotion_gate(spark, {"cout": 0.85}, {"cout": 0.88}).collect()}
    assert not low["cout"]["promote"]


def test_residuals(spark, sf01):
    out = sorted(J.residuals(spark, sf01).collect(), key=lambda r: r["bin"])
    assert len(out) == 40 and sum(r["nb"] for r in out) == J.encoded(spark, sf01).count()
    assert all(abs(a["bin_high"] - b["bin_low"]) < 1e-6 for a, b in zip(out, out[1:]))


def test_cost_model_card(spark, tmp_path):
    d = sf_dir("sf0.1")
    card = J.train_cost_model(spark, d, registry=str(tmp_path / "reg")).first()
    assert card["test_r2"] >= 0.90 and card["cv_r2_mean"] >= 0.90
    assert card["n_train"] + card["n_test"] == J.encoded(spark, d).count()
    assert card["promoted"]
    again = J.train_cost_model(spark, d, registry=str(tmp_path / "reg")).first()
    assert not again["promoted"]


def test_feature_importance(spark):
    out = J.feature_importance(spark, sf_dir("sf0.1")).collect()
    assert abs(sum(r["importance"] for r in out) - 1) < 1e-9
    assert {r["feature"] for r in out if r["top3"]} == {"fumeur", "imc", "age"}


def test_cross_validate_cost(spark):
    out = J.cross_validate_cost_model(spark, sf_dir("sf0.1")).collect()
    folds = [r for r in out if r["fold"] is not None]
    assert len(folds) == 5 and all(r["r2"] >= 0.90 for r in folds)


def test_risk_model_and_underwriting(spark, tmp_path):
    d = sf_dir("sf0.1")
    reg = str(tmp_path / "reg")
    card = J.train_risk_model(spark, d, registry=reg).first()
    assert card["test_accuracy"] >= 0.80 and card["cv_acc_mean"] >= 0.80 and card["f1_macro"] >= 0.70
    J.train_cost_model(spark, d, registry=reg)
    out = J.underwrite_book(spark, sf_dir("sf0.01"), registry=reg,
                            out_dir=str(tmp_path / "uw"))
    n = duck(sf_dir("sf0.01"), "SELECT count(*) FROM policyholders c JOIN regions r USING (region_id) "
                               "WHERE c.date_suppression IS NULL")[0][0]
    assert out.count() == n
    coef = {"faible": 1.20, "moyen": 1.35, "eleve": 1.50, "critique": 1.80}
    for r in out.collect():
        assert 0.25 <= r["score_risque"] <= 1.0
        assert r["prime"] == pytest.approx(round(r["cout_predit"] * coef[r["categorie_risque"]], 2), abs=0.011)
    with pytest.raises(J.MissingModel):
        J.underwrite_book(spark, sf_dir("sf0.01"), registry=str(tmp_path / "none"))


def test_compare_models(spark):
    import numpy as np
    import pandas as pd
    d = sf_dir("sf0.1")
    out = {r["model"]: r for r in J.compare_models(spark, d).collect()}
    assert out["smoker_only"]["rang"] == 4
    assert out["random_forest"]["r2"] > out["linear"]["r2"] and out["gradient_boosting"]["r2"] > out["linear"]["r2"]
    split = ml.split_holdout(J.encoded(spark, d)).toPandas()
    tr, te = split[~split.in_test], split[split.in_test]
    X = np.column_stack([np.ones(len(tr)), tr[ml.FEATURES].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(X, tr.charges.to_numpy(), rcond=None)
    pred = np.column_stack([np.ones(len(te)), te[ml.FEATURES].to_numpy(float)]) @ beta
    r2 = 1 - ((te.charges - pred) ** 2).sum() / ((te.charges - te.charges.mean()) ** 2).sum()
    assert out["linear"]["r2"] == pytest.approx(round(r2, 4), abs=1e-4)


def test_tuning_mechanics_on_two_settings(spark, sf01):
    # Two combinations exercise scoring, the single best flag and the holdout check.
    spec = {"n_trees": (100,), "max_depth": (2, 3), "learning_rate": (0.1,), "subsample": (0.8,), "min_leaf": (1,)}
    out = ml.tune_cost_model(spark, J.encoded(spark, sf01), spec).collect()
    assert len(out) == 2 and sum(r["best"] for r in out) == 1
    best = [r for r in out if r["best"]][0]
    assert best["cv_r2"] == max(r["cv_r2"] for r in out) and best["test_r2"] is not None
    current = [r for r in out if r["max_depth"] == 2][0]
    assert current["test_r2"] is not None
    assert ml.grid(ml.COST_GRID).__len__() == 144 and len(ml.grid(ml.RISK_GRID)) == 144
