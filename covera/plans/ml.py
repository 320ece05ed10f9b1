"""Modelling jobs over the labelled sample ``insurance_raw``.

Models and model cards go to a registry folder: ``registry`` when given, otherwise
``<work root>/models``, shared by the jobs of one deployment, so scoring jobs find the
models that training promoted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.functions import rules
from covera.operators import book as B
from covera.operators import drift
from covera.operators import maintenance as M
from covera.operators import ml
from covera.session import new_run_dir, work_root
from covera.sources import files
from covera.sources.snapshots import StoredBook
from covera.sources.tables import Book


def encoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.feature_table(Book(spark, base_dir).insurance_raw)[0]


def _registry(spark: SparkSession, registry: str | None) -> str:
    return registry or f"{work_root(spark)}/models"


def export_feature_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode the sample, quarantine the rest, write CSV with a header and check the read-back."""
    out = out_dir or new_run_dir(spark, "export_feature_table")
    enc, quarantine = ml.feature_table(Book(spark, base_dir).insurance_raw)
    files.write_new(quarantine, f"{out}/quarantine")
    obs_rows = enc.count()
    enc.write.mode("error").option("header", True).csv(f"{out}/features")
    back = files.read_csv(spark, f"{out}/features", ml.FEATURE_SCHEMA)
    ml.check_feature_table(back, obs_rows)
    return back


def split_holdout(spark: SparkSession, base_dir: str, seed: int = ml.SEED, test_share: float = 0.2) -> DataFrame:
    return ml.split_holdout(encoded(spark, base_dir), seed, test_share).select("line_no", "in_test")


def split_stratified(spark: SparkSession, base_dir: str, seed: int = ml.SEED, test_share: float = 0.2) -> DataFrame:
    return ml.split_stratified(encoded(spark, base_dir), seed, test_share).select("line_no", "categorie_risque",
                                                                                 "in_test")


def _stand_in(spark, base_dir):
    e = encoded(spark, base_dir)
    return e.withColumn("prediction", ml.stand_in_cost(e))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.regression_metrics(_stand_in(spark, base_dir))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _stand_in(spark, base_dir).withColumn("predicted_class", ml.rules.risk_category(F.col("prediction")))
    return ml.classification_metrics(d)


def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.residuals(_stand_in(spark, base_dir))


def promotion_gate(spark: SparkSession, base_dir: str, champion: float | None = 0.88) -> DataFrame:
    r2 = regression_metrics(spark, base_dir).first()["r2"]
    acc = classification_metrics(spark, base_dir).first()["accuracy"]
    champs = None if champion is None else {"cout": champion, "risque": champion}
    return ml.promotion_gate(spark, {"cout": r2, "risque": acc}, champs)


def cross_validate_cost_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.cv_table(spark, ml.cv_cost(encoded(spark, base_dir)), "r2")


def cross_validate_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.cv_table(spark, ml.cv_risk(encoded(spark, base_dir)), "accuracy")


def train_cost_model(spark: SparkSession, base_dir: str, registry: str | None = None) -> DataFrame:
    return ml.train_cost_model(spark, encoded(spark, base_dir), _registry(spark, registry))


def train_risk_model(spark: SparkSession, base_dir: str, registry: str | None = None) -> DataFrame:
    return ml.train_risk_model(spark, encoded(spark, base_dir), _registry(spark, registry))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importances of the cost model fitted with the current settings on the training rows."""
    data = ml.split_holdout(encoded(spark, base_dir))
    model = ml.cost_pipeline().fit(data.where(~F.col("in_test")))
    return ml.feature_importance(spark, model)


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.learning_curve(spark, encoded(spark, base_dir))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.compare_models(spark, encoded(spark, base_dir))


def tune_cost_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.tune_cost_model(spark, encoded(spark, base_dir))


def tune_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.tune_risk_model(spark, encoded(spark, base_dir))


class MissingModel(RuntimeError):
    """Raised when a scoring job finds no promoted model."""


def load_promoted(spark: SparkSession, registry: str) -> tuple[ml.CostModel, ml.RiskModel]:
    cost_path, risk_path = f"{registry}/cout/promoted", f"{registry}/risque/promoted"
    for path in (cost_path, risk_path):
        if not files.contents(spark, path):
            raise MissingModel(f"no promoted model in {path}")
    return ml.CostModel.load(spark, cost_path), ml.RiskModel.load(spark, risk_path)


def underwrite_book(spark: SparkSession, base_dir: str, registry: str | None = None,
                    as_of: dt.datetime = M.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Score every active client with the promoted models, price, decide and record.

    Fails if no model has been promoted.  Each model is loaded once; Spark ships it to the tasks.
    Scoring, pricing and decisions are one narrow chain; only recording the predictions shuffles, by
    client.  Predictions are added to the book in ``out_dir``, if the client's inputs have changed.
    """
    cost_model, risk_model = load_promoted(spark, _registry(spark, registry))
    t = StoredBook(spark, base_dir, out_dir, "underwrite_book")
    clients = B.active(t.policyholders).join(t.regions.select("region_id", "nom_region"), "region_id", "inner")
    scored = ml.underwrite(clients, cost_model, risk_model)
    scored = t.report("scored", scored)
    req = scored.select("client_id", "fingerprint", "cout_predit", "score_risque", "categorie_risque", "decision",
                        "prime")
    result, new_rows, rejected = M.record_predictions(
        req, t.policyholders, t.predictions, as_of,
        outcome_columns=("cout_predit", "score_risque", "categorie_risque", "decision", "prime"))
    t.report("recorded", result)
    t.append("predictions", new_rows)
    t.report("rejected", rejected)
    t.commit()
    return scored


def drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far active clients have drifted from the labelled sample, by model input."""
    t = Book(spark, base_dir)
    flags = [F.when(F.col(f"region_{r}") == 1, r) for r in rules.REGION_FLAG_LEVELS]
    rest = next(r for r in ml.REGIONS if r not in rules.REGION_FLAG_LEVELS)
    sample = encoded(spark, base_dir).withColumn("region", F.coalesce(*flags, F.lit(rest)))
    return drift.drift_report(sample, B.client_fingerprints(B.active(t.policyholders), t.regions))
