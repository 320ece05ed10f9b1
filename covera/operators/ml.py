"""Cost and risk models: feature table, reproducible splits, folds, metrics,
boosted-tree training, cross-validation, tuning, promotion gate and batch underwriting.

Splits and folds are pure functions of the key (hashes and distributed row numbers), never
of the partitioning.  Metrics are one aggregation each.  The boosted models of all folds and
classes are fitted together (see ``boosting``).
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.functions import rules
from covera.functions.numeric import half_up
from covera.operators import boosting, forest
from covera.operators.ranking import id_bucket, number_rows

FEATURES = ["age", "imc", "enfants", "sexe", "fumeur", "region_northwest", "region_southeast", "region_southwest"]
SCALED = ["age", "imc", "enfants"]
FLAGS = ["sexe", "fumeur", "region_northwest", "region_southeast", "region_southwest"]
LABEL = "charges"
CLASS_LABEL = "categorie_risque"

# Sample labels accepted by the encoder, exactly as written (the encoder is case-sensitive).
SEX_CODES = {"female": 1, "femme": 1, "male": 0, "homme": 0}
SMOKER_CODES = {"yes": 1, "oui": 1, "no": 0, "non": 0}
REGIONS = ("southwest", "southeast", "northwest", "northeast")

# Current model settings.
COST_PARAMS = {"n_trees": 100, "max_depth": 2, "learning_rate": 0.1, "subsample": 0.8, "min_leaf": 1}
RISK_PARAMS = {"n_trees": 100, "max_depth": 3, "learning_rate": 0.05, "subsample": 0.8, "min_leaf": 1}
BOOSTED_PARAMS = {"n_trees": 100, "max_depth": 3, "learning_rate": 0.1, "subsample": 1.0, "min_leaf": 1}
SEED = 42
MAX_BINS = 128

# Quality targets for promotion reports.
TARGETS = {"cout": 0.80, "risque": 0.85}


# ---------------------------------------------------------------- feature table

def _code(col: Column, table: dict) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    return expr


def feature_table(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(encoded rows: 8 features and 2 targets, quarantined lines with a reason)."""
    sexe, fumeur = _code(F.col("sex"), SEX_CODES), _code(F.col("smoker"), SMOKER_CODES)
    nulls = F.lit(False)
    for c in ("age", "sex", "bmi", "children", "smoker", "region", "charges"):
        nulls = nulls | F.col(c).isNull()
    reason = (F.when(nulls, F.lit("null value")).when(sexe.isNull(), F.lit("unknown sex label"))
              .when(fumeur.isNull(), F.lit("unknown smoker label"))
              .when(~F.col("region").isin(*REGIONS), F.lit("unknown region")))
    tagged = raw.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull())
    ok = tagged.where(F.col("reason").isNull())
    enc = ok.select(
        "line_no", F.col("age").cast("int").alias("age"), sexe.cast("int").alias("sexe"),
        F.col("bmi").cast("double").alias("imc"), F.col("children").cast("int").alias("enfants"),
        fumeur.cast("int").alias("fumeur"),
        *[(F.col("region") == r).cast("int").alias(f"region_{r}") for r in rules.REGION_FLAG_LEVELS],
        F.col("charges").cast("double").alias("charges"),
        rules.risk_category(F.col("charges")).alias("categorie_risque"))
    return enc, quarantine


def check_feature_table(df: DataFrame, expected_rows: int) -> None:
    """Fail unless the table has the expected rows, four classes and no null."""
    nulls = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    r = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("categorie_risque").alias("k"),
               F.sum(nulls).alias("z")).first()
    if r["n"] != expected_rows or r["k"] != 4 or (r["z"] or 0) != 0:
        raise ValueError(f"feature table check failed: rows {r['n']} (expected {expected_rows}), "
                         f"classes {r['k']}, nulls {r['z']}")


FEATURE_SCHEMA = ("line_no bigint, age int, sexe int, imc double, enfants int, fumeur int, region_northwest int, "
                  "region_southeast int, region_southwest int, charges double, categorie_risque string")


# ---------------------------------------------------------------- splits and folds

def uniform(seed: int, key: Column) -> Column:
    """A uniform number in [0, 1) that depends only on (seed, key)."""
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def split_holdout(df: DataFrame, seed: int = SEED, test_share: float = 0.2, key: str = "line_no") -> DataFrame:
    """Add in_test, a pure function of (seed, key)."""
    return df.withColumn("in_test", uniform(seed, F.col(key)) < F.lit(test_share))


def split_stratified(df: DataFrame, seed: int = SEED, test_share: float = 0.2, key: str = "line_no",
                     label: str = CLASS_LABEL) -> DataFrame:
    """Add in_test: within each class the round(share x n_c) rows with the smallest hash."""
    u = uniform(seed, F.col(key))
    d = df.withColumn("_u", u)
    numbered = number_rows(d, [F.col("_u").asc(), F.col(key).asc()], F.floor(F.col("_u") * 4096).cast("long"),
                           partition_by=[label], name="_rank")
    sizes = d.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    return (numbered.join(sizes, label)
            .withColumn("in_test", F.col("_rank") <= F.floor(F.col("_nc") * F.lit(test_share) + F.lit(0.5)))
            .drop("_u", "_rank", "_nc"))


def _fold_of(pos: Column, n: Column, k: int) -> Column:
    base = F.floor(n / F.lit(k)).cast("long")
    r = n - base * F.lit(k)
    big = r * (base + F.lit(1))
    first = F.ceil(pos / (base + F.lit(1))).cast("int")
    later = (r + F.ceil((pos - big) / base)).cast("int")
    return F.when(pos <= big, first).otherwise(later)


def consecutive_folds(df: DataFrame, k: int = 5, key: str = "line_no", by: str | None = None) -> DataFrame:
    """Unshuffled folds 1..k of consecutive rows in key order (within each ``by`` class), with each row's ``position``."""
    parts = [by] if by else []
    numbered = number_rows(df, [F.col(key).asc()], id_bucket(key), partition_by=parts, name="position")
    sizes = (df.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n")) if parts
             else df.agg(F.count(F.lit(1)).alias("_n")))
    j = numbered.join(sizes, parts) if parts else numbered.crossJoin(sizes)
    return j.withColumn("fold", _fold_of(F.col("position"), F.col("_n"), k)).drop("_n")


# ---------------------------------------------------------------- models

class CostModel:
    """Boosted regression trees of the annual cost."""

    def __init__(self, trees: boosting.BoostedTrees):
        self.trees = trees

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", boosting.score([self.trees], FEATURES)[0])

    def save(self, path: str) -> None:
        boosting.save({"cout": self.trees}, SparkSession.active(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CostModel":
        return cls(boosting.load(spark, path)["cout"])


def fit_cost_models(df: DataFrame, training: Sequence[Column], params: dict = COST_PARAMS, seed: int = SEED) -> list[CostModel]:
    """Scale age, BMI and children, then fit boosted trees; one model per condition on the training rows."""
    fitted = boosting.fit(df, "line_no", FEATURES, SCALED, [F.col(LABEL)], training, params, seed, MAX_BINS)
    return [CostModel(trees) for trees, in fitted]


class CostSettings:
    """Settings of the cost model, to be fitted on all rows of a table."""

    def __init__(self, params: dict, seed: int):
        self.params, self.seed = params, seed

    def fit(self, train: DataFrame) -> CostModel:
        return fit_cost_models(train, [F.lit(True)], self.params, self.seed)[0]


def cost_pipeline(params: dict = COST_PARAMS, seed: int = SEED) -> CostSettings:
    """Scale age, BMI and children on the training rows, then boosted regression trees."""
    return CostSettings(params, seed)


class RiskModel:
    """Four-class boosted trees: one binary model per class, probabilities normalised to 1."""

    def __init__(self, models: dict[str, boosting.BoostedTrees]):
        self.models = models

    def transform(self, df: DataFrame) -> DataFrame:
        scores = boosting.score([self.models[c] for c in rules.RISK_CLASSES], FEATURES)
        return most_probable(df.withColumn("_scores", scores)).drop("_scores")

    def save(self, path: str) -> None:
        boosting.save(self.models, SparkSession.active(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        return cls(boosting.load(spark, path))


def most_probable(df: DataFrame) -> DataFrame:
    """Turn ``_scores``, one per class, into probabilities, the most probable class and its probability."""
    odds = F.transform("_scores", lambda s: 1.0 / (1.0 + F.exp(-2.0 * s)))
    labels = F.array(*[F.lit(c) for c in rules.RISK_CLASSES])
    return (df.withColumn("_odds", odds)
            .withColumn("_total", F.aggregate("_odds", F.lit(0.0), lambda a, p: a + p))
            .withColumn("probabilities", F.transform("_odds", lambda p: p / F.col("_total")))
            .withColumn("class_probability", F.array_max("probabilities"))
            .withColumn("predicted_class", F.element_at(labels, F.array_position("probabilities", F.col("class_probability")).cast("int")))
            .drop("_odds", "_total"))


def fit_risk_models(df: DataFrame, training: Sequence[Column], params: dict = RISK_PARAMS, seed: int = SEED) -> list[RiskModel]:
    """Fit the four one-against-rest classifiers; one model per condition on the training rows."""
    labels = [F.when(F.col(CLASS_LABEL) == c, 1.0).otherwise(-1.0) for c in rules.RISK_CLASSES]
    fitted = boosting.fit(df, "line_no", FEATURES, SCALED, labels, training, params, seed, MAX_BINS, logistic=True)
    return [RiskModel(dict(zip(rules.RISK_CLASSES, trees))) for trees in fitted]


def fit_risk_model(train: DataFrame, params: dict = RISK_PARAMS, seed: int = SEED) -> RiskModel:
    return fit_risk_models(train, [F.lit(True)], params, seed)[0]


# ---------------------------------------------------------------- metrics

def stand_in_cost(df: DataFrame) -> Column:
    """Noise-free portfolio cost formula, clipped to 1,121..63,770."""
    y = (F.lit(256.0) * F.col("age") + F.lit(339.0) * F.col("imc") + F.lit(475.0) * F.col("enfants")
         + F.lit(23800.0) * F.col("fumeur") - F.lit(130.0) * F.col("sexe") - F.lit(12500.0))
    return F.least(F.greatest(y, F.lit(1121.0)), F.lit(63770.0))


def regression_scores(df: DataFrame, y: str = LABEL, pred: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """One row, or one per ``by`` group: n, r2, mae, rmse (unrounded); r2 null when all y are equal."""
    e = F.col(y) - F.col(pred)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("sse"), (F.var_pop(y) * F.count(y)).alias("sst"),
                               F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")).select(
        *by, "n", F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"), "mae", "rmse")


def regression_metrics(df: DataFrame, y: str = LABEL, pred: str = "prediction") -> DataFrame:
    """n, r2 (4 places), mae and rmse (2 places), halves up."""
    s = regression_scores(df, y, pred)
    return s.select("n", half_up(F.col("r2"), 4).alias("r2"), half_up(F.col("mae"), 2).alias("mae"),
                    half_up(F.col("rmse"), 2).alias("rmse"))


def classification_scores(df: DataFrame, actual: str = CLASS_LABEL, pred: str = "predicted_class",
                          classes: Sequence[str] = rules.RISK_CLASSES, by: Sequence[str] = ()) -> DataFrame:
    """One row, or one per ``by`` group: n, accuracy and macro precision, recall and F1 (unrounded)."""
    aggs = [F.count(F.lit(1)).alias("n"), F.avg((F.col(actual) == F.col(pred)).cast("double")).alias("accuracy")]
    for c in classes:
        aggs += [F.count_if((F.col(actual) == c) & (F.col(pred) == c)).alias(f"tp_{c}"),
                 F.count_if(F.col(pred) == c).alias(f"pp_{c}"), F.count_if(F.col(actual) == c).alias(f"ap_{c}")]
    one = df.groupBy(*by).agg(*aggs)
    p = {c: F.when(F.col(f"pp_{c}") > 0, F.col(f"tp_{c}") / F.col(f"pp_{c}")).otherwise(0.0) for c in classes}
    r = {c: F.when(F.col(f"ap_{c}") > 0, F.col(f"tp_{c}") / F.col(f"ap_{c}")).otherwise(0.0) for c in classes}
    f1 = {c: F.when(p[c] + r[c] > 0, F.lit(2.0) * p[c] * r[c] / (p[c] + r[c])).otherwise(0.0) for c in classes}
    k = float(len(classes))
    return one.select(*by, "n", "accuracy", (sum(p.values(), F.lit(0.0)) / k).alias("precision_macro"),
                      (sum(r.values(), F.lit(0.0)) / k).alias("recall_macro"),
                      (sum(f1.values(), F.lit(0.0)) / k).alias("f1_macro"))


def classification_metrics(df: DataFrame, actual: str = CLASS_LABEL, pred: str = "predicted_class") -> DataFrame:
    s = classification_scores(df, actual, pred)
    return s.select("n", *[half_up(F.col(c), 4).alias(c) for c in
                           ("accuracy", "precision_macro", "recall_macro", "f1_macro")])


def residuals(df: DataFrame, y: str = LABEL, pred: str = "prediction", bins: int = 40) -> DataFrame:
    """Residual mean, sample deviation and an equal-width histogram with every bin present."""
    r = df.select((F.col(y) - F.col(pred)).alias("r"))
    st = r.agg(F.min("r").alias("a"), F.max("r").alias("b"), F.avg("r").alias("resid_mean"),
               F.stddev_samp("r").alias("resid_std")).withColumn("w", (F.col("b") - F.col("a")) / F.lit(float(bins)))
    idx = F.when(F.col("w") > 0, F.least(F.floor((F.col("r") - F.col("a")) / F.col("w")).cast("int"),
                                         F.lit(bins - 1))).otherwise(F.lit(0))
    counts = r.crossJoin(st.select("a", "w")).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("nb"))
    grid = st.select("a", "w", "resid_mean", "resid_std", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, "bin", "left").select(
        "bin", (F.col("a") + F.col("bin") * F.col("w")).alias("bin_low"),
        (F.col("a") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
        F.coalesce(F.col("nb"), F.lit(0)).cast("long").alias("nb"), "resid_mean", "resid_std"))


def promotion_gate(spark: SparkSession, candidates: dict[str, float | None],
                   champions: dict[str, float | None] | None = None, targets: dict = TARGETS) -> DataFrame:
    """Promote when there is no champion or the rounded candidate is strictly better."""
    champions = champions or {}
    rows = []
    for model, cand in candidates.items():
        champ = champions.get(model)
        c = None if cand is None else round(cand, 4)
        promote = champ is None or (c is not None and c > champ)
        meets = c is not None and c > targets[model]
        rows.append((model, c, champ, promote, meets))
    return spark.createDataFrame(rows, "model string, candidate double, champion double, promote boolean, "
                                       "meets_target boolean")


# ---------------------------------------------------------------- training jobs

def predict_cost(model: CostModel, features: DataFrame) -> DataFrame:
    """Rows with the eight features get ``cout_predit``, the model's cost, neither rounded nor clipped."""
    return model.transform(features).withColumnRenamed("prediction", "cout_predit")


def predict_risk(model: "RiskModel", features: DataFrame) -> DataFrame:
    """Rows get ``categorie_risque`` (most probable class) and ``score_risque`` (its probability)."""
    return (model.transform(features).withColumnRenamed("predicted_class", "categorie_risque")
            .withColumnRenamed("class_probability", "score_risque"))


def _others(k: int) -> list[Column]:
    """For every fold, the rows of the other folds."""
    return [F.col("fold") != f for f in range(1, k + 1)]


def _fold_results(scores: DataFrame, metric: str) -> list[dict]:
    rows = sorted(scores.select("fold", "n", metric).collect())
    total = sum(r["n"] for r in rows)
    return [{"fold": r["fold"], "n_train": total - r["n"], "n_test": r["n"], metric: r[metric]} for r in rows]


def _score_cost_folds(folded: DataFrame, models: list[CostModel]) -> list[dict]:
    """Score each row by the model that has not seen its fold."""
    scores = boosting.score([m.trees for m in models], FEATURES)
    tested = folded.withColumn("prediction", F.element_at(scores, F.col("fold")))
    return _fold_results(regression_scores(tested, by=["fold"]), "r2")


def _score_risk_folds(folded: DataFrame, models: list[RiskModel], metric: str) -> list[dict]:
    k = len(rules.RISK_CLASSES)
    scores = boosting.score([m.models[c] for m in models for c in rules.RISK_CLASSES], FEATURES)
    tested = folded.withColumn("_all", scores).withColumn("_scores", F.slice("_all", (F.col("fold") - 1) * k + 1, k))
    return _fold_results(classification_scores(most_probable(tested), by=["fold"]), metric)


def cv_cost(encoded: DataFrame, params: dict = COST_PARAMS, k: int = 5) -> list[dict]:
    """Per fold: n_train, n_test and r2 of the cost settings fitted on the other folds."""
    folded = consecutive_folds(encoded, k).cache()
    out = _score_cost_folds(folded, fit_cost_models(folded, _others(k), params))
    folded.unpersist()
    return out


def cv_risk(encoded: DataFrame, params: dict = RISK_PARAMS, k: int = 5, metric: str = "accuracy") -> list[dict]:
    """Per stratified fold: n_train, n_test and accuracy (or macro F1) of the risk settings."""
    folded = consecutive_folds(encoded, k, by=CLASS_LABEL).cache()
    out = _score_risk_folds(folded, fit_risk_models(folded, _others(k), params), metric)
    folded.unpersist()
    return out


def _mean_std(values: list[float]) -> tuple[float, float]:
    m = sum(values) / len(values)
    return m, math.sqrt(sum((v - m) ** 2 for v in values) / len(values))


def cv_table(spark: SparkSession, folds: list[dict], metric: str) -> DataFrame:
    """Fold rows then a summary row (fold null) with the mean and population deviation."""
    vals = [f[metric] for f in folds]
    m, s = _mean_std(vals)
    rows = [(f["fold"], f["n_train"], f["n_test"], f[metric], None) for f in folds]
    rows.append((None, None, None, m, s))
    return spark.createDataFrame(rows, f"fold int, n_train bigint, n_test bigint, {metric} double, {metric}_std double")


def read_champion(spark: SparkSession, cards_path: str, model_name: str, metric: str) -> float | None:
    """The stored score of the latest promoted version of a model, if any."""
    from covera.sources.files import table_exists
    if not table_exists(spark, cards_path):
        return None
    r = (spark.read.parquet(cards_path).where((F.col("model_name") == model_name) & F.col("promoted"))
         .orderBy(F.desc("trained_at")).select(metric).first())
    return None if r is None else r[0]


def _card_extras(params: dict, stamp: dt.datetime) -> dict:
    return {"trained_at": stamp, "params": json.dumps(params, sort_keys=True), "features": ",".join(FEATURES)}


def train_cost_model(spark: SparkSession, encoded: DataFrame, registry: str, params: dict = COST_PARAMS,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Holdout fit and score, five-fold CV, gate against the stored card, save if promoted."""
    stamp = as_of or dt.datetime.now().replace(microsecond=0)
    version = stamp.strftime("v%Y%m%dT%H%M%S")
    data = consecutive_folds(split_holdout(encoded)).cache()
    train, test = data.where(~F.col("in_test")), data.where(F.col("in_test"))
    model, *others = fit_cost_models(data, [~F.col("in_test"), *_others(5)], params)
    s = regression_scores(model.transform(test)).first()
    cv = _score_cost_folds(data, others)
    cv_mean, cv_std = _mean_std([f["r2"] for f in cv])
    cards = f"{registry}/model_cards"
    champion = read_champion(spark, cards, "cout", "test_r2")
    test_r2 = round(s["r2"], 4)
    promoted = champion is None or test_r2 > champion
    if promoted:
        model.save(f"{registry}/cout/{version}")
        model.save(f"{registry}/cout/promoted")
    n_train = train.count()
    data.unpersist()
    extras = _card_extras(params, stamp)
    card = spark.createDataFrame(
        [("cout", version, n_train, s["n"], test_r2, round(s["mae"], 2), round(s["rmse"], 2), cv_mean, cv_std,
          promoted, extras["trained_at"], extras["params"], extras["features"])],
        "model_name string, version string, n_train bigint, n_test bigint, test_r2 double, test_mae double, "
        "test_rmse double, cv_r2_mean double, cv_r2_std double, promoted boolean, trained_at timestamp_ntz, "
        "params string, features string")
    card.write.mode("append").parquet(f"{registry}/model_cards_cout")
    _append_card(spark, cards, "cout", version, test_r2, promoted, stamp)
    return card.drop("trained_at", "params", "features")


def _append_card(spark, cards, name, version, score, promoted, stamp):
    spark.createDataFrame([(name, version, score, score, promoted, stamp)],
                          "model_name string, version string, test_r2 double, test_accuracy double, "
                          "promoted boolean, trained_at timestamp_ntz").write.mode("append").parquet(cards)


def train_risk_model(spark: SparkSession, encoded: DataFrame, registry: str, params: dict = RISK_PARAMS,
                     as_of: dt.datetime | None = None) -> DataFrame:
    stamp = as_of or dt.datetime.now().replace(microsecond=0)
    version = stamp.strftime("v%Y%m%dT%H%M%S")
    data = consecutive_folds(split_holdout(encoded), by=CLASS_LABEL).cache()
    train, test = data.where(~F.col("in_test")), data.where(F.col("in_test"))
    model, *others = fit_risk_models(data, [~F.col("in_test"), *_others(5)], params)
    s = classification_scores(model.transform(test)).first()
    cv = _score_risk_folds(data, others, "accuracy")
    cv_mean, cv_std = _mean_std([f["accuracy"] for f in cv])
    cards = f"{registry}/model_cards"
    champion = read_champion(spark, cards, "risque", "test_accuracy")
    acc = round(s["accuracy"], 4)
    promoted = champion is None or acc > champion
    if promoted:
        model.save(f"{registry}/risque/{version}")
        model.save(f"{registry}/risque/promoted")
    n_train = train.count()
    data.unpersist()
    extras = _card_extras(params, stamp)
    card = spark.createDataFrame(
        [("risque", version, n_train, s["n"], acc, round(s["precision_macro"], 4), round(s["recall_macro"], 4),
          round(s["f1_macro"], 4), cv_mean, cv_std, promoted, extras["trained_at"], extras["params"],
          extras["features"])],
        "model_name string, version string, n_train bigint, n_test bigint, test_accuracy double, "
        "precision_macro double, recall_macro double, f1_macro double, cv_acc_mean double, cv_acc_std double, "
        "promoted boolean, trained_at timestamp_ntz, params string, features string")
    card.write.mode("append").parquet(f"{registry}/model_cards_risque")
    _append_card(spark, cards, "risque", version, acc, promoted, stamp)
    return card.drop("trained_at", "params", "features")


def feature_importance(spark: SparkSession, model: CostModel) -> DataFrame:
    """Normalised importance of the eight features, ranked, top three marked."""
    vals = [(f, v, i) for i, (f, v) in enumerate(zip(FEATURES, model.trees.importances()))]
    ranked = sorted(vals, key=lambda t: (-t[1], t[2]))
    rows = [(f, v, r + 1, r < 3) for r, (f, v, _) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rang int, top3 boolean")


def learning_curve(spark: SparkSession, encoded: DataFrame, params: dict = COST_PARAMS, k: int = 5,
                   sizes: Sequence[float] = tuple(i / 10 for i in range(1, 11))) -> DataFrame:
    """Training and validation r2 at growing training sizes over the unshuffled folds."""
    folded = consecutive_folds(encoded, k).cache()
    counts = {r["fold"]: r["count"] for r in folded.groupBy("fold").count().collect()}
    total = sum(counts.values())
    m = min(total - c for c in counts.values())
    jobs = [(frac, f, int(math.floor(frac * m))) for frac in sizes for f in range(1, k + 1)]
    # A row's place among the training rows of a fold is its position without that fold's rows before it.
    training = [(F.col("fold") != f) & (F.col("position") - F.when(F.col("fold") > f, counts[f]).otherwise(0) <= n) for _, f, n in jobs]
    models = fit_cost_models(folded, training, params)
    part = F.array(*[F.when(rows, "train").when(F.col("fold") == f, "val") for rows, (_, f, _) in zip(training, jobs)])
    scored = folded.select(LABEL, F.posexplode(F.arrays_zip(boosting.score([x.trees for x in models], FEATURES).alias("prediction"), part.alias("part"))))
    used = scored.select(LABEL, F.col("pos").alias("job"), "col.prediction", "col.part").where("part is not null")
    r2 = {(r["job"], r["part"]): r["r2"] for r in regression_scores(used, by=["job", "part"]).collect()}
    folded.unpersist()
    rows = []
    for i, frac in enumerate(sizes):
        at = range(i * k, i * k + k)
        rows.append((float(frac), jobs[i * k][2], *_mean_std([r2[j, "train"] for j in at]), *_mean_std([r2[j, "val"] for j in at])))
    return spark.createDataFrame(rows, "frac double, n_train bigint, train_mean double, train_std double, "
                                       "val_mean double, val_std double")


def compare_models(spark: SparkSession, encoded: DataFrame, seed: int = SEED) -> DataFrame:
    """Leaderboard of linear, random-forest and boosted regressors, plus a smoker-only baseline."""
    data = split_holdout(encoded, seed, 0.2).cache()
    train, test = data.where(~F.col("in_test")), data.where(F.col("in_test"))
    linear = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                              LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0, solver="normal")]).fit(train)
    scores = {"linear": regression_scores(linear.transform(test)).first()}
    grown = forest.predict(data, "line_no", FEATURES, SCALED, LABEL, ~F.col("in_test"), 100, seed, MAX_BINS)
    scores["random_forest"] = regression_scores(grown).first()
    boosted = cost_pipeline(BOOSTED_PARAMS, seed).fit(train)
    scores["gradient_boosting"] = regression_scores(boosted.transform(test)).first()
    base = split_holdout(encoded, seed, 0.3)
    one = VectorAssembler(inputCols=["fumeur"], outputCol="features")
    lm = Pipeline(stages=[one, LinearRegression(featuresCol="features", labelCol=LABEL, solver="normal")]).fit(
        base.where(~F.col("in_test")))
    scores["smoker_only"] = regression_scores(lm.transform(base.where(F.col("in_test")))).first()
    data.unpersist()
    ranked = sorted(scores.items(), key=lambda kv: (-(kv[1]["r2"] if kv[1]["r2"] is not None else -1e300), kv[0]))
    rows = [(name, round(s["r2"], 4), round(s["mae"], 2), round(s["rmse"], 2), i + 1)
            for i, (name, s) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, r2 double, mae double, rmse double, rang int")


COST_GRID = {"n_trees": (100, 150, 200), "max_depth": (2, 3, 4, 5), "learning_rate": (0.05, 0.1, 0.2),
             "subsample": (0.8, 1.0), "min_leaf": (1, 2)}
RISK_GRID = {"n_trees": (100, 150, 200), "max_depth": (2, 3), "learning_rate": (0.05, 0.1, 0.2),
             "subsample": (0.7, 0.8, 0.9, 1.0), "min_leaf": (1, 2)}


def grid(spec: dict) -> list[dict]:
    combos = [{}]
    for k, vals in spec.items():
        combos = [{**c, k: v} for c in combos for v in vals]
    return combos


def tune_cost_model(spark: SparkSession, encoded: DataFrame, spec: dict = COST_GRID, parallelism: int = 4) -> DataFrame:
    """Five-fold r2 of each combination on the training rows, then a holdout check."""
    data = split_holdout(encoded).cache()
    train, test = data.where(~F.col("in_test")).drop("in_test"), data.where(F.col("in_test"))
    folded = consecutive_folds(train).cache()
    combos = grid(spec)

    def run(p):
        return sum(r["r2"] for r in _score_cost_folds(folded, fit_cost_models(folded, _others(5), p))) / 5.0

    with ThreadPoolExecutor(parallelism) as ex:
        cv = list(ex.map(run, combos))
    best = max(range(len(combos)), key=lambda i: (cv[i], -i))

    def holdout(p):
        return regression_scores(cost_pipeline(p).fit(train).transform(test)).first()["r2"]

    test_best, test_cur = holdout(combos[best]), holdout(COST_PARAMS)
    folded.unpersist()
    data.unpersist()
    rows = []
    for i, c in enumerate(combos):
        t = test_best if i == best else (test_cur if c == COST_PARAMS else None)
        rows.append((c["n_trees"], c["max_depth"], float(c["learning_rate"]), float(c["subsample"]), c["min_leaf"],
                     cv[i], i == best, t))
    return spark.createDataFrame(rows, "n_trees int, max_depth int, learning_rate double, subsample double, "
                                       "min_leaf int, cv_r2 double, best boolean, test_r2 double")


def tune_risk_model(spark: SparkSession, encoded: DataFrame, spec: dict = RISK_GRID, parallelism: int = 4) -> DataFrame:
    """Five stratified folds' macro F1 of each combination on the training rows, then a holdout check."""
    data = split_holdout(encoded).cache()
    train, test = data.where(~F.col("in_test")).drop("in_test"), data.where(F.col("in_test"))
    folded = consecutive_folds(train, by=CLASS_LABEL).cache()
    combos = grid(spec)

    def run(p):
        return sum(r["f1_macro"] for r in _score_risk_folds(folded, fit_risk_models(folded, _others(5), p), "f1_macro")) / 5.0

    with ThreadPoolExecutor(parallelism) as ex:
        cv = list(ex.map(run, combos))
    best = max(range(len(combos)), key=lambda i: (cv[i], -i))

    def holdout(p):
        return classification_scores(fit_risk_model(train, p).transform(test)).first()["f1_macro"]

    test_best, test_cur = holdout(combos[best]), holdout(RISK_PARAMS)
    folded.unpersist()
    data.unpersist()
    rows = []
    for i, c in enumerate(combos):
        t = test_best if i == best else (test_cur if c == RISK_PARAMS else None)
        rows.append((c["n_trees"], c["max_depth"], float(c["learning_rate"]), float(c["subsample"]), c["min_leaf"],
                     cv[i], i == best, t))
    return spark.createDataFrame(rows, "n_trees int, max_depth int, learning_rate double, subsample double, "
                                       "min_leaf int, cv_f1 double, best boolean, test_f1 double")


# ---------------------------------------------------------------- scoring

def model_features(clients_with_region: DataFrame) -> DataFrame:
    """Client rows (with nom_region) as the eight model features."""
    return clients_with_region.select(
        "client_id", F.col("age").cast("int").alias("age_in"),
        F.col("age").cast("double").alias("age"), F.col("imc").cast("double").alias("imc"),
        F.col("enfants").cast("double").alias("enfants"), rules.sex_code(F.col("sexe")).cast("double").alias("sexe"),
        rules.flag(F.col("fumeur")).cast("double").alias("fumeur"),
        *[(F.col("nom_region") == r).cast("double").alias(f"region_{r}") for r in rules.REGION_FLAG_LEVELS],
        F.col("nom_region"), F.col("imc").alias("imc_stored"), F.col("enfants").alias("enfants_in"),
        F.col("sexe").alias("sexe_in"), F.col("fumeur").alias("fumeur_in"))


def underwrite(clients_with_region: DataFrame, cost_model: CostModel, risk_model: RiskModel) -> DataFrame:
    """Score, price and decide every client row in one narrow chain of transforms."""
    feats = model_features(clients_with_region)
    costed = cost_model.transform(feats).withColumnRenamed("prediction", "_cost")
    scored = risk_model.transform(costed)
    cat = F.col("predicted_class")
    prime = rules.premium(F.col("_cost"), cat, rules.LIVE_TARIFF)
    fp = rules.fingerprint(F.col("age_in"), rules.sex_code(F.col("sexe_in")), F.col("imc_stored"),
                           F.col("enfants_in"), rules.flag(F.col("fumeur_in")), F.col("nom_region"))
    return scored.select(
        "client_id", F.col("_cost").alias("cout_predit"), cat.alias("categorie_risque"),
        F.col("class_probability").alias("score_risque"), prime.alias("prime"),
        rules.decision(cat).alias("decision"), half_up(prime / F.lit(12.0), 2).alias("prime_mensuelle"),
        fp.alias("fingerprint"))


_STAND_IN_SQL = """
WITH e AS (SELECT line_no, age, CASE WHEN sex IN ('female', 'femme') THEN 1 ELSE 0 END AS sexe, bmi AS imc,
                  children::INTEGER AS enfants, CASE WHEN smoker IN ('yes', 'oui') THEN 1 ELSE 0 END AS fumeur, charges
           FROM insurance_raw
           WHERE age IS NOT NULL AND sex IN ('female', 'femme', 'male', 'homme') AND bmi IS NOT NULL
             AND children IS NOT NULL AND smoker IN ('yes', 'oui', 'no', 'non')
             AND region IN ('southwest', 'southeast', 'northwest', 'northeast') AND charges IS NOT NULL),
p AS (SELECT *, least(greatest(256.0 * age + 339.0 * imc + 475.0 * enfants + 23800.0 * fumeur - 130.0 * sexe - 12500.0,
                               1121.0), 63770.0) AS y_pred FROM e)
"""

REGRESSION_METRICS_SQL = _STAND_IN_SQL + """
SELECT count(*) AS n,
       floor((1 - sum((charges - y_pred) ^ 2) / sum((charges - (SELECT avg(charges) FROM p)) ^ 2)) * 10000 + 0.5) / 10000 AS r2,
       floor(avg(abs(charges - y_pred)) * 100 + 0.5) / 100 AS mae,
       floor(sqrt(avg((charges - y_pred) ^ 2)) * 100 + 0.5) / 100 AS rmse
FROM p
"""

CLASSIFICATION_METRICS_SQL = _STAND_IN_SQL + """,
c AS (SELECT CASE WHEN charges < 5000 THEN 'faible' WHEN charges < 15000 THEN 'moyen' WHEN charges < 30000 THEN 'eleve'
                  ELSE 'critique' END AS a,
             CASE WHEN y_pred < 5000 THEN 'faible' WHEN y_pred < 15000 THEN 'moyen' WHEN y_pred < 30000 THEN 'eleve'
                  ELSE 'critique' END AS b FROM p),
k AS (SELECT unnest(['faible', 'moyen', 'eleve', 'critique']) AS cls),
s AS (SELECT cls, count(*) FILTER (WHERE a = cls AND b = cls) AS tp, count(*) FILTER (WHERE b = cls) AS pp,
             count(*) FILTER (WHERE a = cls) AS ap FROM k, c GROUP BY cls),
m AS (SELECT cls, CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS pr, CASE WHEN ap > 0 THEN tp / ap ELSE 0 END AS rc FROM s)
SELECT (SELECT count(*) FROM c) AS n,
       floor((SELECT avg(CASE WHEN a = b THEN 1.0 ELSE 0.0 END) FROM c) * 10000 + 0.5) / 10000 AS accuracy,
       floor(avg(pr) * 10000 + 0.5) / 10000 AS precision_macro, floor(avg(rc) * 10000 + 0.5) / 10000 AS recall_macro,
       floor(avg(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END) * 10000 + 0.5) / 10000 AS f1_macro
FROM m
"""
