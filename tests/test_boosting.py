"""Boosted models that are fitted together."""

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from covera.operators import boosting, forest, ml

FEW = {"n_trees": 3, "max_depth": 2, "learning_rate": 0.1, "subsample": 0.8, "min_leaf": 1}


@pytest.fixture(scope="module")
def lines(spark):
    # Labelled lines made up for the test: smokers cost more, and so do the old.
    rows = spark.range(400).select(
        F.col("id").alias("line_no"), (F.col("id") % 47 + 18).cast("int").alias("age"), (F.col("id") % 31 + 16.5).alias("imc"),
        (F.col("id") % 4).cast("int").alias("enfants"), (F.col("id") % 2).cast("int").alias("sexe"), (F.col("id") % 3 == 0).cast("int").alias("fumeur"),
        *[(F.col("id") % 4 == i).cast("int").alias(f"region_{r}") for i, r in enumerate(("northwest", "southeast", "southwest"))])
    charges = F.col("age") * 250.0 + F.col("fumeur") * 20000.0
    return rows.withColumn("charges", charges).withColumn("categorie_risque", ml.rules.risk_category(charges)).cache()


def jobs_of(spark, run):
    """The result of a call, and the number of Spark jobs that it took."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        out = run()
        return out, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_folds_and_classes_share_their_jobs(spark, lines):
    folds, jobs = jobs_of(spark, lambda: ml.cv_risk(lines, FEW))
    assert [r["n_test"] + r["n_train"] for r in folds] == [400] * 5
    assert jobs < 60


def test_trees_match_plain_boosting(spark, lines):
    params = {**FEW, "max_depth": 1, "subsample": 1.0}
    model = ml.fit_cost_models(lines, [F.col("line_no") < 300, F.lit(True)], params)[0]
    got = np.array([r.prediction for r in model.transform(lines).orderBy("line_no").collect()])
    table = lines.orderBy("line_no").toPandas()
    x, y = table[ml.FEATURES].to_numpy(float), table.charges.to_numpy()
    want = np.zeros(400)
    for turn in range(3):
        errors = 2 * (y - want)[:300] if turn else y[:300]
        splits = []
        for f in range(x.shape[1]):
            for cut in np.unique(x[:300, f])[:-1]:
                left = x[:, f] <= cut
                a, b = errors[left[:300]].mean(), errors[~left[:300]].mean()
                splits.append((((errors - np.where(left[:300], a, b)) ** 2).sum(), -len(splits), left, a, b))
        _, _, left, a, b = min(splits, key=lambda s: s[0])
        want += np.where(left, a, b) * (0.1 if turn else 1.0)
    assert np.allclose(got, want, rtol=1e-5)


def test_fully_grown_trees_return_their_labels(spark, lines):
    rng = np.random.default_rng(3)
    x, y = np.stack([rng.permutation(200), rng.integers(0, 3, 200)], axis=1).astype(np.uint8), rng.random(200)
    assert np.allclose(forest.grow(x, y, np.ones(200), x), y)


def test_a_forest_cut_into_parts_predicts_the_same(spark, lines, monkeypatch):
    def predicted():
        found = forest.predict(lines, "line_no", ml.FEATURES, ml.SCALED, "charges", F.col("line_no") % 5 != 0, 10, 42, 128)
        return np.array(sorted((r.charges, r.prediction) for r in found.collect()))

    whole = predicted()
    monkeypatch.setattr(forest, "GROUP_ROWS", 60)
    parts = predicted()
    assert len(whole) == 80 and np.allclose(whole, parts)
    assert np.abs(whole[:, 0] - whole[:, 1]).mean() < 500


@pytest.mark.parametrize("train", [ml.train_cost_model, ml.train_risk_model])
def test_training_fits_the_holdout_and_all_folds_together(spark, lines, tmp_path, train):
    card, jobs = jobs_of(spark, lambda: train(spark, lines, str(tmp_path), FEW).first())
    assert card["n_train"] + card["n_test"] == 400 and card["promoted"]
    assert jobs < 90


def test_the_models_saved_last_are_used(spark, lines, tmp_path):
    for trees in (1, 2):
        ml.cost_pipeline({**FEW, "n_trees": trees}).fit(lines).save(f"{tmp_path}/promoted")
    assert len(ml.CostModel.load(spark, f"{tmp_path}/promoted").trees.trees) == 2


def test_all_sizes_of_a_learning_curve_share_their_jobs(spark, lines):
    rows, jobs = jobs_of(spark, lambda: ml.learning_curve(spark, lines, FEW, sizes=(0.2, 0.6, 1.0)).collect())
    assert [r["n_train"] for r in rows] == [64, 192, 320]
    assert jobs < 60


def test_rows_with_equal_bins_are_one_cell():
    x = np.tile([[1.0, 0.0], [2.0, 1.0], [2.0, 0.0]], (50, 1))
    binning = boosting.Binning(np.zeros(2), np.ones(2), [np.array([1.0]), np.array([0.0])])
    used = np.arange(150)[:, None] < 100
    part = boosting._part(np.arange(150, dtype=np.uint32), x, x[:, :1].T, used, [binning], [2, 2], False)
    assert part.sets[0].bins.shape == (2, 3)
    boosting._draw(part, True, 1, 1.0)
    assert part.sets[0].drawn.sum() == 100 and part.sets[0].errors.sum() == x[:100, 0].sum()


def test_trees_walked_together_lead_every_row_to_its_node():
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 9, (4, 300)).astype(np.uint8)
    feature, cut = rng.integers(0, 4, (3, 7)), rng.integers(0, 8, (3, 7)).astype(np.uint8)
    for found, f, c in zip(boosting._nodes(feature, cut, bins), feature, cut):
        for row, node in zip(bins.T, found):
            at = 0
            for _ in range(3):
                at = 2 * at + 1 + int(row[f[at]] > c[at])
            assert node == at - 7


def test_pairs_of_bins_give_the_first_two_levels():
    # Rows made up for the test: two features that are counted alone, and two that are counted together.
    rng = np.random.default_rng(7)
    sizes = [100, 90, 3, 2]
    starts = np.cumsum([0] + sizes)
    x = np.stack([rng.integers(0, size, 500) for size in sizes], axis=1).astype(float)
    y = np.stack([x[:, 0] * (x[:, 1] > 40) + 30 * x[:, 2], x[:, 1] - 50 * x[:, 3]])
    binning = boosting.Binning(np.zeros(4), np.ones(4), [np.arange(size - 1.0) for size in sizes])
    part = boosting._part(np.arange(500, dtype=np.uint32), x, y, np.ones((500, 2), bool), [binning] * 2, sizes, False)
    boosting._draw(part, True, 1, 0.8)
    at_once, by_level = ([boosting.Tree() for _ in range(4)] for _ in range(2))
    means = boosting.add_first_levels(boosting._pair_sums(part, sizes), at_once, starts, boosting.pair_places(sizes, starts), 1, 2)
    for _ in range(2):
        want = boosting.add_level(boosting._sums(part, *boosting._splits(by_level), starts), by_level, starts, 1)
    assert [(t.feature, t.cut) for t in at_once] == [(t.feature, t.cut) for t in by_level]
    assert np.allclose(means, want)


def test_a_tree_of_two_levels_takes_one_job(spark, lines):
    def fitted(trees):
        return jobs_of(spark, lambda: ml.fit_cost_models(lines, [F.lit(True)], {**FEW, "n_trees": trees}))[1]

    assert fitted(6) - fitted(2) == 4
