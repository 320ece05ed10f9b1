import numpy as np
import pytest

from covera.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]


@pytest.mark.parametrize("options", [{}, {"accuracy": 50, "small": 400}])
def test_matches_numpy_with_ties_and_groups(spark, options):
    rng = np.random.default_rng(3)
    rows = [("a", float(x)) for x in rng.integers(0, 50, 997)]          # many ties
    rows += [("b", float(x)) for x in rng.normal(0, 1e6, 501)]           # wide range
    rows += [("c", 5.0), ("d", 2.0), ("d", 2.0), ("e", None), ("e", 1.5), ("e", -3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: (r["n"], r["q"]) for r in exact_quantiles(df, "x", PROBS, ["g"], **options).collect()}
    for g in "abcde":
        vals = np.array([x for k, x in rows if k == g and x is not None])
        n, q = got[g]
        assert n == len(vals)
        assert np.allclose(q, np.quantile(vals, PROBS, method="linear"), rtol=1e-12, atol=1e-9)


def test_whole_table(spark):
    df = spark.range(0, 10001).selectExpr("cast(id * 3 % 10001 as double) as x")
    q = exact_quantiles(df, "x", [0.5, 0.25]).collect()[0]
    assert q["n"] == 10001 and q["q"] == [5000.0, 2500.0]


def test_a_far_outlier_leaves_the_ranges_small(spark):
    df = spark.range(0, 200_001).selectExpr("cast(if(id = 7, 1e300, id * 7919 % 200001) as double) as x")
    values = np.sort([1e300 if i == 7 else i * 7919 % 200_001 for i in range(200_001)])
    q = exact_quantiles(df, "x", [0.01, 0.5, 0.999]).first()["q"]
    assert np.allclose(q, np.quantile(values, [0.01, 0.5, 0.999]), rtol=1e-12)


def test_null_groups_and_empty_tables(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", None)], "g string, x double")
    assert [tuple(r) for r in exact_quantiles(df, "x", [0.5], ["g"]).collect()] == [(None, 2, [1.5])]
    assert exact_quantiles(df.where("false"), "x", [0.5]).count() == 0
