import math
from collections import Counter

import pytest

from conftest import sf_dir
from covera.operators import maintenance as M
from covera.operators import profiling as P
from covera.operators import synthesis as S
from covera.plans import synthesis as J
from covera.sources.tables import Book


@pytest.fixture(scope="module")
def params(spark):
    t = Book(spark, sf_dir("sf0.1"))
    return P.fit_sample_distributions(M.accepted_sample(t.insurance_raw, t.regions)[0]).cache()


def test_same_rows_any_partitioning(spark, params):
    a = S.synthesize(spark, params, 5000, 42, num_partitions=1).collect()
    b = S.synthesize(spark, params, 5000, 42, num_partitions=7).collect()
    c = S.synthesize(spark, params, 5000, 43, num_partitions=7).collect()
    assert a == b and a != c


def test_distributions(spark, params):
    rows = S.synthesize(spark, params, 100_000, 42).collect()
    p = [r.asDict() for r in params.collect()]
    assert len(rows) == 100_000
    mu = next(r["value"] for r in p if r["measure"] == "age_mean")
    sd = next(r["value"] for r in p if r["measure"] == "age_std")
    mean_age = sum(r["age"] for r in rows) / len(rows)
    # Expected mean of floor(clip(N(mu, sd), 18, 64)): sum over ages of age x P(age).
    cdf = lambda x: 0.5 * (1 + math.erf((x - mu) / (sd * math.sqrt(2))))
    expected = 18 * cdf(19) + sum(a * (cdf(a + 1) - cdf(a)) for a in range(19, 64)) + 64 * (1 - cdf(64))
    assert abs(mean_age - expected) < 0.1
    sexes = Counter(r["sexe"] for r in rows)
    for r in p:
        if r["measure"] == "sex_freq":
            lab = {"male": "homme", "female": "femme"}[r["level"]]
            assert abs(sexes[lab] / len(rows) - r["value"]) < 0.01
        if r["measure"] == "region_freq":
            assert abs(sum(1 for x in rows if x["region"] == r["level"]) / len(rows) - r["value"]) < 0.01
        if r["measure"] == "smoker_rate":
            sub = [x for x in rows if x["region"] == r["region"]]
            assert abs(sum(x["fumeur"] for x in sub) / len(sub) - r["value"]) < 0.01
    for r in rows[:2000]:
        assert 18 <= r["age"] <= 64 and 15.96 - 1e-4 <= r["imc"] <= 53.13 + 1e-4
        assert 1121 - 0.01 <= r["cout_predit"] <= 63770 + 0.01 and 0 <= r["score_risque"] <= 1
        assert r["tranche_age"] in ("jeune", "adulte", "senior", "senior+")


def test_write_job(spark, tmp_path):
    out = J.synthesize_portfolio(spark, sf_dir("sf0.01"), n=20_000, out_dir=str(tmp_path / "s"))
    assert out.count() == 20_000 and len(out.columns) == 14
