from collections import Counter
from itertools import combinations

from covera.operators import people
from covera.plans import book as J
from covera.plans import ml
from covera.sources.tables import read_table

SCHEMA = "client_id long, nom string, prenom string, email string, telephone string, age int, sexe string, region_id long, date_suppression timestamp_ntz"


def test_duplicate_clients(spark):
    # Made-up people for the test.
    clients = [
        (1, "BERENICE", "Ann", "a@x.example", None, 30, "femme", 1),
        (2, " Bérénice", "ann ", "A@x.example ", "0639984455", 31, "femme", 1),
        (3, "berenice", "Änn", None, "+33 6 39 98 44 55", 50, "femme", 2),
        (4, "berenice", "ann", None, "12345", 50, "femme", 2),
        (5, "berenice", "bob", "a@x.example", "0639984455", 30, "femme", 1),
        (6, None, "ann", "a@x.example", None, 30, "femme", 1),
        (7, "x", "y", " ", "12345", 20, "homme", None),
        (8, "x", "y", " ", "12345", 20, "homme", None),
    ]
    got = people.duplicate_clients(spark.createDataFrame([(*c, None) for c in clients], SCHEMA)).collect()
    assert {r.client_id: (r.personne_id, r.nb_fiches) for r in got} == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (8, 1)}


def test_long_chains_are_one_person(spark):
    # Each made-up client shares its email with the one before or its phone with the one after.
    chain = [(k, "x", "y", f"e{(k + 1) // 2}", f"0000000{k // 2:03d}", k, "homme", 1, None) for k in range(40, 0, -1)]
    got = people.duplicate_clients(spark.createDataFrame(chain, SCHEMA)).collect()
    assert {(r.personne_id, r.nb_fiches) for r in got} == {(1, 40)}
    assert people.duplicate_clients(spark.createDataFrame([], SCHEMA)).count() == 0


def test_anonymity_check(spark, sf01):
    got = {r.attributs: r for r in J.anonymity_check(spark, sf01).collect()}
    from covera.operators.maintenance import anonymize_expired
    clients = anonymize_expired(read_table(spark, sf01, "policyholders"))[0].collect()
    anonymous = [r for r in clients if not any(r[c] for c in people.CONTACT)]
    assert len(got) == 63 and anonymous
    for k in range(1, 7):
        for chosen in combinations(people.ATTRIBUTES, k):
            sizes = Counter(tuple(r[c] for c in chosen) for r in anonymous).values()
            assert tuple(got[",".join(chosen)])[1:] == (len(anonymous), len(sizes), sum(n == 1 for n in sizes), min(sizes))
    empty = people.anonymity_check(read_table(spark, sf01, "policyholders").where("false")).collect()
    assert len(empty) == 63 and {tuple(r)[1:] for r in empty} == {(0, 0, 0, None)}


def test_drift_report(spark, sf01):
    import math
    got = ml.drift_report(spark, sf01).collect()
    assert {r.variable for r in got} == {"age", "imc", "enfants", "sexe", "fumeur", "region"}
    for name in {r.variable for r in got}:
        rows = [r for r in got if r.variable == name]
        total, total_book = sum(r.nb_echantillon for r in rows), sum(r.nb_portefeuille for r in rows)
        assert total == ml.encoded(spark, sf01).count()
        psi = 0.0
        for r in rows:
            e, p = max(r.nb_echantillon / total, 1e-4), max(r.nb_portefeuille / total_book, 1e-4)
            psi += (p - e) * math.log(p / e)
        assert all(math.isclose(r.psi_variable, psi) for r in rows)
    regions = {r.niveau: r.nb_echantillon for r in got if r.variable == "region"}
    sample = read_table(spark, sf01, "insurance_raw")
    lines = {r["region"]: r["count"] for r in ml.ml.feature_table(sample)[0].join(sample.select("line_no", "region"), "line_no").distinct().groupBy("region").count().collect()}
    assert regions.keys() >= lines.keys() and all(regions[k] >= n for k, n in lines.items())
