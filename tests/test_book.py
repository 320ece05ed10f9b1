import pytest

from conftest import duck, rows
from covera.plans import book as J
from covera.sources.tables import Book


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clients_by_region(spark, folder):
    from conftest import sf_dir
    t = Book(spark, sf_dir(folder))
    names = [(r["region_id"], r["nom_region"]) for r in t.regions.collect()]
    active = [r for r in t.policyholders.collect() if r["date_suppression"] is None]
    known = sorted((r["client_id"], *(r[c] for c in ("age", "sexe", "imc", "enfants", "fumeur")), name)
                   for r in active for i, name in names if r["region_id"] == i)
    got = [tuple(r) for r in J.clients_with_region(spark, sf_dir(folder)).collect()]
    assert [r[0] for r in got] == [r[0] for r in known[:10]] and set(got) <= set(known)
    counts = sorted(((name, sum(r["region_id"] == i for r in active)) for i, name in names), key=lambda c: (-c[1], c[0]))
    assert [tuple(r) for r in J.clients_per_region(spark, sf_dir(folder)).collect()] == counts


def test_roster_sort_risk_desc(spark, sf01):
    out = J.roster_filter_sort(spark, sf01, compte="", contrat="", sort="risque_desc").collect()
    assert [r["position"] for r in out] == sorted(r["position"] for r in out)
    rank = {"faible": 1, "moyen": 2, "eleve": 3, "critique": 4}
    keys = [(r["categorie_risque"] is None, -(rank.get(r["categorie_risque"], 0) if r["categorie_risque"] else 0),
             r["client_id"]) for r in sorted(out, key=lambda r: r["position"])]
    assert keys == sorted(keys)
    assert len(out) == duck(sf01, "SELECT count(*) FROM policyholders WHERE date_suppression IS NULL")[0][0]


def test_roster_filters(spark, sf01):
    out = J.roster_filter_sort(spark, sf01, compte="oui", contrat="non", sort="id_desc").collect()
    ids = [r["client_id"] for r in sorted(out, key=lambda r: r["position"])]
    assert ids == sorted(ids, reverse=True)
    want = duck(sf01, """
      SELECT count(*) FROM policyholders c
      LEFT JOIN (SELECT client_id, arg_min_null(statut, contrat_id) s FROM contrats GROUP BY 1) f USING (client_id)
      WHERE c.date_suppression IS NULL AND c.a_un_compte AND NOT coalesce(f.s = 'actif', false)""")[0][0]
    assert len(ids) == want


def test_client_dossier(spark, sf01):
    out = J.client_dossier(spark, sf01)
    assert out.count() == duck(sf01, "SELECT count(*) FROM policyholders")[0][0]
    r = out.where("client_id = 1").collect()[0]
    ids = [p["prediction_id"] for p in r["predictions"]]
    assert ids == sorted(ids, reverse=True)
    assert len(ids) == duck(sf01, "SELECT count(*) FROM predictions WHERE client_id = 1")[0][0]


def test_client_roster(spark, sf01):
    out = J.client_roster(spark, sf01)
    stale = {r[0]: r[1] for r in rows(J.stale_premiums(spark, sf01))}
    for r in out.collect():
        assert r["a_verifier"] == stale[r["client_id"]]
        assert r["identite"]
