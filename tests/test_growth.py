"""Margins per region and the book per month, against plain loops over the tables."""

import datetime as dt
from collections import defaultdict

import pytest

from conftest import sf_dir
from covera.plans import book


def _rows(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_region_margins(spark, name):
    d = sf_dir(name)
    latest, scorings, income = {}, defaultdict(int), defaultdict(int)
    for p in _rows(spark, d, "predictions"):
        scorings[p.client_id] += 1
        latest[p.client_id] = max(latest.get(p.client_id, (-1, None)), (p.prediction_id, p.cout_predit), key=lambda x: x[0])
    for k in _rows(spark, d, "contrats"):
        if k.statut == "actif":
            income[k.client_id] += 12 * k.prime_mensuelle
    members = defaultdict(list)
    for c in _rows(spark, d, "policyholders"):
        if c.date_suppression is None:
            members[c.region_id].append(c)
    want = []
    for r in _rows(spark, d, "regions"):
        cs = members[r.region_id]
        insured = [c.client_id for c in cs if c.client_id in income and latest.get(c.client_id, (0, None))[1] is not None]
        primes, costs = sum(income[c] for c in insured), sum(latest[c][1] for c in insured)
        want.append((r.nom_region, len(cs), sum(scorings[c.client_id] for c in cs), len(insured), primes, costs, sum(c.age for c in cs) / len(cs) if cs else None))
    got = book.region_margins(spark, d).collect()
    assert sorted((r.nom_region, r.nb_clients, r.nb_predictions, r.nb_assures, r.primes_annuelles, r.couts_attendus) for r in got) == sorted(w[:6] for w in want)
    ages = {w[0]: w[6] for w in want}
    for r in got:
        assert r.age_moyen == (None if ages[r.nom_region] is None else pytest.approx(ages[r.nom_region], abs=0.0501))
        assert r.ratio == (pytest.approx(float(r.couts_attendus / r.primes_annuelles)) if r.primes_annuelles else None)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_book_by_month(spark, name):
    d = sf_dir(name)
    clients, contracts = _rows(spark, d, "policyholders"), _rows(spark, d, "contrats")
    first = min(c.date_creation for c in clients)
    month, want = dt.date(first.year, first.month, 1), []
    while month < dt.date(2026, 7, 1):
        after = (month + dt.timedelta(days=32)).replace(day=1)
        inside = lambda t: t is not None and month <= (t.date() if isinstance(t, dt.datetime) else t) < after
        held = [c for c in clients if c.date_creation.date() < after and (c.date_suppression is None or c.date_suppression.date() >= after)]
        running = [k for k in contracts if k.date_debut < after and (k.date_fin is None or k.date_fin >= after)]
        want.append((month, sum(inside(c.date_creation) for c in clients), sum(inside(c.date_suppression) for c in clients), len(held),
                     sum(inside(k.date_debut) for k in contracts), sum(inside(k.date_fin) for k in contracts), len(running), sum(k.prime_mensuelle for k in running)))
        month = after
    assert sorted(map(tuple, book.book_by_month(spark, d).collect())) == want
