import datetime as dt
import random
from collections import defaultdict

from covera.operators.exposure import covered_periods, earned_premiums

DAY = dt.timedelta(days=1)


def test_earned_premiums_match_a_count_day_by_day(spark):
    rng = random.Random(6)
    start, as_of = dt.date(2024, 1, 20), dt.date(2024, 6, 10)

    def day():
        return start + DAY * rng.randrange(170)

    # Made-up contracts and scorings, among them gaps, overlaps, reversed dates and ties.
    contracts = [(k, rng.randrange(6), None if rng.random() < 0.1 else rng.randrange(5000), day(), None if rng.random() < 0.3 else day()) for k in range(30)]
    scorings = [(k, rng.randrange(6), None if rng.random() < 0.2 else rng.randrange(9000), dt.datetime.combine(day(), dt.time(rng.randrange(3)))) for k in range(60)]
    regions = {0: "north", 1: "south", 2: "north", 3: None}
    want = defaultdict(lambda: [0, 0, 0.0, 0.0, 0.0])
    for client in range(6):
        today = start
        while today < as_of:
            prices = [c[2] or 0 for c in contracts if c[1] == client and c[3] <= today and (c[4] is None or today < c[4])]
            if prices:
                month = today.replace(day=1)
                length = ((month + 31 * DAY).replace(day=1) - month).days
                costs = [(s[3], s[0], s[2]) for s in scorings if s[1] == client and s[2] is not None and s[3].date() <= today]
                row = want[month, regions.get(client)]
                row[0] += 1
                row[2] += sum(prices) / length
                if costs:
                    row[1] += 1
                    row[3] += sum(prices) / length
                    row[4] += max(costs)[2] / 12 / length
            today += DAY
    got = earned_premiums(
        spark.createDataFrame([(0, 1), (1, 2), (2, 1), (3, 9)], "client_id long, region_id long"),
        spark.createDataFrame([(1, "north"), (2, "south")], "region_id long, nom_region string"),
        spark.createDataFrame(contracts, "contrat_id long, client_id long, prime_mensuelle int, date_debut date, date_fin date"),
        spark.createDataFrame(scorings, "prediction_id long, client_id long, cout_predit int, date_prediction timestamp_ntz"), as_of).collect()
    assert {(r.mois, r.region) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        exact = want[r.mois, r.region]
        assert all(abs(a - b) < 1e-6 for a, b in zip(exact, (r.jours, r.jours_scores, r.primes, r.primes_scores, r.couts)))
        assert r.ratio is None if not exact[3] else abs(r.ratio - exact[4] / exact[3]) < 1e-9


def test_scorings_are_dealt_before_they_are_sorted(spark):
    scorings = spark.createDataFrame([], "prediction_id long, client_id long, cout_predit int, date_prediction timestamp_ntz")
    contracts = spark.createDataFrame([], "contrat_id long, client_id long, prime_mensuelle int, date_debut date, date_fin date")
    plan = covered_periods(contracts, scorings, dt.date(2024, 6, 10))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2
