import pytest

from covera.operators import prepare
from covera.operators.ranking import number_sorted, page_rows
from covera.operators.weather import valid_regional_stats
from covera.plans import book as J
from covera.plans import weather
from covera.sources.tables import read_table
from pyspark.sql import functions as F


@pytest.mark.parametrize("skip,limit", [(0, 7), (3, 100), (95, 20), (200, 5), (0, 500)])
def test_pages_follow_ids(spark, skip, limit):
    ids = [(k * 37 % 1009, "x") for k in range(190)]
    got = page_rows(spark.createDataFrame(ids, "id long, v string"), "id", skip, limit, width=50).collect()
    want = list(enumerate(sorted(i for i, _ in ids), 1))[skip : skip + min(limit, 100)]
    assert [(r.position, r.id) for r in got] == want and {r.total for r in got} <= {190}


def test_contract_and_indicator_pages(spark, sf01):
    contracts = read_table(spark, sf01, "contrats")
    ids = sorted(r[0] for r in contracts.select("contrat_id").collect())
    assert [r.contrat_id for r in J.page_contracts(spark, sf01, skip=100, limit=300).collect()] == ids[100:200]
    one = contracts.first()
    assert one.contrat_id in {r.contrat_id for r in J.page_contracts(spark, sf01, client_id=one.client_id).collect()}
    assert prepare.page_contracts(contracts, client_id=-5).count() == 0
    whole = valid_regional_stats(read_table(spark, sf01, "stats_landing"), read_table(spark, sf01, "regions"))[0].collect()
    assert [r.source_stats_id for r in weather.page_regional_stats(spark, sf01).collect()] == sorted(r.source_stats_id for r in whole)[:100]
    south = weather.page_regional_stats(spark, sf01, region="southeast").collect()
    assert [r.position for r in south] == list(range(1, len(south) + 1)) and len({r.region_id for r in south}) == 1
    assert len(south) == sum(r.region_id == south[0].region_id for r in whole)


def test_sorted_numbers_with_one_hot_value(spark):
    rows = [(5 if k % 3 else k, k) for k in range(3000)]
    got = number_sorted(spark.createDataFrame(rows, "a long, b long").repartition(7), [F.col("a").desc(), F.col("b").desc()]).collect()
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.position)] == sorted(rows, reverse=True)
    assert sorted(r.position for r in got) == list(range(1, 3001))
