"""Physical-plan checks: pruned scans, pushed filters, Python only where markup is read."""

import pytest

from covera.plans import analytics, book, weather


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_portfolio_scan_is_pruned(spark, sf01):
    p = plan(analytics.cost_by_region(spark, sf01))
    assert "ReadSchema: struct<region:string,cout_predit:float>" in p


def test_active_filter_is_pushed(spark, sf01):
    p = plan(book.clients_per_region(spark, sf01))
    assert "PushedFilters: [IsNull(date_suppression)" in p


@pytest.mark.parametrize("job", [analytics.cost_by_region, book.client_roster, book.region_dashboard,
                                 book.prediction_history, weather.regional_context, book.stale_premiums])
def test_no_python_stage(spark, sf01, job):
    p = plan(job(spark, sf01))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_top_rank_uses_group_limit(spark, sf01):
    assert "WindowGroupLimit" in plan(book.top_bmi_ranked(spark, sf01))
