"""Book-of-business report jobs over the operational tables of ``base_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from covera.operators import book as B
from covera.operators import exposure, growth, people, prepare
from covera.operators import maintenance as M
from covera.operators.maintenance import DEFAULT_AS_OF
from covera.session import new_run_dir
from covera.sources import files
from covera.sources.tables import Book


def clients_with_region(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.clients_with_region(t.policyholders, t.regions)


def clients_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.clients_per_region(t.policyholders, t.regions)


def demographics_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.demographics_by_region(t.policyholders, t.regions)


def smoker_heavy_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.smoker_heavy_regions(t.policyholders, t.regions)


def cost_by_risk_category(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.cost_by_risk_category(t.predictions, t.policyholders)


def unscored_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.unscored_clients(t.policyholders, t.regions, t.predictions)


def top_bmi_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.top_bmi_ranked(t.policyholders, t.regions)


def smoker_share_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.smoker_share_by_region(t.policyholders, t.regions)


def top_active_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.top_active_contracts(t.policyholders, t.regions, t.contrats)


def region_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.region_dashboard(t.regions, t.policyholders, t.predictions)


def book_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.book_kpis(t.policyholders, t.contrats, t.predictions)


def latest_prediction_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.latest_prediction_by_id(Book(spark, base_dir).predictions)


def latest_prediction_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.latest_prediction_by_date(Book(spark, base_dir).predictions)


def first_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.first_contract(Book(spark, base_dir).contrats)


def stale_premiums(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.stale_premiums(t.policyholders, t.regions, t.contrats, t.predictions)


def client_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.client_roster(t.policyholders, t.regions, t.contrats, t.predictions)


def client_dossier(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.client_dossier(t.policyholders, t.regions, t.contrats, t.predictions)


def prediction_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.prediction_history(t.predictions, t.policyholders)


def roster_filter_sort(spark: SparkSession, base_dir: str, compte: str = "oui", contrat: str = "non",
                       sort: str = "risque_desc") -> DataFrame:
    t = Book(spark, base_dir)
    return B.roster_filter_sort(t.policyholders, t.contrats, t.predictions, compte=compte, contrat=contrat, sort=sort)


def display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.display_names(Book(spark, base_dir).policyholders)


def search_clients(spark: SparkSession, base_dir: str, q: str = "ma") -> DataFrame:
    return B.search_clients(Book(spark, base_dir).policyholders, q)


def decode_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.decode_fingerprints(Book(spark, base_dir).predictions)


def client_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return B.client_fingerprints(t.policyholders, t.regions)


def price_predictions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The priced predictions; those that have no price are written to ``rejected``, with a reason."""
    priced, rejected = B.price_predictions(Book(spark, base_dir).predictions)
    files.write_new(rejected, f"{out_dir or new_run_dir(spark, 'price_predictions')}/rejected")
    return priced


def region_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Book(spark, base_dir)
    return growth.region_margins(t.policyholders, t.regions, t.predictions, t.contrats)


def book_by_month(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Book(spark, base_dir)
    return growth.book_by_month(t.policyholders, t.contrats, as_of)


def page_clients(spark: SparkSession, base_dir: str, skip: int = 0, limit: int = 100, active_only: bool = True) -> DataFrame:
    return prepare.page_clients(Book(spark, base_dir).policyholders, skip, limit, active_only)


def page_contracts(spark: SparkSession, base_dir: str, client_id: int | None = None, skip: int = 0, limit: int = 100) -> DataFrame:
    return prepare.page_contracts(Book(spark, base_dir).contrats, client_id, skip, limit)


def earned_premiums(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Whether the book earned its expected costs, by month and region."""
    t = Book(spark, base_dir)
    return exposure.earned_premiums(t.policyholders, t.regions, t.contrats, t.predictions, as_of)


def duplicate_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """People who are in the book more than once, for staff to review."""
    return people.duplicate_clients(Book(spark, base_dir).policyholders)


def anonymity_check(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Whether clients could be recognised by what is left of them once expired identities are erased."""
    return people.anonymity_check(M.anonymize_expired(Book(spark, base_dir).policyholders, as_of, months)[0])
