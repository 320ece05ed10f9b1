"""Underwriting rules as native Column expressions over a whole book.

The thresholds, tariffs and labels are the business values of the insurer and are kept
as plain tables of values here; every function takes them as parameters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from covera.functions.numeric import half_up

# Risk classes in business order and the upper cost bound (exclusive, USD per year) of each.
RISK_CLASSES = ("faible", "moyen", "eleve", "critique")
RISK_COST_BOUNDS = (5000.0, 15000.0, 30000.0)

# Decision per risk class.
DECISIONS = {"faible": "accepter", "moyen": "accepter", "eleve": "examiner", "critique": "refuser"}

# Premium coefficient per risk class: the live scoring tariff and the synthetic portfolio tariff.
LIVE_TARIFF = {"faible": 1.20, "moyen": 1.35, "eleve": 1.50, "critique": 1.80}
PORTFOLIO_TARIFF = {"faible": 1.00, "moyen": 1.15, "eleve": 1.35, "critique": 1.60}

# Age bands with inclusive upper bounds, then the open last band.
AGE_BANDS = (("jeune", 30), ("adulte", 45), ("senior", 55))
AGE_BAND_LAST = "senior+"
AGE_BAND_ORDER = ("jeune", "adulte", "senior", "senior+")

# BMI bands with exclusive upper bounds, then the open last band.
BMI_BANDS = (("sous-poids", 18.5), ("normal", 25.0), ("surpoids", 30.0))
BMI_BAND_LAST = "obese"

# Region names by id, and their French labels.
REGION_NAMES = {1: "southwest", 2: "southeast", 3: "northwest", 4: "northeast"}
REGION_LABELS_FR = {"northeast": "Nord-Est", "northwest": "Nord-Ouest",
                    "southeast": "Sud-Est", "southwest": "Sud-Ouest"}

# One-hot region flags of the model features; northeast is the all-zero reference level.
REGION_FLAG_LEVELS = ("northwest", "southeast", "southwest")

# Season by month: December to February winter, and so on.
SEASONS = (("hiver", (12, 1, 2)), ("printemps", (3, 4, 5)), ("ete", (6, 7, 8)), ("automne", (9, 10, 11)))

# Rank of each risk class for sorting rosters; other non-null labels rank 0.
RISK_RANK = {"faible": 1, "moyen": 2, "eleve": 3, "critique": 4}


def risk_category(cost: Column, bounds: Sequence[float] = RISK_COST_BOUNDS,
                  labels: Sequence[str] = RISK_CLASSES) -> Column:
    """Cost class from a predicted or observed annual cost; null stays null."""
    c = cost.cast("double")
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for bound, label in zip(bounds, labels):
        expr = expr.when(c < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[len(bounds)]))


def _lookup(key: Column, table: Mapping, unknown: str | None, value_type: str | None = None) -> Column:
    expr = None
    for k, v in table.items():
        lit = F.lit(v) if value_type is None else F.lit(v).cast(value_type)
        expr = F.when(key == F.lit(k), lit) if expr is None else expr.when(key == F.lit(k), lit)
    if unknown is not None:
        expr = expr.when(key.isNotNull(), F.raise_error(F.concat(F.lit(unknown), key.cast("string"))))
    return expr


def decision(category: Column, strict: bool = True) -> Column:
    """Underwriting decision from a risk class; an unknown class raises when strict."""
    return _lookup(category, DECISIONS, "unknown risk class: " if strict else None)


def coefficient(category: Column, tariff: Mapping[str, float] = LIVE_TARIFF, strict: bool = True,
                value_type: str | None = None) -> Column:
    return _lookup(category, tariff, "unknown risk class: " if strict else None, value_type)


def premium(cost: Column, category: Column, tariff: Mapping[str, float] = LIVE_TARIFF,
            strict: bool = True) -> Column:
    """Annual premium: cost times the class coefficient, 2 places halves up (double)."""
    return half_up(cost.cast("double") * coefficient(category, tariff, strict), 2)


def age_band(age: Column) -> Column:
    expr = None
    for label, upper in AGE_BANDS:
        expr = F.when(age <= upper, F.lit(label)) if expr is None else expr.when(age <= upper, F.lit(label))
    return expr.when(age.isNotNull(), F.lit(AGE_BAND_LAST))


def bmi_band(imc: Column) -> Column:
    x = imc.cast("double")
    expr = None
    for label, upper in BMI_BANDS:
        expr = F.when(x < upper, F.lit(label)) if expr is None else expr.when(x < upper, F.lit(label))
    return expr.when(x.isNotNull(), F.lit(BMI_BAND_LAST))


def log_cost(cost: Column) -> Column:
    """ln(1 + cost)."""
    return F.log(F.lit(1.0) + cost.cast("double"))


def season(ts: Column) -> Column:
    """Season of a timestamp's month."""
    m = F.month(ts)
    expr = None
    for label, months in SEASONS:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def risk_rank(category: Column) -> Column:
    return _lookup(category, RISK_RANK, None).otherwise(F.when(category.isNotNull(), F.lit(0)))


def region_label_fr(region: Column) -> Column:
    key = F.lower(F.trim(region))
    return F.coalesce(_lookup(key, REGION_LABELS_FR, None), region)


def sex_code(sexe: Column) -> Column:
    """0 for 'homme', 1 for any other stored value (model input coding)."""
    return F.when(sexe == F.lit("homme"), F.lit(0)).otherwise(F.lit(1))


def flag(b: Column) -> Column:
    return F.when(b, F.lit(1)).when(b.isNotNull(), F.lit(0))


def fingerprint(age: Column, sexe_code: Column, imc: Column, enfants: Column, fumeur_code: Column,
                region: Column) -> Column:
    """Scoring-input fingerprint 'v1|age|sexe|imc|enfants|fumeur|region', BMI with two decimals."""
    return F.concat_ws("|", F.lit("v1"), age.cast("string"), sexe_code.cast("string"),
                       imc.cast("decimal(5,2)").cast("string"), enfants.cast("string"),
                       fumeur_code.cast("string"), region)


_INT_RE = r"^[+-]?[0-9]+$"
_NUM_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

FINGERPRINT_TYPE = "struct<age:int,sexe:int,imc:double,enfants:int,fumeur:int,region:string>"


def parse_fingerprint(version: Column) -> Column:
    """Decode a fingerprint into typed inputs, null as a whole when it cannot be decoded."""
    parts = F.split(version, r"\|", -1)
    f = [F.get(parts, i) for i in range(7)]
    ok = (version.startswith("v1|") & (F.size(parts) == 7)
          & f[1].rlike(_INT_RE) & f[2].rlike(_INT_RE) & f[3].rlike(_NUM_RE)
          & f[4].rlike(_INT_RE) & f[5].rlike(_INT_RE))
    age, sx, imc, enf, fum = (f[1].try_cast("int"), f[2].try_cast("int"), f[3].try_cast("double"),
                              f[4].try_cast("int"), f[5].try_cast("int"))
    ok = ok & age.isNotNull() & sx.isNotNull() & imc.isNotNull() & enf.isNotNull() & fum.isNotNull()
    s = F.struct(age.alias("age"), sx.alias("sexe"), imc.alias("imc"), enf.alias("enfants"),
                 fum.alias("fumeur"), f[6].alias("region"))
    return F.when(F.coalesce(ok, F.lit(False)), s).otherwise(F.lit(None).cast(FINGERPRINT_TYPE))


def monthly(amount: Column) -> Column:
    """A twelfth of an annual decimal amount, 2 places halves up, as decimal(10,2)."""
    return F.round(amount.cast("decimal(12,2)") / F.lit(12), 2).cast("decimal(10,2)")
