"""Batch table maintenance from a change feed: (table, changes, as_of) -> new table.

Every job is a pure function of DataFrames.  Changes are reduced per target row with
ordered aggregates (``max_by`` / ``min_by`` on change_id), then joined once to the table, so
a client with many changes never serialises a window.  New ids are the largest stored id
plus a distributed row number.  Changes that the service would refuse come back as rejects
with a reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covera.functions import rules
from covera.functions.numeric import half_up
from covera.functions.text import strip_all
from covera.operators import book
from covera.operators.quality import COVERS, STATUSES
from covera.operators.ranking import id_bucket, number_rows

CLIENT_COLUMNS = ["client_id", "nom", "prenom", "region_id", "age", "sexe", "imc", "enfants", "fumeur",
                  "a_un_compte", "email", "telephone", "date_creation", "date_suppression", "date_modification"]
CONTRACT_COLUMNS = ["contrat_id", "client_id", "statut", "prime_mensuelle", "date_debut", "date_fin",
                    "type_couverture", "date_creation", "date_maj_prime"]
PROFILE_FIELDS = ["nom", "prenom", "age", "sexe", "imc", "enfants", "fumeur", "region_id", "email", "telephone",
                  "a_un_compte"]

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)


def _ts(as_of) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def distinct_changes(feed: DataFrame, *actions: str) -> DataFrame:
    """Changes of the given actions, each change_id once (re-deliveries are identical copies)."""
    return feed.where(F.col("action").isin(*actions)).dropDuplicates(["change_id"])


def _named(field: str) -> Column:
    return F.coalesce(F.array_contains(F.col("set_fields"), F.lit(field)), F.lit(False))


def _field_errors(fields_named: bool) -> list[tuple[str, Column]]:
    """Service rules on profile values; with fields_named only fields in set_fields are checked."""
    def chk(field, bad):
        cond = F.col(field).isNotNull() & bad
        return _named(field) & cond if fields_named else cond
    return [
        ("age outside 18-120", chk("age", (F.col("age") < 18) | (F.col("age") > 120))),
        ("imc outside 10-80", chk("imc", (F.col("imc") < 10) | (F.col("imc") > 80))),
        ("enfants outside 0-10", chk("enfants", (F.col("enfants") < 0) | (F.col("enfants") > 10))),
        ("sexe not homme or femme", chk("sexe", ~F.col("sexe").isin("homme", "femme"))),
        ("region_id outside 1-4", chk("region_id", (F.col("region_id") < 1) | (F.col("region_id") > 4))),
        ("nom over 100 characters", chk("nom", F.length("nom") > 100)),
        ("prenom over 100 characters", chk("prenom", F.length("prenom") > 100)),
        ("email over 255 characters", chk("email", F.length("email") > 255)),
        ("telephone over 20 characters", chk("telephone", F.length("telephone") > 20)),
    ]


def _reason(checks: list[tuple[str, Column]]) -> Column:
    return F.array_join(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks])), "; ")


def _max_plus(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long").alias("_start"))


def append_numbered(new_rows: DataFrame, existing: DataFrame, id_col: str, order_col: str,
                    bucket_width: int = 1 << 14) -> DataFrame:
    """Give new rows ids max(existing id) + 1, 2, ... following ``order_col``."""
    numbered = number_rows(new_rows, [F.col(order_col).asc()], id_bucket(order_col, bucket_width), name="_k")
    return (numbered.crossJoin(_max_plus(existing, id_col))
            .withColumn(id_col, (F.col("_start") + F.col("_k")).cast("long")).drop("_start", "_k"))


def register_clients(policyholders: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(client table with valid creations appended, rejected creations with a reason)."""
    creations = distinct_changes(feed, "create")
    required = [F.col(c).isNull() for c in ("age", "sexe", "imc", "enfants", "fumeur", "region_id")]
    checks = [("missing required field", F.greatest(*required))] + _field_errors(fields_named=False)
    tagged = creations.withColumn("reason", _reason(checks))
    rejected = tagged.where(F.col("reason") != "").select("change_id", "received_at", "reason")
    valid = tagged.where(F.col("reason") == "").select(
        "change_id", "nom", "prenom", "region_id", "age", "sexe", "imc", "enfants", "fumeur",
        F.coalesce(F.col("a_un_compte"), F.lit(False)).alias("a_un_compte"), "email", "telephone",
        F.col("received_at").alias("date_creation"),
        F.lit(None).cast("timestamp_ntz").alias("date_suppression"),
        F.lit(None).cast("timestamp_ntz").alias("date_modification"))
    new = append_numbered(valid, policyholders, "client_id", "change_id").select(*CLIENT_COLUMNS)
    return policyholders.select(*CLIENT_COLUMNS).unionByName(new), rejected


REGISTER_CLIENTS_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM holder_updates WHERE action = 'create'),
v AS (SELECT * FROM c WHERE age IS NOT NULL AND sexe IS NOT NULL AND imc IS NOT NULL AND enfants IS NOT NULL
        AND fumeur IS NOT NULL AND region_id IS NOT NULL AND age BETWEEN 18 AND 120 AND imc BETWEEN 10 AND 80
        AND enfants BETWEEN 0 AND 10 AND sexe IN ('homme', 'femme') AND region_id BETWEEN 1 AND 4
        AND coalesce(length(nom) <= 100, true) AND coalesce(length(prenom) <= 100, true)
        AND coalesce(length(email) <= 255, true) AND coalesce(length(telephone) <= 20, true))
SELECT client_id, nom, prenom, region_id, age, sexe, imc, enfants, fumeur, a_un_compte, email, telephone,
       date_creation, date_suppression, date_modification FROM policyholders
UNION ALL
SELECT (SELECT coalesce(max(client_id), 0) FROM policyholders) + row_number() OVER (ORDER BY change_id),
       nom, prenom, region_id, age, sexe, imc, enfants, fumeur, coalesce(a_un_compte, false), email, telephone,
       received_at, NULL::TIMESTAMP, NULL::TIMESTAMP FROM v
"""


def patch_clients(policyholders: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(client table with accepted patches applied in change_id order, rejected patches).

    Validity depends only on the patch itself, so applying patches one after another equals
    taking, per client and field, the value of the last accepted patch that names the field.
    """
    patches = distinct_changes(feed, "patch")
    known = policyholders.select("client_id", F.lit(True).alias("_known"))
    tagged = (patches.join(known, "client_id", "left")
              .withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown client"))
                          .otherwise(_reason(_field_errors(fields_named=True)))))
    rejected = tagged.where(F.col("reason") != "").select("change_id", "client_id", "received_at", "reason")
    ok = tagged.where(F.col("reason") == "")
    aggs = [F.max_by(F.struct(F.col(f).alias("v")), F.when(_named(f), F.col("change_id"))).alias(f"_p_{f}")
            for f in PROFILE_FIELDS]
    nonempty = F.coalesce(F.size("set_fields"), F.lit(0)) > 0
    aggs.append(F.max_by(F.col("received_at"), F.when(nonempty, F.col("change_id"))).alias("_p_mod"))
    per_client = ok.groupBy("client_id").agg(*aggs)
    joined = policyholders.select(*CLIENT_COLUMNS).join(per_client, "client_id", "left")
    out = joined.select(
        *[F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v")).otherwise(F.col(c)).cast(
            policyholders.schema[c].dataType).alias(c) if c in PROFILE_FIELDS
          else (F.coalesce(F.col("_p_mod"), F.col(c)).alias(c) if c == "date_modification" else F.col(c))
          for c in CLIENT_COLUMNS])
    return out, rejected


def soft_delete_clients(policyholders: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(client table with first deletion times set, rejected requests).  Idempotent."""
    deletes = distinct_changes(feed, "delete")
    known = policyholders.select("client_id", F.lit(True).alias("_known"))
    tagged = deletes.join(known, "client_id", "left")
    rejected = (tagged.where(F.col("_known").isNull())
                .select("change_id", "client_id", "received_at", F.lit("unknown client").alias("reason")))
    first = (tagged.where(F.col("_known")).groupBy("client_id")
             .agg(F.min_by("received_at", "change_id").alias("_del")))
    out = (policyholders.select(*CLIENT_COLUMNS).join(first, "client_id", "left")
           .withColumn("date_suppression", F.coalesce(F.col("date_suppression"), F.col("_del")))
           .select(*CLIENT_COLUMNS))
    return out, rejected


SOFT_DELETE_CLIENTS_SQL = """
WITH d AS (SELECT client_id, arg_min(received_at, change_id) AS t FROM
             (SELECT DISTINCT ON (change_id) * FROM holder_updates WHERE action = 'delete') GROUP BY client_id)
SELECT c.client_id, nom, prenom, region_id, age, sexe, imc, enfants, fumeur, a_un_compte, email, telephone,
       date_creation, coalesce(c.date_suppression, d.t) AS date_suppression, date_modification
FROM policyholders c LEFT JOIN d USING (client_id)
"""


def record_predictions(requests: DataFrame, policyholders: DataFrame, predictions: DataFrame, as_of=DEFAULT_AS_OF,
                       outcome_columns: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store scorings whose inputs changed since the latest stored prediction.

    ``requests`` has client_id, fingerprint and optional outcome columns.  Returns (one row
    per accepted request, new prediction rows to append, rejected requests).  The latest
    stored prediction is the newest by date, ties by the larger id.
    """
    state = policyholders.select("client_id", F.col("date_suppression").isNull().alias("_active"))
    tagged = requests.join(state, "client_id", "left")
    reason = (F.when(F.col("_active").isNull(), F.lit("unknown client"))
              .when(~F.col("_active"), F.lit("deleted client")))
    rejected = tagged.where(reason.isNotNull()).select("client_id", "fingerprint", reason.alias("reason"))
    ok = tagged.where(reason.isNull()).drop("_active")
    latest = book.latest_by_date(predictions.select("client_id", "prediction_id", "date_prediction", "version_modele"))
    cmp = ok.join(latest.select("client_id", F.col("prediction_id").alias("_old_id"),
                                F.col("version_modele").alias("_old_v")), "client_id", "left")
    same = F.coalesce(F.col("_old_v") == F.col("fingerprint"), F.lit(False))
    existing = cmp.where(same).select("client_id", F.col("_old_id").alias("prediction_id"),
                                      F.lit(True).alias("deja_existante"), F.col("fingerprint").alias("version_modele"))
    fresh = append_numbered(cmp.where(~same), predictions, "prediction_id", "client_id")
    stored = fresh.select("client_id", "prediction_id", F.lit(False).alias("deja_existante"),
                          F.col("fingerprint").alias("version_modele"))
    pcols = {f.name: f.dataType for f in predictions.schema.fields}
    new_rows = fresh.select(*[
        F.col("prediction_id") if c == "prediction_id" else
        F.col("client_id") if c == "client_id" else
        F.col("fingerprint").alias(c) if c == "version_modele" else
        _ts(as_of).alias(c) if c == "date_prediction" else
        (F.col(c).cast(t).alias(c) if c in outcome_columns else F.lit(None).cast(t).alias(c))
        for c, t in pcols.items()])
    return existing.unionByName(stored), new_rows, rejected


def fingerprint_requests(policyholders: DataFrame, regions: DataFrame) -> DataFrame:
    """One scoring request per client with a known region: client id and input fingerprint."""
    return book.client_fingerprints(policyholders, regions).select("client_id", "fingerprint")


def record_predictions_sql(as_of: str = "2026-07-01 00:00:00") -> str:
    return """
WITH f AS (""" + book.CLIENT_FINGERPRINTS_SQL + """),
ok AS (SELECT f.client_id, f.fingerprint FROM f JOIN policyholders c USING (client_id) WHERE c.date_suppression IS NULL),
l AS (SELECT client_id, prediction_id, version_modele FROM (
        SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY date_prediction DESC, prediction_id DESC) AS rn
        FROM predictions) WHERE rn = 1),
j AS (SELECT ok.*, l.prediction_id AS old_id, coalesce(l.version_modele = ok.fingerprint, false) AS same
      FROM ok LEFT JOIN l USING (client_id))
SELECT client_id, old_id AS prediction_id, true AS deja_existante, fingerprint AS version_modele FROM j WHERE same
UNION ALL
SELECT client_id, (SELECT max(prediction_id) FROM predictions) + row_number() OVER (ORDER BY client_id),
       false, fingerprint FROM j WHERE NOT same
"""


def open_contracts(policyholders: DataFrame, contrats: DataFrame, predictions: DataFrame, cover: str = "standard",
                   as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(new active contracts for active clients without any, rejected requests)."""
    if cover not in COVERS:
        raise ValueError(f"unknown cover {cover!r}")
    req = (book.active(policyholders).select("client_id")
           .join(contrats.select("client_id").distinct(), "client_id", "left_anti"))
    lp = book.latest_by_id(predictions.select("client_id", "prediction_id", "prime")).select(
        "client_id", F.lit(True).alias("_scored"), "prime")
    tagged = req.join(lp, "client_id", "left").withColumn("_m", rules.monthly(F.col("prime")))
    reason = (F.when(F.col("_scored").isNull(), F.lit("no prediction"))
              .when(F.col("prime").isNull(), F.lit("no premium"))
              .when(F.col("_m") <= 0, F.lit("premium not above 0")))
    rejected = tagged.where(reason.isNotNull()).select("client_id", reason.alias("reason"))
    ok = tagged.where(reason.isNull()).select("client_id", F.col("_m").alias("prime_mensuelle"))
    ts = _ts(as_of)
    new = append_numbered(ok, contrats, "contrat_id", "client_id").select(
        "contrat_id", "client_id", F.lit("actif").alias("statut"), "prime_mensuelle",
        F.to_date(ts).alias("date_debut"), F.lit(None).cast("date").alias("date_fin"),
        F.lit(cover).alias("type_couverture"), ts.alias("date_creation"), ts.alias("date_maj_prime"))
    return new, rejected


def open_contracts_sql(cover: str = "standard", as_of: str = "2026-07-01 00:00:00") -> str:
    return f"""
WITH r AS (SELECT client_id FROM policyholders WHERE date_suppression IS NULL
           AND client_id NOT IN (SELECT client_id FROM contrats)),
l AS (SELECT client_id, arg_max_null(prime, prediction_id) AS prime FROM predictions GROUP BY client_id),
m AS (SELECT r.client_id, (((2 * (l.prime * 100)::BIGINT + 12) - (((2 * (l.prime * 100)::BIGINT + 12) % 24) + 24) % 24) // 24 / 100.0)::DECIMAL(10,2) AS p
      FROM r JOIN l USING (client_id) WHERE l.prime IS NOT NULL)
SELECT (SELECT max(contrat_id) FROM contrats) + row_number() OVER (ORDER BY client_id) AS contrat_id, client_id,
       'actif' AS statut, p AS prime_mensuelle, DATE '{as_of[:10]}' AS date_debut, NULL::DATE AS date_fin,
       '{cover}' AS type_couverture, TIMESTAMP '{as_of}' AS date_creation, TIMESTAMP '{as_of}' AS date_maj_prime
FROM m WHERE p > 0
"""


def amend_contracts(contrats: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(contract table with accepted status and cover changes, rejected changes).

    The last accepted change of each kind (by change_id) wins; nothing else changes.
    """
    ch = distinct_changes(feed, "set_status", "set_cover")
    owner = contrats.select("contrat_id", F.col("client_id").alias("_owner"))
    value = F.when(F.col("action") == "set_status", F.col("statut")).otherwise(F.col("type_couverture"))
    domain_ok = F.when(F.col("action") == "set_status", value.isin(*STATUSES)).otherwise(value.isin(*COVERS))
    tagged = ch.join(owner, "contrat_id", "left").withColumn("_value", value)
    reason = (F.when(F.col("_owner").isNull(), F.lit("unknown contract"))
              .when(~F.col("client_id").eqNullSafe(F.col("_owner")), F.lit("contract of another client"))
              .when(~F.coalesce(domain_ok, F.lit(False)), F.lit("invalid value")))
    tagged = tagged.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull()).select("change_id", "contrat_id", "client_id", "action", "reason")
    ok = tagged.where(F.col("reason").isNull())
    per = ok.groupBy("contrat_id").agg(
        F.max_by("_value", F.when(F.col("action") == "set_status", F.col("change_id"))).alias("_statut"),
        F.max_by("_value", F.when(F.col("action") == "set_cover", F.col("change_id"))).alias("_cover"))
    out = (contrats.select(*CONTRACT_COLUMNS).join(per, "contrat_id", "left")
           .withColumn("statut", F.coalesce("_statut", "statut"))
           .withColumn("type_couverture", F.coalesce("_cover", "type_couverture"))
           .select(*CONTRACT_COLUMNS))
    return out, rejected


def reprice_contracts(contrats: DataFrame, policyholders: DataFrame, predictions: DataFrame,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active contracts of active, scored clients priced at the latest premium / 12."""
    lp = book.latest_by_id(predictions.select("client_id", "prediction_id", "prime")).select(
        "client_id", rules.monthly(F.col("prime")).alias("_m"))
    act = book.active(policyholders).select("client_id", F.lit(True).alias("_active"))
    j = contrats.select(*CONTRACT_COLUMNS).join(lp, "client_id", "left").join(act, "client_id", "left")
    due = (F.col("statut") == "actif") & F.coalesce(F.col("_active"), F.lit(False)) & F.coalesce(F.col("_m") > 0, F.lit(False))
    return (j.withColumn("prime_mensuelle", F.when(due, F.col("_m")).otherwise(F.col("prime_mensuelle")))
            .withColumn("date_maj_prime", F.when(due, _ts(as_of)).otherwise(F.col("date_maj_prime")))
            .select(*CONTRACT_COLUMNS))


def reprice_contracts_sql(as_of: str = "2026-07-01 00:00:00") -> str:
    return f"""
WITH l AS (SELECT client_id, (((2 * (p * 100)::BIGINT + 12) - (((2 * (p * 100)::BIGINT + 12) % 24) + 24) % 24) // 24 / 100.0)::DECIMAL(10,2) AS m
           FROM (SELECT client_id, arg_max_null(prime, prediction_id) AS p FROM predictions GROUP BY client_id)),
j AS (SELECT k.*, l.m, c.client_id IS NOT NULL AS act FROM contrats k LEFT JOIN l USING (client_id)
      LEFT JOIN (SELECT client_id FROM policyholders WHERE date_suppression IS NULL) c USING (client_id))
SELECT contrat_id, client_id, statut,
       CASE WHEN statut = 'actif' AND act AND coalesce(m > 0, false) THEN m ELSE prime_mensuelle END AS prime_mensuelle,
       date_debut, date_fin, type_couverture, date_creation,
       CASE WHEN statut = 'actif' AND act AND coalesce(m > 0, false) THEN TIMESTAMP '{as_of}' ELSE date_maj_prime END AS date_maj_prime
FROM j
"""


def retention_limit(as_of, months: int) -> dt.datetime:
    """as_of minus months x 30 days (not calendar months)."""
    return as_of - dt.timedelta(days=30 * months)


def anonymize_expired(policyholders: DataFrame, as_of=DEFAULT_AS_OF, months: int = 6,
                      dry_run: bool = False) -> tuple[DataFrame, DataFrame]:
    """(client table with expired identities erased, due client ids).  A dry run erases nothing."""
    limit = retention_limit(as_of, months)
    present = F.lit(False)
    for c in ("nom", "prenom", "email", "telephone"):
        present = present | (F.col(c).isNotNull() & (F.col(c) != ""))
    due = F.coalesce(F.col("date_suppression") < _ts(limit), F.lit(False)) & present
    tagged = policyholders.select(*CLIENT_COLUMNS).withColumn("_due", due)
    due_ids = tagged.where("_due").select("client_id")
    if dry_run:
        return tagged.drop("_due"), due_ids
    out = tagged.select(*[
        F.when(F.col("_due"), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c in ("nom", "prenom", "email", "telephone") else
        F.when(F.col("_due"), _ts(as_of)).otherwise(F.col(c)).alias(c) if c == "date_modification" else F.col(c)
        for c in CLIENT_COLUMNS])
    return out, due_ids


def anonymize_expired_sql(as_of: str = "2026-07-01 00:00:00", months: int = 6) -> str:
    return f"""
WITH t AS (SELECT *, coalesce(date_suppression < TIMESTAMP '{as_of}' - INTERVAL {30 * months} DAY, false)
                  AND ((nom IS NOT NULL AND nom <> '') OR (prenom IS NOT NULL AND prenom <> '')
                       OR (email IS NOT NULL AND email <> '') OR (telephone IS NOT NULL AND telephone <> '')) AS due
           FROM policyholders)
SELECT client_id, CASE WHEN due THEN NULL ELSE nom END AS nom, CASE WHEN due THEN NULL ELSE prenom END AS prenom,
       region_id, age, sexe, imc, enfants, fumeur, a_un_compte,
       CASE WHEN due THEN NULL ELSE email END AS email, CASE WHEN due THEN NULL ELSE telephone END AS telephone,
       date_creation, date_suppression, CASE WHEN due THEN TIMESTAMP '{as_of}' ELSE date_modification END AS date_modification
FROM t
"""


# Labelled-sample normalisation for seeding the client table.
SAMPLE_SEX = {"male": "homme", "female": "femme"}
SAMPLE_SMOKER = {"yes": True, "no": False}


def accepted_sample(sample: DataFrame, regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labelled-sample lines that load as clients, rejected lines with a reason).

    Labels are trimmed and lower-cased and must be English; the region must be a known name;
    age, bmi and children must be present and keep the client rules.  Accepted lines carry
    ``sex_label``, ``smoker_label``, ``region_name``, ``region_id`` and ``imc`` (bmi, 2 places).
    """
    sex = F.lower(strip_all(F.col("sex")))
    smoker = F.lower(strip_all(F.col("smoker")))
    region = F.lower(strip_all(F.col("region")))
    names = regions.select(F.col("nom_region").alias("region_name"), "region_id")
    df = (sample.withColumn("sex_label", sex).withColumn("smoker_label", smoker).withColumn("region_name", region)
          .join(names, "region_name", "left")
          .withColumn("imc", half_up(F.col("bmi"), 2).try_cast("decimal(5,2)")))
    reason = (F.when(F.col("age").isNull() | F.col("bmi").isNull() | F.col("children").isNull(), F.lit("missing value"))
              .when(F.col("sex_label").isNull() | ~F.col("sex_label").isin(*SAMPLE_SEX), F.lit("unknown sex label"))
              .when(F.col("smoker_label").isNull() | ~F.col("smoker_label").isin(*SAMPLE_SMOKER),
                    F.lit("unknown smoker label"))
              .when(F.col("region_id").isNull(), F.lit("unknown region"))
              .when((F.col("age") < 18) | (F.col("age") > 120), F.lit("age outside 18-120"))
              .when(F.col("imc").isNull() | (F.col("imc") < 10) | (F.col("imc") > 80), F.lit("imc outside 10-80"))
              .when(F.col("children") < 0, F.lit("negative children")))
    tagged = df.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull()).select("line_no", "reason")
    return tagged.where(F.col("reason").isNull()).drop("reason"), rejected


def normalize_sample(sample: DataFrame, regions: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(client rows from the labelled sample with ids 1, 2, ... in line order, rejected lines)."""
    ok, rejected = accepted_sample(sample, regions)
    numbered = number_rows(ok, [F.col("line_no").asc()], id_bucket("line_no"), name="client_id")
    none_s, none_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")
    clients = numbered.select(
        F.col("client_id").cast("long"), none_s.alias("nom"), none_s.alias("prenom"), F.col("region_id").cast("long"),
        F.col("age").cast("int"), F.when(F.col("sex_label") == "male", "homme").otherwise("femme").alias("sexe"),
        "imc", F.col("children").cast("int").alias("enfants"),
        (F.col("smoker_label") == "yes").alias("fumeur"), F.lit(False).alias("a_un_compte"),
        none_s.alias("email"), none_s.alias("telephone"), _ts(as_of).alias("date_creation"),
        none_t.alias("date_suppression"), none_t.alias("date_modification"))
    return clients, rejected


def normalize_sample_sql(as_of: str = "2026-07-01 00:00:00") -> str:
    return rf"""
WITH s AS (SELECT *, lower(regexp_replace(sex, '^\s+|\s+$', '', 'g')) AS sx,
                  lower(regexp_replace(smoker, '^\s+|\s+$', '', 'g')) AS sm,
                  lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS rg,
                  (floor(bmi * 100 + 0.5) / 100)::DECIMAL(5,2) AS i FROM insurance_raw),
ok AS (SELECT s.*, r.region_id AS rid FROM s JOIN regions r ON r.nom_region = s.rg
       WHERE age IS NOT NULL AND bmi IS NOT NULL AND children IS NOT NULL AND sx IN ('male', 'female')
         AND sm IN ('yes', 'no') AND age BETWEEN 18 AND 120 AND i BETWEEN 10 AND 80 AND children >= 0)
SELECT row_number() OVER (ORDER BY line_no) AS client_id, NULL::VARCHAR AS nom, NULL::VARCHAR AS prenom,
       rid AS region_id, age, CASE WHEN sx = 'male' THEN 'homme' ELSE 'femme' END AS sexe, i AS imc,
       children::INTEGER AS enfants, sm = 'yes' AS fumeur, false AS a_un_compte, NULL::VARCHAR AS email,
       NULL::VARCHAR AS telephone, TIMESTAMP '{as_of}' AS date_creation, NULL::TIMESTAMP AS date_suppression,
       NULL::TIMESTAMP AS date_modification FROM ok
"""
