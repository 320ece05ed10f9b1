import datetime as dt

import pandas as pd
import pytest
from covera.operators import maintenance as M

FOLDERS = ["sf0.01", "odd"]


def _brute_patch(clients: pd.DataFrame, feed: pd.DataFrame) -> dict:
    """Apply patches one at a time in change_id order (loop version)."""
    state = {r.client_id: r._asdict() for r in clients.itertuples(index=False)}
    lim = {"nom": 100, "prenom": 100, "email": 255, "telephone": 20}
    for ch in feed[feed.action == "patch"].drop_duplicates("change_id").sort_values("change_id").itertuples():
        if ch.client_id not in state:
            continue
        named = [] if ch.set_fields is None or ch.set_fields is pd.NA else list(ch.set_fields)
        bad = False
        for f in named:
            v = getattr(ch, f)
            if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA:
                continue
            if f == "age" and not 18 <= v <= 120 or f == "imc" and not 10 <= float(v) <= 80 \
                    or f == "enfants" and not 0 <= v <= 10 or f == "sexe" and v not in ("homme", "femme") \
                    or f == "region_id" and not 1 <= v <= 4 or f in lim and len(v) > lim[f]:
                bad = True
        if bad or not named:
            continue
        for f in named:
            v = getattr(ch, f)
            state[ch.client_id][f] = None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v
        state[ch.client_id]["date_modification"] = ch.received_at
    return state


def _brute_amend(contracts: pd.DataFrame, feed: pd.DataFrame) -> dict:
    state = {r.contrat_id: r._asdict() for r in contracts.itertuples(index=False)}
    ch = feed[feed.action.isin(["set_status", "set_cover"])].drop_duplicates("change_id").sort_values("change_id")
    for c in ch.itertuples():
        if c.contrat_id not in state or c.client_id != state[c.contrat_id]["client_id"]:
            continue
        if c.action == "set_status" and c.statut in ("actif", "resilie", "expire", "suspendu"):
            state[c.contrat_id]["statut"] = c.statut
        if c.action == "set_cover" and c.type_couverture in ("basique", "standard", "premium", "famille"):
            state[c.contrat_id]["type_couverture"] = c.type_couverture
    return state


def test_retention_limit_is_thirty_day_months():
    assert M.retention_limit(dt.datetime(2026, 7, 1), 6) == dt.datetime(2026, 1, 2)
