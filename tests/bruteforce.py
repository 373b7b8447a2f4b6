"""Brute-force implementations used by the tests.

Each function recomputes a job's result in plain Python from the raw table
rows, written straight from the job's definition and independent of the
Spark code, so the tests can compare the two on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

UTC = dt.timezone.utc


def load(base: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(f"SELECT * FROM '{base}/{name}.parquet'")
    cols = [d[0] for d in cur.description]
    rows = []
    for values in cur.fetchall():
        row = dict(zip(cols, values))
        for k, v in row.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                row[k] = v.astimezone(UTC).replace(tzinfo=None)
        rows.append(row)
    return rows


# JSON envelopes ----------------------------------------------------------------

def parse(body):
    if body is None:
        return False, None
    try:
        return True, json.loads(body, parse_float=Decimal)
    except ValueError:
        return False, None


def succeeded(r) -> bool:
    ok, p = parse(r["body"])
    return bool(r["ok"]) and ok and isinstance(p, dict) and p.get("Success") is not False


def data_records(payload) -> list:
    d = payload.get("Data") if isinstance(payload, dict) else None
    if isinstance(d, list):
        return d
    if isinstance(d, dict):
        return [d]
    return []


def records(responses, endpoint=None):
    """(response row, position, record) of successful responses."""
    out = []
    for r in responses:
        if endpoint is not None and r["endpoint"] != endpoint:
            continue
        if not succeeded(r):
            continue
        _, p = parse(r["body"])
        for i, rec in enumerate(data_records(p)):
            out.append((r, i, rec))
    return out


def fallback(r):
    ok, p = parse(r["body"])
    if not ok:
        return [{"raw": r["body"]}]
    if isinstance(p, dict) and p.get("Success") is False:
        return []
    if isinstance(p, dict) and "Data" in p:
        root = p["Data"]
    elif isinstance(p, dict) and "Result" in p:
        root = p["Result"]
    else:
        root = p
    if isinstance(root, list):
        return root
    if isinstance(root, dict):
        for k in ("Lista", "Items", "Registros"):
            if isinstance(root.get(k), list):
                return root[k]
        return [root]
    return []


def render(v):
    """Canonical text of a JSON value: strings as is, numbers as normalized
    decimals, booleans, nested values as sorted JSON, null as None."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return number_text(Decimal(v))
    if isinstance(v, float):
        return number_text(Decimal(repr(v)))
    if isinstance(v, str):
        return v
    return canonical_json(v)


def number_text(d: Decimal) -> str:
    return format(d.normalize(), "f")


def canonical_json(v) -> str:
    def fix(x):
        if isinstance(x, dict):
            return {k: fix(y) for k, y in x.items()}
        if isinstance(x, list):
            return [fix(y) for y in x]
        if isinstance(x, (Decimal, float)) and not isinstance(x, bool):
            d = Decimal(str(x))
            return float(d) if d != d.to_integral() else int(d)
        return x
    return json.dumps(fix(v), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def normalize_actual_json(text):
    if text is None:
        return None
    return canonical_json(json.loads(text, parse_float=Decimal))


def norm_name(k: str) -> str:
    out = k.lower()
    for ch in " .-":
        out = out.replace(ch, "_")
    return out.translate(str.maketrans("çãõáéíóú", "caoaeiou"))


def strip(v):
    return v.strip(" ") if isinstance(v, str) else v


def text_of(v):
    if isinstance(v, str):
        return v
    if v is None or isinstance(v, (bool, dict, list)):
        return None
    return number_text(Decimal(str(v)))


PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
BR = re.compile(r"[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+")


def amount(v, scale=2, max_int_digits=16, allow_br=True):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, Decimal, float)):
        d = Decimal(str(v))
    elif isinstance(v, str):
        if PLAIN.fullmatch(v):
            d = Decimal(v)
        elif allow_br and BR.fullmatch(v):
            d = Decimal(v.replace(".", "").replace(",", "."))
        else:
            return None
    else:
        return None
    try:
        q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(q) >= Decimal(10) ** max_int_digits:
        return None
    return q


def exact(v):
    """Exact decimal of a JSON number or plain decimal text, else None."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, Decimal, float)):
        return Decimal(str(v))
    if isinstance(v, str) and PLAIN.fullmatch(v):
        return Decimal(v)
    return None


def br_date(v):
    if not isinstance(v, str):
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", v)
    if not m:
        return None
    try:
        return dt.date(int(m[3]), int(m[2]), int(m[1]))
    except ValueError:
        return None


def latest_by(items, key, order):
    best = {}
    for it in items:
        k = key(it)
        o = order(it)
        if k not in best or o > best[k][0]:
            best[k] = (o, it)
    return {k: v[1] for k, v in best.items()}


def rec_order(item):
    r, i, _ = item
    return (r["fetched_at"], r["response_id"], i)


# Titles -------------------------------------------------------------------------

def silver_titles(responses, endpoint="titulos_receber"):
    items = []
    for r, i, rec in records(responses, endpoint):
        if not isinstance(rec, dict):
            continue
        parts = [text_of(rec.get(k)) for k in ("CodigoEmpresa", "NumeroTitulo", "Parcela")]
        parts = [p.strip(" ") if isinstance(p, str) else p for p in parts]
        if any(p is None or p == "" for p in parts):
            continue
        items.append((tuple(parts), (r, i, rec)))
    latest = latest_by(items, lambda x: x[0], lambda x: rec_order(x[1]))
    party = "CodigoFornecedor" if endpoint == "titulos_pagar" else "CodigoCliente"
    out = []
    for key, (_, (r, i, rec)) in latest.items():
        sit = rec.get("Situacao")
        sit = sit.strip(" ").lower() if isinstance(sit, str) else None
        out.append(
            {
                "codigo_empresa": key[0], "numero_titulo": key[1], "parcela": key[2],
                "party": strip(text_of(rec.get(party))),
                "data_emissao": br_date(rec.get("DataEmissao")),
                "data_vencimento": br_date(rec.get("DataVencimento")),
                "data_pagamento": br_date(rec.get("DataPagamento")),
                "valor_titulo": amount(rec.get("ValorTitulo")),
                "valor_pago": amount(rec.get("ValorPago")),
                "situacao": sit if sit else None,
            }
        )
    return out


def outstanding(t, closed):
    if t["situacao"] in closed:
        return Decimal("0.00")
    return (t["valor_titulo"] or Decimal(0)) - (t["valor_pago"] or Decimal(0))


# Invoices -------------------------------------------------------------------------

def invoices(responses):
    items = []
    for r, i, rec in records(responses, "consultar_faturas"):
        if not isinstance(rec, dict):
            continue
        key = (strip(text_of(rec.get("CodigoEmpresa"))), strip(text_of(rec.get("NumeroFatura"))))
        items.append((key, (r, i, rec)))
    latest = latest_by(items, lambda x: x[0], lambda x: rec_order(x[1]))
    out = []
    for key, (_, (r, i, rec)) in latest.items():
        sit = rec.get("Situacao")
        if isinstance(sit, str) and sit.strip(" ").lower() == "cancelada":
            continue
        out.append({"key": key, "data_ref": br_date(rec.get("DataFatura")), "valor": amount(rec.get("ValorTotal")),
                    "cliente": strip(text_of(rec.get("CodigoCliente")))})
    return out


PHASES = {"Prospecção": 1, "Qualificação": 2, "Proposta": 3, "Negociação": 4, "Ganho": 5, "Perdido": 0}


def phase_of(s):
    if s is None:
        return None
    t = unicodedata.normalize("NFC", s.strip(" "))
    for p in PHASES:
        if t.lower() == p.lower():
            return p
    return None


def nfc_trim(s):
    return unicodedata.normalize("NFC", s.strip(" ")) if s is not None else None


def group(items, key):
    out = defaultdict(list)
    for it in items:
        out[key(it)].append(it)
    return out
