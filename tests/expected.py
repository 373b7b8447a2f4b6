"""Expected results of the jobs, recomputed by brute force in plain Python.

``EXPECTED[name](base)`` returns ``(columns, rows)``; rows are tuples in
the job's column order. Values that are JSON text are canonicalized with
``bruteforce.canonical_json`` and numbers rendered as text with
``bruteforce.render`` so the comparison is by value.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import re
import statistics
import unicodedata
from collections import defaultdict
from decimal import Decimal

from tests import bruteforce as R

D0 = Decimal("0")
EXPECTED = {}


def expected(name):
    def wrap(fn):
        EXPECTED[name] = fn
        return fn
    return wrap


def responses(base):
    return R.load(base, "api_responses")


@expected("gold_sales_kpi")
def gold_sales_kpi(base):
    per = defaultdict(lambda: [D0, 0])
    for inv in R.invoices(responses(base)):
        if inv["data_ref"] is None:
            continue
        per[inv["data_ref"]][0] += inv["valor"] or D0
        per[inv["data_ref"]][1] += 1
    return ["data_ref", "receita_total", "quantidade_vendas"], [(d, float(v[0]), v[1]) for d, v in per.items()]


@expected("gold_totals_by_region")
def gold_totals_by_region(base):
    rs = responses(base)
    regions = {r["uf"]: r["regiao"] for r in R.load(base, "state_region")}
    items = [(R.strip(R.text_of(rec.get("Codigo"))), (r, i, rec)) for r, i, rec in R.records(rs, "obter_clientes") if isinstance(rec, dict)]
    latest = R.latest_by(items, lambda x: x[0], lambda x: R.rec_order(x[1]))
    uf = {}
    for code, (_, (r, i, rec)) in latest.items():
        u = rec.get("UF")
        uf[code] = u.strip(" ").upper() if isinstance(u, str) else None
    per = defaultdict(lambda: [D0, 0])
    for inv in R.invoices(rs):
        reg = regions.get(uf.get(inv["cliente"]))
        per[reg][0] += inv["valor"] or D0
        per[reg][1] += 1
    return ["regiao", "receita_total", "quantidade_vendas"], [(k, float(v[0]), v[1]) for k, v in per.items()]


@expected("silver_dedup")
def silver_dedup(base):
    rows = []
    for t in R.silver_titles(responses(base)):
        rows.append((t["codigo_empresa"], t["numero_titulo"], t["parcela"], t["party"], t["data_emissao"], t["data_vencimento"],
                     t["data_pagamento"], t["valor_titulo"], t["valor_pago"], t["situacao"]))
    cols = ["codigo_empresa", "numero_titulo", "parcela", "codigo_cliente", "data_emissao", "data_vencimento", "data_pagamento",
            "valor_titulo", "valor_pago", "situacao"]
    return cols, rows


@expected("gold_collections_summary")
def gold_collections_summary(base):
    as_of = dt.date(2026, 6, 30)
    per = defaultdict(lambda: [0, D0, D0, D0])
    for t in R.silver_titles(responses(base)):
        if t["situacao"] == "cancelado":
            continue
        o = R.outstanding(t, ("liquidado",))
        p = per[t["party"]]
        p[0] += 1
        p[1] += o
        if t["data_vencimento"] is not None and t["data_vencimento"] < as_of:
            p[2] += o
        p[3] += t["valor_pago"] or D0
    return ["codigo_cliente", "titles", "outstanding", "overdue", "settled"], [(k, *v) for k, v in per.items()]


@expected("receivables_aging")
def receivables_aging(base):
    as_of = dt.date(2026, 6, 30)
    per = defaultdict(lambda: [0, D0])
    for t in R.silver_titles(responses(base)):
        if t["situacao"] == "cancelado":
            continue
        o = R.outstanding(t, ("liquidado",))
        if o <= 0 or t["data_vencimento"] is None:
            continue
        days = (as_of - t["data_vencimento"]).days
        b = "not_due" if days <= 0 else "1_30" if days <= 30 else "31_60" if days <= 60 else "61_90" if days <= 90 else "over_90"
        per[(t["codigo_empresa"], b)][0] += 1
        per[(t["codigo_empresa"], b)][1] += o
    return ["codigo_empresa", "bucket", "titles", "amount"], [(*k, *v) for k, v in per.items()]


@expected("payables_due_schedule")
def payables_due_schedule(base):
    as_of = dt.date(2026, 3, 31)
    per = defaultdict(lambda: [0, D0])
    for t in R.silver_titles(responses(base), "titulos_pagar"):
        o = R.outstanding(t, ("liquidado", "cancelado"))
        d = t["data_vencimento"]
        if o <= 0 or d is None or not (as_of <= d <= as_of + dt.timedelta(days=55)):
            continue
        week = d - dt.timedelta(days=d.weekday())
        per[(t["codigo_empresa"], week)][0] += 1
        per[(t["codigo_empresa"], week)][1] += o
    return ["codigo_empresa", "week_start", "titles", "amount"], [(*k, *v) for k, v in per.items()]


@expected("cash_flow_projection")
def cash_flow_projection(base):
    as_of = dt.date(2026, 3, 31)
    rs = responses(base)
    days = [as_of + dt.timedelta(days=i) for i in range(30)]
    inflow = defaultdict(lambda: D0)
    outflow = defaultdict(lambda: D0)
    for endpoint, bucket in (("titulos_receber", inflow), ("titulos_pagar", outflow)):
        for t in R.silver_titles(rs, endpoint):
            o = R.outstanding(t, ("liquidado", "cancelado"))
            if o > 0 and t["data_vencimento"] in days:
                bucket[t["data_vencimento"]] += o
    rows, run = [], D0
    for d in days:
        net = inflow[d] - outflow[d]
        run += net
        rows.append((d, inflow[d], outflow[d], net, run))
    return ["day", "inflow", "outflow", "net", "cumulative_net"], rows


@expected("customer_days_to_pay")
def customer_days_to_pay(base):
    per = defaultdict(list)
    for t in R.silver_titles(responses(base)):
        if t["situacao"] == "liquidado" and t["data_vencimento"] and t["data_pagamento"]:
            per[t["party"]].append((t["data_pagamento"] - t["data_vencimento"]).days)
    rows = [(k, len(v), sum(v) / len(v), sum(1 for x in v if x > 0) / len(v), max(v)) for k, v in per.items()]
    return ["codigo_cliente", "titles", "avg_days_late", "late_share", "max_days_late"], rows


@expected("supplier_spend")
def supplier_spend(base):
    rs = responses(base)
    items = [(R.strip(R.text_of(rec.get("Codigo"))), (r, i, rec)) for r, i, rec in R.records(rs, "consultar_fornecedor") if isinstance(rec, dict)]
    latest = R.latest_by(items, lambda x: x[0], lambda x: R.rec_order(x[1]))
    names = {k: R.strip(v[1][2].get("RazaoSocial")) for k, v in latest.items()}
    per = defaultdict(lambda: [0, D0])
    for t in R.silver_titles(rs, "titulos_pagar"):
        if t["valor_pago"] is not None and t["valor_pago"] > 0 and t["data_pagamento"] is not None:
            k = (t["party"], t["data_pagamento"].strftime("%Y-%m"))
            per[k][0] += 1
            per[k][1] += t["valor_pago"]
    return ["codigo_fornecedor", "month", "nome", "titles", "paid"], [(k[0], k[1], names.get(k[0]), *v) for k, v in per.items()]


def _balances(rs):
    items = []
    for r, i, rec in R.records(rs, "consulta_saldo_contabil"):
        if not isinstance(rec, dict):
            continue
        key = tuple(R.strip(R.text_of(rec.get(k))) for k in ("CodigoEmpresa", "AnoMes", "CodigoContaContabil"))
        items.append((key, (r, i, rec)))
    latest = R.latest_by(items, lambda x: x[0], lambda x: R.rec_order(x[1]))
    return {k: v[1][2] for k, v in latest.items()}


def _chart(rs):
    items = [(R.strip(R.text_of(rec.get("CodigoConta"))), (r, i, rec)) for r, i, rec in R.records(rs, "consulta_plano_contas") if isinstance(rec, dict)]
    latest = R.latest_by(items, lambda x: x[0], lambda x: R.rec_order(x[1]))
    return {k: v[1][2] for k, v in latest.items()}


@expected("trial_balance")
def trial_balance(base):
    per = defaultdict(lambda: [0, D0, D0, D0, D0])
    for (emp, mes, _), rec in _balances(responses(base)).items():
        p = per[(emp, mes)]
        p[0] += 1
        for j, k in enumerate(("Debito", "Credito", "SaldoAnterior", "SaldoAtual")):
            p[j + 1] += R.exact(rec.get(k)) or D0
    cols = ["codigo_empresa", "ano_mes", "accounts", "debito", "credito", "saldo_anterior", "saldo_atual"]
    return cols, [(*k, v[0], *[x.quantize(Decimal("0.01")) for x in v[1:]]) for k, v in per.items()]


@expected("account_balance_rollup")
def account_balance_rollup(base):
    rs = responses(base)
    chart = _chart(rs)
    per = defaultdict(lambda: [D0, 0])
    for (emp, mes, conta), rec in _balances(rs).items():
        seen, node = [], conta
        if conta is None:
            seen = [None]
        while node is not None and node not in seen:
            seen.append(node)
            if node not in chart:
                break
            parent = R.strip(R.text_of(chart[node].get("CodigoContaPai")))
            node = parent if parent in chart else None
        for a in seen:
            per[(emp, mes, a)][0] += R.exact(rec.get("SaldoAtual")) or D0
            per[(emp, mes, a)][1] += 1

    def nivel(a):
        if a not in chart:
            return None
        v = chart[a].get("Nivel")
        try:
            return int(R.text_of(v))
        except (TypeError, ValueError):
            return None
    cols = ["codigo_empresa", "ano_mes", "codigo_conta", "nivel", "saldo_atual", "balances"]
    return cols, [(*k, nivel(k[2]), v[0].quantize(Decimal("0.01")), v[1]) for k, v in per.items()]


@expected("balance_integrity_check")
def balance_integrity_check(base):
    rs = responses(base)
    chart = _chart(rs)
    rows = []
    for (emp, mes, conta), rec in _balances(rs).items():
        nat = chart.get(conta, {}).get("Natureza")
        nat = nat.strip(" ").upper() if isinstance(nat, str) else None
        sa, d, c, at = (R.exact(rec.get(k)) for k in ("SaldoAnterior", "Debito", "Credito", "SaldoAtual"))
        if None in (sa, d, c, at) or nat not in ("D", "C"):
            continue
        exp = sa + d - c if nat == "D" else sa + c - d
        if abs(at - exp) > Decimal("0.005"):
            rows.append((emp, mes, conta, nat, exp.quantize(Decimal("0.01")), at.quantize(Decimal("0.01"))))
    return ["codigo_empresa", "ano_mes", "codigo_conta", "natureza", "expected", "reported"], rows


@expected("sales_by_product")
def sales_by_product(base):
    rs = responses(base)
    items = []
    for r, i, rec in R.records(rs, "pedidos_vendas"):
        if isinstance(rec, dict):
            items.append(((R.strip(R.text_of(rec.get("CodigoEmpresa"))), R.strip(R.text_of(rec.get("NumeroPedido")))), (r, i, rec)))
    latest = R.latest_by(items, lambda x: x[0], lambda x: R.rec_order(x[1]))
    prods = [(R.strip(R.text_of(rec.get("Codigo"))), (r, i, rec)) for r, i, rec in R.records(rs, "produto_servico") if isinstance(rec, dict)]
    plat = R.latest_by(prods, lambda x: x[0], lambda x: R.rec_order(x[1]))
    desc = {k: R.strip(v[1][2].get("Descricao")) for k, v in plat.items()}
    per = defaultdict(lambda: [D0, D0])
    for _, (_, (r, i, rec)) in latest.items():
        st = rec.get("Status")
        if isinstance(st, str) and st.strip(" ").lower() == "cancelado":
            continue
        d = R.br_date(rec.get("DataEmissao"))
        if d is None:
            continue
        for item in rec.get("Itens") or []:
            if not isinstance(item, dict):
                continue
            code, q, u = R.text_of(item.get("CodigoProduto")), R.exact(item.get("Quantidade")), R.exact(item.get("ValorUnitario"))
            if code is None or q is None or u is None:
                continue
            k = (code, d.strftime("%Y-%m"))
            per[k][0] += q
            per[k][1] += q * u
    rows = [(k[0], k[1], int(v[0]), v[1].quantize(Decimal("0.0001")), desc.get(k[0])) for k, v in per.items()]
    return ["codigo_produto", "month", "quantity", "revenue", "descricao"], rows


def _customer_records(rs):
    out = []
    for r, i, rec in R.records(rs, "obter_clientes"):
        if not isinstance(rec, dict):
            continue
        def blank(v):
            v = R.strip(v) if isinstance(v, str) else None
            return v or None
        nome = rec.get("Nome") if "Nome" in rec else rec.get("Razão Social")
        digits = re.sub(r"[^0-9]", "", rec.get("CpfCnpj") or "") if isinstance(rec.get("CpfCnpj"), str) else ""
        upd = rec.get("DataAtualizacao")
        try:
            ts = dt.datetime.strptime(upd.strip(" "), "%Y-%m-%dT%H:%M:%S") if isinstance(upd, str) else None
        except ValueError:
            ts = None
        out.append({"r": r, "i": i, "rec": rec, "id": blank(R.text_of(rec.get("Codigo"))), "nome": blank(nome if isinstance(nome, str) else None),
                    "cpf": digits or None, "ts": ts})
    return out


@expected("silver_clean")
def silver_clean(base):
    rows = [(c["r"]["response_id"], c["i"], c["id"], c["nome"], c["cpf"], c["ts"]) for c in _customer_records(responses(base))]
    return ["response_id", "position", "id", "nome", "cpf_cnpj", "data_atualizacao"], rows


def _cdc_once(base):
    seen = {}
    for r in R.load(base, "customer_cdc"):
        seen.setdefault(r["change_seq"], r)
    return list(seen.values())


@expected("cdc_apply")
def cdc_apply(base):
    latest = R.latest_by(_cdc_once(base), lambda r: r["codigo"], lambda r: (r["changed_at"], r["change_seq"]))
    rows = [(k, r["nome"], r["cpf_cnpj"], r["cidade"], r["uf"], r["email"], r["changed_at"]) for k, r in latest.items()
            if (r["op"] or "").strip(" ").upper() != "D"]
    return ["codigo", "nome", "cpf_cnpj", "cidade", "uf", "email", "changed_at"], rows


EXPECTED["stream_cdc_apply"] = cdc_apply


@expected("scd1_merge")
def scd1_merge(base):
    rs = responses(base)
    def blank(v):
        v = R.strip(v) if isinstance(v, str) else None
        return v or None
    items = [(R.strip(R.text_of(rec.get("Codigo"))), (r, i, rec)) for r, i, rec in R.records(rs, "obter_clientes") if isinstance(rec, dict)]
    latest = R.latest_by(items, lambda x: x[0], lambda x: R.rec_order(x[1]))
    cur = {}
    for k, (_, (r, i, rec)) in latest.items():
        nome = rec.get("Nome") if "Nome" in rec else rec.get("Razão Social")
        cpf = re.sub(r"[^0-9]", "", rec.get("CpfCnpj")) if isinstance(rec.get("CpfCnpj"), str) else ""
        uf = blank(rec.get("UF"))
        cur[k] = (blank(nome), cpf or None, uf.upper() if uf else None, r["fetched_at"], "api", (0, 0))
    ups = [r for r in _cdc_once(base) if (r["op"] or "").strip(" ").upper() in ("I", "U")]
    lu = R.latest_by(ups, lambda r: R.strip(r["codigo"]), lambda r: (r["changed_at"], r["change_seq"]))
    for k, r in lu.items():
        cpf = re.sub(r"[^0-9]", "", r["cpf_cnpj"] or "")
        uf = blank(r["uf"])
        cand = (blank(r["nome"]), cpf or None, uf.upper() if uf else None, r["changed_at"], "cdc")
        if k not in cur or r["changed_at"] >= cur[k][3]:
            cur[k] = (*cand, None)
    rows = [(k, *v[:5]) for k, v in cur.items() if k is not None]
    return ["id", "nome", "cpf_cnpj", "uf", "updated_at", "source"], rows


@expected("scd2_history")
def scd2_history(base):
    tracked = ["nome", "cpf_cnpj", "cidade", "uf", "email"]
    by = defaultdict(list)
    for r in _cdc_once(base):
        op = (r["op"] or "").strip(" ").upper()
        if op in ("I", "U", "D"):
            by[r["codigo"]].append((r["changed_at"], r["change_seq"], op, tuple(R.strip(r[c]) for c in tracked)))
    rows = []
    for code, evs in by.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        versions, open_v = [], None
        for ts, _, op, vals in evs:
            if op == "D":
                if open_v is not None:
                    open_v[1] = ts
                    open_v = None
            elif open_v is None or open_v[2] != vals:
                if open_v is not None:
                    open_v[1] = ts
                open_v = [ts, None, vals]
                versions.append(open_v)
        for n, (f, t, vals) in enumerate(versions, 1):
            rows.append((code, n, f, t, *vals, t is None))
    cols = ["codigo", "version", "valid_from", "valid_to", *tracked, "is_current"]
    return cols, rows


@expected("customer_master_conflicts")
def customer_master_conflicts(base):
    docs = defaultdict(set)
    for r, i, rec in R.records(responses(base), "obter_clientes"):
        if isinstance(rec, dict) and isinstance(rec.get("CpfCnpj"), str):
            d = re.sub(r"[^0-9]", "", rec["CpfCnpj"])
            if d:
                docs[R.strip(R.text_of(rec.get("Codigo")))].add(d)
    for r in R.load(base, "customer_cdc"):
        if (r["op"] or "").strip(" ").upper() != "D" and r["cpf_cnpj"]:
            d = re.sub(r"[^0-9]", "", r["cpf_cnpj"])
            if d:
                docs[R.strip(r["codigo"])].add(d)
    return ["codigo", "distinct_docs", "docs"], [(k, len(v), sorted(v)) for k, v in docs.items() if len(v) > 1]


@expected("reference_mapping")
def reference_mapping(base):
    regions = {r["uf"]: r["regiao"] for r in R.load(base, "state_region")}
    comp = R.latest_by([c for c in R.load(base, "company_bronze") if c["codigo"] is not None], lambda c: c["codigo"],
                       lambda c: (c["_extracted_at"], c["_processed_at"]))
    rows = []
    for t in R.silver_titles(responses(base)):
        c = comp.get(t["codigo_empresa"])
        nome = R.strip(c["nome"]) if c else None
        uf = c["uf"].strip(" ").upper() if c and c["uf"] else None
        rows.append((t["codigo_empresa"], t["numero_titulo"], t["parcela"], nome, uf, regions.get(uf)))
    return ["codigo_empresa", "numero_titulo", "parcela", "nome_empresa", "uf_empresa", "regiao_empresa"], rows


# Invoice extract ------------------------------------------------------------------

def _extract(base):
    return R.load(base, "invoice_extract")


def _kept(base):
    proc = [r for r in _extract(base) if (r["situacao"] or "").strip(" ").upper() == "PROCESSADA"]
    latest = R.latest_by(proc, lambda r: r["num_fatura"], lambda r: (r["dataExtracao"], r["idFaturaBruta"]))
    for r in latest.values():
        v = r["valorFatura"]
        r["_valor"] = Decimal(v) if isinstance(v, str) and R.PLAIN.fullmatch(v) else None
    return list(latest.values())


@expected("monthly_billing_by_client")
def monthly_billing_by_client(base):
    per = defaultdict(list)
    for r in _kept(base):
        per[(r["idCliente"], r["mesReferencia"])].append(r["_valor"])
    rows = []
    for k, vs in per.items():
        nn = [v for v in vs if v is not None]
        rows.append((*k, len(vs), sum(nn, D0).quantize(Decimal("1E-10")) if nn else None))
    return ["idCliente", "mesReferencia", "invoices", "billed"], rows


@expected("top_clients_by_billing")
def top_clients_by_billing(base):
    per = defaultdict(lambda: D0)
    for r in _kept(base):
        per[r["idCliente"]] += r["_valor"] or D0
    top = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    return ["rank", "idCliente", "billed"], [(n, k, v.quantize(Decimal("1E-10"))) for n, (k, v) in enumerate(top, 1)]


@expected("invoice_extract_duplicates")
def invoice_extract_duplicates(base):
    rows = []
    for k, rs in R.group(_extract(base), lambda r: r["num_fatura"]).items():
        if len(rs) > 1:
            rows.append((k, len(rs), len({r["valorFatura"] for r in rs if r["valorFatura"] is not None}),
                         min(r["dataExtracao"] for r in rs), max(r["dataExtracao"] for r in rs), len({r["idCliente"] for r in rs if r["idCliente"] is not None})))
    return ["num_fatura", "extractions", "distinct_values", "first_extracted", "last_extracted", "clients"], rows


def _real_time(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@expected("extract_batch_summary")
def extract_batch_summary(base):
    rows = []
    for k, rs in R.group(_extract(base), lambda r: r["idFaturaDownload"]).items():
        st = [(r["situacao"] or "").strip(" ").upper() for r in rs]
        rows.append((k, len(rs), st.count("PROCESSADA"), st.count("ERRO"),
                     sum(1 for r in rs if not (isinstance(r["valorFatura"], str) and R.PLAIN.fullmatch(r["valorFatura"]))),
                     sum(1 for r in rs if _real_time(r["dataVencimento"]) is None),
                     min(r["dataExtracao"] for r in rs), max(r["dataExtracao"] for r in rs)))
    return ["idFaturaDownload", "rows", "processed", "errors", "bad_amount", "bad_due", "first_extracted", "last_extracted"], rows


def _typed_due(v):
    t = _real_time(v)
    if t is None and isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            t = dt.datetime.strptime(v, "%Y-%m-%d")
        except ValueError:
            t = None
    return t


@expected("quality_checks")
def quality_checks(base):
    ex = _extract(base)
    vals = [Decimal(r["valorFatura"]) if isinstance(r["valorFatura"], str) and R.PLAIN.fullmatch(r["valorFatura"]) else None for r in ex]
    nums = [r["num_fatura"] for r in ex if r["num_fatura"] is not None]
    checks = {
        "not_null_idFaturaBruta": sum(1 for r in ex if r["idFaturaBruta"] is None),
        "not_null_valorFatura": sum(1 for v in vals if v is None),
        "not_null_dataVencimento": sum(1 for r in ex if _typed_due(r["dataVencimento"]) is None),
        "unique_num_fatura": len(nums) - len(set(nums)),
        "non_negative_valorFatura": sum(1 for v in vals if v is not None and v < 0),
        "schema_declared": 0,
    }
    return ["check_name", "violations", "passed"], [(k, v, v == 0) for k, v in checks.items()]


@expected("snapshot_cast_rejects")
def snapshot_cast_rejects(base):
    rows = []
    for r in _extract(base):
        v = r["valorFatura"]
        if v is not None and v.strip(" ") != "" and not R.PLAIN.fullmatch(v):
            rows.append((r["idFaturaBruta"], "valorFatura", v))
        d = r["dataVencimento"]
        if d is not None and d.strip(" ") != "" and _typed_due(d) is None:
            rows.append((r["idFaturaBruta"], "dataVencimento", d))
    return ["idFaturaBruta", "column_name", "raw_value"], rows


EXTRACT_COLS = ["idFaturaBruta", "idFaturaDownload", "situacao", "num_fatura", "valorFatura", "dataVencimento", "idCliente", "mesReferencia", "dataExtracao"]


@expected("preview")
def preview(base):
    rows = sorted(_extract(base), key=lambda r: r["idFaturaBruta"])[:10]
    return EXTRACT_COLS, [tuple(r[c] for c in EXTRACT_COLS) for r in rows]


@expected("approx_distinct_clients")
def approx_distinct_clients(base):
    per = R.group(_extract(base), lambda r: r["mesReferencia"])
    return ["mesReferencia", "approx_clients"], [(k, len({r["idCliente"] for r in v})) for k, v in per.items()]


@expected("approx_top_clients")
def approx_top_clients(base):
    ex = _extract(base)
    per = R.group(ex, lambda r: r["idCliente"])
    return ["idCliente", "approx_rows"], [(k, len(v)) for k, v in per.items() if len(v) >= 0.01 * len(ex)]


# Opportunities -------------------------------------------------------------------

def _phases(base):
    return R.load(base, "opportunity_phase")


@expected("opportunity_funnel")
def opportunity_funnel(base):
    leads = defaultdict(set)
    for r in _phases(base):
        p = R.phase_of(r["situacao"])
        if p:
            leads[p].add(r["idLead"])
    by_order = {o: len(leads[p]) for p, o in R.PHASES.items()}
    rows = []
    for p, o in R.PHASES.items():
        conv = None
        if 2 <= o <= 5 and by_order[o - 1] > 0:
            conv = by_order[o] / by_order[o - 1]
        rows.append((p, o, len(leads[p]), conv))
    return ["phase", "phase_order", "leads", "conversion"], rows


@expected("lead_current_phase")
def lead_current_phase(base):
    latest = R.latest_by(_phases(base), lambda r: r["idLead"], lambda r: (r["dataInicio"], r["idFaseOportunidade"]))
    rows = [(k, R.phase_of(r["situacao"]) or R.nfc_trim(r["situacao"]), r["dataInicio"], r["dataFinal"] is None, r["idUsuario"]) for k, r in latest.items()]
    return ["idLead", "phase", "since", "open", "idUsuario"], rows


@expected("phase_durations")
def phase_durations(base):
    first = {}
    for r in _phases(base):
        p = R.phase_of(r["situacao"])
        if not p:
            continue
        k = (r["idLead"], p, r["dataInicio"])
        if k not in first or r["idFaseOportunidade"] < first[k]["idFaseOportunidade"]:
            first[k] = r
    hours = defaultdict(list)
    for (lead, p, start), r in first.items():
        if r["dataFinal"] is not None and r["dataFinal"] >= start:
            hours[p].append((r["dataFinal"] - start).total_seconds() / 3600)
    rows = [(p, len(h), sum(h) / len(h), statistics.median(h), max(h)) for p, h in hours.items()]
    return ["phase", "phases", "avg_hours", "median_hours", "max_hours"], rows


@expected("opportunity_phase_overlaps")
def opportunity_phase_overlaps(base):
    rows = []
    for lead, rs in R.group(_phases(base), lambda r: r["idLead"]).items():
        rs = [r for r in rs if r["dataFinal"] is None or r["dataFinal"] >= r["dataInicio"]]
        for a in rs:
            for b in rs:
                if a["idFaseOportunidade"] >= b["idFaseOportunidade"]:
                    continue
                a_end = a["dataFinal"] or dt.datetime.max
                b_end = b["dataFinal"] or dt.datetime.max
                if a["dataInicio"] < b_end and b["dataInicio"] < a_end:
                    rows.append((lead, a["idFaseOportunidade"], b["idFaseOportunidade"], max(a["dataInicio"], b["dataInicio"])))
    return ["idLead", "id_a", "id_b", "overlap_start"], rows


@expected("duplicate_leads")
def duplicate_leads(base):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in _phases(base):
        f = r["idLeadFingerprint"]
        if f is not None and f != r["idLead"]:
            a, b = find(r["idLead"]), find(f)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = R.group(list(parent), find)
    rows = []
    for members in comps.values():
        if len(members) > 1:
            for m in members:
                rows.append((m, min(members), len(members)))
    return ["lead_id", "group_id", "group_size"], rows


@expected("cast_to_schema")
def cast_to_schema(base):
    def month(text):
        return int(text) if text is not None and re.fullmatch(r" *[0-9]+ *", text) else None

    typed = {"valorFatura": lambda v: R.amount(v, max_int_digits=10, allow_br=False), "mesReferencia": month, "idCliente": Decimal}
    return EXTRACT_COLS, [tuple(typed.get(c, lambda v: v)(r[c]) for c in EXTRACT_COLS) for r in _extract(base)]


@expected("audit_columns")
def audit_columns(base):
    cols = ["idFaseOportunidade", "idLead", "situacao", "dataInicio", "dataFinal", "situacaoOriginal", "tipoProduto", "idLeadFingerprint", "idUsuario"]
    ts = dt.datetime(2026, 7, 1, 3, 0, 0)
    return cols + ["_ingested_at", "_source_system", "_process_id"], [tuple(r[c] for c in cols) + (ts, "mysql_erp", "run-0001") for r in _phases(base)]


# Planning and ledger ---------------------------------------------------------------

def _companies(base):
    return sorted({r["codigo"] for r in R.load(base, "company_bronze") if r["codigo"] is not None})


@expected("distinct_entities")
def distinct_entities(base):
    cs = _companies(base) or ["0001", "1001", "1002"]
    return ["codigo"], [(c,) for c in cs]


def _days(a, b):
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def _months(a, b):
    out, y, m = [], a.year, a.month
    while (y, m) <= (b.year, b.month):
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


@expected("entity_day_grid")
def entity_day_grid(base):
    days = _days(dt.date(2026, 6, 1), dt.date(2026, 6, 30))
    return ["codigo", "day", "parameter_key"], [(c, d, f"{c}_{d:%Y%m%d}") for c in _companies(base) for d in days]


@expected("entity_month_grid")
def entity_month_grid(base):
    ms = _months(dt.date(2025, 11, 30), dt.date(2026, 2, 1))
    return ["codigo", "ano_mes", "parameter_key"], [(c, m, f"{c}_{m}") for c in _companies(base) for m in ms]


def _plan(base, a, b):
    cs = _companies(base)
    out = []
    for d in _days(a, b):
        for c in cs:
            out.append(("consultar_faturas", f"{c}_{d:%Y%m%d}", {"CodigoEmpresa": c, "DataFatura": f"{d:%d/%m/%Y}"}, d, "day"))
        for e, (p1, p2) in {"pedidos_vendas": ("DataEmissaoInicio", "DataEmissaoFim"), "titulos_receber": ("DataVencimentoInicio", "DataVencimentoFim"),
                            "titulos_pagar": ("DataVencimentoInicio", "DataVencimentoFim")}.items():
            out.append((e, f"{d:%Y%m%d}", {p1: f"{d:%d/%m/%Y}", p2: f"{d:%d/%m/%Y}"}, d, "day"))
    for m in _months(a, b):
        for c in cs:
            out.append(("consulta_saldo_contabil", f"{c}_{m}", {"CodigoEmpresa": c, "AnoMes": m, "CodigoContaContabil": ""}, dt.date(int(m[:4]), int(m[4:]), 1), "month"))
    out.append(("consultar_fornecedor", "todos", {}, None, "once"))
    return out


@expected("request_params")
def request_params(base):
    return ["endpoint", "parameter_key", "params"], [(e, k, p) for e, k, p, _, _ in _plan(base, dt.date(2026, 6, 1), dt.date(2026, 6, 30))]


def _latest_ledger(base):
    led = R.load(base, "checkpoint_ledger")
    return R.latest_by(led, lambda r: (r["endpoint"], r["parameter_key"]),
                       lambda r: (r["last_success"], r["created_at"], r["last_value"] is not None, r["last_value"] or ""))


def _done(base):
    return {k for k, r in _latest_ledger(base).items() if r["last_value"] is not None}


@expected("day_grid")
def day_grid(base):
    _, windows = resolve_window(base)
    endpoint = {r["response_id"]: r["endpoint"] for r in responses(base)}
    rows = []
    for rid, start, end, _ in windows:
        if endpoint[rid] == "consulta_saldo_contabil":
            continue
        for d in _days(start, end) if start <= end else []:
            rows.append((rid, endpoint[rid], d, f"{d:%Y%m%d}"))
    return ["response_id", "endpoint", "day", "parameter_key"], rows


@expected("latest_checkpoint")
def latest_checkpoint(base):
    return ["endpoint", "parameter_key", "last_value", "last_success", "done"], [(*k, r["last_value"], r["last_success"], r["last_value"] is not None) for k, r in _latest_ledger(base).items()]


@expected("pending_periods")
def pending_periods(base):
    done = _done(base)
    return ["endpoint", "parameter_key"], [(e, k) for e, k, *_ in _plan(base, dt.date(2026, 5, 1), dt.date(2026, 6, 30)) if (e, k) not in done]


@expected("reopen_recent_periods")
def reopen_recent_periods(base):
    done = _done(base)
    rows = []
    for e, k, _, period, grain in _plan(base, dt.date(2026, 5, 1), dt.date(2026, 6, 30)):
        is_done = (e, k) in done
        recent = (grain == "day" and dt.date(2026, 6, 28) <= period <= dt.date(2026, 6, 30)) or (grain == "month" and period == dt.date(2026, 6, 1)) or grain == "once"
        if not is_done or recent:
            rows.append((e, k, is_done))
    return ["endpoint", "parameter_key", "reopened"], rows


@expected("ledger_backfill_gaps")
def ledger_backfill_gaps(base):
    done = _done(base)
    per = defaultdict(lambda: [0, 0])
    for e, k, _, period, grain in _plan(base, dt.date(2025, 1, 1), dt.date(2026, 6, 30)):
        if period is None:
            continue
        per[(e, f"{period:%Y%m}")][0] += 1
        per[(e, f"{period:%Y%m}")][1] += (e, k) in done
    return ["endpoint", "month", "planned", "done", "pending"], [(*k, v[0], v[1], v[0] - v[1]) for k, v in per.items()]


@expected("ledger_orphans")
def ledger_orphans(base):
    rs = responses(base)
    landed = defaultdict(int)
    okk = set()
    for r in rs:
        landed[(r["endpoint"], r["parameter_key"])] += 1
        if R.succeeded(r):
            okk.add((r["endpoint"], r["parameter_key"]))
    rows = [(*k, r["last_success"], landed.get(k, 0)) for k, r in _latest_ledger(base).items() if r["last_value"] is not None and k not in okk]
    return ["endpoint", "parameter_key", "last_success", "landed"], rows


@expected("ledger_commit")
def ledger_commit(base):
    ts = dt.datetime(2026, 7, 1, 3, 0, 0)
    keys = {(r["endpoint"], r["parameter_key"]) for r in responses(base) if R.succeeded(r) and r["parameter_key"] is not None}
    return ["endpoint", "parameter_key", "last_value", "last_success", "created_at"], [(e, k, k, ts, ts) for e, k in keys]


@expected("resolve_window")
def resolve_window(base):
    as_of = dt.date(2026, 6, 30)
    pairs = {"pedidos_vendas": ("DataEmissaoInicio", "DataEmissaoFim"), "titulos_receber": ("DataVencimentoInicio", "DataVencimentoFim"),
             "titulos_pagar": ("DataVencimentoInicio", "DataVencimentoFim")}
    rows = []
    for r in responses(base):
        e = r["endpoint"]
        if e not in pairs and e != "consulta_saldo_contabil":
            continue
        ok, p = R.parse(r["request_params"])
        p = p if isinstance(p, dict) else {}
        if e in pairs:
            a, b = R.br_date(p.get(pairs[e][0])), R.br_date(p.get(pairs[e][1]))
            if a and b:
                rows.append((r["response_id"], a, b, False))
            else:
                rows.append((r["response_id"], as_of - dt.timedelta(days=30), as_of, True))
        else:
            m = p.get("AnoMes")
            first = None
            if isinstance(m, str) and re.fullmatch(r"[0-9]{6}", m) and 1 <= int(m[4:]) <= 12:
                first = dt.date(int(m[:4]), int(m[4:]), 1)
            defaulted = first is None
            first = first or as_of.replace(day=1)
            nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            rows.append((r["response_id"], first, nxt - dt.timedelta(days=1), defaulted))
    return ["response_id", "window_start", "window_end", "defaulted"], rows


# Monitoring ----------------------------------------------------------------------

def _failed(r):
    ok, p = R.parse(r["body"])
    return not r["ok"] or not ok or not isinstance(p, dict) or p.get("Success") is False


def _nrec(r):
    if _failed(r):
        return 0
    return len(R.data_records(R.parse(r["body"])[1]))


@expected("run_log")
def run_log(base):
    rows = []
    for (run, e), rs in R.group(responses(base), lambda r: (r["run_id"], r["endpoint"])).items():
        fails = sorted([r for r in rs if _failed(r)], key=lambda r: (r["fetched_at"], r["response_id"]))
        n = sum(_nrec(r) for r in rs)
        if fails:
            f = fails[0]
            msg = (f["error"] if f["error"] is not None else f["body"] if f["body"] is not None else "")[:4000]
            rows.append((run, e, "ERROR", n, msg))
        else:
            rows.append((run, e, "SUCCESS", n, ""))
    return ["execution_id", "endpoint", "status", "rows", "error_message"], rows


@expected("row_counts")
def row_counts(base):
    per = defaultdict(int)
    for r in responses(base):
        per[r["endpoint"]] += _nrec(r)
    rows = [(e, n, False) for e, n in per.items()] + [(None, sum(per.values()), True)]
    return ["endpoint", "records", "is_total"], rows


@expected("run_audit")
def run_audit(base):
    rows = []
    for run, rs in R.group(responses(base), lambda r: r["run_id"]).items():
        eps = sorted({r["endpoint"] for r in rs if _nrec(r) > 0})
        if not eps:
            continue
        rows.append((run, min(r["fetched_at"] for r in rs).date(), "normal", len(eps), eps, sum(1 for r in rs if _failed(r)), max(r["fetched_at"] for r in rs)))
    return ["execution_id", "execution_date", "execution_type", "endpoints_processed", "endpoints_list", "errors_count", "timestamp"], rows


@expected("job_health")
def job_health(base):
    once = {}
    for r in R.load(base, "job_log"):
        once.setdefault(r["log_id"], r)
    per = defaultdict(list)
    for r in once.values():
        st = (r["status"] or "").strip(" ").upper()
        r["_st"] = "ERROR" if st == "ERRO" else st
        per[(r["job_name"], r["started_at"].date())].append(r)
    rows = []
    for k, rs in per.items():
        steps = R.group(rs, lambda r: (r["run_id"], r["table_name"]))
        unfinished = sum(1 for s in steps.values() if any(r["_st"] == "STARTED" for r in s) and not any(r["_st"] in ("SUCCESS", "ERROR") for r in s))
        succ = [r for r in rs if r["_st"] == "SUCCESS"]
        last = max((r["finished_at"] for r in succ if r["finished_at"] is not None), default=None)
        rows.append((*k, len({r["run_id"] for r in rs}), sum(r["_st"] == "STARTED" for r in rs), len(succ), sum(r["_st"] == "ERROR" for r in rs),
                     unfinished, sum(r["rows_processed"] or 0 for r in succ), last))
    return ["job_name", "day", "runs", "started", "succeeded", "failed", "unfinished", "rows_processed", "last_success"], rows


@expected("freshness_check")
def freshness_check(base):
    as_of = dt.datetime(2026, 7, 1)
    rows = []
    for e, rs in R.group(responses(base), lambda r: r["endpoint"]).items():
        newest = max((r["fetched_at"] for r in rs if R.succeeded(r)), default=None)
        age = (as_of - newest).total_seconds() / 3600 if newest else None
        rows.append((e, newest, age, age is not None and age <= 24))
    return ["endpoint", "newest", "age_hours", "fresh"], rows


@expected("response_error_summary")
def response_error_summary(base):
    per = defaultdict(list)
    for r in responses(base):
        ok, p = R.parse(r["body"])
        if not r["ok"]:
            kind = "timeout" if r["http_status"] is None else f"http_{r['http_status']}"
        elif not ok:
            kind = "not_json"
        elif isinstance(p, dict) and p.get("Success") is False:
            kind = "refused"
        else:
            continue
        per[(r["endpoint"], kind)].append(r["attempts"])
    return ["endpoint", "failure", "responses", "attempts", "max_attempts"], [(*k, len(v), sum(v), max(v)) for k, v in per.items()]


def _period_date(key):
    if key is None:
        return None
    suffix = key.rsplit("_", 1)[-1]
    try:
        if re.fullmatch(r"[0-9]{8}", suffix):
            return dt.datetime.strptime(suffix, "%Y%m%d").date()
        if "_" in key and re.fullmatch(r"[0-9]{6}", suffix):
            return dt.datetime.strptime(suffix + "01", "%Y%m%d").date()
    except ValueError:
        return None
    return None


@expected("late_arrivals")
def late_arrivals(base):
    rows = []
    for r in responses(base):
        p = _period_date(r["parameter_key"])
        if p is None:
            continue
        d = (r["fetched_at"].date() - p).days
        if d > 30:
            rows.append((r["response_id"], r["endpoint"], r["parameter_key"], p, d))
    return ["response_id", "endpoint", "parameter_key", "period_date", "days_late"], rows


@expected("quarantine_bad_responses")
def quarantine_bad_responses(base):
    rows = []
    for r in responses(base):
        ok, p = R.parse(r["body"])
        if not r["ok"]:
            reason = "transport_failed"
        elif r["body"] is None or r["body"].strip() == "":
            reason = "empty_body"
        elif not ok:
            reason = "not_json"
        elif isinstance(p, dict) and p.get("Success") is False:
            reason = "refused"
        elif not isinstance(p, dict) or "Data" not in p:
            reason = "no_envelope"
        else:
            continue
        rows.append((r["response_id"], r["endpoint"], r["parameter_key"], reason))
    return ["response_id", "endpoint", "parameter_key", "reason"], rows


@expected("schema_drift_report")
def schema_drift_report(base):
    total = defaultdict(int)
    per = {}
    for r, i, rec in R.records(responses(base)):
        total[r["endpoint"]] += 1
        if not isinstance(rec, dict):
            continue
        for name in {R.norm_name(k) for k in rec}:
            k = (r["endpoint"], name)
            f, l, n = per.get(k, (r["fetched_at"], r["fetched_at"], 0))
            per[k] = (min(f, r["fetched_at"]), max(l, r["fetched_at"]), n + 1)
    return ["endpoint", "column_name", "first_seen", "last_seen", "records_with", "records_total"], [(*k, *v, total[k[0]]) for k, v in per.items()]


@expected("normalize_column_names")
def normalize_column_names(base):
    keys = set()
    for r, i, rec in R.records(responses(base)):
        if isinstance(rec, dict):
            keys.update((r["endpoint"], k) for k in rec)
    names = defaultdict(set)
    for e, k in keys:
        names[(e, R.norm_name(k))].add(k)
    return ["endpoint", "raw_name", "normalized_name", "collides"], [(e, k, R.norm_name(k), len(names[(e, R.norm_name(k))]) > 1) for e, k in keys]


@expected("dedup_keep_first")
def dedup_keep_first(base):
    first = {}
    for r in responses(base):
        k = (r["endpoint"], r["parameter_key"])
        if k not in first or (r["fetched_at"], r["response_id"]) < (first[k]["fetched_at"], first[k]["response_id"]):
            first[k] = r
    return ["endpoint", "parameter_key", "response_id", "fetched_at"], [(*k, r["response_id"], r["fetched_at"]) for k, r in first.items()]


@expected("envelope_unwrap")
def envelope_unwrap(base):
    return ["response_id", "endpoint", "parameter_key", "position", "record"], [
        (r["response_id"], r["endpoint"], r["parameter_key"], i, R.canonical_json(rec)) for r, i, rec in R.records(responses(base))]


EXPECTED["stream_envelope_unwrap"] = envelope_unwrap


@expected("envelope_unwrap_fallback")
def envelope_unwrap_fallback(base):
    rows = []
    for r in responses(base):
        if r["ok"] and r["body"] is not None:
            for i, rec in enumerate(R.fallback(r)):
                rows.append((r["response_id"], r["endpoint"], i, R.canonical_json(rec)))
    return ["response_id", "endpoint", "position", "record"], rows


@expected("records_to_strings")
def records_to_strings(base):
    recs = [(r, i, rec) for r, i, rec in R.records(responses(base), "titulos_receber")]
    keys = set()
    for _, _, rec in recs:
        if isinstance(rec, dict):
            keys.update(rec)
    rows = []
    for r, i, rec in recs:
        for k in keys:
            v = rec.get(k) if isinstance(rec, dict) else None
            rows.append((r["response_id"], i, k, R.render(v)))
    return ["response_id", "position", "column_name", "value"], rows


@expected("union_batches")
def union_batches(base):
    rows = [tuple(r[c] for c in ("codigo", "nome", "cnpj", "uf", "_extracted_at", "_endpoint", "_processed_at")) for r in R.load(base, "company_bronze")]
    for r, i, rec in R.records(responses(base), "consultar_empresa"):
        if isinstance(rec, dict):
            rows.append(tuple(R.text_of(rec.get(k)) for k in ("Codigo", "Nome", "CNPJ", "UF")) + (None, None, None))
    return ["codigo", "nome", "cnpj", "uf", "_extracted_at", "_endpoint", "_processed_at"], rows


@expected("raw_archive")
def raw_archive(base):
    per = defaultdict(lambda: [0, 0])
    for r in responses(base):
        d = r["fetched_at"].date()
        if d < dt.date(2026, 6, 15):
            per[d][0] += 1
            per[d][1] += len(r["body"]) if r["body"] is not None else 0
    return ["ingest_date", "responses", "bytes_body"], [(k, *v) for k, v in per.items()]


def _long(items, keep):
    rows = []
    for head, rec in items:
        if isinstance(rec, dict):
            for k, v in rec.items():
                rows.append((*head, k, R.render(v)))
    return rows


FULL = ["obter_clientes", "consultar_filial", "consultar_empresa", "consulta_centro_custo", "consulta_plano_contas", "produto_servico", "tipo_operacao", "ordem_faturamento"]


@expected("stream_incremental_load")
def stream_incremental_load(base):
    first = {}
    for r in responses(base):
        if r["parameter_key"] is None or not R.succeeded(r):
            continue
        k = (r["endpoint"], r["parameter_key"])
        if k not in first or (r["fetched_at"], r["response_id"]) < (first[k]["fetched_at"], first[k]["response_id"]):
            first[k] = r
    rows = []
    for (e, k), r in first.items():
        for i, rec in enumerate(R.data_records(R.parse(r["body"])[1])):
            rows.append((e, k, r["response_id"], i, R.canonical_json(rec)))
    return ["endpoint", "parameter_key", "response_id", "position", "record"], rows


@expected("stream_failure_alerts")
def stream_failure_alerts(base):
    per = defaultdict(lambda: [0, 0])
    for r in responses(base):
        h = r["fetched_at"].replace(minute=0, second=0, microsecond=0)
        per[(r["endpoint"], h)][0] += 1
        per[(r["endpoint"], h)][1] += _failed(r)
    return ["endpoint", "window_start", "responses", "failures", "alert"], [(*k, n, f, f >= 3 and f >= n / 2) for k, (n, f) in per.items()]


@expected("pipeline_health_by_table")
def pipeline_health_by_table(base):
    once = {r["log_id"]: r for r in R.load(base, "job_log")}
    for r in once.values():
        status = (r["status"] or "").strip(" ").upper()
        r["_st"] = "ERROR" if status == "ERRO" else status
    ended = {(r["table_name"], r["run_id"]) for r in once.values() if r["_st"] in ("SUCCESS", "ERROR")}
    rows = []
    for (table, day), rs in R.group(once.values(), lambda r: (r["table_name"], r["started_at"].date())).items():
        started = [r for r in rs if r["_st"] == "STARTED"]
        succeeded = [r for r in rs if r["_st"] == "SUCCESS"]
        unfinished = {r["run_id"] for r in started if (table, r["run_id"]) not in ended}
        last = max((r["finished_at"] for r in succeeded if r["finished_at"] is not None), default=None)
        rows.append((table, day, len({r["run_id"] for r in rs}), len(started), len(succeeded), sum(r["_st"] == "ERROR" for r in rs),
                     len(unfinished), sum(r["rows_processed"] or 0 for r in succeeded), last))
    return ["table_name", "day", "runs", "started", "succeeded", "failed", "unfinished", "rows_processed", "last_success"], rows


RECORD_KEYS = {
    "consultar_faturas": ["CodigoEmpresa", "NumeroFatura"],
    "pedidos_vendas": ["CodigoEmpresa", "NumeroPedido"],
    "titulos_receber": ["CodigoEmpresa", "NumeroTitulo", "Parcela"],
    "titulos_pagar": ["CodigoEmpresa", "NumeroTitulo", "Parcela"],
    "consulta_saldo_contabil": ["CodigoEmpresa", "AnoMes", "CodigoContaContabil"],
    "obter_clientes": ["Codigo"],
    "consultar_fornecedor": ["Codigo"],
}


def _record_key(endpoint, record):
    parts = [R.strip(R.render(record.get(k))) if isinstance(record, dict) else None for k in RECORD_KEYS[endpoint]]
    return tuple(parts) if all(parts) else None


@expected("load_reconciliation")
def load_reconciliation(base):
    unusable = {row[0] for row in quarantine_bad_responses(base)[1]}
    rows = []
    for endpoint, rs in R.group(responses(base), lambda r: r["endpoint"]).items():
        if endpoint not in RECORD_KEYS:
            continue
        good = [r for r in rs if r["response_id"] not in unusable]
        found = [_record_key(endpoint, rec) for r in good for rec in R.data_records(R.parse(r["body"])[1])]
        keyed = [k for k in found if k]
        kept = len(set(keyed))
        rows.append((endpoint, len(rs), len(rs) - len(good), len(found), len(found) - len(keyed), kept, len(keyed) - kept))
    return ["endpoint", "responses", "unusable", "records", "keyless", "kept", "superseded"], rows


@expected("customer_statement")
def customer_statement(base):
    entries = []
    for t in R.silver_titles(responses(base)):
        if t["situacao"] == "cancelado":
            continue
        key = (t["codigo_empresa"], t["numero_titulo"], t["parcela"])
        paid = None if t["valor_pago"] is None else -t["valor_pago"]
        for kind, day, value in (("charge", t["data_emissao"], t["valor_titulo"]), ("payment", t["data_pagamento"], paid)):
            if day is not None and value:
                entries.append((t["party"], day, kind, key, value))
    rows = []
    for customer, own in R.group(entries, lambda e: e[0]).items():
        balance = D0
        for _, day, kind, key, value in sorted(own, key=lambda e: e[1:4]):
            balance += value
            rows.append((customer, *key, kind, day, value, balance))
    return ["codigo_cliente", "codigo_empresa", "numero_titulo", "parcela", "entry_type", "entry_date", "amount", "balance"], rows


@expected("order_to_cash")
def order_to_cash(base):
    sums = defaultdict(lambda: [D0] * 4)
    sources = {
        "pedidos_vendas": ("Status", [(0, "DataEmissao", "ValorPedido")]),
        "consultar_faturas": ("Situacao", [(1, "DataFatura", "ValorTotal")]),
        "titulos_receber": ("Situacao", [(2, "DataEmissao", "ValorTitulo"), (3, "DataPagamento", "ValorPago")]),
    }
    for endpoint, (status, measures) in sources.items():
        keyed = [(_record_key(endpoint, x[2]), x) for x in R.records(responses(base), endpoint)]
        latest = R.latest_by([k for k in keyed if k[0]], lambda k: k[0], lambda k: R.rec_order(k[1]))
        for key, (_, (_, _, rec)) in latest.items():
            if (R.strip(R.text_of(rec.get(status))) or "").lower() in ("cancelado", "cancelada"):
                continue
            for slot, day_key, value_key in measures:
                day, value = R.br_date(rec.get(day_key)), R.amount(rec.get(value_key))
                if day is not None and value is not None:
                    sums[(key[0], day.strftime("%Y-%m"))][slot] += value
    return ["codigo_empresa", "month", "ordered", "invoiced", "charged", "received"], [(*k, *v) for k, v in sums.items()]


@expected("master_data_refresh")
def master_data_refresh(base):
    newest = {}
    for r in sorted(responses(base), key=lambda r: (r["fetched_at"], r["response_id"])):
        if r["endpoint"] in FULL and R.succeeded(r) and R.data_records(R.parse(r["body"])[1]):
            newest[r["endpoint"]] = r
    rows = []
    for endpoint, r in newest.items():
        for i, rec in enumerate(R.data_records(R.parse(r["body"])[1])):
            if isinstance(rec, dict):
                rows += [(endpoint, r["response_id"], i, R.norm_name(k), R.render(v)) for k, v in rec.items()]
    return ["endpoint", "response_id", "position", "column_name", "value"], rows


def _period_end(key):
    suffix = (key or "").rsplit("_", 1)[-1]
    try:
        if re.fullmatch("[0-9]{8}", suffix):
            return dt.datetime.strptime(suffix, "%Y%m%d").date()
        if re.fullmatch("[0-9]{6}", suffix) and "_" in key:
            month = dt.datetime.strptime(suffix + "01", "%Y%m%d").date()
            return (month + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    except ValueError:
        pass
    return None


@expected("incremental_bronze_refresh")
def incremental_bronze_refresh(base):
    columns = ["numerotitulo", "parcela", "codigoempresa", "codigocliente", "dataemissao", "datavencimento",
               "datapagamento", "valortitulo", "valorpago", "situacao", "documento"]
    table = {}
    for r in sorted(responses(base), key=lambda r: (r["fetched_at"], r["response_id"])):
        if r["endpoint"] != "titulos_receber" or not R.succeeded(r) or "Data" not in R.parse(r["body"])[1]:
            continue
        key, end = r["parameter_key"], _period_end(r["parameter_key"])
        recent = key == "todos" or (end is not None and end >= r["fetched_at"].date() - dt.timedelta(days=30))
        if key in table and not recent:
            continue
        found = []
        for i, rec in enumerate(R.data_records(R.parse(r["body"])[1])):
            values = {R.norm_name(k): R.render(v) for k, v in rec.items()} if isinstance(rec, dict) else {}
            found.append((key, r["response_id"], i, *[values.get(c) for c in columns], r["fetched_at"], r["endpoint"]))
        table[key] = found
    return ["parameter_key", "response_id", "position", *columns, "_extracted_at", "_endpoint"], [row for rows in table.values() for row in rows]


@expected("payment_allocation")
def payment_allocation(base):
    columns, entries = customer_statement(base)
    rows = []
    for customer, own in R.group(entries, lambda e: e[0]).items():
        charges = sorted([e[5], e[1:4], e[6]] for e in own if e[4] == "charge" and e[6] > 0)
        for _, title, left in sorted([e[5], e[1:4], -e[6]] for e in own if e[4] == "payment" and e[6] < 0):
            for charge in charges:
                amount = min(left, charge[2])
                if amount > 0:
                    rows.append((customer, *title, *charge[1], amount))
                    left -= amount
                    charge[2] -= amount
    return ["codigo_cliente", "payment_empresa", "payment_titulo", "payment_parcela", "charge_empresa", "charge_titulo", "charge_parcela", "amount"], rows


@expected("response_store")
def response_store(base):
    rows, seen = [], set()
    for r in sorted(responses(base), key=lambda r: (r["fetched_at"], r["response_id"])):
        raw = None if r["body"] is None else r["body"].encode()
        digest = None if raw is None else hashlib.sha256(raw).hexdigest()
        rows.append((r["response_id"], digest, r["body"], 0 if raw is None or digest in seen else len(raw)))
        seen.add(digest)
    return ["response_id", "digest", "body", "added_bytes"], rows


@expected("similar_customers")
def similar_customers(base):
    known = []
    for row in cdc_apply(base)[1]:
        if row[1] is not None and row[1].strip():
            name = f" {' '.join(unicodedata.normalize('NFC', row[1]).lower().split())} "
            known.append((row[0], row[1], re.sub(r"[^0-9]", "", row[2] or ""), {name[i : i + 3] for i in range(len(name) - 2)}))
    rows = []
    for (code_a, name_a, doc_a, a), (code_b, name_b, doc_b, b) in itertools.combinations(sorted(known, key=lambda k: k[0]), 2):
        shared = len(a & b)
        if 2 * shared >= len(a) + len(b) - shared:
            rows.append((code_a, code_b, name_a, name_b, shared / (len(a) + len(b) - shared), doc_a == doc_b != ""))
    return ["codigo_a", "codigo_b", "nome_a", "nome_b", "similarity", "same_document"], rows


@expected("unusual_runs")
def unusual_runs(base):
    once = {r["log_id"]: r for r in R.load(base, "job_log")}
    done = [r for r in once.values() if r["status"].strip().upper() == "SUCCESS"]
    groups = defaultdict(list)
    for (job, run), own in R.group(done, lambda r: (r["job_name"], r["run_id"])).items():
        day = min(r["started_at"] for r in own).date()
        groups[(job, day.weekday())].append((job, run, day, sum(r["rows_processed"] or 0 for r in own)))
    rows = []
    for runs in groups.values():
        typical = statistics.median([r[3] for r in runs])
        spread = statistics.median([abs(r[3] - typical) for r in runs])
        rows += [(*r, float(typical), float(spread)) for r in runs if abs(r[3] - typical) > 5 * spread]
    return ["job_name", "run_id", "day", "rows", "typical_rows", "spread"], rows


@expected("stream_silence_alerts")
def stream_silence_alerts(base):
    until, day = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc), dt.timedelta(hours=24)
    good = [r for r in responses(base) if R.succeeded(r) and r["fetched_at"].replace(tzinfo=dt.timezone.utc) <= until]
    rows = []
    for endpoint, own in R.group(good, lambda r: r["endpoint"]).items():
        times = sorted({r["fetched_at"].replace(tzinfo=dt.timezone.utc) for r in own})
        for time, resumed in zip(times, [*times[1:], None]):
            if (resumed or until) - time > day:
                rows.append((endpoint, time, time + day, resumed))
    return ["endpoint", "last_success", "alert_at", "resumed_at"], rows


@expected("customer_retention")
def customer_retention(base):
    bought = defaultdict(list)
    for inv in R.invoices(responses(base)):
        if inv["data_ref"] is not None and inv["cliente"]:
            bought[inv["cliente"]].append((inv["data_ref"].year * 12 + inv["data_ref"].month - 1, inv["valor"] or D0))
    cells = defaultdict(lambda: [set(), D0])
    for customer, own in bought.items():
        first = min(month for month, _ in own)
        for month, value in own:
            cell = cells[(first, month - first)]
            cell[0].add(customer)
            cell[1] += value
    rows = []
    for (first, since), (who, revenue) in cells.items():
        size = len(cells[(first, 0)][0])
        rows.append((f"{first // 12}-{first % 12 + 1:02d}", since, len(who), size, len(who) / size, revenue))
    return ["cohort", "months_since", "customers", "cohort_size", "retention", "revenue"], rows


@expected("silver_refresh")
def silver_refresh(base):
    rows = []
    for endpoint, names in RECORD_KEYS.items():
        keyed = [(_record_key(endpoint, x[2]), x) for x in R.records(responses(base), endpoint)]
        latest = R.latest_by([k for k in keyed if k[0]], lambda k: k[0], lambda k: R.rec_order(k[1]))
        for key, (_, (_, _, record)) in latest.items():
            for name, value in record.items():
                if name == "DataAtualizacao":
                    time = R.strip(R.text_of(value)) or ""
                    text = time if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", time) else None
                elif name.startswith("Data"):
                    day = R.br_date(value)
                    text = day and day.isoformat()
                elif name.startswith(("Valor", "Saldo")) or name in ("Debito", "Credito"):
                    amount = R.amount(value)
                    text = None if amount is None else f"{amount:.2f}"
                else:
                    text = None if isinstance(value, (dict, list)) else R.strip(R.render(value))
                if text:
                    rows.append((endpoint, *key, *[None] * (3 - len(key)), name, text))
    return ["endpoint", "key_1", "key_2", "key_3", "field", "value"], rows
