"""Invoices and sales orders from landed responses, and their Gold KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.json import field, scalar_text
from finlake.functions.text import blank_to_null, trimmed_lower, trimmed_upper
from finlake.functions.values import br_date, json_amount, utc_date
from finlake.operators.payloads import envelope_records, latest_per_key

RECORD_ORDER = ["fetched_at", "response_id", "position"]


def endpoint_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """Records of one endpoint's successful responses, with their identity."""
    return envelope_records(responses.where(F.col("endpoint") == F.lit(endpoint)))


def latest_records(responses: DataFrame, endpoint: str, keys: dict[str, str], values: dict[str, Column]) -> DataFrame:
    """Latest record of an endpoint per business key, the key parts being
    trimmed text of record fields. ``keys`` maps output column to record key,
    ``values`` to an expression over ``record``; only these are shuffled."""
    key_parts = [F.trim(field(F.col("record"), key, "string")).alias(column) for column, key in keys.items()]
    typed = endpoint_records(responses, endpoint).select(*key_parts, *RECORD_ORDER, *[v.alias(c) for c, v in values.items()])
    return latest_per_key(typed, list(keys), RECORD_ORDER, list(values))


def invoices(responses: DataFrame) -> DataFrame:
    """Latest version of each invoice (trimmed company and number).

    Output: ``codigo_empresa``, ``numero_fatura``, ``situacao`` (trimmed,
    lower-cased, blank as null), ``data_ref`` (``DataFatura`` as d/M/yyyy), ``codigo_cliente``
    (trimmed) and ``valor_total`` DECIMAL(18,2).
    """
    values = {
        "situacao": blank_to_null(F.lower(field(F.col("record"), "Situacao", "string"))),
        "data_ref": br_date(field(F.col("record"), "DataFatura", "string")),
        "codigo_cliente": F.trim(field(F.col("record"), "CodigoCliente", "string")),
        "valor_total": json_amount(field(F.col("record"), "ValorTotal")),
    }
    return latest_records(responses, "consultar_faturas", {"codigo_empresa": "CodigoEmpresa", "numero_fatura": "NumeroFatura"}, values)


def silver_invoices(responses: DataFrame, cdc: DataFrame) -> DataFrame:
    """Invoices with their customer's name, city and state as they stood on the
    invoice date. Cancelled invoices stay; those without a company or number
    are left out. An invoice without a date or a known customer has no such
    attributes."""
    keyed = invoices(responses).where("codigo_empresa <> '' and numero_fatura <> ''").withColumnRenamed("data_ref", "data_fatura")
    days = keyed.select(F.col("codigo_cliente").alias("codigo"), F.col("data_fatura").alias("day"))
    state = customers_on_days(days, cdc).select(
        F.col("codigo").alias("codigo_cliente"),
        F.col("day").alias("data_fatura"),
        F.col("nome").alias("nome_cliente"),
        F.col("cidade").alias("cidade_cliente"),
        F.col("uf").alias("uf_cliente"),
    )
    columns = ["codigo_empresa", "numero_fatura", "data_fatura", "codigo_cliente", "valor_total", "situacao"]
    return keyed.join(state, ["codigo_cliente", "data_fatura"], "left").select(*columns, "nome_cliente", "cidade_cliente", "uf_cliente")


def customers_on_days(days: DataFrame, cdc: DataFrame) -> DataFrame:
    """Name, city and state of customers at the end of given UTC days.

    ``days`` holds ``codigo`` and ``day``; repeats count once. The change feed
    is first cut to the last event per customer and day, so however long a
    customer's history is, the window orders at most two rows a day.
    """
    events = cdc.where("codigo is not null").select(
        F.trim("codigo").alias("codigo"), utc_date("changed_at").alias("day"), "changed_at", "change_seq",
        trimmed_upper(F.col("op")).alias("op"), "nome", "cidade", "uf",
    )
    last_of_day = latest_per_key(events, ["codigo", "day"], ["changed_at", "change_seq"], ["op", "nome", "cidade", "uf"])
    known = last_of_day.select("codigo", "day", F.struct("op", "nome", "cidade", "uf").alias("state"), F.lit(False).alias("asked"))
    asked = days.dropna().distinct().select("codigo", "day", F.lit(None).cast(known.schema["state"].dataType).alias("state"), F.lit(True).alias("asked"))
    # Rows of the same day are peers in this window's frame, so a day sees its own event.
    until_day = Window.partitionBy("codigo").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    filled = known.unionByName(asked).withColumn("state", F.last("state", ignorenulls=True).over(until_day)).where("asked")
    present = F.when(F.coalesce(F.col("state.op"), F.lit("")) != "D", F.col("state"))
    return filled.select(
        "codigo", "day", blank_to_null(present["nome"]).alias("nome"), blank_to_null(present["cidade"]).alias("cidade"),
        blank_to_null(F.upper(present["uf"])).alias("uf"),
    )


def billable_invoices(responses: DataFrame) -> DataFrame:
    """Invoices that are not cancelled."""
    inv = invoices(responses)
    return inv.where(F.coalesce(F.col("situacao") != F.lit("cancelada"), F.lit(True)))


def gold_sales_kpi(responses: DataFrame) -> DataFrame:
    """Daily revenue and number of sales: ``receita_total`` and
    ``quantidade_vendas`` per ``data_ref``.

    Amounts are summed as decimals (null as 0) and cast to double last.
    """
    inv = billable_invoices(responses).where(F.col("data_ref").isNotNull())
    return inv.groupBy("data_ref").agg(
        F.sum(F.coalesce(F.col("valor_total"), F.lit(0).cast("decimal(18,2)"))).cast("double").alias("receita_total"),
        F.count(F.lit(1)).alias("quantidade_vendas"),
    )


def customer_retention(responses: DataFrame) -> DataFrame:
    """Customers by the month of their first invoice, and how many of them are
    invoiced in each later month, for how much."""
    bought = billable_invoices(responses).where("data_ref is not null and codigo_cliente <> ''")
    month = F.trunc("data_ref", "month").alias("month")
    monthly = bought.groupBy("codigo_cliente", month).agg(F.sum("valor_total").alias("revenue"))
    cohorts = monthly.groupBy("codigo_cliente").agg(F.min("month").alias("first"))
    months_since = F.months_between("month", "first").cast("int").alias("months_since")
    active = monthly.join(cohorts, "codigo_cliente").groupBy(F.date_format("first", "yyyy-MM").alias("cohort"), months_since).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )
    sizes = active.where("months_since = 0").select("cohort", F.col("customers").alias("cohort_size"))
    retention = (F.col("customers") / F.col("cohort_size")).alias("retention")
    return active.join(sizes, "cohort").select("cohort", "months_since", "customers", "cohort_size", retention, "revenue")


def customer_states(responses: DataFrame) -> DataFrame:
    """State (UF, trimmed, upper-cased) of each customer code, from the
    latest customer record."""
    return latest_records(responses, "obter_clientes", {"codigo": "Codigo"}, {"uf": trimmed_upper(field(F.col("record"), "UF", "string"))})


def gold_totals_by_region(responses: DataFrame, state_region: DataFrame) -> DataFrame:
    """Revenue and invoice count per customer region; unknown customers,
    states or regions fall into the null region.

    Invoices are summed per customer first, so a customer with very many of
    them is one row in the joins.
    """
    per_customer = billable_invoices(responses).groupBy(F.col("codigo_cliente").alias("codigo")).agg(
        F.sum(F.coalesce(F.col("valor_total"), F.lit(0).cast("decimal(18,2)"))).alias("total"), F.count(F.lit(1)).alias("invoices")
    )
    joined = per_customer.join(customer_states(responses), "codigo", "left").join(state_region.select("uf", "regiao"), "uf", "left")
    return joined.groupBy("regiao").agg(
        F.sum("total").cast("double").alias("receita_total"), F.sum("invoices").cast("bigint").alias("quantidade_vendas")
    )


def sales_orders(responses: DataFrame) -> DataFrame:
    """Latest version of each sales order (trimmed company and number)."""
    values = {
        "status": trimmed_lower(field(F.col("record"), "Status", "string")),
        "data_emissao": br_date(field(F.col("record"), "DataEmissao", "string")),
        "itens": field(F.col("record"), "Itens", "array<variant>"),
    }
    return latest_records(responses, "pedidos_vendas", {"codigo_empresa": "CodigoEmpresa", "numero_pedido": "NumeroPedido"}, values)


def product_descriptions(responses: DataFrame) -> DataFrame:
    values = {"descricao": F.trim(field(F.col("record"), "Descricao", "string"))}
    return latest_records(responses, "produto_servico", {"codigo_produto": "Codigo"}, values)


def sales_by_product(responses: DataFrame) -> DataFrame:
    """Quantity and exact revenue per product and month from the items of
    sales orders that are not cancelled and have an issue date. The decimals
    are narrow enough for exact products; only the sum is rounded."""
    orders = sales_orders(responses).where(
        F.coalesce(F.col("status") != F.lit("cancelado"), F.lit(True)) & F.col("data_emissao").isNotNull()
    )
    items = orders.select(
        F.date_format("data_emissao", "yyyy-MM").alias("month"),
        F.explode("itens").alias("item"),
    )
    lines = items.select(
        "month",
        scalar_text(field(F.col("item"), "CodigoProduto")).alias("codigo_produto"),
        json_amount(field(F.col("item"), "Quantidade"), 16, 4, allow_br=False).alias("quantidade"),
        json_amount(field(F.col("item"), "ValorUnitario"), 21, 8, allow_br=False).alias("valor_unitario"),
    ).where(F.col("codigo_produto").isNotNull() & F.col("quantidade").isNotNull() & F.col("valor_unitario").isNotNull())
    totals = lines.groupBy("codigo_produto", "month").agg(
        F.sum("quantidade").cast("bigint").alias("quantity"),
        F.sum(F.col("quantidade") * F.col("valor_unitario")).cast("decimal(38,4)").alias("revenue"),
    )
    return totals.join(product_descriptions(responses), "codigo_produto", "left").select(
        "codigo_produto", "month", "quantity", "revenue", "descricao"
    )
