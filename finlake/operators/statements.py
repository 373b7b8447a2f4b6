"""Views across orders, invoices and titles: the statement of each customer,
which payments settled which charges, and the order-to-cash overview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.json import field
from finlake.functions.text import trimmed_lower
from finlake.functions.values import br_date, json_amount
from finlake.operators.ranges import running_greatest, running_total
from finlake.operators.sales import invoices, latest_records
from finlake.operators.titles import silver_titles

CANCELLED = ("cancelado", "cancelada")
MEASURES = ["ordered", "invoiced", "charged", "received"]
TITLE_KEYS = ["codigo_empresa", "numero_titulo", "parcela"]


def not_cancelled(status: str) -> Column:
    return ~F.coalesce(F.col(status).isin(*CANCELLED), F.lit(False))


def statement_entries(titles: DataFrame) -> DataFrame:
    """What each title charged and what was paid on it: up to two entries per
    title that is not cancelled. Payments are negative; entries without a date
    or an amount other than 0 are left out."""
    charge = F.struct(F.lit("charge").alias("entry_type"), F.col("data_emissao").alias("entry_date"), F.col("valor_titulo").alias("amount"))
    paid = (-F.col("valor_pago")).cast("decimal(18,2)")
    payment = F.struct(F.lit("payment").alias("entry_type"), F.col("data_pagamento").alias("entry_date"), paid.alias("amount"))
    live = titles.where(F.coalesce(F.col("situacao") != "cancelado", F.lit(True)))
    entries = live.select("codigo_cliente", *TITLE_KEYS, F.explode(F.array(charge, payment)).alias("entry"))
    return entries.select("codigo_cliente", *TITLE_KEYS, "entry.*").where("entry_date is not null and amount <> 0")


def customer_statement(entries: DataFrame) -> DataFrame:
    """Entries with the customer's balance after each: by date, charges before
    payments, then by title. Entries without a customer share one balance.

    A customer may hold a large share of all entries. Rows are therefore only
    ordered within one day, entry type and company; the balance before each such
    part comes from a window over the sums of the parts.
    """
    order = ["entry_date", "entry_type", "codigo_empresa"]
    part = ["codigo_cliente", *order]
    sums = entries.groupBy(*part).agg(F.sum("amount").alias("part_sum"))
    earlier = Window.partitionBy("codigo_cliente").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    opening = sums.select(*part, F.coalesce(F.sum("part_sum").over(earlier), F.lit(0)).alias("opening"))
    same_part = [F.col(f"e.{c}").eqNullSafe(F.col(f"o.{c}")) for c in part]
    joined = entries.alias("e").join(opening.alias("o"), same_part).select("e.*", "opening")
    within = Window.partitionBy(*part).orderBy("numero_titulo", "parcela").rowsBetween(Window.unboundedPreceding, 0)
    balance = (F.col("opening") + F.sum("amount").over(within)).cast("decimal(38,2)")
    return joined.select("codigo_cliente", *TITLE_KEYS, "entry_type", "entry_date", "amount", balance.alias("balance"))


def payment_allocation(entries: DataFrame) -> DataFrame:
    """Which payment settled which charge, and by how much: payments in date
    order settle the customer's charges in date order, titles breaking ties.

    Laid end to end, the charges of a customer cut a line of money into pieces,
    and so do the payments. Along that line each row starts a piece that belongs
    to the last charge and the last payment begun so far, up to where the first of
    them ends. So there are never more pieces than entries, and no charge is
    compared with payments that it doesn't meet. Negative amounts count on neither
    side; entries without a customer share one account.
    """
    paid = F.when(F.col("entry_type") == "payment", -F.col("amount")).otherwise(F.col("amount")).cast("decimal(18,2)")
    sides = entries.select("codigo_cliente", "entry_type", "entry_date", *TITLE_KEYS, paid.alias("value")).where("value > 0")
    laid = running_total(sides, ["codigo_cliente", "entry_type"], ["entry_date", *TITLE_KEYS], "value", "end")
    start, end = (F.col("end") - F.col("value")).cast("decimal(38,2)"), F.col("end").cast("decimal(38,2)")
    # Compared by their start first, so the greatest piece is the last one begun.
    piece = F.struct(start.alias("start"), end.alias("end"), *TITLE_KEYS)
    pieces = laid.select(
        "codigo_cliente", start.alias("start"), *[F.when(F.col("entry_type") == side, piece).alias(side) for side in ("charge", "payment")]
    )
    open_pieces = running_greatest(pieces, ["codigo_cliente"], ["start"], {"open_charge": "charge", "open_payment": "payment"})
    settled = F.least("open_charge.end", "open_payment.end") - F.col("start")
    # A null side must not let the other one pass, as least() skips nulls.
    both = open_pieces.where("open_charge is not null and open_payment is not null").withColumn("amount", settled.cast("decimal(18,2)"))
    names = ["empresa", "titulo", "parcela"]
    sides = [F.col(f"open_{side}.{key}").alias(f"{side}_{name}") for side in ("payment", "charge") for key, name in zip(TITLE_KEYS, names)]
    return both.where("amount > 0").select("codigo_cliente", *sides, "amount")


def orders(responses: DataFrame) -> DataFrame:
    """Latest version of each sales order with its date and value."""
    record = F.col("record")
    values = {
        "status": trimmed_lower(field(record, "Status", "string")),
        "data_emissao": br_date(field(record, "DataEmissao", "string")),
        "valor_pedido": json_amount(field(record, "ValorPedido")),
    }
    return latest_records(responses, "pedidos_vendas", {"codigo_empresa": "CodigoEmpresa", "numero_pedido": "NumeroPedido"}, values)


def order_to_cash(responses: DataFrame) -> DataFrame:
    """Amounts ordered, invoiced, charged and received per company and month,
    each by its own date. Cancelled documents and those without a company or
    number are left out."""

    def amounts(documents: DataFrame, number: str, status: str, *measures: tuple[str, str, str]) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(day).alias("day"), F.col(value).alias("amount")) for m, day, value in measures])
        keyed = documents.where((F.col("codigo_empresa") != "") & (F.col(number) != "") & not_cancelled(status))
        return keyed.select("codigo_empresa", F.explode(entries).alias("entry")).select("codigo_empresa", "entry.*")

    ordered = amounts(orders(responses), "numero_pedido", "status", ("ordered", "data_emissao", "valor_pedido"))
    invoiced = amounts(invoices(responses), "numero_fatura", "situacao", ("invoiced", "data_ref", "valor_total"))
    titles = amounts(
        silver_titles(responses), "numero_titulo", "situacao", ("charged", "data_emissao", "valor_titulo"), ("received", "data_pagamento", "valor_pago")
    )
    counting = ordered.unionByName(invoiced).unionByName(titles).where("day is not null and amount is not null")
    sums = [F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias(m) for m in MEASURES]
    return counting.groupBy("codigo_empresa", F.date_format("day", "yyyy-MM").alias("month")).agg(*sums)
