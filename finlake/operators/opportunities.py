"""Sales-opportunity phases from the CRM database: funnel, current phase,
phase durations and source defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.functions.text import canonical_label, unicode_nfc
from finlake.operators.graph import connected_components
from finlake.operators.payloads import latest_per_key
from finlake.operators.stats import exact_median

# Canonical phase names, with their order in the funnel (a lost deal is 0).
PHASE_ORDER = {
    "Prospecção": 1,
    "Qualificação": 2,
    "Proposta": 3,
    "Negociação": 4,
    "Ganho": 5,
    "Perdido": 0,
}


def phase_name(situacao) -> F.Column:
    """Canonical phase of a raw label (trimmed, accents composed, compared
    case-insensitively), null when it names none of the phases."""
    return canonical_label(situacao, list(PHASE_ORDER))


def opportunity_funnel(spark: SparkSession, phases: DataFrame) -> DataFrame:
    """Distinct leads reaching each phase and conversion from the phase one
    step earlier; every phase appears, with 0 leads when none reached it."""
    reached = phases.select(phase_name(F.col("situacao")).alias("phase"), "idLead").where(F.col("phase").isNotNull())
    leads = reached.groupBy("phase").agg(F.count_distinct("idLead").alias("leads"))
    catalogue = spark.createDataFrame(list(PHASE_ORDER.items()), "phase string, phase_order int")
    funnel = catalogue.join(leads, "phase", "left").select("phase", "phase_order", F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"))
    previous = funnel.select((F.col("phase_order") + 1).alias("phase_order"), F.col("leads").alias("previous_leads"))
    out = funnel.join(previous, "phase_order", "left")
    conversion = F.when(
        F.col("phase_order").between(2, 5) & (F.col("previous_leads") > 0), F.col("leads") / F.col("previous_leads")
    )
    return out.select("phase", "phase_order", "leads", conversion.cast("double").alias("conversion"))


def lead_current_phase(phases: DataFrame) -> DataFrame:
    """Per lead, the phase that started last (ties to the larger phase id):
    canonical name (or the cleaned label), start, open flag and owner."""
    latest = latest_per_key(phases, ["idLead"], ["dataInicio", "idFaseOportunidade"], ["situacao", "dataInicio", "dataFinal", "idUsuario"])
    labels = phases.select(F.col("situacao").alias("label")).where("label is not null").distinct()
    names = labels.select("label", F.coalesce(phase_name(F.col("label")), F.trim(unicode_nfc("label"))).alias("phase"))
    return latest.join(names, latest["situacao"] == names["label"], "left").select(
        "idLead",
        "phase",
        F.col("dataInicio").alias("since"),
        F.col("dataFinal").isNull().alias("open"),
        "idUsuario",
    )


def phase_durations(phases: DataFrame) -> DataFrame:
    """Count, mean, exact median and longest duration in hours of closed
    phases per phase name; a phase repeated with the same lead and start
    counts once."""
    named = phases.withColumn("phase", phase_name(F.col("situacao"))).where(F.col("phase").isNotNull())
    unique = latest_per_key(
        named.withColumn("_neg_id", -F.col("idFaseOportunidade")),
        ["idLead", "phase", "dataInicio"],
        ["_neg_id"],
        ["dataFinal"],
    )
    closed = unique.where(F.col("dataFinal").isNotNull() & (F.col("dataFinal") >= F.col("dataInicio")))
    micros = F.unix_micros(F.col("dataFinal").cast("timestamp")) - F.unix_micros(F.col("dataInicio").cast("timestamp"))
    hours = closed.withColumn("duration_us", micros)
    stats = hours.groupBy("phase").agg(
        F.count(F.lit(1)).alias("phases"),
        (F.avg("duration_us") / F.lit(3.6e9)).alias("avg_hours"),
        (F.max("duration_us") / F.lit(3.6e9)).alias("max_hours"),
    )
    median = exact_median(hours, ["phase"], "duration_us", F.floor(F.col("duration_us") / F.lit(3.6e9))).select(
        "phase", (F.col("median") / F.lit(3.6e9)).alias("median_hours")
    )
    return stats.join(median, "phase").select("phase", "phases", "avg_hours", "median_hours", "max_hours")


def opportunity_phase_overlaps(phases: DataFrame) -> DataFrame:
    """Pairs of phases of one lead whose intervals overlap (each starts
    strictly before the other ends; a null end is open). Phases ending before
    they start are left out.

    A range join without enumerating all pairs of a lead: each phase is
    exploded over the months its interval spans (an open phase up to the
    lead's last start) and joined, on lead and month, with the phases that
    start in that month and later than it. Each candidate pair is met once,
    from the phase that starts first, and candidates are the overlaps plus
    the few phases of the edge months.
    """
    valid = phases.where(F.col("dataFinal").isNull() | (F.col("dataFinal") >= F.col("dataInicio"))).select(
        "idLead", "idFaseOportunidade", "dataInicio", "dataFinal"
    )
    last_start = valid.groupBy("idLead").agg(F.max("dataInicio").alias("_last_start"))
    span_end = F.coalesce(F.col("dataFinal"), F.col("_last_start"))
    months = F.sequence(F.trunc(F.to_date("dataInicio"), "MM"), F.trunc(F.to_date(span_end), "MM"), F.expr("INTERVAL 1 MONTH"))
    spans = valid.join(last_start, "idLead").select(
        "idLead",
        F.col("idFaseOportunidade").alias("id_first"),
        F.col("dataInicio").alias("start_first"),
        F.col("dataFinal").alias("end_first"),
        F.explode(months).alias("_month"),
    )
    starts = valid.select(
        "idLead",
        F.col("idFaseOportunidade").alias("id_second"),
        F.col("dataInicio").alias("start_second"),
        F.col("dataFinal").alias("end_second"),
        F.trunc(F.to_date("dataInicio"), "MM").alias("_month"),
    )
    later = (F.col("start_second") > F.col("start_first")) | (
        (F.col("start_second") == F.col("start_first")) & (F.col("id_second") > F.col("id_first"))
    )
    overlap = (F.col("end_first").isNull() | (F.col("start_second") < F.col("end_first"))) & (
        F.col("end_second").isNull() | (F.col("start_first") < F.col("end_second"))
    )
    pairs = spans.join(starts, ["idLead", "_month"]).where(later & overlap)
    return pairs.select(
        "idLead",
        F.least("id_first", "id_second").alias("id_a"),
        F.greatest("id_first", "id_second").alias("id_b"),
        F.col("start_second").alias("overlap_start"),
    )


def duplicate_leads(phases: DataFrame) -> DataFrame:
    """Groups of lead ids linked, directly or through chains, by fingerprint
    links; one row per lead in a group of two or more."""
    links = phases.where(F.col("idLeadFingerprint").isNotNull() & (F.col("idLeadFingerprint") != F.col("idLead"))).select(
        F.col("idLead").alias("src"), F.col("idLeadFingerprint").alias("dst")
    )
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("lead_id"), F.col("component").alias("group_id"), "group_size"
    )
