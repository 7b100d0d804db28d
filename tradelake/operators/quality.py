"""Quality gates, the quarantine and the per-month publication decision.

A month of a source is published only when its gates pass: the share of
rejected rows stays within the limit, the port report's validated tonnes match
its declared total, and at least one row is valid. All decisions are one row
per (source, period), small enough to broadcast back onto the row-level data.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import domain
from tradelake.functions.numbers import exact_sum
from tradelake.operators import port
from tradelake.operators.validation import (
    SOURCES, checked, port_grid_effective, port_located, rejects,
)
from tradelake.sources.tables import Landing


def _rejected(c="errors"):
    return F.size(F.col(c)) > 0


def gate_counts(checked_rows: DataFrame) -> DataFrame:
    """attempted, rejected and valid rows per period of one source's contract results."""
    return checked_rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(_rejected()).alias("rejected"),
        F.count_if(~_rejected()).alias("valid"))


def reject_rate(attempted, rejected):
    return F.when(attempted > 0, rejected / attempted * 100.0)


def source_gate(landing: Landing, source: str,
                threshold: float = domain.REJECT_RATE_LIMIT) -> DataFrame:
    """Reject-rate gate of one source: one row per period with an effective file."""
    eff = landing.effective(source)
    counts = gate_counts(checked(landing, source))
    # One row per month on both sides.
    joined = eff.join(F.broadcast(counts), "period", "left")
    attempted = F.coalesce(F.col("attempted"), F.lit(0)).cast("long")
    rejected = F.coalesce(F.col("rejected"), F.lit(0)).cast("long")
    rate = reject_rate(attempted, rejected)
    return joined.select(
        F.lit(source).alias("source"), "period", "file_name",
        attempted.alias("attempted"), rejected.alias("rejected"), rate.alias("rate"),
        F.coalesce(rate <= threshold, F.lit(True)).alias("passed"),
        F.coalesce(F.col("valid"), F.lit(0)).cast("long").alias("valid"))


def reject_rate_gate(landing: Landing, threshold: float = domain.REJECT_RATE_LIMIT,
                     sources=SOURCES, detail: bool = False) -> DataFrame:
    """Reject-rate decision per source and period (all sources)."""
    out = None
    for src in sources:
        g = source_gate(landing, src, threshold)
        out = g if out is None else out.unionByName(g)
    if detail:
        return out
    return out.select("source", "period", "attempted", "rejected", "rate", "passed")


def coverage_gate(landing: Landing, threshold: float = domain.COVERAGE_GAP_LIMIT) -> DataFrame:
    """Declared versus validated tonnes per effective port report.

    A report without a located table, or declaring 0 or less, fails.
    """
    grid = port_grid_effective(landing)
    located = port_located(landing)
    declared = port.report_control_total(grid, located)
    validated = (checked(landing, "port").where(~_rejected())
                 .groupBy("file_name").agg(exact_sum(F.col("volume_toneladas")).alias("validated")))
    eff = landing.effective("port")
    # All three inputs have one row per report file.
    joined = (eff.join(F.broadcast(declared), "file_name", "left")
              .join(F.broadcast(validated), "file_name", "left"))
    is_located = F.col("declared_total").isNotNull()
    declared_col = F.col("declared_total")
    validated_col = F.when(is_located, F.coalesce(F.col("validated"), F.lit(0.0)))
    gap = F.when(declared_col > 0,
                 F.abs(declared_col - validated_col) / declared_col * 100.0)
    return joined.select(
        "period", "file_name", declared_col.alias("declared"), validated_col.alias("validated"),
        gap.alias("gap_pct"),
        F.coalesce((declared_col > 0) & (gap <= threshold), F.lit(False)).alias("passed"))


def source_publication(landing: Landing, source: str,
                       threshold: float = domain.REJECT_RATE_LIMIT,
                       coverage_threshold: float = domain.COVERAGE_GAP_LIMIT) -> DataFrame:
    """Gates and the publish decision of one source, per effective period.

    A month is published when every gate that applies passes and it has a valid
    row; an empty quote document always fails its month. The coverage gate
    applies to port reports only.
    """
    gates = source_gate(landing, source, threshold)
    if source == "port":
        cov = coverage_gate(landing, coverage_threshold).select(
            "period", "gap_pct", F.col("passed").alias("coverage_passed"))
        gates = gates.join(F.broadcast(cov), "period", "left")
        coverage_ok = F.coalesce(F.col("coverage_passed"), F.lit(False))
    else:
        gates = gates.select("*", F.lit(None).cast("double").alias("gap_pct"),
                             F.lit(None).cast("boolean").alias("coverage_passed"))
        coverage_ok = F.lit(True)
    not_empty = F.lit(True) if source != "fx" else F.col("attempted") > 0
    published = F.col("passed") & (F.col("valid") > 0) & coverage_ok & not_empty
    return gates.select("source", "period", "file_name", "attempted", "rejected", "rate",
                        "passed", "valid", "gap_pct", "coverage_passed",
                        published.alias("published"))


def publication(landing: Landing, sources=SOURCES, **limits) -> DataFrame:
    """Gates and publish decision per source and effective period.

    One row per source and month; computed once per landing and reused. A
    lake-backed landing reads the status stored when its silver was published.
    """
    if landing.lake is not None:
        return landing.lake.read_months("status/publication")

    # Stored by source, so that one source's rows are never read for another's decision.
    return reduce(DataFrame.unionByName, landing.controls({
        f"publication:{src}:{sorted(limits.items())!r}":
            lambda src=src: source_publication(landing, src, **limits) for src in sources}))


def quality_scorecard(landing: Landing) -> DataFrame:
    return publication(landing).select(
        "source", "period", "attempted", "rejected", "rate", "gap_pct", "coverage_passed",
        "published")


def published_periods(landing: Landing, source: str) -> DataFrame:
    """Periods of one source whose silver is published (one row per month)."""
    return (publication(landing, (source,)).where((F.col("source") == source) & F.col("published"))
            .select("period"))


# ---------------------------------------------------------------- quarantine

QUARANTINE_COLUMNS = [
    "execution_id", "timestamp_processamento", "ano_referencia", "mes_referencia",
    "arquivo_origem", "pagina_pdf", "indice_linha_tabela", "conteudo_bruto_linha",
    "campo_com_erro", "valor_bruto_campo_erro", "mensagem_erro_pydantic", "categoria_erro",
    "tipo_operacao_tentativa", "mercadoria_tentativa",
]


def quarantine_rows(rejected: DataFrame, execution_id: str | None = None,
                    processed_at=None) -> DataFrame:
    """One quarantine row per rejected row, reporting its first failing field."""
    run_id = execution_id or str(uuid.uuid4())
    clock = F.lit(processed_at).cast("timestamp") if processed_at is not None \
        else F.current_timestamp()
    field = F.get(F.col("errors"), 0)
    category = (F.when(field == "volume_toneladas", F.lit(domain.CATEGORY_NUMERIC))
                .when(field.isin("mes", "ano"), F.lit(domain.CATEGORY_TEMPORAL))
                .otherwise(F.lit(domain.CATEGORY_GENERIC)))
    raw_value = F.try_element_at(F.col("raw_fields"), field)
    message = F.concat_ws("", F.lit("invalid "), F.concat_ws(", ", F.col("errors")),
                          F.lit(": "), F.coalesce(raw_value, F.lit("<absent>")))
    return rejected.select(
        F.lit(run_id).alias("execution_id"), clock.alias("timestamp_processamento"),
        F.col("ano_ref").alias("ano_referencia"), F.col("mes_ref").alias("mes_referencia"),
        F.col("file_name").alias("arquivo_origem"), F.col("page").cast("int").alias("pagina_pdf"),
        F.col("attempt").cast("int").alias("indice_linha_tabela"),
        F.col("raw_row").alias("conteudo_bruto_linha"), field.alias("campo_com_erro"),
        raw_value.alias("valor_bruto_campo_erro"), message.alias("mensagem_erro_pydantic"),
        category.alias("categoria_erro"),
        F.col("operation").alias("tipo_operacao_tentativa"),
        F.col("subject").alias("mercadoria_tentativa"),
    )


def quarantine_records(landing: Landing, execution_id: str | None = None,
                       processed_at=None, sources=SOURCES) -> DataFrame:
    """Quarantine rows of every source's effective documents."""
    out = None
    for src in sources:
        q = quarantine_rows(rejects(landing, src), execution_id, processed_at)
        out = q if out is None else out.unionByName(q)
    return out


# Source of a quarantine row, from the prefix of its document name.
QUARANTINE_SOURCE_PREFIX = {"mdic": "trade", "bacen": "fx", "aps": "port", "conab": "crop"}


def quarantine_error_summary(quarantine: DataFrame) -> DataFrame:
    prefix = F.regexp_extract("arquivo_origem", r"^([a-z]+)_", 1)
    source = F.try_element_at(F.create_map(*[F.lit(x) for kv in QUARANTINE_SOURCE_PREFIX.items()
                                         for x in kv]), prefix)
    return (quarantine.groupBy(source.alias("source"), "ano_referencia", "mes_referencia",
                               "campo_com_erro", "categoria_erro")
            .agg(F.count(F.lit(1)).alias("rows")))


def missing_code_drift(landing: Landing) -> DataFrame:
    """Valid trade elements lacking both primary product-code keys, per period."""
    rows = checked(landing, "trade").where(~_rejected())

    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    return rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(blank("concm") & blank("co_ncm")).alias("missing"))
