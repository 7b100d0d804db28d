"""Contract results of the effective documents of each source.

Each `*_checked` frame holds one row per attempted row of an effective
document, with its period, typed values, `errors`, and the lineage the
quarantine needs (`attempt`, `page`, `raw_row`, `raw_fields`). Gates, the
quarantine and silver are all filters or aggregates of these frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake import domain
from tradelake.functions.numbers import json_text
from tradelake.functions.periods import month_abbrev, period_from_name, period_parts
from tradelake.operators import contracts, port
from tradelake.operators.documents import flow_group, sheet_resolve, state_rows
from tradelake.operators.ordinal import positions_of
from tradelake.sources.tables import Landing

SOURCES = ("trade", "fx", "port", "crop")

# Attempted-operation and subject labels written to the quarantine for the
# sources whose rows carry no direction or commodity of their own.
FX_OPERATION, FX_SUBJECT = "Cambio Mensal", "Dolar/PTAX"
TRADE_SUBJECT = "Balança Comercial"
CROP_OPERATION = "Filtro Geográfico"


def literal_text(literal: Column) -> Column:
    """A JSON literal as text: string literals unquoted, others as written."""
    return F.coalesce(json_text(literal), literal)


def _with_period_text(df: DataFrame) -> DataFrame:
    year, mes = period_parts(F.col("file_name"))
    return df.withColumn("ano_ref", year).withColumn("mes_ref", mes)


# ---------------------------------------------------------------- port

def port_grid_effective(landing: Landing) -> DataFrame:
    return landing.restrict(landing.port_grid, "port")


def port_located(landing: Landing) -> DataFrame:
    """Located month table of each effective report (one row per report)."""
    return landing.control("port_located",
                           lambda: port.report_table_locate(port_grid_effective(landing)))


def port_checked(landing: Landing) -> DataFrame:
    grid = port_grid_effective(landing)
    located = port_located(landing)
    detail = port.report_detail_rows(grid, located)
    cands = port.direction_unpivot(detail)
    checked = contracts.port_contract(cands)
    checked = _with_period_text(checked).withColumn("period",
                                                    period_from_name(F.col("file_name")))
    return checked.select(
        F.lit("port").alias("source"), "period", "file_name", "ano_ref", "mes_ref",
        "page", "row_idx", F.col("row_idx").alias("attempt"),
        "mercadoria", "tipo_operacao", "volume_raw", "volume_toneladas", "ano", "mes",
        "errors",
        F.to_json("cells").alias("raw_row"),
        F.create_map(F.lit("ano"), F.col("ano_text"), F.lit("mes"), F.col("mes_raw"),
                     F.lit("volume_toneladas"), F.col("volume_raw")).alias("raw_fields"),
        F.col("tipo_operacao").alias("operation"), F.col("mercadoria").alias("subject"),
    )


# ---------------------------------------------------------------- fx

def fx_checked(landing: Landing) -> DataFrame:
    quotes = landing.restrict(landing.fx_quotes, "fx")
    checked = _with_period_text(contracts.fx_contract(quotes))
    return checked.select(
        F.lit("fx").alias("source"), "period", "file_name", "ano_ref", "mes_ref",
        F.lit(None).cast("int").alias("page"), "item_idx",
        (F.col("item_idx") + 1).alias("attempt"),
        "data_cotacao", F.col("buy").alias("cotacao_compra"),
        F.col("sell").alias("cotacao_venda"), "errors",
        F.to_json(F.struct(F.col("data_hora_cotacao").alias("dataHoraCotacao"),
                           F.col("cotacao_compra").alias("cotacaoCompra"),
                           F.col("cotacao_venda").alias("cotacaoVenda"))).alias("raw_row"),
        F.create_map(F.lit("data_cotacao"), F.col("data_hora_cotacao"),
                     F.lit("cotacao_compra"), literal_text(F.col("cotacao_compra")),
                     F.lit("cotacao_venda"), literal_text(F.col("cotacao_venda")))
        .alias("raw_fields"),
        F.lit(FX_OPERATION).alias("operation"), F.lit(FX_SUBJECT).alias("subject"),
    )


# ---------------------------------------------------------------- trade

def trade_checked(landing: Landing) -> DataFrame:
    """Contract results of effective trade documents (object elements only).

    Only rejected rows carry their raw content; their positions follow in :func:`rejects`.
    """
    items = landing.restrict(landing.trade_items, "trade")
    # The documents are dated, so the month names the period without reading the name again.
    checked = contracts.trade_contract(items.where(F.col("is_object"))).withColumns({
        "ano_ref": F.year("period").cast("string"), "mes_ref": month_abbrev(F.month("period"))})
    rejected = F.size("errors") > 0
    return checked.select(
        F.lit("trade").alias("source"), "period", "file_name", "ano_ref", "mes_ref",
        F.lit(None).cast("int").alias("page"), "flow", "item_idx",
        "fluxo", "pais", "valor_fob_usd", "peso_kg", "concm", "co_ncm", "ncm", "errors",
        F.when(rejected, F.to_json(F.struct(
            F.col("country"), F.col("metric_fob").alias("metricFOB"), F.col("metric_kg").alias("metricKG"),
            F.col("concm").alias("coNcm"), "co_ncm", "ncm", F.col("pais_legacy").alias("pais"), "vl_fob")))
        .alias("raw_row"),
        F.when(rejected, F.create_map(
            F.lit("fluxo"), F.col("flow"), F.lit("pais"), F.col("country"),
            F.lit("valor_fob_usd"), literal_text(F.col("metric_fob")),
            F.lit("peso_kg"), literal_text(F.col("metric_kg")))).alias("raw_fields"),
        F.col("flow").alias("operation"), F.lit(TRADE_SUBJECT).alias("subject"),
    )


# ---------------------------------------------------------------- crop

def crop_state_rows(landing: Landing, effective: bool = True) -> DataFrame:
    cells = landing.crop_cells
    if effective:
        cells = landing.restrict(cells, "crop").drop("period")
    return state_rows(cells, sheet_resolve(cells))


def crop_checked(landing: Landing) -> DataFrame:
    records = crop_state_rows(landing)
    checked = _with_period_text(contracts.crop_contract(records))
    # Attempt number: position among the state records of the workbook, crops
    # in their fixed order and records in sheet order. A workbook holds a
    # bounded number of state records (states x crops).
    order = Window.partitionBy("file_name").orderBy("crop_order", "row_idx")
    checked = checked.withColumn("attempt", F.row_number().over(order))
    return checked.select(
        F.lit("crop").alias("source"), period_from_name(F.col("file_name")).alias("period"),
        "file_name", "ano_ref", "mes_ref", F.lit(None).cast("int").alias("page"),
        "row_idx", "attempt", "cultura", "estado", "production_text", "production_number",
        "producao_mil_t", "errors",
        F.to_json(F.struct(F.col("state_raw").alias(domain.CROP_STATE_HEADER),
                           F.coalesce(F.col("production_text"),
                                      F.col("production_number").cast("string"))
                           .alias(domain.CROP_PRODUCTION_HEADER))).alias("raw_row"),
        F.create_map(F.lit("producao_mil_t"),
                     F.coalesce(F.col("production_text"),
                                F.col("production_number").cast("string"))).alias("raw_fields"),
        F.lit(CROP_OPERATION).alias("operation"), F.col("cultura").alias("subject"),
    )


CHECKS = {"trade": trade_checked, "fx": fx_checked, "port": port_checked, "crop": crop_checked}


def checked(landing: Landing, source: str) -> DataFrame:
    """Contract results of one source's effective documents, stored once per landing.

    Gates, quarantine, silver and facts all read the stored rows, so every document is parsed
    and validated once, however many of them follow.
    """
    return landing.control(f"checked:{source}", lambda: CHECKS[source](landing))


def rejects(landing: Landing, source: str) -> DataFrame:
    """The rejected rows of one source with their position in the document (`attempt`)."""
    rows = checked(landing, source)
    rejected = rows.where(F.size("errors") > 0)
    if source != "trade":
        return rejected
    return positions_of(rejected, rows, ["file_name"], {"_list": flow_group(F.col("flow")), "_flow": F.col("flow")},
                        "item_idx", "attempt")
