"""Silver tables: the valid rows of each source's published months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.quality import published_periods
from tradelake.operators.validation import checked
from tradelake.sources.tables import Landing


def _published_valid(landing: Landing, source: str) -> DataFrame:
    if landing.lake is not None:
        return landing.lake.read_months(f"silver/{source}")
    rows = checked(landing, source).where(F.size("errors") == 0)
    # One row per published month: a bounded broadcast, no shuffle of the rows.
    return rows.join(F.broadcast(published_periods(landing, source)), "period", "left_semi")


def trade_columns(rows: DataFrame) -> DataFrame:
    """Checked trade rows in the layout of silver."""
    return rows.select(
        "period", F.col("ano_ref").alias("ano"), F.col("mes_ref").alias("mes"), "fluxo", "pais",
        "valor_fob_usd", "peso_kg", "concm", "co_ncm", "ncm")


def trade_silver(landing: Landing) -> DataFrame:
    """Silver trade rows with their `period`."""
    rows = _published_valid(landing, "trade")
    return rows if landing.lake is not None else trade_columns(rows)


def fx_silver(landing: Landing) -> DataFrame:
    if landing.lake is not None:
        return _published_valid(landing, "fx")
    return _published_valid(landing, "fx").select(
        "period", F.col("ano_ref").alias("ano"), F.col("mes_ref").alias("mes"), "data_cotacao",
        "cotacao_compra", "cotacao_venda")


def port_silver(landing: Landing) -> DataFrame:
    if landing.lake is not None:
        return _published_valid(landing, "port")
    return _published_valid(landing, "port").select(
        "period", "ano", "mes", "mercadoria", "tipo_operacao", "volume_toneladas")


def crop_silver(landing: Landing) -> DataFrame:
    if landing.lake is not None:
        return _published_valid(landing, "crop")
    return _published_valid(landing, "crop").select(
        "period", F.col("ano_ref").alias("ano_referencia"),
        F.col("mes_ref").alias("mes_referencia"), "estado", "cultura", "producao_mil_t")


SILVER = {"trade": trade_silver, "fx": fx_silver, "port": port_silver, "crop": crop_silver}


def silver(landing: Landing, source: str) -> DataFrame:
    return SILVER[source](landing)
