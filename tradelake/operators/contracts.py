"""Row contracts of the four sources.

Each contract adds typed columns and an ordered `errors` array naming the
fields that failed, empty when the row is valid. Valid rows and rejected rows
are two filters of the same result, so every attempted row is accounted for.
Contracts are plain column expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake import domain
from tradelake.functions.numbers import (
    CROP_ZERO_TEXT, PORT_ZERO_TEXT, TRADE_ZERO_TEXT, cell_measure, is_finite, json_measure,
    json_number, json_text, locale_decimal,
)
from tradelake.functions.text import strip_ws

# Year and month words named in a file name, read loosely so that a malformed
# month word is reported as a failing field rather than silently ignored.
_LOOSE_PERIOD = r"_([0-9]{4})_([^_.]+)"


def errors_of(*checks: tuple[str, Column]) -> Column:
    """Ordered names of the failing checks; each check is (field, failed)."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(failed, F.lit(False)), F.lit(name)) for name, failed in checks]))


def port_contract(candidates: DataFrame) -> DataFrame:
    """Validate port direction candidates (year, month and volume).

    `ano` must be an integer year and `mes` one of the twelve abbreviations
    (trimmed, lower-cased), both taken from the file name; `volume_raw` is
    trimmed, '-' or '' is 0, other text is read with locale separators.
    """
    year = F.nullif(F.regexp_extract("file_name", _LOOSE_PERIOD, 1), F.lit(""))
    mes = F.nullif(F.regexp_extract("file_name", _LOOSE_PERIOD, 2), F.lit(""))
    ano = year.try_cast("int")
    mes_clean = F.lower(strip_ws(mes))
    volume = cell_measure(F.col("volume_raw"), PORT_ZERO_TEXT)
    return candidates.select(
        "*",
        ano.alias("ano"), mes_clean.alias("mes"), year.alias("ano_text"), mes.alias("mes_raw"),
        volume.alias("volume_toneladas"),
        errors_of(("ano", ano.isNull()),
                  ("mes", ~F.coalesce(mes_clean.isin(*domain.MONTHS), F.lit(False))),
                  ("volume_toneladas", volume.isNull())).alias("errors"),
    )


def fx_contract(quotes: DataFrame) -> DataFrame:
    """Validate quote elements: a yyyy-MM-dd date and two JSON-number rates.

    The quote time is cut at its first space. Rates are not locale-parsed and
    have no default: quoted text such as "4.01", null or an absent key fails.
    A failing field is null.
    """
    cut = F.substring_index("data_hora_cotacao", " ", 1)
    day = F.when(cut.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date(cut, "yyyy-MM-dd"))
    buy = json_number(F.col("cotacao_compra"))
    sell = json_number(F.col("cotacao_venda"))
    return quotes.select(
        "*",
        day.alias("data_cotacao"), buy.alias("buy"), sell.alias("sell"),
        errors_of(("data_cotacao", day.isNull()),
                  ("cotacao_compra", buy.isNull()),
                  ("cotacao_venda", sell.isNull())).alias("errors"),
    )


def trade_contract(items: DataFrame, zero_text: list[str] = TRADE_ZERO_TEXT) -> DataFrame:
    """Validate trade elements (object elements only; others are not attempted).

    Flow lower-cased must be export or import; country is required; both metric
    keys must exist. A metric number keeps its value, JSON null and blank,
    '-' or 'None' text are 0, other text is read with locale separators.
    Older-layout elements (`pais`, `vl_fob`) lack the current keys and fail.
    """
    # Parse each literal's string text once, then derive values, then errors:
    # separate projections keep the JSON parsing out of every branch.
    texts = items.where(F.col("is_object")).withColumnRenamed("pais", "pais_legacy").select(
        "*", json_text(F.col("metric_fob")).alias("_fob_text"),
        json_text(F.col("metric_kg")).alias("_kg_text"))
    fob = json_measure(F.col("metric_fob"), zero_text, F.col("_fob_text"))
    kg = json_measure(F.col("metric_kg"), zero_text, F.col("_kg_text"))
    values = texts.select("*", F.lower("flow").alias("fluxo"), F.col("country").alias("pais"),
                          fob["value"].alias("valor_fob_usd"), kg["value"].alias("peso_kg"))
    return values.select(
        "*",
        errors_of(("fluxo", ~F.coalesce(F.col("fluxo").isin("export", "import"), F.lit(False))),
                  ("pais", F.col("pais").isNull()),
                  ("valor_fob_usd", F.col("valor_fob_usd").isNull()),
                  ("peso_kg", F.col("peso_kg").isNull())).alias("errors"),
    ).drop("_fob_text", "_kg_text")


def crop_contract(state_rows: DataFrame, zero_text: list[str] = CROP_ZERO_TEXT) -> DataFrame:
    """Validate state production records.

    A finite number keeps its value; otherwise the text is trimmed, blank and
    '-', 'nan', 'NaN' are 0, other text is read with locale separators.
    """
    num = F.col("production_number")
    text = F.col("production_text")
    value = (F.when(is_finite(num), num)
             .when(text.isNull() | strip_ws(text).isin(zero_text), F.lit(0.0))
             .otherwise(locale_decimal(text)))
    return state_rows.select(
        "*", value.alias("producao_mil_t"),
        errors_of(("producao_mil_t", value.isNull())).alias("errors"))


def locale_number_normalize(items: DataFrame, zero_text: list[str] = TRADE_ZERO_TEXT
                            ) -> DataFrame:
    """One row per object element and measure ('fob', 'kg') with its parsed value."""
    pairs = F.explode(F.array(
        F.struct(F.lit("fob").alias("measure"), F.col("metric_fob").alias("raw")),
        F.struct(F.lit("kg").alias("measure"), F.col("metric_kg").alias("raw")),
    ))
    rows = items.where(F.col("is_object")).select("file_name", "flow", "item_idx",
                                                  pairs.alias("m"))
    parsed = json_measure(F.col("m.raw"), zero_text)
    return rows.select("file_name", "flow", "item_idx", F.col("m.measure").alias("measure"),
                       F.col("m.raw").alias("raw"), parsed["value"].alias("value"),
                       parsed["ok"].alias("ok"))
