"""Flattening of quote documents, trade documents and crop workbooks.

Landed documents arrive already exploded one element (or one cell) per row,
with the element's position in its list. These operators restore the
document-level rules: list order, skipped non-object elements, the effective
empty document, sheet choice per crop and the state records of a sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import domain
from tradelake.functions.periods import month_number, period_from_name, period_parts
from tradelake.functions.text import strip_ws
from tradelake.operators.ordinal import blocked_dense_rank
from tradelake.sources.landing import effective_files


# ---------------------------------------------------------------- quotes

def fx_payload_flatten(quotes: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per quote element, plus one `empty` row per effective empty document.

    An effective quote document whose value list is empty has no element rows;
    it still gets a row (empty = true, null fields) so that its month fails.
    """
    elements = quotes.select(
        "file_name", "item_idx", F.lit(False).alias("empty"),
        "data_hora_cotacao", "cotacao_compra", "cotacao_venda")
    present = quotes.select("file_name").distinct()
    empty_docs = (effective_files(landed, "fx").select("file_name")
                  .join(present, "file_name", "left_anti")
                  .select("file_name", F.lit(None).cast("int").alias("item_idx"),
                          F.lit(True).alias("empty"),
                          *[F.lit(None).cast("string").alias(c) for c in
                            ("data_hora_cotacao", "cotacao_compra", "cotacao_venda")]))
    return elements.unionByName(empty_docs)


# ---------------------------------------------------------------- trade

def flow_group(flow) -> F.Column:
    """List order of a trade document: the export list, the import list, then others."""
    return (F.when(flow == "export", F.lit(0)).when(flow == "import", F.lit(1))
            .otherwise(F.lit(2)))


def with_attempt_no(items: DataFrame) -> DataFrame:
    """Add `attempt_no`: 1-based position of each object element in its document.

    Elements are ordered by flow list (export, import, then other keys by key
    text) and position in the list; copies of one element share a position.
    Computed in bounded blocks of positions, never one document per task.
    """
    keyed = items.withColumn("_grp", flow_group(F.col("flow")))
    ranked = blocked_dense_rank(keyed, ["file_name"], ["_grp", "flow"], "item_idx", "attempt_no")
    return ranked.drop("_grp")


def trade_payload_flatten(items: DataFrame) -> DataFrame:
    """Object elements of each trade document in list order, tagged with their flow."""
    objects = items.where(F.col("is_object"))
    return with_attempt_no(objects).select(
        "file_name", "attempt_no", F.col("flow").alias("fluxo"),
        "country", "metric_fob", "metric_kg")


# The columns of harmonised trade rows: name, type (None: as it is), and the names under
# which the layouts of the documents carry it; the first that has a value counts.
TRADE_COLUMNS = (
    ("ano", None, ("ano",)), ("mes", None, ("mes",)), ("fluxo", None, ("fluxo",)),
    ("pais", None, ("pais",)), ("valor_fob_usd", "double", ("valor_fob_usd", "vl_fob")),
    ("peso_kg", None, ("peso_kg",)), ("ncm", "string", ("concm", "co_ncm", "ncm")),
)


def schema_harmonize(trade_silver: DataFrame, keep: tuple = ()) -> DataFrame:
    """Trade rows of any layout in the one layout that gold reads (names in any case)."""
    there = {c.lower(): F.col(f"`{c}`") for c in trade_silver.columns}
    out = [there[c].alias(c) for c in keep]
    for name, kind, accepted in TRADE_COLUMNS:
        value = F.coalesce(*[there[c] for c in accepted if c in there], F.lit(None))
        out.append((value.cast(kind) if kind else value).alias(name))
    return trade_silver.select(*out)


# ---------------------------------------------------------------- crop

def _quoted(text: str) -> str:
    return r"\Q" + text + r"\E"


def sheet_resolve(cells: DataFrame, aliases: list = domain.CROP_SHEET_ALIASES) -> DataFrame:
    """For each workbook and crop, the sheet holding the crop.

    The first alias present (exact, case-sensitive, in priority order) wins;
    failing that, the first sheet (workbook order) named `<crop> dddd`, case
    ignored. Aliases may name the crop year `{safra}` (year - 1 for January to
    June, else the year) or the bulletin year `{ano}`.
    """
    year, mes = period_parts(F.col("file_name"))
    ano = year.cast("int")
    safra = F.when(month_number(mes) <= 6, ano - 1).otherwise(ano)
    sheet = F.col("sheet")
    matches = []
    for order, (crop, names) in enumerate(aliases):
        for prio, name in enumerate(names):
            if "{" in name:
                head = name.split("{")[0]
                alias = F.concat(F.lit(head), (safra if "{safra}" in name else ano).cast("string"))
            else:
                alias = F.lit(name)
            matches.append(F.when(sheet == alias, F.struct(
                F.lit(0).alias("kind"), F.lit(prio).alias("prio"), F.lit(crop).alias("cultura"),
                F.lit(order).alias("crop_order"))))
        pattern = r"(?iU)^" + _quoted(crop) + r"\s+\d{4}$"
        matches.append(F.when(sheet.rlike(pattern), F.struct(
            F.lit(1).alias("kind"), F.lit(0).alias("prio"), F.lit(crop).alias("cultura"),
            F.lit(order).alias("crop_order"))))
    sheets = cells.select("file_name", "sheet_idx", "sheet").distinct()
    hits = sheets.select("file_name", "sheet_idx", "sheet",
                         F.explode(F.array_compact(F.array(*matches))).alias("m"))
    best = (hits.groupBy("file_name", "m.cultura", "m.crop_order")
            .agg(F.min(F.struct("m.kind", "m.prio", "sheet_idx", "sheet")).alias("b")))
    return best.select("file_name", "cultura", "crop_order",
                       F.col("b.sheet").alias("sheet"), F.col("b.sheet_idx").alias("sheet_idx"))


def state_rows(cells: DataFrame, resolved: DataFrame, states: list[str] = domain.STATES,
               state_header: str = domain.CROP_STATE_HEADER,
               production_header: str = domain.CROP_PRODUCTION_HEADER) -> DataFrame:
    """State records of each resolved sheet with their raw production cell.

    A record is a row of the sheet; its state is the state-column cell (text,
    or number as text) trimmed and upper-cased. Records that are not one of the
    states (regions, the national total, titles) drop out uncounted.
    """
    # At most one row per workbook and crop: a bounded broadcast.
    chosen = F.broadcast(resolved.select("file_name", "sheet_idx", "cultura", "crop_order"))
    recs = cells.join(chosen, ["file_name", "sheet_idx"], "inner")
    is_state = F.col("header") == state_header
    is_prod = F.col("header") == production_header
    grouped = recs.groupBy("file_name", "cultura", "crop_order", "row_idx").agg(
        F.max(F.when(is_state, F.coalesce(F.col("text"), F.col("number").cast("string"))))
        .alias("state_raw"),
        F.max(F.when(is_prod, F.col("text"))).alias("production_text"),
        F.max(F.when(is_prod, F.col("number"))).alias("production_number"),
    )
    estado = F.upper(strip_ws(F.col("state_raw")))
    return (grouped.where(estado.isin(*states))
            .select("file_name", "cultura", "crop_order", "row_idx", estado.alias("estado"),
                    "state_raw", "production_text", "production_number"))


def workbook_period(file_name) -> F.Column:
    return period_from_name(file_name)
