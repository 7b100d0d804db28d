"""Port report grids: from extracted table rows to direction candidates.

A monthly port report arrives as rows of extracted tables (file, page, table,
row, cells). The month table sits on the page titled with the port's general
movement (not the year-to-date page); its header row has two `TOTAL` cells
marking the import and export columns, and a `TOTAL GERAL` row declares the
grand total used by the coverage gate. All steps work on any number of reports
at once: per-row expressions, then small aggregations per table and per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake import domain
from tradelake.functions.numbers import locale_decimal
from tradelake.functions.text import collapse, is_all_caps, strip_ws, unify_dashes


def _norm(c: Column) -> Column:
    return F.upper(collapse(c))


def month_page_rows(grid: DataFrame, title: str = domain.PORT_PAGE_TITLE,
                    ytd_marker: str = domain.PORT_YTD_MARKER) -> DataFrame:
    """All rows of the pages that show the month's general movement.

    Any row of a page may carry its text; the others belong to the page all the same.
    """
    pages = report_page_filter(grid, title, ytd_marker)
    # One row per report page.
    return grid.join(F.broadcast(pages), ["file_name", "page"], "left_semi")


def report_page_filter(grid: DataFrame, title: str = domain.PORT_PAGE_TITLE,
                       ytd_marker: str = domain.PORT_YTD_MARKER) -> DataFrame:
    """(file_name, page) of every page of the month's general movement (not year-to-date)."""
    text = unify_dashes(_norm(F.col("page_text")))
    kept = grid.where(text.contains(title) & ~text.contains(ytd_marker))
    return kept.select("file_name", "page").distinct()


def report_table_locate(grid: DataFrame, header: str = domain.PORT_HEADER_CELL,
                        footer: str = domain.PORT_TOTAL_LABEL) -> DataFrame:
    """Per file, the month table and its import and export column indexes.

    A table qualifies when a row has two or more header cells and a row has the
    footer label in cell 0 or 1. The first qualifying table by (page, table_idx)
    wins; in its first header row, the first header cell is import and the
    second export.
    """
    rows = month_page_rows(grid)
    indexed = F.transform("cells", lambda c, i: F.struct(_norm(c).alias("c"), i.alias("i")))
    hits = F.filter(indexed, lambda x: x["c"] == F.lit(header))
    per_row = rows.select(
        "file_name", "page", "table_idx", "row_idx",
        F.size(hits).alias("n_hdr"),
        F.get(hits, 0)["i"].alias("imp"),
        F.get(hits, 1)["i"].alias("exp"),
        ((_norm(F.get("cells", 0)) == footer) | (_norm(F.get("cells", 1)) == footer))
        .alias("is_footer"),
    )
    tables = (per_row.groupBy("file_name", "page", "table_idx")
              .agg(F.min(F.when(F.col("n_hdr") >= 2, F.struct("row_idx", "imp", "exp")))
                   .alias("hdr"),
                   F.bool_or(F.coalesce("is_footer", F.lit(False))).alias("has_footer"))
              .where(F.col("hdr").isNotNull() & F.col("has_footer")))
    first = (tables.groupBy("file_name")
             .agg(F.min(F.struct("page", "table_idx", "hdr.imp", "hdr.exp")).alias("t")))
    return first.select(
        "file_name", F.col("t.page").alias("page"), F.col("t.table_idx").alias("table_idx"),
        F.col("t.imp").cast("int").alias("import_col"),
        F.col("t.exp").cast("int").alias("export_col"))


def located_rows(grid: DataFrame, located: DataFrame) -> DataFrame:
    """Rows of each file's located table, with its direction column indexes.

    `located` has one row per report file, so it is broadcast.
    """
    return grid.join(F.broadcast(located), ["file_name", "page", "table_idx"], "inner")


def report_detail_rows(grid: DataFrame, located: DataFrame,
                       skip_labels: list[str] = domain.PORT_SKIP_LABELS,
                       footer: str = domain.PORT_TOTAL_LABEL) -> DataFrame:
    """Commodity detail rows of each located table.

    Keeps rows long enough for both direction columns whose label (cell 1 when
    non-empty, else cell 0, collapsed) is not blank, not all capitals (group
    headers), not a subtotal label and not the footer. Extra columns `page` and
    `cells` are kept for lineage.
    """
    rows = located_rows(grid, located)
    c1 = F.get("cells", 1)
    label = collapse(F.when(c1.isNotNull() & (c1 != ""), c1).otherwise(F.get("cells", 0)))
    up = F.upper(label)
    keep = (
        (F.size("cells") > F.greatest("import_col", "export_col"))
        & label.isNotNull() & (label != "")
        & ~is_all_caps(label)
        & ~up.isin(*skip_labels)
        & (up != footer)
    )
    return rows.where(keep).select(
        "file_name", "row_idx", label.alias("mercadoria"),
        F.get("cells", F.col("import_col")).alias("import_raw"),
        F.get("cells", F.col("export_col")).alias("export_raw"),
        "page", "cells",
    )


def _total_cell(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(0.0)).otherwise(locale_decimal(c))


def report_control_total(grid: DataFrame, located: DataFrame,
                         footer: str = domain.PORT_TOTAL_LABEL) -> DataFrame:
    """Declared grand total (import + export) of each located report.

    Candidates are footer rows (cell 0 or 1, trimmed and upper-cased). Empty
    cells are 0; a candidate counts only when both cells parse; the last one by
    row_idx wins; a report without one declares 0.
    """
    rows = located_rows(grid, located)
    is_footer = ((F.upper(strip_ws(F.get("cells", 0))) == footer)
                 | (F.upper(strip_ws(F.get("cells", 1))) == footer))
    total = (_total_cell(F.get("cells", F.col("import_col")))
             + _total_cell(F.get("cells", F.col("export_col"))))
    parsed = (rows.where(F.coalesce(is_footer, F.lit(False)))
              .select("file_name", "row_idx", total.alias("total"))
              .where(F.col("total").isNotNull())
              .groupBy("file_name")
              .agg(F.max_by("total", "row_idx").alias("declared_total")))
    return (located.select("file_name").join(parsed, "file_name", "left")
            .select("file_name", F.coalesce("declared_total", F.lit(0.0)).alias("declared_total")))


def direction_unpivot(detail: DataFrame) -> DataFrame:
    """One import and one export candidate per detail row.

    A null or empty cell becomes the text '0'. A cell that trims to '-', to
    'None' or to nothing (while not being empty) emits no candidate at all.
    """
    pairs = F.explode(F.array(
        F.struct(F.lit(domain.IMPORT).alias("tipo_operacao"), F.col("import_raw").alias("raw")),
        F.struct(F.lit(domain.EXPORT).alias("tipo_operacao"), F.col("export_raw").alias("raw")),
    ))
    exploded = detail.select("*", pairs.alias("d")).select(
        *[c for c in detail.columns if c not in ("import_raw", "export_raw")],
        "d.tipo_operacao", "d.raw")
    raw = F.col("raw")
    trimmed = strip_ws(raw)
    skip = raw.isNotNull() & (trimmed.isin("-", "None") | ((trimmed == "") & (raw != "")))
    return (exploded.where(~skip)
            .withColumn("volume_raw", F.when(raw.isNull() | (raw == ""), F.lit("0"))
                        .otherwise(raw))
            .drop("raw"))
