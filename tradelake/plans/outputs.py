"""Named output tables, each built from the landed tables under one root folder.

Every function takes ``(spark, root)``: `root` is the folder holding the landed
tables (`trade_items`, `fx_quotes`, `port_grid`, `crop_cells`,
`listing_pages`, `landed_files`, `commodity_crop_map`). Each returns a lazy
DataFrame with the table's published columns; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import (
    calendar, contracts, documents, gold, measures, outliers, port, quality, reports, silver, validation,
)
from tradelake.plans import pipeline
from tradelake.session import run_folder, stored
from tradelake.sources import landing as landing_ops
from tradelake.sources import listings
from tradelake.sources.lake import Lake
from tradelake.sources.tables import Landing


def _landing(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)


# ---------------------------------------------------------------- port report grids

def report_page_filter(spark, root) -> DataFrame:
    """Port report pages showing the month's general movement (no year-to-date pages)."""
    return port.report_page_filter(_landing(spark, root).port_grid)


def report_table_locate(spark, root) -> DataFrame:
    """Per port report, the month table and its import and export columns."""
    return port.report_table_locate(_landing(spark, root).port_grid)


def report_detail_rows(spark, root) -> DataFrame:
    """Commodity detail rows of each located port table."""
    grid = _landing(spark, root).port_grid
    return port.report_detail_rows(grid, port.report_table_locate(grid)).select(
        "file_name", "row_idx", "mercadoria", "import_raw", "export_raw")


def report_control_total(spark, root) -> DataFrame:
    """Declared grand total (import + export tonnes) of each located port report."""
    grid = _landing(spark, root).port_grid
    return port.report_control_total(grid, port.report_table_locate(grid))


def _candidates(grid: DataFrame) -> DataFrame:
    return port.direction_unpivot(port.report_detail_rows(grid, port.report_table_locate(grid)))


def direction_unpivot(spark, root) -> DataFrame:
    """Import and export candidate rows of every port detail row."""
    return _candidates(_landing(spark, root).port_grid).select(
        "file_name", "row_idx", "mercadoria", "tipo_operacao", "volume_raw")


def port_contract(spark, root) -> DataFrame:
    """Port candidates validated: typed volume and the ordered failing fields."""
    return contracts.port_contract(_candidates(_landing(spark, root).port_grid)).select(
        "file_name", "row_idx", "tipo_operacao", "mercadoria", "volume_toneladas", "errors")


# ---------------------------------------------------------------- quotes, trade, crop

def fx_payload_flatten(spark, root) -> DataFrame:
    """Quote elements with their raw literals; effective empty documents flagged."""
    lan = _landing(spark, root)
    return documents.fx_payload_flatten(lan.fx_quotes, lan.landed_files)


def fx_contract(spark, root) -> DataFrame:
    """Quote elements validated: quote date, both rates and failing fields."""
    return contracts.fx_contract(_landing(spark, root).fx_quotes).select(
        "file_name", "item_idx", "data_cotacao", F.col("buy").alias("cotacao_compra"),
        F.col("sell").alias("cotacao_venda"), "errors")


def trade_payload_flatten(spark, root) -> DataFrame:
    """Object elements of every trade document in list order, with their flow."""
    return documents.trade_payload_flatten(_landing(spark, root).trade_items)


def trade_contract(spark, root) -> DataFrame:
    """Trade elements validated against the trade contract."""
    return contracts.trade_contract(_landing(spark, root).trade_items).select(
        "file_name", "flow", "item_idx", "fluxo", "pais", "valor_fob_usd", "peso_kg", "errors")


def locale_number_normalize(spark, root) -> DataFrame:
    """Trade measure literals normalised to numbers, with an ok flag."""
    return contracts.locale_number_normalize(_landing(spark, root).trade_items)


def sheet_resolve(spark, root) -> DataFrame:
    """The sheet holding each of the five crops in every workbook."""
    return documents.sheet_resolve(_landing(spark, root).crop_cells).select(
        "file_name", "cultura", "sheet", "sheet_idx")


def _state_rows(spark, root) -> DataFrame:
    return validation.crop_state_rows(_landing(spark, root), effective=False)


def state_rows(spark, root) -> DataFrame:
    """State records of every resolved crop sheet, with the raw production cell."""
    return _state_rows(spark, root).select(
        "file_name", "cultura", "row_idx", "estado", "production_text", "production_number")


def crop_contract(spark, root) -> DataFrame:
    """State production records validated against the crop contract."""
    return contracts.crop_contract(_state_rows(spark, root)).select(
        "file_name", "cultura", "row_idx", "estado", "producao_mil_t", "errors")


# ---------------------------------------------------------------- landing listing

def latest_file_per_period(spark, root) -> DataFrame:
    """The effective landed file of every source and month."""
    return landing_ops.latest_file_per_period(_landing(spark, root).landed_files).select(
        "source", "period", "path", "modification_time")


def bronze_landing_listing(spark, root) -> DataFrame:
    """Every landed file with its period, supersession flag and landing lag."""
    return landing_ops.landing_listing(_landing(spark, root).landed_files)


def target_period(spark, root) -> DataFrame:
    """Reporting month of each landed file's modification date."""
    return calendar.target_period(_landing(spark, root).landed_files)


def common_history_start(spark, root) -> DataFrame:
    """First month every source can supply, never before the floor."""
    return calendar.common_history_start(_landing(spark, root).landed_files)


def month_calendar(spark, root) -> DataFrame:
    """Month calendar from the common history start to the last landed month."""
    return calendar.month_calendar(_landing(spark, root).landed_files)


def bulletin_links(spark, root) -> DataFrame:
    """Each month's port report link found in the listing pages."""
    return listings.bulletin_links(_landing(spark, root).listing_pages)


def workbook_links(spark, root) -> DataFrame:
    """Each month's first crop workbook link found in the listing pages."""
    return listings.workbook_links(_landing(spark, root).listing_pages)


def crosswalk_load(spark, root) -> DataFrame:
    """The commodity-to-crop crosswalk as landed."""
    return gold.crosswalk_load(spark, f"{root.rstrip('/')}/commodity_crop_map.parquet")


# ---------------------------------------------------------------- quality and silver

def reject_rate_gate(spark, root) -> DataFrame:
    """Reject-rate decision per source and month."""
    return quality.reject_rate_gate(_landing(spark, root))


def coverage_gate(spark, root) -> DataFrame:
    """Declared versus validated tonnes per effective port report."""
    return quality.coverage_gate(_landing(spark, root))


def quality_scorecard(spark, root) -> DataFrame:
    """Reject rate, coverage gap and publish outcome per source and month."""
    return quality.quality_scorecard(_landing(spark, root))


def quarantine_records(spark, root) -> DataFrame:
    """The quarantine table after one row per rejected row was appended to it."""
    lake = Lake(spark, run_folder(spark, "lake"))
    lake.append_quarantine(quality.quarantine_records(_landing(spark, root)))
    return lake.read_quarantine().drop("batch_id")


def quarantine_error_summary(spark, root) -> DataFrame:
    """Quarantined rows counted per source, month, field and category."""
    return quality.quarantine_error_summary(quality.quarantine_records(_landing(spark, root)))


def missing_code_drift(spark, root) -> DataFrame:
    """Valid trade elements lacking both primary product-code keys, per month."""
    return quality.missing_code_drift(_landing(spark, root))


def _published(spark, root, source: str) -> DataFrame:
    """Publish one source to a new lake: quarantine, then silver by month; the silver."""
    lake = Lake(spark, run_folder(spark, "lake"))
    pipeline.publish_source(_landing(spark, root), lake, source)
    return lake.read_months(f"silver/{source}").drop("period")


def _written(spark, root, fact: str) -> DataFrame:
    """Build one gold fact into a new lake by month; the fact as written."""
    lake = Lake(spark, run_folder(spark, "lake"))
    return pipeline.build_fact(_landing(spark, root), lake, fact).drop("period")


def trade_silver_clean(spark, root) -> DataFrame:
    """Silver trade rows of published months."""
    return _published(spark, root, "trade")


def fx_silver_clean(spark, root) -> DataFrame:
    """Silver daily rates of published months."""
    return _published(spark, root, "fx")


def port_silver_clean(spark, root) -> DataFrame:
    """Silver port tonnes by commodity and direction of published months."""
    return _published(spark, root, "port")


def crop_silver_clean(spark, root) -> DataFrame:
    """Silver state production of the five crops of published months."""
    return _published(spark, root, "crop")


def schema_harmonize(spark, root) -> DataFrame:
    """Silver trade rows with one product-code column, ready for gold."""
    return documents.schema_harmonize(silver.trade_silver(_landing(spark, root)))


def source_readiness(spark, root) -> DataFrame:
    """Per calendar month: published sources, gold readiness and crop status."""
    return gold.source_readiness(_landing(spark, root))


# ---------------------------------------------------------------- gold

def fx_monthly_mean(spark, root) -> DataFrame:
    """Mean buy and sell rate per month over the published quotes."""
    return gold.fx_monthly_mean(_landing(spark, root))


def fact_port_fx(spark, root) -> DataFrame:
    """Gold port fact: tonnes with the month's mean rates."""
    return _written(spark, root, "fato_movimentacao_cambio")


def fact_trade_fx(spark, root) -> DataFrame:
    """Gold trade fact: values converted to BRL."""
    return _written(spark, root, "fato_balanca_mdic")


def crosswalk_map(spark, root) -> DataFrame:
    """Port silver rows with the crop of their commodity."""
    return gold.crosswalk_map(_landing(spark, root)).drop("period")


def unmapped_commodities(spark, root) -> DataFrame:
    """Per month with crop data, farm commodities without a crop mapping."""
    return gold.unmapped_commodities(_landing(spark, root))


def production_share(spark, root) -> DataFrame:
    """National production per crop and month and each state's share."""
    return gold.production_share(_landing(spark, root)).select(
        "period", "cultura", "estado", "producao_mil_t", "producao_total_br", "share_estado")


def fact_crop_origin(spark, root) -> DataFrame:
    """Gold crop-origin fact: port exports allocated to producing states."""
    return _written(spark, root, "fato_origem_agricola")


def calendar_attach(spark, root) -> DataFrame:
    """Trade fact rows with month number and first-of-month date."""
    return gold.calendar_attach(gold.fact_trade_fx(_landing(spark, root))).select(
        "ano", "mes", "fluxo", "valor_fob_usd", "mes_numero", "data")


def crosswalk_orphans(spark, root) -> DataFrame:
    """Crosswalk crops missing from a month's crop silver."""
    return gold.crosswalk_orphans(_landing(spark, root))


# ---------------------------------------------------------------- reports

def _fact_trade(spark, root) -> DataFrame:
    return gold.fact_trade_fx(_landing(spark, root))


def _fact_port(spark, root) -> DataFrame:
    return gold.fact_port_fx(_landing(spark, root))


def _exports(spark, root) -> DataFrame:
    return reports.crop_origin_exports(gold.fact_crop_origin(_landing(spark, root)))


def trade_monthly_summary(spark, root) -> DataFrame:
    """Monthly USD and BRL totals and the applied rate, by flow."""
    return reports.trade_monthly_summary(_fact_trade(spark, root))


def trade_by_chapter(spark, root) -> DataFrame:
    """Monthly USD and kg by flow and product chapter."""
    return reports.trade_by_chapter(_fact_trade(spark, root))


def _trade_sums(spark, root) -> DataFrame:
    """The trade fact's sums, stored: what reads them more than once reads the fact once."""
    return stored(measures.trade_sums(_fact_trade(spark, root)), "trade-sums")


def _port_sums(spark, root) -> DataFrame:
    return stored(measures.port_sums(_fact_port(spark, root)), "port-sums")


def trade_balance(spark, root) -> DataFrame:
    """Exports, imports and balance in USD and BRL per month."""
    return reports.trade_balance(_fact_trade(spark, root))


def balance_mom(spark, root) -> DataFrame:
    """Month-on-month change of the USD balance."""
    return reports.balance_mom(reports.trade_balance(_trade_sums(spark, root)))


def balance_yoy(spark, root) -> DataFrame:
    """Year-on-year change of the USD balance."""
    return reports.balance_yoy(reports.trade_balance(_trade_sums(spark, root)))


def monthly_dashboard_overview(spark, root) -> DataFrame:
    """Monthly overview: flows, balance, mean rate and balance changes."""
    return reports.monthly_dashboard_overview(_trade_sums(spark, root))


def trade_measures_by_grain(spark, root) -> DataFrame:
    """Trade measures by all time, year or month and by partner, chapter, both or neither."""
    return measures.trade_measures_by_grain(_trade_sums(spark, root))


def port_measures_by_grain(spark, root) -> DataFrame:
    """Port tonnes by all time, year or month, for the whole port or by commodity."""
    return measures.port_measures_by_grain(_port_sums(spark, root))


def trade_season_fx_drivers(spark, root) -> DataFrame:
    """How far season and exchange rate explain each product chapter's monthly value."""
    return measures.season_and_rate_shares(_trade_sums(spark, root))


def unit_value_outliers(spark, root) -> DataFrame:
    """Customs rows whose price per kilogram is far from usual for their chapter."""
    return outliers.unit_value_outliers(_fact_trade(spark, root))


def port_customs_reconciliation(spark, root) -> DataFrame:
    """Port tonnes and customs values per month and flow, and whether both moved the same way."""
    landing = _landing(spark, root)
    return measures.port_customs_reconciliation(stored(measures.port_sums(gold.fact_port_fx(landing)), "port-sums"),
                                                stored(measures.trade_sums(gold.fact_trade_fx(landing)), "trade-sums"))


def fx_period_mean(spark, root) -> DataFrame:
    """Mean applied rate per year with equal month weights."""
    return reports.fx_period_mean(reports.trade_monthly_summary(_fact_trade(spark, root)))


def country_rank(spark, root) -> DataFrame:
    """Dense rank of partner countries by USD value per month and flow."""
    return reports.country_rank(_fact_trade(spark, root))


def country_share(spark, root) -> DataFrame:
    """Each partner country's share of its month and flow's USD value."""
    return reports.country_share(reports.country_rank(_fact_trade(spark, root)))


def top_countries(spark, root, n: int = 10) -> DataFrame:
    """Top partner countries per month and flow, boundary ties kept."""
    return reports.top_countries(reports.country_rank(_fact_trade(spark, root)), n)


def port_volume_by_direction(spark, root) -> DataFrame:
    """Total, export and import tonnes per month and commodity."""
    return reports.port_volume_by_direction(_fact_port(spark, root))


def commodity_export_totals(spark, root) -> DataFrame:
    """Export tonnes and highest applied rate of soy commodities."""
    return reports.commodity_export_totals(_fact_port(spark, root))


def volume_mom(spark, root) -> DataFrame:
    """Previous-month tonnes and relative change per commodity."""
    return reports.volume_mom(_fact_port(spark, root))


def volume_mover_rank(spark, root) -> DataFrame:
    """Dense rank of commodities by absolute month-on-month change."""
    return reports.volume_mover_rank(reports.volume_mom(_fact_port(spark, root)))


def top_movers(spark, root, n: int = 10) -> DataFrame:
    """Commodities with the largest absolute monthly change, ties kept."""
    return reports.top_movers(
        reports.volume_mover_rank(reports.volume_mom(_fact_port(spark, root))), n)


def crop_origin_exports(spark, root) -> DataFrame:
    """Estimated export tonnes per month, state and commodity."""
    return _exports(spark, root)


def state_share(spark, root) -> DataFrame:
    """Each state's share of a month's commodity export estimate."""
    return reports.state_share(_exports(spark, root))


def top_states(spark, root, n: int = 10) -> DataFrame:
    """Top states by estimated export tonnes per month and commodity."""
    return reports.top_states(_exports(spark, root), n)


def origin_ranking(spark, root) -> DataFrame:
    """Crop-origin rows largest estimate first."""
    return reports.origin_ranking(gold.fact_crop_origin(_landing(spark, root)))


def report_labels(spark, root) -> DataFrame:
    """Period captions and state tile labels for the origin page."""
    return reports.report_labels(reports.state_share(_exports(spark, root)))
