"""Reference SQL (DuckDB dialect) stating what the named outputs return.

Each constant is a complete query over the landed tables registered as views
under their own names. They restate the rules independently of the Spark code
and serve as its test: the outputs of `tradelake.plans.outputs` must equal
them. Shared pieces are written once as CTE text and joined into each query.
"""

from __future__ import annotations

MONTH_LIST = "['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez']"
MONTH_ALT = "jan|fev|mar|abr|mai|jun|jul|ago|set|out|nov|dez"
STATE_LIST = ("['AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB',"
              "'PE','PI','PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO']")
WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _collapse(x: str) -> str:
    return f"trim(regexp_replace({x}, '{WS}+', ' ', 'g'))"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _locale(x: str) -> str:
    """Locale text to double: drop '.', ',' to '.', must be sign/digits/fraction."""
    t = f"replace(replace({_strip(x)}, '.', ''), ',', '.')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _json_string(x: str) -> str:
    return f"(CASE WHEN starts_with({x}, '\"') THEN json_extract_string({x}, '$') END)"


def _json_number(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({x} AS DOUBLE) END)")


def _trade_measure(x: str) -> str:
    s = _json_string(x)
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} = 'null' THEN 0.0 "
            f"WHEN {_json_number(x)} IS NOT NULL THEN {_json_number(x)} "
            f"WHEN {s} IS NOT NULL THEN (CASE WHEN {_strip(s)} IN ('-', '', 'None') THEN 0.0 "
            f"ELSE {_locale(s)} END) END)")


def _period_of(name: str) -> str:
    return (f"make_date(CAST(regexp_extract({name}, '_([0-9]{{4}})_({MONTH_ALT})([._])', 1) AS INT), "
            f"list_position({MONTH_LIST}, regexp_extract({name}, '_([0-9]{{4}})_({MONTH_ALT})([._])', 2)), 1)")


# ---------------------------------------------------------------- landing listing

DATED = f"""
landed AS (
  SELECT path, source, modification_time, regexp_extract(path, '[^/]+$') AS fname
  FROM landed_files
),
dated AS (
  SELECT path, source, modification_time, fname,
    CASE WHEN regexp_full_match(fname,
      (CASE source WHEN 'trade' THEN 'mdic_comex' WHEN 'fx' THEN 'bacen_ptax'
                   WHEN 'port' THEN 'aps_mensario' WHEN 'crop' THEN 'conab_safra' END)
      || '_[0-9]{{4}}_({MONTH_ALT})([._].*)?\\.'
      || (CASE source WHEN 'port' THEN 'pdf' ELSE 'json' END))
    THEN {_period_of("fname")} END AS period
  FROM landed
),
effective AS (
  SELECT source, period, path, modification_time, fname AS file_name FROM dated
  WHERE period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, period
                             ORDER BY modification_time DESC, path DESC) = 1
)"""

LATEST_FILE_PER_PERIOD = f"""WITH {DATED}
SELECT source, period, path, modification_time FROM effective"""

BRONZE_LANDING_LISTING = f"""WITH {DATED}
SELECT d.path, d.source, d.period,
  CASE WHEN d.period IS NOT NULL THEN d.path <> e.path END AS superseded,
  CASE WHEN d.period IS NOT NULL THEN CAST(floor(
    (epoch(d.modification_time) - epoch(CAST(d.period AS TIMESTAMP))) / 86400) AS INT) END
    AS lag_days
FROM dated d LEFT JOIN effective e ON d.source = e.source AND d.period = e.period"""

TARGET_PERIOD = f"""WITH t AS (
  SELECT path, CAST(timezone('UTC', modification_time) AS DATE) AS d FROM landed_files
), m AS (
  SELECT path, date_trunc('month', d) + INTERVAL (CASE WHEN day(d) <= 15 THEN -2 ELSE -1 END) MONTH
    AS tm FROM t
)
SELECT path, CAST(year(tm) AS VARCHAR) AS ano, {MONTH_LIST}[month(tm)] AS mes,
  CAST(month(tm) AS INT) AS mes_num, strftime(tm, '%m-%d-%Y') AS primeiro_dia,
  strftime(last_day(tm), '%m-%d-%Y') AS ultimo_dia
FROM m"""

COMMON_HISTORY_START = f"""WITH {DATED},
firsts AS (SELECT source, min(period) AS first FROM effective GROUP BY source)
SELECT coalesce(greatest(max(first), DATE '2019-01-01'), DATE '2019-01-01') AS start_period
FROM firsts"""

MONTH_CALENDAR = f"""WITH {DATED},
firsts AS (SELECT source, min(period) AS first, max(period) AS last FROM effective GROUP BY source),
b AS (SELECT greatest(max(first), DATE '2019-01-01') AS s, max(last) AS e FROM firsts),
cal AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS DATE) AS Data FROM b
        WHERE s <= e)
SELECT Data, CAST(year(Data) AS INT) AS Ano, CAST(month(Data) AS INT) AS MesNumero,
  {MONTH_LIST}[month(Data)] AS Mes, strftime(Data, '%Y-%m') AS AnoMes
FROM cal"""

# ---------------------------------------------------------------- port report grids

def _port_grid_ctes(grid: str) -> str:
    norm_cell = _collapse("c")
    return f"""
pages AS (
  SELECT *, replace(replace(upper({_collapse("page_text")}), '–', '-'), '—', '-') AS ptxt
  FROM {grid}
),
kept AS (
  SELECT * FROM pages SEMI JOIN (SELECT file_name, page FROM pages
  WHERE ptxt LIKE '%MOVIMENTO GERAL NO PORTO DE SANTOS%' AND ptxt NOT LIKE '%ACUMULADO%')
  USING (file_name, page)
),
hdr_rows AS (
  SELECT file_name, page, table_idx, row_idx,
    list_filter(list_transform(cells, lambda c, i: CASE WHEN upper({norm_cell}) = 'TOTAL'
                THEN i - 1 END), lambda x: x IS NOT NULL) AS pos,
    (upper({_collapse("cells[1]")}) = 'TOTAL GERAL'
     OR upper({_collapse("cells[2]")}) = 'TOTAL GERAL') AS is_footer
  FROM kept
),
tables AS (
  SELECT file_name, page, table_idx,
    arg_min(pos, CASE WHEN len(pos) >= 2 THEN row_idx END) AS hpos,
    bool_or(coalesce(is_footer, false)) AS has_footer,
    count(CASE WHEN len(pos) >= 2 THEN 1 END) AS n_hdr
  FROM hdr_rows GROUP BY ALL
),
located AS (
  SELECT file_name, page, table_idx, CAST(hpos[1] AS INT) AS import_col,
         CAST(hpos[2] AS INT) AS export_col
  FROM tables WHERE n_hdr > 0 AND has_footer
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY page, table_idx) = 1
),
lrows AS (
  SELECT g.*, l.import_col, l.export_col FROM {grid} g
  JOIN located l USING (file_name, page, table_idx)
),
detail AS (
  SELECT file_name, row_idx, page, label AS mercadoria,
    cells[import_col + 1] AS import_raw, cells[export_col + 1] AS export_raw
  FROM (
    SELECT *, {_collapse("CASE WHEN cells[2] IS NOT NULL AND cells[2] <> '' THEN cells[2] ELSE cells[1] END")}
      AS label FROM lrows WHERE len(cells) > greatest(import_col, export_col)
  )
  WHERE label IS NOT NULL AND label <> ''
    AND NOT (upper(label) = label AND lower(label) <> label)
    AND upper(label) NOT IN ('SOMA', 'OUTROS', 'TOTAL GERAL')
),
cands AS (
  SELECT file_name, row_idx, page, mercadoria, d.tipo_operacao,
    CASE WHEN d.raw IS NULL OR d.raw = '' THEN '0' ELSE d.raw END AS volume_raw
  FROM (
    SELECT file_name, row_idx, page, mercadoria,
      unnest([{{'tipo_operacao': 'Importação', 'raw': import_raw}},
              {{'tipo_operacao': 'Exportação', 'raw': export_raw}}]) AS d
    FROM detail
  )
  WHERE NOT (d.raw IS NOT NULL AND ({_strip("d.raw")} IN ('-', 'None')
             OR ({_strip("d.raw")} = '' AND d.raw <> '')))
),
port_checked AS (
  SELECT *, CASE WHEN {_strip("volume_raw")} IN ('-', '') THEN 0.0 ELSE {_locale("volume_raw")} END
    AS volume_toneladas
  FROM cands
)"""


PORT_CTES = _port_grid_ctes("port_grid")

REPORT_PAGE_FILTER = f"WITH {PORT_CTES}\nSELECT DISTINCT file_name, page FROM kept"

REPORT_TABLE_LOCATE = f"WITH {PORT_CTES}\nSELECT * FROM located"

REPORT_DETAIL_ROWS = (f"WITH {PORT_CTES}\n"
                      "SELECT file_name, row_idx, mercadoria, import_raw, export_raw FROM detail")

REPORT_CONTROL_TOTAL = f"""WITH {PORT_CTES},
cand AS (
  SELECT file_name, row_idx,
    (CASE WHEN cells[import_col + 1] IS NULL OR cells[import_col + 1] = '' THEN 0.0
          ELSE {_locale("cells[import_col + 1]")} END)
    + (CASE WHEN cells[export_col + 1] IS NULL OR cells[export_col + 1] = '' THEN 0.0
          ELSE {_locale("cells[export_col + 1]")} END) AS total
  FROM lrows
  WHERE upper({_strip("cells[1]")}) = 'TOTAL GERAL' OR upper({_strip("cells[2]")}) = 'TOTAL GERAL'
)
SELECT l.file_name, coalesce(c.total, 0.0) AS declared_total
FROM located l LEFT JOIN (
  SELECT file_name, arg_max(total, row_idx) AS total FROM cand WHERE total IS NOT NULL
  GROUP BY file_name) c USING (file_name)"""

DIRECTION_UNPIVOT = (f"WITH {PORT_CTES}\n"
                     "SELECT file_name, row_idx, mercadoria, tipo_operacao, volume_raw FROM cands")

PORT_CONTRACT = f"""WITH {PORT_CTES}
SELECT file_name, row_idx, tipo_operacao, mercadoria, volume_toneladas,
  list_filter([CASE WHEN TRY_CAST(regexp_extract(file_name, '_([0-9]{{4}})_([^_.]+)', 1) AS INT)
                     IS NULL THEN 'ano' END,
               CASE WHEN NOT coalesce(list_contains({MONTH_LIST},
                     lower({_strip("nullif(regexp_extract(file_name, '_([0-9]{4})_([^_.]+)', 2), '')")})),
                     false) THEN 'mes' END,
               CASE WHEN volume_toneladas IS NULL THEN 'volume_toneladas' END],
              lambda x: x IS NOT NULL) AS errors
FROM port_checked"""

# ---------------------------------------------------------------- quotes and trade

FX_CONTRACT = f"""WITH q AS (
  SELECT file_name, item_idx,
    CASE WHEN regexp_full_match(split_part(data_hora_cotacao, ' ', 1), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(split_part(data_hora_cotacao, ' ', 1) AS DATE) END AS data_cotacao,
    {_json_number("cotacao_compra")} AS cotacao_compra,
    {_json_number("cotacao_venda")} AS cotacao_venda
  FROM fx_quotes
)
SELECT *, list_filter([CASE WHEN data_cotacao IS NULL THEN 'data_cotacao' END,
                       CASE WHEN cotacao_compra IS NULL THEN 'cotacao_compra' END,
                       CASE WHEN cotacao_venda IS NULL THEN 'cotacao_venda' END],
                      lambda x: x IS NOT NULL) AS errors
FROM q"""

def _trade_checked(name: str, items: str) -> str:
    return f"""
{name} AS (
  SELECT *, list_filter([
      CASE WHEN fluxo NOT IN ('export', 'import') OR fluxo IS NULL THEN 'fluxo' END,
      CASE WHEN pais IS NULL THEN 'pais' END,
      CASE WHEN valor_fob_usd IS NULL THEN 'valor_fob_usd' END,
      CASE WHEN peso_kg IS NULL THEN 'peso_kg' END], lambda x: x IS NOT NULL) AS errors
  FROM (
    SELECT file_name, flow, item_idx, lower(flow) AS fluxo, country AS pais,
      {_trade_measure("metric_fob")} AS valor_fob_usd, {_trade_measure("metric_kg")} AS peso_kg,
      concm, co_ncm, ncm, period
    FROM {items} WHERE is_object
  )
)"""


TRADE_CHECKED = _trade_checked("trade_checked", "(SELECT *, NULL AS period FROM trade_items)")

TRADE_CONTRACT = f"""WITH {TRADE_CHECKED}
SELECT file_name, flow, item_idx, fluxo, pais, valor_fob_usd, peso_kg, errors FROM trade_checked"""

LOCALE_NUMBER_NORMALIZE = f"""WITH m AS (
  SELECT file_name, flow, item_idx, 'fob' AS measure, metric_fob AS raw FROM trade_items
  WHERE is_object
  UNION ALL
  SELECT file_name, flow, item_idx, 'kg', metric_kg FROM trade_items WHERE is_object
)
SELECT file_name, flow, item_idx, measure, raw, {_trade_measure("raw")} AS value,
  {_trade_measure("raw")} IS NOT NULL AS ok
FROM m"""

TRADE_PAYLOAD_FLATTEN = """WITH o AS (
  SELECT *, CASE flow WHEN 'export' THEN 0 WHEN 'import' THEN 1 ELSE 2 END AS grp
  FROM trade_items WHERE is_object
)
SELECT file_name,
  CAST(dense_rank() OVER (PARTITION BY file_name ORDER BY grp, flow, item_idx) AS BIGINT)
    AS attempt_no,
  flow AS fluxo, country, metric_fob, metric_kg
FROM o"""

FX_PAYLOAD_FLATTEN = f"""WITH {DATED}
SELECT file_name, item_idx, false AS empty, data_hora_cotacao, cotacao_compra, cotacao_venda
FROM fx_quotes
UNION ALL
SELECT file_name, NULL, true, NULL, NULL, NULL FROM effective
WHERE source = 'fx' AND file_name NOT IN (SELECT file_name FROM fx_quotes)"""

# ---------------------------------------------------------------- crop workbooks

def _sheet_ctes(cells: str) -> str:
    return f"""
sheets AS (
  SELECT DISTINCT file_name, sheet_idx, sheet,
    CAST(regexp_extract(file_name, '_([0-9]{{4}})_({MONTH_ALT})([._])', 1) AS INT) AS ano,
    list_position({MONTH_LIST}, regexp_extract(file_name, '_([0-9]{{4}})_({MONTH_ALT})([._])', 2))
      AS mnum
  FROM {cells}
),
aliases AS (
  SELECT * FROM (VALUES
    ('Soja em Grãos', 0, 0, 'Soja', NULL), ('Milho', 1, 0, 'Milho Total', NULL),
    ('Milho', 1, 1, 'Milho', NULL), ('Trigo', 2, 0, 'Trigo', NULL),
    ('Trigo', 2, 1, 'Trigo Total', NULL), ('Trigo', 2, 2, 'Trigo ', 'safra'),
    ('Trigo', 2, 3, 'Trigo ', 'ano'), ('Arroz', 3, 0, 'Arroz Total', NULL),
    ('Arroz', 3, 1, 'Arroz', NULL), ('Feijão', 4, 0, 'Feijão Total', NULL),
    ('Feijão', 4, 1, 'Feijão', NULL)) AS t(cultura, crop_order, prio, head, yr)
),
exact AS (
  SELECT s.file_name, a.cultura, a.crop_order, 0 AS kind, a.prio, s.sheet_idx, s.sheet
  FROM sheets s JOIN aliases a ON s.sheet = a.head || coalesce(
    CASE a.yr WHEN 'safra' THEN CAST(CASE WHEN s.mnum <= 6 THEN s.ano - 1 ELSE s.ano END AS VARCHAR)
              WHEN 'ano' THEN CAST(s.ano AS VARCHAR) END, CASE WHEN a.yr IS NULL THEN '' END)
),
crops AS (SELECT DISTINCT cultura, crop_order FROM aliases),
pattern AS (
  SELECT s.file_name, c.cultura, c.crop_order, 1 AS kind, 0 AS prio, s.sheet_idx, s.sheet
  FROM sheets s JOIN crops c
    ON regexp_full_match(lower(s.sheet), lower(c.cultura) || '{WS}+[0-9]{{4}}')
),
resolved AS (
  SELECT file_name, cultura, crop_order, sheet, sheet_idx FROM (SELECT * FROM exact UNION ALL
                                                               SELECT * FROM pattern)
  QUALIFY row_number() OVER (PARTITION BY file_name, cultura
                             ORDER BY kind, prio, sheet_idx) = 1
),
records AS (
  SELECT c.file_name, r.cultura, r.crop_order, c.row_idx,
    max(CASE WHEN header = 'Unnamed: 0' THEN coalesce(text, CAST(number AS VARCHAR)) END)
      AS state_raw,
    max(CASE WHEN header = 'Unnamed: 8' THEN text END) AS production_text,
    max(CASE WHEN header = 'Unnamed: 8' THEN number END) AS production_number
  FROM {cells} c JOIN resolved r USING (file_name, sheet_idx)
  GROUP BY ALL
),
state_recs AS (
  SELECT *, upper({_strip("state_raw")}) AS estado FROM records
  WHERE list_contains({STATE_LIST}, upper({_strip("state_raw")}))
),
crop_checked AS (
  SELECT *, CASE WHEN production_number IS NOT NULL AND isfinite(production_number)
                 THEN production_number
                 WHEN production_text IS NULL OR {_strip("production_text")} IN ('-', '', 'nan', 'NaN')
                 THEN 0.0 ELSE {_locale("production_text")} END AS producao_mil_t
  FROM state_recs
)"""


SHEET_CTES = _sheet_ctes("crop_cells")

SHEET_RESOLVE = f"WITH {SHEET_CTES}\nSELECT file_name, cultura, sheet, sheet_idx FROM resolved"

STATE_ROWS = (f"WITH {SHEET_CTES}\nSELECT file_name, cultura, row_idx, estado, production_text, "
              "production_number FROM state_recs")

CROP_CONTRACT = (f"WITH {SHEET_CTES}\nSELECT file_name, cultura, row_idx, estado, producao_mil_t, "
                 "CASE WHEN producao_mil_t IS NULL THEN ['producao_mil_t'] ELSE [] END AS errors "
                 "FROM crop_checked")

CROSSWALK_LOAD = "SELECT mercadoria, cultura_conab FROM commodity_crop_map"

# ---------------------------------------------------------------- gates and silver

_YEAR = "regexp_extract(p.file_name, '_([0-9]{4})_', 1)"
_MES = f"regexp_extract(p.file_name, '_([0-9]{{4}})_({MONTH_ALT})([._])', 2)"

SILVER_CTES = f"""{DATED},
port_grid_eff AS (
  SELECT * FROM port_grid
  WHERE file_name IN (SELECT file_name FROM effective WHERE source = 'port')
),
{_port_grid_ctes("port_grid_eff")},
trade_eff AS (
  SELECT t.*, e.period FROM trade_items t
  JOIN effective e ON e.source = 'trade' AND e.file_name = t.file_name
),
{_trade_checked("trade_chk", "trade_eff")},
fx_chk AS (
  SELECT *, list_filter([CASE WHEN data_cotacao IS NULL THEN 'data_cotacao' END,
                         CASE WHEN cotacao_compra IS NULL THEN 'cotacao_compra' END,
                         CASE WHEN cotacao_venda IS NULL THEN 'cotacao_venda' END],
                        lambda x: x IS NOT NULL) AS errors
  FROM (
    SELECT q.file_name, e.period, q.item_idx,
      CASE WHEN regexp_full_match(split_part(data_hora_cotacao, ' ', 1),
                                  '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN TRY_CAST(split_part(data_hora_cotacao, ' ', 1) AS DATE) END AS data_cotacao,
      {_json_number("cotacao_compra")} AS cotacao_compra,
      {_json_number("cotacao_venda")} AS cotacao_venda
    FROM fx_quotes q JOIN effective e ON e.source = 'fx' AND e.file_name = q.file_name
  )
),
crop_eff AS (
  SELECT * FROM crop_cells
  WHERE file_name IN (SELECT file_name FROM effective WHERE source = 'crop')
),
{_sheet_ctes("crop_eff")},
crop_chk AS (
  SELECT c.*, e.period,
    CASE WHEN producao_mil_t IS NULL THEN ['producao_mil_t'] ELSE [] END AS errors
  FROM crop_checked c JOIN effective e ON e.source = 'crop' AND e.file_name = c.file_name
),
port_chk AS (
  SELECT p.*, e.period, CAST({_YEAR} AS INT) AS ano, {_MES} AS mes,
    CASE WHEN volume_toneladas IS NULL THEN ['volume_toneladas'] ELSE [] END AS errors
  FROM port_checked p JOIN effective e ON e.source = 'port' AND e.file_name = p.file_name
),
counts AS (
  SELECT 'trade' AS source, period, count(*) AS att, count(*) FILTER (len(errors) > 0) AS rej
  FROM trade_chk GROUP BY period
  UNION ALL SELECT 'fx', period, count(*), count(*) FILTER (len(errors) > 0) FROM fx_chk
  GROUP BY period
  UNION ALL SELECT 'port', period, count(*), count(*) FILTER (len(errors) > 0) FROM port_chk
  GROUP BY period
  UNION ALL SELECT 'crop', period, count(*), count(*) FILTER (len(errors) > 0) FROM crop_chk
  GROUP BY period
),
gate AS (
  SELECT e.source, e.period, e.file_name, CAST(coalesce(att, 0) AS BIGINT) AS attempted,
    CAST(coalesce(rej, 0) AS BIGINT) AS rejected,
    CASE WHEN coalesce(att, 0) > 0 THEN rej / att * 100.0 END AS rate,
    coalesce(coalesce(att, 0) - coalesce(rej, 0), 0) AS valid
  FROM effective e LEFT JOIN counts c USING (source, period)
),
declared AS (
  SELECT l.file_name, coalesce(c.total, 0.0) AS declared FROM located l LEFT JOIN (
    SELECT file_name, arg_max(total, row_idx) AS total FROM (
      SELECT file_name, row_idx,
        (CASE WHEN cells[import_col + 1] IS NULL OR cells[import_col + 1] = '' THEN 0.0
              ELSE {_locale("cells[import_col + 1]")} END)
        + (CASE WHEN cells[export_col + 1] IS NULL OR cells[export_col + 1] = '' THEN 0.0
                ELSE {_locale("cells[export_col + 1]")} END) AS total
      FROM lrows
      WHERE upper({_strip("cells[1]")}) = 'TOTAL GERAL' OR upper({_strip("cells[2]")}) = 'TOTAL GERAL'
    ) WHERE total IS NOT NULL GROUP BY file_name) c USING (file_name)
),
coverage AS (
  SELECT e.period, e.file_name, d.declared,
    CASE WHEN d.declared IS NOT NULL THEN coalesce(v.validated, 0.0) END AS validated
  FROM effective e LEFT JOIN declared d USING (file_name)
  LEFT JOIN (SELECT file_name, CAST(sum(CAST(volume_toneladas AS DECIMAL(38, 10))) AS DOUBLE)
               AS validated FROM port_chk WHERE len(errors) = 0 GROUP BY file_name) v
    USING (file_name)
  WHERE e.source = 'port'
),
coverage_gate AS (
  SELECT period, file_name, declared, validated,
    CASE WHEN declared > 0 THEN abs(declared - validated) / declared * 100.0 END AS gap_pct,
    coalesce(declared > 0 AND abs(declared - validated) / declared * 100.0 <= 5.0, false)
      AS passed
  FROM coverage
),
pub AS (
  SELECT g.source, g.period, g.attempted, g.rejected, g.rate,
    CASE WHEN g.source = 'port' THEN c.gap_pct END AS gap_pct,
    CASE WHEN g.source = 'port' THEN coalesce(c.passed, false) END AS coverage_passed,
    coalesce(g.rate <= 5.0, true) AS passed,
    (coalesce(g.rate <= 5.0, true) AND g.valid > 0
     AND (g.source <> 'port' OR coalesce(c.passed, false))
     AND NOT (g.source = 'fx' AND g.attempted = 0)) AS published
  FROM gate g LEFT JOIN coverage_gate c ON g.source = 'port' AND c.period = g.period
),
published AS (SELECT source, period FROM pub WHERE published),
trade_silver AS (
  SELECT t.period, CAST(year(t.period) AS VARCHAR) AS ano, {MONTH_LIST}[month(t.period)] AS mes,
    fluxo, pais, valor_fob_usd, peso_kg, concm, co_ncm, ncm
  FROM trade_chk t JOIN published p ON p.source = 'trade' AND p.period = t.period
  WHERE len(errors) = 0
),
fx_silver AS (
  SELECT f.period, CAST(year(f.period) AS VARCHAR) AS ano, {MONTH_LIST}[month(f.period)] AS mes,
    data_cotacao, cotacao_compra, cotacao_venda
  FROM fx_chk f JOIN published p ON p.source = 'fx' AND p.period = f.period
  WHERE len(errors) = 0
),
port_silver AS (
  SELECT c.period, ano, mes, mercadoria, tipo_operacao, volume_toneladas
  FROM port_chk c JOIN published p ON p.source = 'port' AND p.period = c.period
  WHERE len(errors) = 0
),
crop_silver AS (
  SELECT c.period, CAST(year(c.period) AS VARCHAR) AS ano_referencia,
    {MONTH_LIST}[month(c.period)] AS mes_referencia, estado, cultura, producao_mil_t
  FROM crop_chk c JOIN published p ON p.source = 'crop' AND p.period = c.period
  WHERE len(errors) = 0
),
fx_mean AS (
  SELECT period, avg(cotacao_compra) AS mean_compra, avg(cotacao_venda) AS mean_venda,
    count(*) AS n_quotes
  FROM fx_silver GROUP BY period
),
flags AS (
  SELECT period,
    coalesce(bool_or(published) FILTER (source = 'port'), false) AS port,
    coalesce(bool_or(published) FILTER (source = 'fx'), false) AS fx,
    coalesce(bool_or(published) FILTER (source = 'trade'), false) AS trade,
    coalesce(bool_or(published) FILTER (source = 'crop'), false) AS crop,
    bool_or(source = 'crop') AS crop_file
  FROM pub GROUP BY period
),
readiness AS (
  SELECT cal.period, coalesce(port, false) AS port, coalesce(fx, false) AS fx,
    coalesce(trade, false) AS trade, coalesce(crop, false) AS crop,
    coalesce(port AND fx AND trade, false) AS ready,
    CASE WHEN NOT coalesce(port AND fx AND trade, false) THEN NULL
         WHEN coalesce(crop, false) THEN 'built'
         WHEN NOT coalesce(crop_file, false) THEN 'skipped' ELSE 'failed' END AS crop_status
  FROM (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE)
          AS period FROM effective) cal
  LEFT JOIN flags USING (period)
),
rates AS (
  SELECT m.* FROM fx_mean m JOIN readiness r USING (period) WHERE r.ready
),
fact_trade AS (
  SELECT t.period, ano, mes, fluxo, pais, valor_fob_usd, peso_kg, coalesce(concm, co_ncm, ncm) AS ncm,
    round_even(mean_venda * 10000, 0) / 10000 AS ptax_media_venda,
    round_even(valor_fob_usd * mean_venda * 100, 0) / 100 AS valor_fob_brl,
    'Bacen API - Média Mensal' AS fonte_cambio
  FROM trade_silver t JOIN rates USING (period)
),
fact_port AS (
  SELECT p.period, CAST(ano AS VARCHAR) AS ano, mes, mercadoria, tipo_operacao AS sentido,
    volume_toneladas, 'Porto de Santos' AS porto,
    round_even(mean_compra * 10000, 0) / 10000 AS ptax_media_compra,
    round_even(mean_venda * 10000, 0) / 10000 AS ptax_media_venda,
    'Bacen API - Média Mensal' AS fonte_cambio
  FROM port_silver p JOIN rates USING (period)
),
xmap AS (
  SELECT p.period, p.ano, p.mes, p.mercadoria, p.tipo_operacao, p.volume_toneladas, x.cultura_conab
  FROM port_silver p LEFT JOIN commodity_crop_map x USING (mercadoria)
),
shares AS (
  SELECT *, CASE WHEN producao_total_br > 0 THEN producao_mil_t / producao_total_br ELSE 0.0 END
    AS share_estado
  FROM (SELECT *, CAST(sum(CAST(producao_mil_t AS DECIMAL(38, 10))) OVER (
          PARTITION BY period, cultura) AS DOUBLE) AS producao_total_br FROM crop_silver)
),
fact_crop AS (
  SELECT x.period, CAST(x.ano AS VARCHAR) AS ano, x.mes, x.mercadoria, x.tipo_operacao AS sentido,
    x.volume_toneladas, s.ano_referencia, s.mes_referencia, s.estado, s.producao_mil_t,
    s.producao_total_br, s.share_estado, 'Porto de Santos' AS porto,
    CASE WHEN x.tipo_operacao = 'Exportação'
         THEN round_even(x.volume_toneladas * s.share_estado * 100, 0) / 100 END
      AS volume_toneladas_estimado
  FROM xmap x JOIN shares s ON s.period = x.period AND s.cultura = x.cultura_conab
  WHERE x.period IN (SELECT period FROM readiness WHERE ready)
),
balance AS (
  SELECT period, export_usd, import_usd,
    CASE WHEN export_usd IS NULL AND import_usd IS NULL THEN NULL
         ELSE coalesce(export_usd, 0) - coalesce(import_usd, 0) END AS saldo_usd,
    export_brl, import_brl,
    CASE WHEN export_brl IS NULL AND import_brl IS NULL THEN NULL
         ELSE coalesce(export_brl, 0) - coalesce(import_brl, 0) END AS saldo_brl
  FROM (
    SELECT period,
      CAST(sum(CAST(valor_fob_usd AS DECIMAL(38, 10))) FILTER (fluxo = 'export') AS DOUBLE) AS export_usd,
      CAST(sum(CAST(valor_fob_usd AS DECIMAL(38, 10))) FILTER (fluxo = 'import') AS DOUBLE) AS import_usd,
      CAST(sum(CAST(valor_fob_brl AS DECIMAL(38, 10))) FILTER (fluxo = 'export') AS DOUBLE) AS export_brl,
      CAST(sum(CAST(valor_fob_brl AS DECIMAL(38, 10))) FILTER (fluxo = 'import') AS DOUBLE) AS import_brl
    FROM fact_trade GROUP BY period)
),
bal_cal AS (
  SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE)
    AS period FROM balance
),
exports AS (
  SELECT ano, mes, estado, mercadoria,
    CAST(sum(CAST(volume_toneladas_estimado AS DECIMAL(38, 10))) AS DOUBLE)
      AS volume_toneladas_estimado
  FROM fact_crop WHERE sentido = 'Exportação' GROUP BY ALL
),
port_totals AS (
  SELECT period, mercadoria, CAST(sum(CAST(volume_toneladas AS DECIMAL(38, 10))) AS DOUBLE) AS volume
  FROM fact_port GROUP BY ALL
),
vol_mom AS (
  SELECT coalesce(c.period, p.period) AS period, coalesce(c.mercadoria, p.mercadoria) AS mercadoria,
    c.volume, p.volume AS volume_anterior,
    CASE WHEN p.volume <> 0 THEN (coalesce(c.volume, 0) - p.volume) / p.volume END AS change
  FROM port_totals c FULL OUTER JOIN (
    SELECT CAST(period + INTERVAL 1 MONTH AS DATE) AS period, mercadoria, volume FROM port_totals) p
    ON c.period = p.period AND c.mercadoria = p.mercadoria
),
vol_mom_cal AS (
  SELECT * FROM vol_mom WHERE period BETWEEN (SELECT min(period) FROM port_totals)
                                          AND (SELECT max(period) FROM port_totals)
),
mover_rank AS (
  SELECT period, mercadoria, change,
    CAST(CASE WHEN volume IS NOT NULL THEN dense_rank() OVER (
      PARTITION BY period ORDER BY abs(coalesce(change, 0)) DESC) END AS INT) AS rank
  FROM vol_mom_cal
),
country AS (
  SELECT ano, mes, fluxo, pais,
    CAST(sum(CAST(valor_fob_usd AS DECIMAL(38, 10))) AS DOUBLE) AS valor_fob_usd
  FROM fact_trade GROUP BY ALL
)"""


def _over_silver(select: str) -> str:
    return f"WITH {SILVER_CTES}\n{select}"


REJECT_RATE_GATE = _over_silver(
    "SELECT source, period, attempted, rejected, rate, coalesce(rate <= 5.0, true) AS passed "
    "FROM gate")
COVERAGE_GATE = _over_silver("SELECT * FROM coverage_gate")
QUALITY_SCORECARD = _over_silver(
    "SELECT source, period, attempted, rejected, rate, gap_pct, coverage_passed, published FROM pub")
MISSING_CODE_DRIFT = _over_silver(
    "SELECT period, count(*) AS valid_rows, count(*) FILTER ((concm IS NULL OR concm = '') "
    "AND (co_ncm IS NULL OR co_ncm = '')) AS missing FROM trade_chk WHERE len(errors) = 0 "
    "GROUP BY period")
TRADE_SILVER_CLEAN = _over_silver(
    "SELECT ano, mes, fluxo, pais, valor_fob_usd, peso_kg, concm, co_ncm, ncm FROM trade_silver")
FX_SILVER_CLEAN = _over_silver(
    "SELECT ano, mes, data_cotacao, cotacao_compra, cotacao_venda FROM fx_silver")
PORT_SILVER_CLEAN = _over_silver(
    "SELECT ano, mes, mercadoria, tipo_operacao, volume_toneladas FROM port_silver")
CROP_SILVER_CLEAN = _over_silver(
    "SELECT ano_referencia, mes_referencia, estado, cultura, producao_mil_t FROM crop_silver")
SCHEMA_HARMONIZE = _over_silver(
    "SELECT ano, mes, fluxo, pais, valor_fob_usd, peso_kg, coalesce(concm, co_ncm, ncm) AS ncm "
    "FROM trade_silver")
FX_MONTHLY_MEAN = _over_silver("SELECT * FROM fx_mean")
SOURCE_READINESS = _over_silver("SELECT * FROM readiness")
FACT_TRADE_FX = _over_silver(
    "SELECT ano, mes, fluxo, pais, valor_fob_usd, peso_kg, ncm, ptax_media_venda, valor_fob_brl, "
    "fonte_cambio FROM fact_trade")
FACT_PORT_FX = _over_silver(
    "SELECT ano, mes, mercadoria, sentido, volume_toneladas, porto, ptax_media_compra, "
    "ptax_media_venda, fonte_cambio FROM fact_port")
CROSSWALK_MAP = _over_silver(
    "SELECT ano, mes, mercadoria, tipo_operacao, volume_toneladas, cultura_conab FROM xmap")
PRODUCTION_SHARE = _over_silver(
    "SELECT period, cultura, estado, producao_mil_t, producao_total_br, share_estado FROM shares")
FACT_CROP_ORIGIN = _over_silver(
    "SELECT ano, mes, mercadoria, sentido, volume_toneladas, ano_referencia, mes_referencia, estado, "
    "producao_mil_t, producao_total_br, share_estado, porto, volume_toneladas_estimado FROM fact_crop")
UNMAPPED_COMMODITIES = _over_silver(
    "SELECT period, mercadoria FROM xmap WHERE period IN (SELECT period FROM crop_silver) "
    "AND mercadoria NOT IN ('Adubo', 'Ácido Fosfórico', 'Enxofre', 'Sulfato Dissódico', 'Amônia', "
    "'Amonia', 'Metanol', 'Estireno', 'Soda Cáustica', 'Óleo Diesel e Gasóleo', 'Sal', "
    "'Óleo Combustível', 'Gasolina', 'Gás Liquefeito de Petróleo', 'Consumo de Bordo', "
    "'Conteinerizada', 'Solta', 'Granel Líquido', 'Granel Sólido') "
    "GROUP BY period, mercadoria HAVING count(cultura_conab) = 0")
CROSSWALK_ORPHANS = _over_silver(
    "SELECT DISTINCT p.period, x.cultura_conab FROM (SELECT DISTINCT period FROM crop_silver) p, "
    "commodity_crop_map x WHERE x.cultura_conab IS NOT NULL AND NOT EXISTS (SELECT 1 FROM "
    "crop_silver c WHERE c.period = p.period AND c.cultura = x.cultura_conab)")
CALENDAR_ATTACH = _over_silver(
    f"SELECT ano, mes, fluxo, valor_fob_usd, CAST(list_position({MONTH_LIST}, mes) AS INT) "
    f"AS mes_numero, make_date(CAST(ano AS INT), list_position({MONTH_LIST}, mes), 1) AS data "
    "FROM fact_trade")
TRADE_MONTHLY_SUMMARY = _over_silver(
    "SELECT ano, mes, fluxo, CAST(sum(CAST(valor_fob_usd AS DECIMAL(38, 10))) AS DOUBLE) "
    "AS valor_fob_usd, CAST(sum(CAST(valor_fob_brl AS DECIMAL(38, 10))) AS DOUBLE) AS valor_fob_brl, "
    "max(ptax_media_venda) AS ptax_media_venda FROM fact_trade GROUP BY ALL")
TRADE_BY_CHAPTER = _over_silver(
    "SELECT ano, mes, fluxo, substr(ncm, 1, 2) AS capitulo_ncm, "
    "CAST(sum(CAST(valor_fob_usd AS DECIMAL(38, 10))) AS DOUBLE) AS valor_fob_usd, "
    "CAST(sum(CAST(peso_kg AS DECIMAL(38, 10))) AS DOUBLE) AS peso_kg FROM fact_trade GROUP BY ALL")
TRADE_BALANCE = _over_silver("SELECT * FROM balance")
BALANCE_MOM = _over_silver(
    "SELECT c.period, b.saldo_usd, p.saldo_usd AS prior, CASE WHEN p.saldo_usd <> 0 THEN "
    "(coalesce(b.saldo_usd, 0) - p.saldo_usd) / abs(p.saldo_usd) END AS mom FROM bal_cal c "
    "LEFT JOIN balance b USING (period) LEFT JOIN balance p "
    "ON p.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)")
BALANCE_YOY = _over_silver(
    "SELECT c.period, b.saldo_usd, p.saldo_usd AS prior, CASE WHEN p.saldo_usd <> 0 THEN "
    "(coalesce(b.saldo_usd, 0) - p.saldo_usd) / abs(p.saldo_usd) END AS yoy FROM bal_cal c "
    "LEFT JOIN balance b USING (period) LEFT JOIN balance p "
    "ON p.period = CAST(c.period - INTERVAL 12 MONTH AS DATE)")
FX_PERIOD_MEAN = _over_silver(
    "SELECT ano, avg(m) AS ptax_medio, count(*) AS months FROM (SELECT ano, mes, "
    "avg(ptax_media_venda) AS m FROM (SELECT ano, mes, fluxo, max(ptax_media_venda) AS "
    "ptax_media_venda FROM fact_trade GROUP BY ALL) GROUP BY ALL) GROUP BY ano")
PORT_VOLUME_BY_DIRECTION = _over_silver(
    "SELECT ano, mes, mercadoria, CAST(sum(CAST(volume_toneladas AS DECIMAL(38, 10))) AS DOUBLE) "
    "AS total, CAST(sum(CAST(volume_toneladas AS DECIMAL(38, 10))) FILTER (sentido = 'Exportação') "
    "AS DOUBLE) AS export, CAST(sum(CAST(volume_toneladas AS DECIMAL(38, 10))) FILTER "
    "(sentido = 'Importação') AS DOUBLE) AS import FROM fact_port GROUP BY ALL")
COMMODITY_EXPORT_TOTALS = _over_silver(
    "SELECT mercadoria, CAST(sum(CAST(volume_toneladas AS DECIMAL(38, 10))) AS DOUBLE) "
    "AS total_exportado_ton, max(ptax_media_venda) AS ptax_aplicada FROM fact_port "
    "WHERE sentido = 'Exportação' AND mercadoria LIKE '%Soja%' GROUP BY mercadoria")
COUNTRY_RANK = _over_silver(
    "SELECT *, CAST(dense_rank() OVER (PARTITION BY ano, mes, fluxo ORDER BY valor_fob_usd DESC) "
    "AS INT) AS rank_pais FROM country")
COUNTRY_SHARE = _over_silver(
    "SELECT ano, mes, fluxo, pais, CASE WHEN t <> 0 THEN valor_fob_usd / t END AS share FROM "
    "(SELECT *, CAST(sum(CAST(valor_fob_usd AS DECIMAL(38, 10))) OVER (PARTITION BY ano, mes, "
    "fluxo) AS DOUBLE) AS t FROM country)")
TOP_COUNTRIES = _over_silver(
    "SELECT * FROM (SELECT ano, mes, fluxo, pais, valor_fob_usd, CAST(1 + (SELECT count(*) FROM "
    "country c2 WHERE c2.ano = c.ano AND c2.mes = c.mes AND c2.fluxo = c.fluxo AND "
    "c2.valor_fob_usd > c.valor_fob_usd) AS INT) AS rank FROM country c) WHERE rank <= 10")
VOLUME_MOM = _over_silver("SELECT * FROM vol_mom_cal")
VOLUME_MOVER_RANK = _over_silver("SELECT * FROM mover_rank")
TOP_MOVERS = _over_silver("SELECT * FROM mover_rank WHERE rank <= 10")
CROP_ORIGIN_EXPORTS = _over_silver("SELECT * FROM exports")
STATE_SHARE = _over_silver(
    "SELECT ano, mes, mercadoria, estado, coalesce(CASE WHEN t <> 0 THEN volume_toneladas_estimado "
    "/ t END, 0.0) AS share FROM (SELECT *, CAST(sum(CAST(volume_toneladas_estimado AS "
    "DECIMAL(38, 10))) OVER (PARTITION BY ano, mes, mercadoria) AS DOUBLE) AS t FROM exports)")
TOP_STATES = _over_silver(
    "SELECT * FROM (SELECT ano, mes, mercadoria, estado, volume_toneladas_estimado, CAST(rank() "
    "OVER (PARTITION BY ano, mes, mercadoria ORDER BY volume_toneladas_estimado DESC NULLS LAST) "
    "AS INT) AS rank FROM exports) WHERE rank <= 10")
ORIGIN_RANKING = _over_silver(
    "SELECT mercadoria, estado, share_estado * 100 AS participacao_producao_nacional_pct, "
    "volume_toneladas_estimado AS volume_escoado_pelo_porto_ton FROM fact_crop")
MONTHLY_DASHBOARD_OVERVIEW = _over_silver(
    "SELECT c.period, b.export_usd, b.import_usd, b.saldo_usd, b.saldo_brl, x.ptax, "
    "CASE WHEN p1.saldo_usd <> 0 THEN (coalesce(b.saldo_usd, 0) - p1.saldo_usd) / abs(p1.saldo_usd) "
    "END AS mom, CASE WHEN p12.saldo_usd <> 0 THEN (coalesce(b.saldo_usd, 0) - p12.saldo_usd) / "
    "abs(p12.saldo_usd) END AS yoy FROM bal_cal c LEFT JOIN balance b USING (period) "
    "LEFT JOIN balance p1 ON p1.period = CAST(c.period - INTERVAL 1 MONTH AS DATE) "
    "LEFT JOIN balance p12 ON p12.period = CAST(c.period - INTERVAL 12 MONTH AS DATE) "
    "LEFT JOIN (SELECT period, avg(p) AS ptax FROM (SELECT period, fluxo, max(ptax_media_venda) AS p "
    "FROM fact_trade GROUP BY ALL) GROUP BY period) x USING (period)")


# ---------------------------------------------------------------- measures by grouping

def _level(rows: str, time: tuple, members: tuple, every: tuple, sums: str, back: int, own: str, prior: str) -> str:
    """One grouping level of the measures: its groups, with the same groups of an earlier time."""
    used, keys = [*time, *members], ["ano", "mes", *every]

    def grouped(source: str, figures: str) -> str:
        names = ", ".join(f"{k if k in used else 'CAST(NULL AS VARCHAR)'} AS {k}" for k in keys)
        return f"(SELECT {names}, {figures} FROM {source} GROUP BY ALL)"

    later = f"""(SELECT * REPLACE (CAST(year(later) AS VARCHAR) AS ano, {MONTH_LIST}[month(later)] AS mes)
      FROM (SELECT *, CAST(period + INTERVAL {back} MONTH AS DATE) AS later FROM {rows})
      WHERE later <= (SELECT max(period) FROM {rows}))"""
    months = f"(SELECT DISTINCT {', '.join(dict.fromkeys([*used, 'period', 'ptax_media_venda']))} FROM {rows})"
    same = " AND ".join(f"{{0}}.{k} IS NOT DISTINCT FROM n.{k}" for k in keys)
    return f"""SELECT '{",".join(used) or "total"}' AS nivel, n.*, m.ptax_medio, {prior} AS prior
      FROM {grouped(rows, sums)} n
      LEFT JOIN {grouped(later, own + " AS earlier")} p ON {same.format("p")}
      LEFT JOIN {grouped(months, "avg(ptax_media_venda) AS ptax_medio")} m ON {same.format("m")}"""


def _levels(rows: str, every: tuple, compared: tuple, **parts) -> str:
    """All groupings: no time, years and months, with every choice of members."""
    choices = [tuple(m for i, m in enumerate(every) if pick >> i & 1) for pick in range(1 << len(every))]
    return " UNION ALL ".join(
        _level(rows, time, members, every, prior="p.earlier" if time in compared else "CAST(NULL AS DOUBLE)", **parts)
        for time in ((), ("ano",), ("ano", "mes")) for members in choices)


def _total(value: str, only: str = "true") -> str:
    return f"CAST(sum(CAST({value} AS DECIMAL(38, 10))) FILTER ({only}) AS DOUBLE)"



def _balance(currency: str) -> str:
    sold, bought = (_total(f"valor_fob_{currency}", f"fluxo = '{flow}'") for flow in ("export", "import"))
    return f"coalesce({sold}, 0) - coalesce({bought}, 0)"


FACT_BY_CHAPTER = "(SELECT *, substr(ncm, 1, 2) AS capitulo_ncm FROM fact_trade)"

TRADE_MEASURES_BY_GRAIN = _over_silver(
    "SELECT nivel, ano, mes, pais, capitulo_ncm, export_usd, import_usd, saldo_usd, saldo_brl, peso_kg, ptax_medio, "
    "prior AS saldo_prior, CASE WHEN prior <> 0 THEN (saldo_usd - prior) / abs(prior) END AS yoy FROM ("
    + _levels(FACT_BY_CHAPTER, ("pais", "capitulo_ncm"), (("ano",), ("ano", "mes")), back=12, own=_balance("usd"),
              sums=f"""{_total("valor_fob_usd", "fluxo = 'export'")} AS export_usd,
              {_total("valor_fob_usd", "fluxo = 'import'")} AS import_usd, {_balance("usd")} AS saldo_usd,
              {_balance("brl")} AS saldo_brl, {_total("peso_kg")} AS peso_kg""") + ")")

PORT_MEASURES_BY_GRAIN = _over_silver(
    'SELECT nivel, ano, mes, mercadoria, total, "export", "import", prior AS volume_anterior, '
    "CASE WHEN prior <> 0 THEN (total - prior) / prior END AS change FROM ("
    + _levels("fact_port", ("mercadoria",), (("ano", "mes"),), back=1, own=_total("volume_toneladas"),
              sums=f"""{_total("volume_toneladas")} AS total,
              {_total("volume_toneladas", "sentido = 'Exportação'")} AS "export",
              {_total("volume_toneladas", "sentido = 'Importação'")} AS "import" """) + ")")

TRADE_SEASON_FX_DRIVERS = _over_silver(f"""SELECT fluxo, capitulo_ncm, n AS n_months,
  CASE WHEN n > 2 AND varied AND rates > 1 THEN 1 - (1 - r * r) * (n - 1) / (n - 2) END AS fx_share,
  CASE WHEN n > seasons AND varied THEN 1 - (1 - season) * (n - 1) / (n - seasons) END AS season_share
FROM (
  SELECT fluxo, capitulo_ncm, count(*) AS n, count(DISTINCT month(period)) AS seasons, min(v) <> max(v) AS varied,
    count(DISTINCT rate) AS rates, corr(v, rate) AS r, var_pop(usual) / nullif(var_pop(v), 0) AS season
  FROM (SELECT *, avg(v) OVER (PARTITION BY fluxo, capitulo_ncm, month(period)) AS usual FROM (
    SELECT fluxo, capitulo_ncm, period, {_total("valor_fob_usd")} AS v, max(ptax_media_venda) AS rate
    FROM {FACT_BY_CHAPTER} GROUP BY ALL))
  GROUP BY ALL)""")

PORT_CUSTOMS_RECONCILIATION = _over_silver(f"""SELECT n.period, n.fluxo, n.port_tonnes, n.customs_tonnes,
  n.valor_fob_usd, n.valor_fob_brl,
  (n.port_tonnes - b.port_tonnes) / nullif(b.port_tonnes, 0) AS port_change,
  (n.valor_fob_usd - b.valor_fob_usd) / nullif(b.valor_fob_usd, 0) AS value_change,
  sign((n.port_tonnes - b.port_tonnes) / nullif(b.port_tonnes, 0))
    = sign((n.valor_fob_usd - b.valor_fob_usd) / nullif(b.valor_fob_usd, 0)) AS same_direction
FROM both_facts n LEFT JOIN both_facts b
  ON b.fluxo = n.fluxo AND b.period = CAST(n.period - INTERVAL 1 MONTH AS DATE)""").replace(
    "\nSELECT n.period", f""", both_facts AS (
  SELECT * FROM (SELECT period, CASE sentido WHEN 'Exportação' THEN 'export' ELSE 'import' END AS fluxo,
    {_total("volume_toneladas")} AS port_tonnes FROM fact_port GROUP BY ALL)
  FULL OUTER JOIN (SELECT period, fluxo, {_total("peso_kg")} / 1000 AS customs_tonnes,
    {_total("valor_fob_usd")} AS valor_fob_usd, {_total("valor_fob_brl")} AS valor_fob_brl
    FROM fact_trade GROUP BY ALL) USING (period, fluxo))\nSELECT n.period""", 1)

UNIT_VALUE_OUTLIERS = _over_silver(f"""SELECT ano, mes, fluxo, pais, ncm, capitulo_ncm, valor_fob_usd, peso_kg,
  valor_fob_usd / peso_kg AS usd_per_kg, exp(m) AS usual_usd_per_kg, 0.6745 * (x - m) / d AS score
FROM (SELECT *, median(abs(x - m)) OVER (PARTITION BY fluxo, capitulo_ncm) AS d FROM (
  SELECT *, median(x) OVER (PARTITION BY fluxo, capitulo_ncm) AS m FROM (
    SELECT *, ln(valor_fob_usd / peso_kg) AS x FROM {FACT_BY_CHAPTER} WHERE valor_fob_usd > 0 AND peso_kg > 0)))
WHERE d >= 1e-9 AND abs(0.6745 * (x - m) / d) > 3.5""")

TRADE_STAR_SCHEMA = _over_silver(f"""SELECT pais, fluxo, spellings, products, months, row_count, valor_fob_usd,
  valor_fob_brl, peso_kg
FROM (SELECT partner, fluxo, count(DISTINCT coalesce('=' || ncm, '')) AS products, count(DISTINCT period) AS months,
    count(*) AS row_count, {_total("valor_fob_usd")} AS valor_fob_usd, {_total("valor_fob_brl")} AS valor_fob_brl,
    {_total("peso_kg")} AS peso_kg
  FROM (SELECT *, lower({_collapse("nfc_normalize(pais)")}) AS partner FROM fact_trade) GROUP BY ALL)
JOIN (SELECT partner, count(*) AS spellings, first(pais ORDER BY n DESC, encode(pais)) AS pais
  FROM (SELECT lower({_collapse("nfc_normalize(pais)")}) AS partner, pais, count(*) AS n FROM fact_trade GROUP BY ALL)
  GROUP BY partner) USING (partner)""")

_OLDER_LAYOUT = """(SELECT * REPLACE (coalesce(country, pais) AS country, coalesce(metric_fob, vl_fob) AS metric_fob)
  FROM trade_eff)"""

LEGACY_LAYOUT_RECOVERY = f"""WITH {SILVER_CTES}, {_trade_checked("again", _OLDER_LAYOUT)},
counted AS (
  SELECT *, rejected - still AS recovered, attempted = 0 OR still * 100.0 / attempted <= 5 AS passes FROM (
    SELECT period, count(*) AS attempted, count(*) FILTER (len(errors) > 0) AS rejected,
      {_total("valor_fob_usd", "len(errors) = 0")} AS usd FROM trade_chk GROUP BY period)
  JOIN (SELECT period, count(*) FILTER (len(errors) > 0) AS still, {_total("valor_fob_usd", "len(errors) = 0")} AS usd_after
    FROM again GROUP BY period) USING (period)
)
SELECT period, attempted, rejected, recovered, coalesce(usd_after, 0) - coalesce(usd, 0) AS recovered_usd,
  rejected * 100.0 / attempted <= 5 AND attempted > rejected AS published_before,
  passes AND attempted > still AS published_after,
  CASE WHEN passes AND attempted > still THEN attempted - still ELSE 0 END AS silver_rows
FROM counted"""

# Reference SQL of runs that write a lake or a star of their own.
RUNS = {"trade_star_schema": TRADE_STAR_SCHEMA, "legacy_layout_recovery": LEGACY_LAYOUT_RECOVERY}

# Reference SQL by output name.
QUERIES = {
    "latest_file_per_period": LATEST_FILE_PER_PERIOD,
    "bronze_landing_listing": BRONZE_LANDING_LISTING,
    "target_period": TARGET_PERIOD,
    "common_history_start": COMMON_HISTORY_START,
    "month_calendar": MONTH_CALENDAR,
    "report_page_filter": REPORT_PAGE_FILTER,
    "report_table_locate": REPORT_TABLE_LOCATE,
    "report_detail_rows": REPORT_DETAIL_ROWS,
    "report_control_total": REPORT_CONTROL_TOTAL,
    "direction_unpivot": DIRECTION_UNPIVOT,
    "port_contract": PORT_CONTRACT,
    "fx_contract": FX_CONTRACT,
    "fx_payload_flatten": FX_PAYLOAD_FLATTEN,
    "trade_contract": TRADE_CONTRACT,
    "trade_payload_flatten": TRADE_PAYLOAD_FLATTEN,
    "locale_number_normalize": LOCALE_NUMBER_NORMALIZE,
    "sheet_resolve": SHEET_RESOLVE,
    "state_rows": STATE_ROWS,
    "crop_contract": CROP_CONTRACT,
    "crosswalk_load": CROSSWALK_LOAD,
    "reject_rate_gate": REJECT_RATE_GATE,
    "coverage_gate": COVERAGE_GATE,
    "quality_scorecard": QUALITY_SCORECARD,
    "missing_code_drift": MISSING_CODE_DRIFT,
    "trade_silver_clean": TRADE_SILVER_CLEAN,
    "fx_silver_clean": FX_SILVER_CLEAN,
    "port_silver_clean": PORT_SILVER_CLEAN,
    "crop_silver_clean": CROP_SILVER_CLEAN,
    "schema_harmonize": SCHEMA_HARMONIZE,
    "fx_monthly_mean": FX_MONTHLY_MEAN,
    "source_readiness": SOURCE_READINESS,
    "fact_trade_fx": FACT_TRADE_FX,
    "fact_port_fx": FACT_PORT_FX,
    "crosswalk_map": CROSSWALK_MAP,
    "production_share": PRODUCTION_SHARE,
    "fact_crop_origin": FACT_CROP_ORIGIN,
    "unmapped_commodities": UNMAPPED_COMMODITIES,
    "crosswalk_orphans": CROSSWALK_ORPHANS,
    "calendar_attach": CALENDAR_ATTACH,
    "trade_monthly_summary": TRADE_MONTHLY_SUMMARY,
    "trade_by_chapter": TRADE_BY_CHAPTER,
    "trade_balance": TRADE_BALANCE,
    "balance_mom": BALANCE_MOM,
    "balance_yoy": BALANCE_YOY,
    "fx_period_mean": FX_PERIOD_MEAN,
    "port_volume_by_direction": PORT_VOLUME_BY_DIRECTION,
    "commodity_export_totals": COMMODITY_EXPORT_TOTALS,
    "country_rank": COUNTRY_RANK,
    "country_share": COUNTRY_SHARE,
    "top_countries": TOP_COUNTRIES,
    "volume_mom": VOLUME_MOM,
    "volume_mover_rank": VOLUME_MOVER_RANK,
    "top_movers": TOP_MOVERS,
    "crop_origin_exports": CROP_ORIGIN_EXPORTS,
    "state_share": STATE_SHARE,
    "top_states": TOP_STATES,
    "origin_ranking": ORIGIN_RANKING,
    "monthly_dashboard_overview": MONTHLY_DASHBOARD_OVERVIEW,
    "trade_measures_by_grain": TRADE_MEASURES_BY_GRAIN,
    "port_measures_by_grain": PORT_MEASURES_BY_GRAIN,
    "trade_season_fx_drivers": TRADE_SEASON_FX_DRIVERS,
    "port_customs_reconciliation": PORT_CUSTOMS_RECONCILIATION,
    "unit_value_outliers": UNIT_VALUE_OUTLIERS,
}
