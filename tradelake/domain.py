"""Domain vocabulary: values that must match the published data and reports.

Every list here is a default; the operators take them as parameters.
"""

# Portuguese three-letter month abbreviations, January to December. File names,
# silver tables and gold facts all carry the month in this form.
MONTHS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

# The 27 federative unit codes of Brazil (26 states and the Federal District).
STATES = ["AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
          "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO"]

# File-name prefix and extension of each landed source.
SOURCE_FILES = {
    "trade": ("mdic_comex", "json"),
    "fx": ("bacen_ptax", "json"),
    "port": ("aps_mensario", "pdf"),
    "crop": ("conab_safra", "json"),
}
REQUIRED_SOURCES = ("port", "fx", "trade")

# Port report: the page title of the monthly general-movement table, the marker
# of year-to-date pages, the header cell of the direction columns and the label
# of the declared grand-total row.
PORT_PAGE_TITLE = "MOVIMENTO GERAL NO PORTO DE SANTOS"
PORT_YTD_MARKER = "ACUMULADO"
PORT_HEADER_CELL = "TOTAL"
PORT_TOTAL_LABEL = "TOTAL GERAL"
PORT_SKIP_LABELS = ["SOMA", "OUTROS"]
PORT_NAME = "Porto de Santos"
IMPORT = "Importação"
EXPORT = "Exportação"

# Label of the exchange-rate source stamped on the gold facts.
FX_SOURCE_LABEL = "Bacen API - Média Mensal"

# Crop workbook sheets: standard crop name and its sheet aliases in priority
# order. "{safra}" is the crop year (year - 1 for January to June, else the
# year) and "{ano}" the bulletin year.
CROP_SHEET_ALIASES = [
    ("Soja em Grãos", ["Soja"]),
    ("Milho", ["Milho Total", "Milho"]),
    ("Trigo", ["Trigo", "Trigo Total", "Trigo {safra}", "Trigo {ano}"]),
    ("Arroz", ["Arroz Total", "Arroz"]),
    ("Feijão", ["Feijão Total", "Feijão"]),
]
CROP_STATE_HEADER = "Unnamed: 0"
CROP_PRODUCTION_HEADER = "Unnamed: 8"

# Port commodities that are not farm products or are packaging types; they are
# left out of the unmapped-commodity audit.
NON_FARM_COMMODITIES = [
    "Adubo", "Ácido Fosfórico", "Enxofre", "Sulfato Dissódico", "Amônia", "Amonia",
    "Metanol", "Estireno", "Soda Cáustica", "Óleo Diesel e Gasóleo", "Sal",
    "Óleo Combustível", "Gasolina", "Gás Liquefeito de Petróleo",
    "Consumo de Bordo", "Conteinerizada", "Solta", "Granel Líquido", "Granel Sólido",
]

# Quality limits, in percent.
REJECT_RATE_LIMIT = 5.0
COVERAGE_GAP_LIMIT = 5.0

# Quarantine error categories by failing field.
CATEGORY_NUMERIC = "erro_tipagem_numerica"
CATEGORY_TEMPORAL = "erro_dominio_temporal"
CATEGORY_GENERIC = "erro_generico"

# Earliest month a backfill may start from.
HISTORY_FLOOR = "2019-01-01"

# Default hosts used to make relative listing links absolute.
PORT_HOST = "https://www.portodesantos.com.br"
CROP_HOST = "https://www.gov.br"
