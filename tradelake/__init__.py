"""tradelake: a Spark-native monthly foreign-trade lakehouse.

Raw landings (customs trade documents, exchange-rate quotes, port report grids,
crop workbooks) become validated silver tables, a quarantine of rejected rows,
per-month quality gates and three gold facts, plus the reporting views and
measures built on them. Every operator is a function from DataFrames to
DataFrames that handles all months at once; the period key is always part of
the grouping, so a multi-month run equals the union of single-month runs.
"""

__version__ = "0.1.0"
