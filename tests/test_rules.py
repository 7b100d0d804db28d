"""Hand-worked rule vectors on small rows built in the tests (odd rows included)."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.numbers import cell_measure, json_measure, r2, r4
from tradelake.operators import contracts, documents, port, reports
from tradelake.operators.calendar import with_target_period
from tradelake.operators.ordinal import blocked_dense_rank


def test_measure_literals(spark):
    rows = [("1.5",), ('"1.5"',), ('"-"',), ('"1d"',), ("null",), (None,), ('"1.523,75"',),
            ('"NaN"',), ('" None "',), ('""',), ("152123",), ('"12e3x"',), ("true",)]
    df = spark.createDataFrame(rows, "lit string").select(json_measure(F.col("lit")).alias("m"))
    got = [(r.m.value, r.m.ok) for r in df.collect()]
    assert got == [(1.5, True), (15.0, True), (0.0, True), (None, False), (0.0, True),
                   (None, False), (1523.75, True), (None, False), (0.0, True), (0.0, True),
                   (152123.0, True), (None, False), (None, False)]


def test_port_cell_text(spark):
    df = spark.createDataFrame([("1.450.320,55",), (" - ",), ("",), ("x",), ("219381",)], "c string")
    got = [r[0] for r in df.select(cell_measure(F.col("c"))).collect()]
    assert got == [1450320.55, 0.0, 0.0, None, 219381.0]


def test_target_period(spark):
    days = [dt.date(2026, 6, 10), dt.date(2026, 6, 20), dt.date(2027, 1, 10),
            dt.date(2027, 1, 20), dt.date(2026, 6, 15), dt.date(2026, 6, 16)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [(r.ano, r.mes, r.primeiro_dia, r.ultimo_dia)
           for r in with_target_period(df, "d").collect()]
    assert got == [("2026", "abr", "04-01-2026", "04-30-2026"),
                   ("2026", "mai", "05-01-2026", "05-31-2026"),
                   ("2026", "nov", "11-01-2026", "11-30-2026"),
                   ("2026", "dez", "12-01-2026", "12-31-2026"),
                   ("2026", "abr", "04-01-2026", "04-30-2026"),
                   ("2026", "mai", "05-01-2026", "05-31-2026")]


def test_fx_contract(spark):
    # Made-up quote elements for the test.
    rows = [("f_2026_mai.json", 0, "2026-05-04 13:09:25.789", "4.9581", "4.9587"),
            ("f_2026_mai.json", 1, "2026-05-05 13:00:00.000", '"quatro reais"', "4.9"),
            ("f_2026_mai.json", 2, "02/02/2022 13:09", "4.1", '"4.01"'),
            ("f_2026_mai.json", 3, None, None, "null")]
    df = spark.createDataFrame(rows, "file_name string, item_idx int, data_hora_cotacao string, "
                                     "cotacao_compra string, cotacao_venda string")
    got = [(r.data_cotacao, r.buy, r.sell, list(r.errors))
           for r in contracts.fx_contract(df).orderBy("item_idx").collect()]
    assert got[0] == (dt.date(2026, 5, 4), 4.9581, 4.9587, [])
    assert got[1][3] == ["cotacao_compra"]
    assert got[2][3] == ["data_cotacao", "cotacao_venda"]
    assert got[3][3] == ["data_cotacao", "cotacao_compra", "cotacao_venda"]


GRID_SCHEMA = ("file_name string, page int, page_text string, table_idx int, row_idx int, "
               "cells array<string>")


def _grid(spark, with_footer=True, wheat="280"):
    name = "aps_mensario_2026_mai_id_7.pdf"
    month_text = "Movimento  Geral no Porto de Santos — maio de 2026"
    ytd_text = "MOVIMENTO GERAL NO PORTO DE SANTOS – ACUMULADO NO ANO"
    table = [["NATUREZA", None, "TOTAL", "TOTAL", "TOTAL"],
             ["GRANEL SÓLIDO", None, "300", "1.500,50", "1.800,50"],
             [None, "Soja em\nGrãos", "-", "1.000,50", "1.000,50"],
             [None, "Milho", None, "500", "500"],
             [None, "Trigo", wheat, "-", "280"],
             [None, "Outros", "20", "-", "20"]]
    if with_footer:
        table.append(["TOTAL GERAL", None, "300", "1.500,50", "1.800,50"])
    rows = [(name, 1, ytd_text, 0, i, c) for i, c in enumerate(table)]  # year-to-date decoy
    rows += [(name, 2, month_text, 0, i, c) for i, c in enumerate(table)]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def test_port_grid_rules(spark):
    grid = _grid(spark)
    located = port.report_table_locate(grid)
    assert [tuple(r) for r in located.collect()] == [
        ("aps_mensario_2026_mai_id_7.pdf", 2, 0, 2, 3)]
    cands = port.direction_unpivot(port.report_detail_rows(grid, located))
    checked = contracts.port_contract(cands)
    got = sorted((r.mercadoria, r.tipo_operacao, r.volume_toneladas, list(r.errors))
                 for r in checked.collect())
    assert got == [("Milho", "Exportação", 500.0, []), ("Milho", "Importação", 0.0, []),
                   ("Soja em Grãos", "Exportação", 1000.5, []),
                   ("Trigo", "Importação", 280.0, [])]
    declared = port.report_control_total(grid, located).collect()[0].declared_total
    assert declared == 1800.5
    validated = sum(r[2] for r in got)
    assert abs(declared - validated) / declared * 100 < 5.0


def test_port_grid_failures(spark):
    bad = _grid(spark, wheat="x")
    located = port.report_table_locate(bad)
    checked = contracts.port_contract(port.direction_unpivot(port.report_detail_rows(bad, located)))
    rejected = [r for r in checked.collect() if r.errors]
    assert [(r.mercadoria, list(r.errors)) for r in rejected] == [("Trigo", ["volume_toneladas"])]
    assert port.report_table_locate(_grid(spark, with_footer=False)).count() == 0


def test_brl_conversion_uses_unrounded_mean(spark):
    df = spark.createDataFrame([(4.9587,), (5.0,), (5.01,)], "v double")
    mean = df.agg(F.avg("v").alias("m"))
    row = mean.select(r4(F.col("m")).alias("rate"),
                      r2(F.lit(1_000_000.0) * F.col("m")).alias("brl")).collect()[0]
    assert row.rate == 4.9896 and row.brl == 4989566.67


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.675,), (-0.125,)], "x double")
    assert [r[0] for r in df.select(r2(F.col("x"))).collect()] == [0.12, 0.14, 2.68, -0.12]


def test_balance_mom_calendar_gap(spark):
    rows = [(dt.date(2026, 1, 1), -100.0), (dt.date(2026, 2, 1), -50.0),
            (dt.date(2026, 4, 1), 10.0)]
    bal = spark.createDataFrame(rows, "period date, saldo_usd double")
    got = {r.period.month: r.mom for r in reports.balance_mom(bal).collect()}
    assert got == {1: None, 2: 0.5, 3: 1.0, 4: None}


def test_sheet_resolve_crop_year(spark):
    rows = [("conab_safra_2026_mai.json", 0, "Trigo 2026", 1, 0, "Unnamed: 0", "PR", None),
            ("conab_safra_2026_mai.json", 1, "Trigo 2025", 1, 0, "Unnamed: 0", "PR", None),
            ("conab_safra_2026_mai.json", 2, "FEIJÃO 2026", 1, 0, "Unnamed: 0", "PR", None),
            ("conab_safra_2026_mai.json", 3, "Feijao", 1, 0, "Unnamed: 0", "PR", None)]
    cells = spark.createDataFrame(rows, "file_name string, sheet_idx int, sheet string, "
                                        "row_idx int, col_idx int, header string, text string, "
                                        "number double")
    got = {r.cultura: r.sheet for r in documents.sheet_resolve(cells).collect()}
    assert got == {"Trigo": "Trigo 2025", "Feijão": "FEIJÃO 2026"}


def test_blocked_rank_equals_plain_rank(spark):
    # Copies share a position; small blocks force many block boundaries.
    rows = [("a", "export", i) for i in range(0, 50, 3)] + [("a", "export", 3)] * 2
    rows += [("a", "import", i) for i in range(7)] + [("a", "EXPORT", i) for i in range(4)]
    rows += [("b", "import", i) for i in range(5)]
    df = spark.createDataFrame(rows, "file_name string, flow string, item_idx long")
    df = df.withColumn("grp", documents.flow_group(F.col("flow")))
    got = blocked_dense_rank(df, ["file_name"], ["grp", "flow"], "item_idx", "pos", block_size=4)
    from pyspark.sql import Window
    want = df.withColumn("pos", F.dense_rank().over(
        Window.partitionBy("file_name").orderBy("grp", "flow", "item_idx")).cast("long"))
    cols = ["file_name", "flow", "item_idx", "pos"]
    assert sorted(map(tuple, got.select(cols).collect())) == \
        sorted(map(tuple, want.select(cols).collect()))


def test_trade_contract_rows(spark):
    # Made-up trade elements, including an older-layout element and a non-object.
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("file_name", T.StringType()), ("flow", T.StringType()), ("item_idx", T.LongType()),
        ("is_object", T.BooleanType()), ("country", T.StringType()),
        ("metric_fob", T.StringType()), ("metric_kg", T.StringType()),
        ("concm", T.StringType()), ("co_ncm", T.StringType()), ("ncm", T.StringType()),
        ("pais", T.StringType()), ("vl_fob", T.StringType())]])
    rows = [("m_2026_mai.json", "EXPORT", 0, True, "X", "null", '"1.002"', None, "01", "02",
             None, None),
            ("m_2026_mai.json", "reexport", 1, True, "X", "10", "5", None, None, None, None, None),
            ("m_2026_mai.json", "import", 2, True, None, None, "5", None, None, None, "Y", "9"),
            ("m_2026_mai.json", "import", 3, False, None, None, None, None, None, None, None,
             None)]
    got = [(r.fluxo, r.valor_fob_usd, r.peso_kg, list(r.errors)) for r in
           contracts.trade_contract(spark.createDataFrame(rows, schema)).orderBy("item_idx")
           .collect()]
    assert got == [("export", 0.0, 1002.0, []), ("reexport", 10.0, 5.0, ["fluxo"]),
                   ("import", None, 5.0, ["pais", "valor_fob_usd"])]
