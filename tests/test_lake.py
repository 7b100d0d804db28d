"""Lake writes replace one month only; reads prefer the partitioned layout."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from tradelake.plans import outputs, pipeline
from tradelake.sources.lake import Lake


def _rows(spark, period, n, pais):
    return spark.createDataFrame(
        [(period, str(period.year), "jan", "export", pais, 1.0, 2.0, None, None, None)] * n,
        "period date, ano string, mes string, fluxo string, pais string, valor_fob_usd double, "
        "peso_kg double, concm string, co_ncm string, ncm string")


def test_rewrite_replaces_only_its_month(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    lake.write_months(_rows(spark, jan, 3, "A").unionByName(_rows(spark, feb, 2, "A")),
                      "silver/trade")
    lake.write_months(_rows(spark, feb, 5, "B"), "silver/trade")
    got = {(r.period, r.pais): r.n for r in lake.read_months("silver/trade")
           .groupBy("period", "pais").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {(jan, "A"): 3, (feb, "B"): 5}


def test_absent_table_reads_empty_with_schema(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    df = lake.read_months("silver/fx")
    assert df.count() == 0 and df.columns[0] == "period"


def test_flat_layout_fills_missing_months(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    lake = Lake(spark, root)
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    lake.write_months(_rows(spark, feb, 2, "new"), "silver/trade")
    flat = os.path.join(root, "silver/trade_flat")
    os.makedirs(flat)
    schema = pa.schema([("ano", pa.string()), ("mes", pa.string()), ("fluxo", pa.string()),
                        ("pais", pa.string()), ("valor_fob_usd", pa.float64()),
                        ("peso_kg", pa.float64()), ("concm", pa.string()), ("co_ncm", pa.string()),
                        ("ncm", pa.string())])
    for name in ["mdic_comex_2024_jan.parquet", "mdic_comex_2024_fev.parquet"]:
        table = pa.Table.from_pylist([{"ano": "2024", "mes": name[16:19], "fluxo": "export",
                                       "pais": "old", "valor_fob_usd": 1.0, "peso_kg": 2.0}],
                                     schema=schema)
        pq.write_table(table, os.path.join(flat, name))
    got = {(r.period, r.pais) for r in lake.read_months("silver/trade").collect()}
    assert got == {(jan, "old"), (feb, "new")}


def test_quarantine_replay_adds_no_duplicates(spark, small_root):
    from tradelake.operators import quality
    from tradelake.sources.tables import Landing
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    rows = quality.quarantine_records(Landing(spark, small_root), execution_id="b1")
    lake.append_quarantine(rows, "b1")
    lake.append_quarantine(rows, "b1")
    lake.append_quarantine(rows, "b2")
    counts = {r.batch_id: r.n for r in lake.read_quarantine().groupBy("batch_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts["b1"] == counts["b2"] == rows.count()


def test_backfill_gold_equals_direct_facts(spark, small_root):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    report = pipeline.medallion_backfill(spark, small_root, lake_root)
    assert report.count() > 0
    stored = Lake(spark, lake_root).read_months("gold/fato_balanca_mdic").drop("period")
    direct = outputs.fact_trade_fx(spark, small_root)
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0
