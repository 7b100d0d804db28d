"""Runs over a lake: one source alone, failures that stay local, corrections and clearing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tradelake.operators import gold, port
from tradelake.plans import outputs, pipeline
from tradelake.session import run_folder
from tradelake.sources.lake import Lake
from tradelake.sources.tables import Landing
from tradelake.streaming.refresh import incremental_refresh


def linked_root(root, without):
    """The landed tables of a folder, some of them missing."""
    new = tempfile.mkdtemp(prefix="landing-")
    for name in os.listdir(root):
        if name.removesuffix(".parquet") not in without:
            os.symlink(os.path.join(root, name), os.path.join(new, name))
    return new


def test_rates_need_no_trade_rows(spark, small_root):
    root = linked_root(small_root, {"trade_items", "crop_cells", "port_grid"})
    assert outputs.fx_silver_clean(spark, root).count() > 0


@pytest.mark.parametrize("missing", ["crop_cells", "commodity_crop_map"])
def test_backfill_goes_on_without_crops(spark, small_root, missing):
    lake = run_folder(spark, "lake")
    root = linked_root(small_root, {missing})
    report = pipeline.medallion_backfill(spark, root, lake, "2024-01-01", "2024-06-01").collect()
    assert 0 < len(report) <= 6
    built = [r for r in report if r.fato_balanca_mdic_rows]
    assert built and all(r.fato_movimentacao_cambio_rows for r in built)
    assert "failed" in {r.crop_status for r in built}


def test_open_ended_backfill_stops_at_the_last_month(spark, small_root):
    landing = Landing(spark, small_root)
    last = pipeline.landed_months(landing).agg(F.max("period")).first()[0]
    report = pipeline.medallion_backfill(spark, small_root, run_folder(spark, "lake"), str(last))
    assert [r.period for r in report.collect()] == [last]


def test_rebuilt_month_without_rows_is_cleared(spark):
    lake, month = Lake(spark, run_folder(spark, "lake")), dt.date(2024, 1, 1)
    months = spark.createDataFrame([(month,)], "period date")
    rows = spark.createDataFrame([(month, "Trigo")], "period date, cultura_conab string")
    lake.write_months(rows, "status/crosswalk_orphans", months)
    assert lake.read_months("status/crosswalk_orphans").count() == 1
    lake.write_months(rows.limit(0), "status/crosswalk_orphans", months)
    assert lake.read_months("status/crosswalk_orphans").count() == 0


def test_one_month_reads_one_partition(spark, small_root):
    lake = Lake(spark, run_folder(spark, "lake"))
    lake.write_months(gold.fact_port_fx(Landing(spark, small_root)), "gold/fato_movimentacao_cambio")
    month = dt.date(2024, 3, 1)
    one = lake.read_months("gold/fato_movimentacao_cambio", month, month)
    assert one.count()
    assert {r.period for r in one.select("period").distinct().collect()} == {month}
    filters = one._jdf.queryExecution().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "year" in filters and "month" in filters


def test_corrections_that_arrive_later_are_applied(spark, small_root):
    """Two listing files, the second with the corrections, give the gold of a full run."""
    listing = spark.read.parquet(f"{small_root}/landed_files.parquet")
    folder, lake = run_folder(spark, "listing"), run_folder(spark, "lake")
    late = F.col("path").contains("retificado")
    for part, rows in enumerate((listing.where(~late), listing.where(late))):
        rows.coalesce(1).write.parquet(f"{folder}/part{part}")
        incremental_refresh(spark, small_root, lake, f"{lake}-checkpoint", f"{folder}/part*", "*.parquet")
    stored = Lake(spark, lake).read_months("gold/fato_balanca_mdic").drop("period")
    direct = outputs.fact_trade_fx(spark, small_root)
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0


def test_rows_without_page_text_belong_to_their_page(spark):
    """A made-up report: only the first row of the page carries the page's text."""
    text = "Movimento geral no Porto de Santos"
    cells = [["", "", "TOTAL", "TOTAL"], ["", "Soja", "1", "2"], ["TOTAL GERAL", "", "1", "2"]]
    grid = spark.createDataFrame(
        [("r.pdf", 3, text if i == 0 else None, 0, i, c) for i, c in enumerate(cells)],
        "file_name string, page int, page_text string, table_idx int, row_idx int, cells array<string>")
    located = port.report_table_locate(grid)
    assert [tuple(r) for r in located.collect()] == [("r.pdf", 3, 0, 2, 3)]
    assert port.report_detail_rows(grid, located).count() == 1
