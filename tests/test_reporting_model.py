"""Stored report sums and the published reporting model."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from frames import same, spark_rows
from tradelake.operators import gold, measures, reports
from tradelake.plans import reporting
from tradelake.session import run_folder
from tradelake.sources.lake import Lake
from tradelake.sources.tables import Landing
from tradelake.streaming.sums import follow_sums, running_sums


def test_running_sums_do_not_depend_on_batches(spark, small_root):
    """A correction that cannot be published changes nothing, whatever it arrives with."""
    listing = Landing(spark, small_root).landed_files
    late = F.col("path").contains("retificado")
    corrected = [r.path.split("/")[-1] for r in listing.where(late & (F.col("source") == "trade")).collect()]
    assert len(corrected) > 1
    root = tempfile.mkdtemp(prefix="landing-")
    for name in os.listdir(small_root):
        if not name.startswith("trade_items"):
            os.symlink(os.path.join(small_root, name), os.path.join(root, name))
    # Made-up damage: the weights of one correction are unreadable.
    items = Landing(spark, small_root).trade_items.withColumn("metric_kg", F.when(
        F.col("file_name") == corrected[0], '"n/d"').otherwise(F.col("metric_kg")))
    items.write.parquet(f"{root}/trade_items.parquet")

    found = []
    for cuts in ([F.lit(True)], [~late, late]):
        folder, lake = run_folder(spark, "listing"), run_folder(spark, "lake")
        for i, part in enumerate(cuts):
            listing.where(part).coalesce(1).write.parquet(f"{folder}/part{i}")
            follow_sums(spark, root, lake, f"{lake}-checkpoint", f"{folder}/part*", "*.parquet")
        found.append(Lake(spark, lake))
    assert same(*[spark_rows(running_sums(lake)) for lake in found])
    usual = Landing(spark, root, {"landed_files": listing.where(~F.col("path").endswith(corrected[0]))})
    fact = gold.fact_trade_fx(usual)
    sums = found[0].read_months("sums/trade")
    assert same(spark_rows(reports.trade_balance(sums)), spark_rows(reports.trade_balance(fact)))
    assert same(spark_rows(reports.country_rank(sums)), spark_rows(reports.country_rank(fact)))


def test_failed_refresh_leaves_the_model(spark, small_root, monkeypatch):
    landing, model = Landing(spark, small_root), run_folder(spark, "model")
    assert reporting.refresh_model(landing, model) == 1
    before = spark_rows(reporting.model_listing(spark, model))
    fewer = Landing(spark, small_root, {"landed_files": landing.landed_files.where("not path like '%2024%'")})
    with monkeypatch.context() as patch:
        patch.setattr(measures, "trade_sums", lambda fact: fact.withColumn("bad", F.raise_error(F.lit("made up"))))
        with pytest.raises(Exception, match="made up"):
            reporting.refresh_model(fewer, model)
    assert same(spark_rows(reporting.model_listing(spark, model)), before)
    assert reporting.refresh_model(fewer, model) == 2
    listed = reporting.model_listing(spark, model)
    assert listed.where("year(data) = 2024").count() == 0 and listed.where("not in_calendar").count() == 0
    trade = listed.where("table_name in ('trade_monthly_summary', 'country_rank', 'trade_by_chapter')")
    spread = trade.groupBy("data").agg(F.count("*").alias("n"), (F.max("total") - F.min("total")).alias("gap"))
    assert spread.count() and spread.where("n <> 3 or gap > 0.001").count() == 0
