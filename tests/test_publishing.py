"""Publishing: one pass over the documents, failing months, emptied months, resuming, SQL tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import same, spark_rows
from tradelake.operators import documents, quality, reports
from tradelake.plans import outputs, pipeline, runs
from tradelake.session import run_folder
from tradelake.sources.lake import Lake
from tradelake.sources.tables import Landing


def test_publishing_reads_the_documents_once(spark, small_root):
    """Rows are counted where they are read: gates, quarantine and silver share one pass."""
    items = Landing(spark, small_root).trade_items
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    landing = Landing(spark, small_root, {"trade_items": items.mapInArrow(count, items.schema)})
    lake = Lake(spark, run_folder(spark, "lake"))
    pipeline.publish_source(landing, lake, "trade")
    assert lake.read_months("silver/trade").count() and lake.read_quarantine().count()
    assert read.value == items.count()


def test_positions_of_rejects_equal_those_of_all_rows(spark, small_root):
    landing = Landing(spark, small_root)
    every = documents.with_attempt_no(landing.restrict(landing.trade_items, "trade").where("is_object"))
    want = every.select("file_name", "flow", "item_idx", "attempt_no").distinct()
    got = quality.rejects(landing, "trade").select("file_name", "flow", "item_idx", F.col("attempt").alias("attempt_no"))
    assert got.count() and got.distinct().join(want, got.columns, "left_anti").count() == 0


def test_failing_month_keeps_its_silver(spark, small_root):
    landing, lake = Landing(spark, small_root), Lake(spark, run_folder(spark, "lake"))
    pipeline.publish_source(landing, lake, "trade")
    before = lake.read_months("silver/trade")
    month = before.agg(F.min("period")).first()[0]
    kept = spark_rows(before)
    # Made-up damage: all weights of one month become unreadable.
    name = landing.effective("trade").where(F.col("period") == month).first().file_name
    spoilt = landing.trade_items.withColumn(
        "metric_kg", F.when(F.col("file_name") == name, '"n/d"').otherwise(F.col("metric_kg")))
    status = pipeline.publish_source(Landing(spark, small_root, {"trade_items": spoilt}), lake, "trade")
    assert not status.where(F.col("period") == month).first().published
    assert same(spark_rows(lake.read_months("silver/trade")), kept)


def test_other_content_under_a_name_adds_to_the_quarantine(spark, small_root):
    listing = Landing(spark, small_root).landed_files
    lake = Lake(spark, run_folder(spark, "lake"))
    counts = []
    for hours in (0, 0, 5):
        later = listing.withColumn("modification_time", F.col("modification_time") + F.make_dt_interval(hours=F.lit(hours)))
        pipeline.publish_source(Landing(spark, small_root, {"landed_files": later}), lake, "port")
        counts.append(lake.read_quarantine().count())
    assert counts[0] == counts[1] and counts[2] == 2 * counts[0] > 0


@pytest.mark.parametrize("stop", ["2023-01-01", "2023-04-01"])
def test_backfill_goes_on_where_it_stopped(spark, small_root, stop):
    lake_root = run_folder(spark, "lake")
    first = pipeline.resumable_backfill(spark, small_root, lake_root, "2023-01-01", "2023-04-01", step=3, stop_after=stop)
    assert {r.run for r in first.collect()} <= {1}
    lake = Lake(spark, lake_root)
    # A made-up partly written month: silver without a record of its end.
    month = spark.createDataFrame([(dt.date(2023, 4, 1),)], "period date")
    pipeline.publish_silver(Landing(spark, small_root), lake, month)
    done = pipeline.resumable_backfill(spark, small_root, lake_root, "2023-01-01", "2023-04-01").collect()
    assert {r.period.month for r in done} == set(range(1, 5))
    late = {r.period for r in done if r.run == 2}
    assert late == {r.period for r in done if r.period > dt.date.fromisoformat(stop)}
    again = pipeline.resumable_backfill(spark, small_root, lake_root, "2023-01-01", "2023-04-01").collect()
    assert sorted(again) == sorted(done)
    direct = outputs.fact_trade_fx(spark, small_root).where("ano = '2023' and mes in ('jan', 'fev', 'mar', 'abr')")
    assert same(spark_rows(lake.read_months("gold/fato_balanca_mdic").drop("period")), spark_rows(direct))


def test_sql_tables_and_views(spark, small_root):
    """Counts by SQL equal the facts, also after a month lost its rows."""
    lake_root, database = run_folder(spark, "lake"), "made_for_the_test"
    months = ("2024-01-01", "2024-04-01")
    pipeline.medallion_backfill(spark, small_root, lake_root, *months)
    lake = Lake(spark, lake_root)
    facts = {name: lake.read_months(f"gold/{name}") for name in pipeline.GOLD_FACTS}
    try:
        listed = {r.name: r.rows for r in pipeline.register_catalog(spark, lake_root, database).collect()}
        assert {name: listed[name] for name in facts} == {name: fact.count() for name, fact in facts.items()}
        trade, crop = facts["fato_balanca_mdic"], facts["fato_origem_agricola"]
        for view, want in {"vw_mdic_resumo_mensal": reports.trade_monthly_summary(trade),
                           "vw_mdic_top_paises": reports.country_rank(trade),
                           "vw_mdic_top_capitulo": reports.trade_by_chapter(trade),
                           "vw_origem_agricola_export": reports.crop_origin_exports(crop)}.items():
            assert same(spark_rows(spark.sql(f"SELECT * FROM {database}.{view}")), spark_rows(want)), view
        month = trade.select("period").distinct().limit(1)
        lake.write_months(trade.limit(0), "gold/fato_balanca_mdic", month)
        spark.catalog.refreshTable(f"{database}.fato_balanca_mdic")
        left = lake.read_months("gold/fato_balanca_mdic")
        by_sql = spark.sql(f"SELECT * FROM {database}.fato_balanca_mdic")
        assert by_sql.count() == left.count() < listed["fato_balanca_mdic"]
        assert by_sql.where("period is null").count() == 0
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def test_replayed_batch_is_held_once(spark, small_root):
    rows = quality.quarantine_records(Landing(spark, small_root))
    assert runs.quarantine_records_replay(spark, small_root).count() == rows.count() > 0
