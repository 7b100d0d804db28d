"""Link rules, UTC dates, and the order and captions of the origin page."""

import pytest
from pyspark.sql import functions as F

from frames import same, spark_rows
from tradelake.operators import calendar, reports
from tradelake.plans import outputs
from tradelake.sources import landing


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Asia/Tokyo"])
def test_dates_do_not_depend_on_the_session(spark, small_root, zone):
    listing = spark.read.parquet(f"{small_root}/landed_files.parquet")
    want = [spark_rows(f(listing)) for f in (calendar.target_period, landing.landing_listing)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert [spark_rows(f(listing)) for f in (calendar.target_period, landing.landing_listing)] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_origins_come_largest_first_with_imports_last(spark, small_root):
    estimates = [r.volume_escoado_pelo_porto_ton for r in outputs.origin_ranking(spark, small_root).collect()]
    known = [e for e in estimates if e is not None]
    assert known == sorted(known, reverse=True) and estimates == known + [None] * (len(estimates) - len(known))
    assert len(known) < len(estimates)


def test_captions_and_tiles(spark):
    rows = spark.createDataFrame([("2026", "jan", "Soja", "MT", 0.29), ("2025", "mai", "Soja", "GO", 0.0)],
                                 "ano string, mes string, mercadoria string, estado string, share double")
    assert {(r.periodo, r.rotulo) for r in reports.report_labels(rows).collect()} == {
        ("Dez/25 → Jan/26", "MT\n29%"), ("Abr/25 → Mai/25", "GO\n0%")}


def test_volume_change_in_months_without_rows(spark):
    """Made-up tonnes: a commodity that vanishes, also into a month that no row has."""
    rows = [("2024-01-01", "Soja", 10.0), ("2024-03-01", "Milho", 4.0)]
    fact = spark.createDataFrame(rows, "period string, mercadoria string, volume_toneladas double").withColumn(
        "period", F.to_date("period"))
    got = {(str(r.period)[:7], r.mercadoria): (r.volume, r.volume_anterior, r.change) for r in reports.volume_mom(fact).collect()}
    assert got == {("2024-01", "Soja"): (10.0, None, None), ("2024-02", "Soja"): (None, 10.0, -1.0),
                   ("2024-03", "Milho"): (4.0, None, None)}
    assert same(spark_rows(reports.volume_mom(fact.limit(0))), spark_rows(fact.limit(0)))
