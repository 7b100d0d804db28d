"""Past versions of the dashboard's figures."""

import datetime as dt

from pyspark.sql import functions as F

from tradelake.operators import gold, reports
from tradelake.plans import history
from tradelake.session import stored
from tradelake.sources.tables import Landing
from tradelake.streaming.sums import publishable


def test_versions_begin_when_all_sources_are_there(spark):
    """Made-up documents: a correction before the month is complete, two sources at one time."""
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    rows = [("port", may, 1), ("port", may, 2), ("fx", may, 2), ("trade", may, 3), ("trade", may, 5), ("fx", may, 5),
            ("port", may, 9), ("port", june, 1), ("trade", june, 1)]
    documents = spark.createDataFrame([(s, p, dt.datetime(2024, 7, day)) for s, p, day in rows],
                                      "source string, period date, modification_time timestamp")
    found = history.month_versions(documents).orderBy("version").collect()
    assert [(r.period, r.version, r.known_from.day, r.sources) for r in found] == [
        (may, 1, 3, "trade"), (may, 2, 5, "fx,trade"), (may, 3, 9, "port")]


def test_versions_equal_the_landing_of_their_time(spark, small_root):
    landing = Landing(spark, small_root)
    versions = stored(history.publication_history(landing), "history")
    changed = versions.where("version > 1").select("period").distinct()
    rows = versions.join(changed, "period").collect()
    assert len(rows) > 2
    for row in rows:
        month = spark.createDataFrame([(row.period,)], "period date")
        then = publishable(Landing(spark, small_root, {
            "landed_files": landing.landed_files.where(F.col("modification_time") <= row.known_from)}, months=month))
        balance, = reports.trade_balance(gold.fact_trade_fx(then)).collect()
        assert all(balance[c] == row[c] for c in ("export_usd", "import_usd", "saldo_usd", "saldo_brl"))


def test_failing_corrections_never_take_effect(spark, small_root):
    listing = Landing(spark, small_root).landed_files.where("path like '%2021%'")
    # Made-up damage: the weights of all corrections are unreadable.
    items = Landing(spark, small_root).trade_items.withColumn("metric_kg", F.when(
        F.col("file_name").contains("retificado"), '"n/d"').otherwise(F.col("metric_kg")))
    corrected = F.col("file_name").contains("retificado")
    for tables, some in (({}, True), ({"trade_items": items}, False)):
        documents = history.effective_documents(Landing(spark, small_root, {"landed_files": listing, **tables}))
        assert (documents.where(corrected).count() > 0) == some
        assert documents.where(~corrected).count() > 0
