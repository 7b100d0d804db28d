"""What the dashboard said about each month at any time, and which documents changed it.

A document takes effect when it lands, if it can be published, and replaces its source's earlier
one for that month. The figures of a past version come from the documents then in effect, so they
follow from the landing alone and need no snapshots of the lake.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.numbers import exact_sum
from tradelake.operators import gold, quality, reports
from tradelake.session import stored
from tradelake.sources.landing import dated_files
from tradelake.sources.tables import SCHEMAS, Landing

REQUIRED = ("fx", "port", "trade")


def _by_number(landing: Landing, files: DataFrame, number: str) -> Iterator[tuple[int, Landing]]:
    """For each number, the landing with the files of that number only.

    A number names one file at most per source and month, so there are as many steps as a month
    has corrections, and each step reads only the months that have so many.
    """
    for n in range(1, (files.agg(F.max(number)).first()[0] or 0) + 1):
        chosen = files.where(F.col(number) == n).select(*SCHEMAS["landed_files"].fieldNames())
        yield n, Landing(landing.spark, landing.root, {**landing.overrides, "landed_files": chosen}, months=landing.months)


def effective_documents(landing: Landing) -> DataFrame:
    """Every document that ever took effect: the landed file, its ``file_name`` and ``period``.

    Of documents of one source and month that landed at the same time, the larger path counts.
    """
    order = Window.partitionBy("source", "period").orderBy("modification_time", "path")
    files = dated_files(landing.landed_files).where(F.col("period").isNotNull() & F.col("source").isin(*REQUIRED))
    files = stored(files.withColumn("nth", F.row_number().over(order)), "documents")
    passed = [quality.publication(one, REQUIRED).where("published").select("source", "period", F.lit(n).alias("nth"))
              for n, one in _by_number(landing, files, "nth")]
    published = reduce(DataFrame.unionByName, passed, files.where("false").select("source", "period", "nth"))
    best = F.row_number().over(Window.partitionBy("source", "period", "modification_time").orderBy(F.desc("path")))
    return (files.join(F.broadcast(published), ["source", "period", "nth"], "left_semi")  # one row a document
            .withColumn("best", best).where("best = 1").drop("best", "nth"))


def month_versions(documents: DataFrame) -> DataFrame:
    """(period, version, known_from, sources): when each month was published or changed."""
    start = (documents.groupBy("period", "source").agg(F.min("modification_time").alias("start"))
             .groupBy("period").agg(F.max("start").alias("start"), F.count("*").alias("ready"))
             .where(F.col("ready") == len(REQUIRED)))
    times = documents.join(start, "period").where("modification_time >= start").groupBy(
        "period", F.col("modification_time").alias("known_from")).agg(
        F.concat_ws(",", F.array_sort(F.collect_set("source"))).alias("sources"))
    version = F.row_number().over(Window.partitionBy("period").orderBy("known_from"))
    return times.select("period", version.alias("version"), "known_from", "sources")


def publication_history(landing: Landing) -> DataFrame:
    """One row per month and time at which it was first published or a document changed it.

    The figures are those of the trade balance and the port fact, built from the documents in
    effect at that time.
    """
    documents = stored(effective_documents(landing), "effective")
    versions = stored(month_versions(documents), "versions")
    last = F.row_number().over(Window.partitionBy("source", "period", "version").orderBy(F.desc("modification_time")))
    known = documents.join(versions.select("period", "version", "known_from"), "period").where(
        "modification_time <= known_from").withColumn("last", last).where("last = 1")
    figures = versions.where("false").selectExpr(
        "period", "version", *[f"cast(null as double) {c}" for c in
                               ("export_usd", "import_usd", "saldo_usd", "saldo_brl", "port_tonnes")])
    for n, then in _by_number(landing, stored(known, "known"), "version"):
        tonnes = gold.fact_port_fx(then).groupBy("period").agg(exact_sum(F.col("volume_toneladas")).alias("port_tonnes"))
        balance = reports.trade_balance(gold.fact_trade_fx(then)).join(tonnes, "period", "left")
        figures = figures.unionByName(balance.withColumn("version", F.lit(n)).select(*figures.columns))
    before = F.lag("saldo_usd").over(Window.partitionBy("period").orderBy("version"))
    return versions.join(figures, ["period", "version"], "left").select(
        "period", "version", "known_from", "sources", "export_usd", "import_usd", "saldo_usd", "saldo_brl",
        "port_tonnes", (F.col("saldo_usd") - before).alias("saldo_usd_change"))
