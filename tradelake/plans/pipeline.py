"""Medallion runs: landed documents to silver, silver to gold, with a status table.

Every run works on a set of months at once (a DataFrame of periods, one row per
month), so a backfill of years, a monthly scheduled run and a streaming
micro-batch are the same plan with a different month set. A failing source or
month never stops the others: failures are rows of the status tables.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake import domain
from tradelake.operators import gold, quality, silver
from tradelake.functions.periods import target_period, utc_date
from tradelake.operators.calendar import month_calendar_rows
from tradelake.operators.validation import SOURCES
from tradelake.sources.lake import PARTITIONS, TABLE_SCHEMAS, Lake
from tradelake.sources.landing import dated_files
from tradelake.sources.tables import Landing

LOG = logging.getLogger(__name__)

CROP_FACT = "fato_origem_agricola"
GOLD_FACTS = {
    "fato_balanca_mdic": gold.fact_trade_fx,
    "fato_movimentacao_cambio": gold.fact_port_fx,
    "fato_origem_agricola": gold.fact_crop_origin,
}


def landed_months(landing: Landing) -> DataFrame:
    """Every month with at least one effective landed file."""
    return landing.effective().select("period").distinct()


def _in_months(df: DataFrame, months: DataFrame | None) -> DataFrame:
    # The month set has one row per month: a bounded broadcast.
    return df if months is None else df.join(F.broadcast(months), "period", "left_semi")


def publish_source(landing: Landing, lake: Lake, source: str) -> DataFrame:
    """Quarantine one source's rejects, then replace the silver of its passing months.

    Reads this source's effective documents only, and once; a failing month keeps whatever
    silver it had. Returns the publication status of every effective month.
    """
    status = quality.publication(landing, (source,))
    # A batch is one landing of a document, so that other content under its name adds to it.
    landed = landing.effective().where(F.col("source") == source).select(
        F.col("file_name").alias("arquivo_origem"),
        F.concat_ws("@", "file_name", F.date_format("modification_time", "yyyyMMdd'T'HHmmss")).alias("landing"))
    rejected = quality.quarantine_records(landing, sources=(source,))
    lake.append_quarantine(rejected.join(F.broadcast(landed), "arquivo_origem"), F.col("landing"))
    lake.write_months(silver.silver(landing, source), f"silver/{source}")
    return status


def _failed_status(landing: Landing, source: str) -> DataFrame:
    """The publication status of a source whose documents could not be read."""
    known = {"source": F.lit(source), "period": F.col("period"), "file_name": F.col("file_name"),
             "passed": F.lit(False), "published": F.lit(False)}
    return landing.effective(source).select(*[
        known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in TABLE_SCHEMAS["status/publication"].fields])


def publish_silver(landing: Landing, lake: Lake, months: DataFrame | None = None) -> DataFrame:
    """Publish all sources of the months; a source that fails does not stop the others.

    The publication status of every effective month is stored and returned.
    """
    landing = landing.within(months)
    status = None
    for source in SOURCES:
        try:
            rows = publish_source(landing, lake, source)
        except PySparkException as error:
            LOG.warning("source %s failed: %s", source, error)
            rows = _failed_status(landing, source)
        status = rows if status is None else status.unionByName(rows)
    lake.write_months(status, "status/publication")
    return lake.read_months("status/publication")


def build_fact(stored: Landing, lake: Lake, name: str, months: DataFrame | None = None) -> DataFrame:
    """Write one gold fact by month, replacing the months built, and read it back."""
    lake.write_months(_in_months(GOLD_FACTS[name](stored), months), f"gold/{name}", months)
    if name == CROP_FACT:
        absent = _in_months(gold.crosswalk_orphans(stored), months)
        lake.write_months(absent, "status/crosswalk_orphans", months)
        crops = [r[0] for r in absent.select("cultura_conab").distinct().collect()]  # a few crops
        if crops:
            LOG.warning("crops without data in some month: %s", ", ".join(sorted(crops)))
    return lake.read_months(f"gold/{name}")


def build_gold(landing: Landing, lake: Lake, months: DataFrame | None = None) -> DataFrame:
    """Build the three gold facts of the ready months from the lake's silver.

    A fact that fails does not stop the others. If the crop-origin fact fails, for instance
    for want of its crosswalk, the months' crop status says so. Returns their readiness.
    """
    stored = landing.within(months, lake)
    readiness = _in_months(gold.source_readiness(stored), months)
    for name in GOLD_FACTS:
        try:
            build_fact(stored, lake, name, months)
        except PySparkException as error:
            LOG.warning("fact %s failed: %s", name, error)
            failed = F.when(F.col("ready"), F.lit("failed"))
            readiness = readiness.withColumn("crop_status", failed) if name == CROP_FACT \
                else readiness.withColumn("ready", F.lit(False))
    lake.write_months(readiness, "status/readiness", months)
    return lake.read_months("status/readiness")


def batch_status_report(lake: Lake, months: DataFrame | None = None) -> DataFrame:
    """Per month: failed sources and stages, gold row counts and a severity.

    A required source (port, fx, trade) that landed but did not publish is an
    error; a failed crop workbook is a warning; a month with no crop workbook
    is not a failure.
    """
    pub = lake.read_months("status/publication")
    ready = lake.read_months("status/readiness")
    published = {s: F.coalesce(F.bool_or(F.when(F.col("source") == s, F.col("published"))),
                                F.lit(False)) for s in SOURCES}
    failed = pub.groupBy("period").agg(
        F.array_sort(F.collect_set(F.when(~F.col("published"), F.col("source"))))
        .alias("failed_landed"),
        *[published[s].alias(f"ok_{s}") for s in domain.REQUIRED_SOURCES])
    counts = None
    for name in GOLD_FACTS:
        c = lake.read_months(f"gold/{name}").groupBy("period").agg(
            F.count(F.lit(1)).alias(f"{name}_rows"))
        counts = c if counts is None else counts.join(c, "period", "full_outer")
    base = ready if months is None else months.join(ready, "period", "left")
    rows = (base.join(failed, "period", "left").join(counts, "period", "left"))
    # Failed: landed but unpublished, or a required source that never landed.
    not_landed = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.col(f"ok_{s}"), F.lit(False)), F.lit(s))
        for s in domain.REQUIRED_SOURCES]))
    failed_sources = F.array_sort(F.array_distinct(F.concat(
        F.coalesce(F.col("failed_landed"), F.array().cast("array<string>")), not_landed)))
    rows = rows.withColumn("ready", F.coalesce(F.col("ready"), F.lit(False)))
    required_failed = F.size(F.array_intersect(
        failed_sources, F.array(*[F.lit(s) for s in domain.REQUIRED_SOURCES]))) > 0
    stages = F.array_compact(F.array(
        *[F.when(F.array_contains(failed_sources, s), F.lit(f"silver:{s}")) for s in SOURCES],
        F.when(~F.col("ready"), F.lit("gold"))))
    severity = (F.when(required_failed | ~F.col("ready"), F.lit("error"))
                .when(F.col("crop_status") == "failed", F.lit("warning"))
                .otherwise(F.lit("ok")))
    return rows.select(
        "period", failed_sources.alias("failed_sources"), stages.alias("failed_stages"),
        *[F.coalesce(F.col(f"{n}_rows"), F.lit(0)).alias(f"{n}_rows") for n in GOLD_FACTS],
        "crop_status", severity.alias("severity"))


def month_range(landing: Landing, start: str | None = None, end: str | None = None) -> DataFrame:
    """Every month from `start` to `end`, cut to the landed months, which are also the defaults."""
    bounds = landed_months(landing).agg(
        F.greatest(F.min("period"), F.trunc(F.lit(start).cast("date"), "MM")).alias("lo"),
        F.least(F.max("period"), F.trunc(F.lit(end).cast("date"), "MM")).alias("hi"))
    return _stored_months(landing, bounds.where("lo <= hi").select(
        F.explode(month_calendar_rows(F.col("lo"), F.col("hi"))).alias("period")))


def medallion_backfill(spark: SparkSession, root: str, lake_root: str,
                       start: str | None = None, end: str | None = None,
                       landing: Landing | None = None) -> DataFrame:
    """Silver and gold for every month from `start` to `end` in one run.

    The range is cut to the landed months, which are also its defaults. Returns the batch
    status report.
    """
    landing = landing or Landing(spark, root)
    lake = Lake(spark, lake_root)
    months = month_range(landing, start, end)
    publish_silver(landing, lake, months)
    build_gold(landing, lake, months)
    return batch_status_report(lake, months)


def resumable_backfill(spark: SparkSession, root: str, lake_root: str,
                       start: str | None = None, end: str | None = None, step: int | None = None,
                       stop_after: str | None = None) -> DataFrame:
    """The same backfill, which goes on where an earlier start with the same lake stopped.

    The lake records the months whose stages were all tried, even if some failed, after
    everything else of them is written. A start skips these and does the others anew, also
    those that were only partly written. `step` months are finished together (all at once by
    default); smaller steps lose less work when a run is interrupted. `stop_after` ends this
    start early. Corrections that land later are the business of `apply_corrections`.

    Returns the recorded months of the range: period, run (the start that did it), finished_at.
    """
    landing, lake = Landing(spark, root), Lake(spark, lake_root)
    span = month_range(landing, start, end)
    finished = lake.read_months("status/finished")
    run = (finished.agg(F.max("run")).first()[0] or 0) + 1
    todo = span.join(finished, "period", "left_anti")
    if stop_after:
        todo = todo.where(F.col("period") <= F.lit(stop_after).cast("date"))
    left = [month for month, in todo.orderBy("period").collect()]  # one value a month
    for low in range(0, len(left), step or len(left) or 1):
        part = left[low: low + (step or len(left))]
        months = _stored_months(landing, span.where(F.col("period").isin(part)))
        publish_silver(landing, lake, months)
        build_gold(landing, lake, months)
        lake.write_months(months.select("period", F.lit(run).alias("run"), F.current_timestamp().alias("finished_at")),
                          "status/finished")
    return lake.read_months("status/finished").join(span, "period", "left_semi")


def corrected_months(landing: Landing, lake: Lake) -> DataFrame:
    """Months whose effective file differs from the one their stored status used."""
    stored = lake.read_months("status/publication").select(
        "source", "period", F.col("file_name").alias("stored_file"))
    current = landing.effective().select("source", "period", "file_name")
    changed = current.join(stored, ["source", "period"], "left").where(
        F.col("stored_file").isNull() | (F.col("stored_file") != F.col("file_name")))
    return changed.select("period").distinct()


def apply_corrections(landing: Landing, lake: Lake) -> DataFrame:
    """Rebuild silver and gold of corrected or newly landed months only.

    Every other month is left untouched. Returns the status report of the
    rebuilt months.
    """
    months = _stored_months(landing, corrected_months(landing, lake))
    publish_silver(landing, lake, months)
    build_gold(landing, lake, months)
    return batch_status_report(lake, months)


def _stored_months(landing: Landing, months: DataFrame) -> DataFrame:
    # The month set is decided before any table is rewritten, so store it first.
    return landing.control(f"months-{uuid.uuid4().hex}", lambda: months)


def monthly_scheduled_run(spark: SparkSession, root: str, lake_root: str,
                          run_date: dt.date | None = None, cutoff_day: int = 15,
                          strict: bool = True) -> DataFrame:
    """Refresh the month targeted by the publication-lag rule on `run_date`.

    `run_date` defaults to the latest modification date in the landing
    listing. In strict mode gold is built only when every required source
    published that month. Returns the month's status report.
    """
    landing = Landing(spark, root)
    if run_date is None:
        day = landing.landed_files.agg(utc_date(F.max("modification_time")).alias("d"))
    else:
        day = spark.range(1).select(F.lit(run_date).cast("date").alias("d"))
    month = _stored_months(landing, day.select(target_period(F.col("d"), cutoff_day)
                                               .alias("period")))
    lake = Lake(spark, lake_root)
    status = publish_silver(landing, lake, month)
    required_ok = status.join(month, "period", "left_semi").where(
        F.col("source").isin(*domain.REQUIRED_SOURCES) & F.col("published")).select(
        "source").distinct().count() == len(domain.REQUIRED_SOURCES)
    if required_ok or not strict:
        build_gold(landing, lake, month)
    else:
        lake.write_months(gold.source_readiness(landing.within(month, lake)).join(month, "period", "left_semi"),
                          "status/readiness")
    return batch_status_report(lake, month)


# The reporting views in Spark SQL; {0} is the database.
CATALOG_VIEWS = {
    "vw_mdic_resumo_mensal": """
        SELECT ano, mes, fluxo, CAST(sum(CAST(valor_fob_usd AS DECIMAL(38, 10))) AS DOUBLE) AS valor_fob_usd,
          CAST(sum(CAST(valor_fob_brl AS DECIMAL(38, 10))) AS DOUBLE) AS valor_fob_brl,
          max(ptax_media_venda) AS ptax_media_venda
        FROM {0}.fato_balanca_mdic GROUP BY ano, mes, fluxo""",
    "vw_mdic_top_paises": """
        SELECT *, dense_rank() OVER (PARTITION BY ano, mes, fluxo ORDER BY valor_fob_usd DESC) AS rank_pais
        FROM (SELECT ano, mes, fluxo, pais, CAST(sum(CAST(valor_fob_usd AS DECIMAL(38, 10))) AS DOUBLE) AS valor_fob_usd
              FROM {0}.fato_balanca_mdic GROUP BY ano, mes, fluxo, pais)""",
    "vw_mdic_top_capitulo": """
        SELECT ano, mes, fluxo, left(ncm, 2) AS capitulo_ncm,
          CAST(sum(CAST(valor_fob_usd AS DECIMAL(38, 10))) AS DOUBLE) AS valor_fob_usd,
          CAST(sum(CAST(peso_kg AS DECIMAL(38, 10))) AS DOUBLE) AS peso_kg
        FROM {0}.fato_balanca_mdic GROUP BY ano, mes, fluxo, left(ncm, 2)""",
    "vw_origem_agricola_export": """
        SELECT ano, mes, estado, mercadoria,
          CAST(sum(CAST(volume_toneladas_estimado AS DECIMAL(38, 10))) AS DOUBLE) AS volume_toneladas_estimado
        FROM {0}.fato_origem_agricola WHERE sentido = 'Exportação' GROUP BY ano, mes, estado, mercadoria""",
}


def register_catalog(spark: SparkSession, lake_root: str, database: str) -> DataFrame:
    """Create the gold facts as partitioned SQL tables, and the four reporting views on them.

    The tables read the lake's files in place and are partitioned by year and month; the views
    are part of the catalog and last as long as it does. Run it again after new months were
    built. Returns one row per catalog object with its kind and row count.
    """
    lake = Lake(spark, lake_root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in GOLD_FACTS:
        schema = T.StructType(TABLE_SCHEMAS[f"gold/{name}"].fields + PARTITIONS.fields)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet "
                  f"PARTITIONED BY (year, month) LOCATION '{lake.path(f'gold/{name}')}'")
        spark.catalog.recoverPartitions(f"{database}.{name}")
    for view, query in CATALOG_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {query.format(database)}")
    return reduce(DataFrame.unionByName, [
        spark.table(f"{database}.{name}").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows")
        for kind, names in (("table", GOLD_FACTS), ("view", CATALOG_VIEWS)) for name in names])


def touched_months(batch: DataFrame) -> DataFrame:
    """Months named by the dated files of a batch of landing-listing rows."""
    return dated_files(batch).where(F.col("period").isNotNull()).select("period").distinct()
