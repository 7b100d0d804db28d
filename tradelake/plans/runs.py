"""Whole runs of the pipeline jobs, each into a new lake under the shared folder.

Each function takes ``(spark, root)`` like the named outputs, runs its job over
the landed tables under `root` into a fresh lake in the session's shared
checkpoint folder, and returns the job's status table read back from the lake.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import gold, quality, star
from tradelake.plans import history, pipeline, recovery, reporting
from tradelake.session import run_folder, stored
from tradelake.sources.lake import Lake
from tradelake.sources.tables import Landing
from tradelake.streaming.refresh import incremental_refresh as stream_refresh
from tradelake.streaming.sums import follow_sums, running_sums


def medallion_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Silver and gold for every landed month; the batch status report."""
    return pipeline.medallion_backfill(spark, root, run_folder(spark, "lake"))


def batch_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month: failed sources and stages, gold row counts, severity."""
    lake_root = run_folder(spark, "lake")
    pipeline.medallion_backfill(spark, root, lake_root)
    return pipeline.batch_status_report(Lake(spark, lake_root))


def silver_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish silver for every landed month; the stored publication status."""
    return pipeline.publish_silver(Landing(spark, root), Lake(spark, run_folder(spark, "lake")))


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Publish silver, then build gold for every ready month; the readiness table."""
    landing = Landing(spark, root)
    lake = Lake(spark, run_folder(spark, "lake"))
    pipeline.publish_silver(landing, lake)
    return pipeline.build_gold(landing, lake)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing listing through silver and gold, then restart once.

    The second start finds nothing new in its checkpoint and changes nothing;
    the status report after both runs is returned.
    """
    folder = run_folder(spark, "stream")
    stream_refresh(spark, root, f"{folder}/lake", f"{folder}/checkpoint")
    return stream_refresh(spark, root, f"{folder}/lake", f"{folder}/checkpoint")


def running_report_sums(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing listing into stored sums, restart once, and read the sums back."""
    folder = run_folder(spark, "stream")
    for _ in range(2):  # the second start finds nothing new
        follow_sums(spark, root, f"{folder}/lake", f"{folder}/checkpoint")
    return running_sums(Lake(spark, f"{folder}/lake"))


def monthly_scheduled_run(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the month targeted on the latest landing date, strict on sources."""
    return pipeline.monthly_scheduled_run(spark, root, run_folder(spark, "lake"))


def gold_sql_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Backfill, then expose gold tables and reporting views to SQL; their listing."""
    lake_root, database = run_folder(spark, "lake"), f"lake_{uuid.uuid4().hex}"
    pipeline.medallion_backfill(spark, root, lake_root)
    listed = stored(pipeline.register_catalog(spark, lake_root, database), "catalog")
    spark.sql(f"DROP DATABASE {database} CASCADE")  # of this run alone
    return listed


def backfill_resume(spark: SparkSession, root: str, stop_after: str = "2022-12-01") -> DataFrame:
    """A backfill that stops after a month, and a second start that finishes it.

    One row per month: which start did it, and its rows in the three gold facts.
    """
    lake_root = run_folder(spark, "lake")
    pipeline.resumable_backfill(spark, root, lake_root, stop_after=stop_after)
    finished = pipeline.resumable_backfill(spark, root, lake_root)
    counts = pipeline.batch_status_report(Lake(spark, lake_root), finished.select("period"))
    return finished.join(counts, "period").select(
        "period", "run", F.col("fato_movimentacao_cambio_rows").alias("port_rows"),
        F.col("fato_balanca_mdic_rows").alias("trade_rows"), F.col("fato_origem_agricola_rows").alias("crop_rows"))


def reporting_model_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the reporting model and list what each month of its tables holds."""
    model = run_folder(spark, "model")
    reporting.refresh_model(Landing(spark, root), model)
    return reporting.model_listing(spark, model)


def publication_history(spark: SparkSession, root: str) -> DataFrame:
    """What each month's figures were at any time, and which sources changed them."""
    return history.publication_history(Landing(spark, root))


def trade_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Store the trade fact as a star and report each partner from it."""
    folder = run_folder(spark, "star")
    star.write_star(stored(gold.fact_trade_fx(Landing(spark, root)), "trade-fact"), folder)
    return star.partner_report(spark, folder)


def legacy_layout_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Publish trade, then take back rejected rows of the older layout; what each month gained."""
    landing, lake = Landing(spark, root), Lake(spark, run_folder(spark, "lake"))
    pipeline.publish_source(landing, lake, "trade")
    return recovery.recover_older_layout(landing, lake)


def quarantine_records_replay(spark: SparkSession, root: str) -> DataFrame:
    """All rejected rows appended twice as one batch, as after a restart; the table holds them once."""
    lake, landing = Lake(spark, run_folder(spark, "lake")), Landing(spark, root)
    for _ in range(2):
        lake.append_quarantine(quality.quarantine_records(landing), "replayed")
    return lake.read_quarantine().drop("batch_id")


def lake_write(spark: SparkSession, root: str) -> DataFrame:
    """Write silver trade months, rewrite the latest month alone; rows per month.

    The rewrite replaces only its own month partition, so every other month
    keeps the rows of the first write.
    """
    landing = Landing(spark, root)
    lake = Lake(spark, run_folder(spark, "lake"))
    rows = pipeline.silver.trade_silver(landing)
    lake.write_months(rows, "silver/trade")
    latest = lake.read_months("silver/trade").agg(F.max("period").alias("period"))
    lake.write_months(rows.join(F.broadcast(latest), "period", "left_semi"), "silver/trade")
    return lake.read_months("silver/trade").groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"))


def lake_read(spark: SparkSession, root: str) -> DataFrame:
    """Publish silver, then read the trade table back with its explicit schema."""
    lake = Lake(spark, run_folder(spark, "lake"))
    pipeline.publish_silver(Landing(spark, root), lake)
    return lake.read_months("silver/trade")
