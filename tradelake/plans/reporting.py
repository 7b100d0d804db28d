"""The reporting model: the dashboard's tables and their shared calendar, published together.

A refresh writes all tables to a folder of its own and then adds one row to the list of
published versions. Readers take the tables of the last version listed, so they never see a half
written refresh, rows of an earlier one, or tables of different ages; a refresh that fails leaves
the model as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake import domain
from tradelake.operators import calendar, gold, measures, reports
from tradelake.session import stored
from tradelake.sources.tables import Landing

# The tables and the figure that adds up in each.
TABLES = {"trade_monthly_summary": "valor_fob_usd", "country_rank": "valor_fob_usd", "trade_by_chapter": "valor_fob_usd",
          "fact_port_fx": "volume_toneladas", "crop_origin_exports": "volume_toneladas_estimado"}
CALENDAR = "calendar"
VERSIONS = "version long, published_at timestamp"


def published_versions(spark: SparkSession, model_root: str) -> DataFrame:
    """All refreshes that were published, none for a new model."""
    try:
        return spark.read.schema(VERSIONS).parquet(f"{model_root}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSIONS)


def last_version(spark: SparkSession, model_root: str) -> int:
    return published_versions(spark, model_root).agg(F.max("version")).first()[0] or 0


def read_model(spark: SparkSession, model_root: str, table: str) -> DataFrame:
    """A table of the last published refresh; later refreshes do not change the rows it reads."""
    return spark.read.parquet(f"{model_root}/version={last_version(spark, model_root)}/{table}")


def model_tables(landing: Landing) -> dict[str, DataFrame]:
    """The five tables, each row with the first day of its month, and the calendar."""
    trade = stored(measures.trade_sums(gold.fact_trade_fx(landing)), "trade-sums")
    tables = {"trade_monthly_summary": reports.trade_monthly_summary(trade), "country_rank": reports.country_rank(trade),
              "trade_by_chapter": reports.trade_by_chapter(trade), "fact_port_fx": gold.fact_port_fx(landing).drop("period"),
              "crop_origin_exports": reports.crop_origin_exports(gold.fact_crop_origin(landing))}
    last = landing.effective().agg(F.max("period").alias("last")).where("last is not null")
    days = last.select(F.explode(calendar.month_calendar_rows(F.to_date(F.lit(domain.HISTORY_FLOOR)), F.col("last")))
                       .alias("Data"))
    return {name: gold.calendar_attach(rows).drop("mes_numero") for name, rows in tables.items()} | {
        CALENDAR: calendar.calendar_columns(days)}


def refresh_model(landing: Landing, model_root: str) -> int:
    """Write a new version of all tables and publish it; returns its number.

    A number whose refresh failed is used again, so its leftovers are overwritten.
    """
    spark, version = landing.spark, last_version(landing.spark, model_root) + 1
    for name, rows in model_tables(landing).items():
        rows.write.mode("overwrite").parquet(f"{model_root}/version={version}/{name}")
    (spark.range(1).select(F.lit(version).cast("long").alias("version"), F.current_timestamp().alias("published_at"))
     .coalesce(1).write.mode("append").parquet(f"{model_root}/published"))
    return version


def model_listing(spark: SparkSession, model_root: str) -> DataFrame:
    """What each month holds: rows and total of every table, and whether the calendar has the month."""
    known = read_model(spark, model_root, CALENDAR).select(F.col("Data").alias("data"), F.lit(True).alias("known"))
    parts = [read_model(spark, model_root, name).groupBy("data").agg(
        F.count("*").alias("row_count"), measures.total(value).cast("double").alias("total")).select(
        F.lit(name).alias("table_name"), "data", "row_count", "total") for name, value in TABLES.items()]
    return reduce(DataFrame.unionByName, parts).join(F.broadcast(known), "data", "left").select(
        "table_name", "data", "row_count", "total", F.coalesce("known", F.lit(False)).alias("in_calendar"))
