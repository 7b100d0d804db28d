"""Reporting months: publication lag, history start and the month calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import domain
from tradelake.functions.periods import month_abbrev, target_period as lag_rule, utc_date
from tradelake.operators.gold import month_calendar_between
from tradelake.sources.landing import latest_file_per_period


def with_target_period(df: DataFrame, date_col: str, cutoff_day: int = 15) -> DataFrame:
    """Add the reporting month of `date_col` under the publication-lag rule.

    Columns added: ano (year text), mes (abbreviation), mes_num, primeiro_dia and
    ultimo_dia (first and last day as MM-dd-yyyy).
    """
    month = lag_rule(F.to_date(F.col(date_col)), cutoff_day)
    return df.select(
        "*",
        F.year(month).cast("string").alias("ano"), month_abbrev(F.month(month)).alias("mes"),
        F.month(month).cast("int").alias("mes_num"),
        F.date_format(month, "MM-dd-yyyy").alias("primeiro_dia"),
        F.date_format(F.last_day(month), "MM-dd-yyyy").alias("ultimo_dia"))


def target_period(landed: DataFrame, cutoff_day: int = 15) -> DataFrame:
    """Reporting month of each landed file's modification date (UTC)."""
    return with_target_period(landed.select("path", utc_date(F.col("modification_time")).alias("day")),
                              "day", cutoff_day).drop("day")


def _history_bounds(landed: DataFrame, floor: str, sources) -> DataFrame:
    """One row: the common history start and the last landed period."""
    per_source = (latest_file_per_period(landed).where(F.col("source").isin(*sources))
                  .groupBy("source").agg(F.min("period").alias("first"),
                                         F.max("period").alias("last")))
    floor_day = F.to_date(F.lit(floor))
    return per_source.agg(
        F.coalesce(F.greatest(F.max("first"), floor_day), floor_day).alias("start_period"),
        F.max("last").alias("end_period"))


def common_history_start(landed: DataFrame, floor: str = domain.HISTORY_FLOOR,
                         sources=("trade", "fx", "port", "crop")) -> DataFrame:
    """First month every source can supply: latest per-source first month, >= floor.

    Sources without any dated file are ignored.
    """
    return _history_bounds(landed, floor, sources).select("start_period")


def month_calendar_rows(start: F.Column, end: F.Column) -> F.Column:
    """Inclusive first-of-month dates from start to end; empty when start > end."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month"))) \
        .otherwise(F.array().cast("array<date>"))


def month_calendar(landed: DataFrame, floor: str = domain.HISTORY_FLOOR) -> DataFrame:
    """Month calendar from the common history start to the last landed period."""
    bounds = _history_bounds(landed, floor, tuple(domain.SOURCE_FILES))
    days = bounds.where(F.col("end_period").isNotNull()).select(
        F.explode(month_calendar_rows(F.col("start_period"), F.col("end_period"))).alias("Data"))
    return calendar_columns(days)


def calendar_columns(days: DataFrame) -> DataFrame:
    """The calendar of the months in `Data`, the first days of months."""
    return days.select(
        "Data", F.year("Data").cast("int").alias("Ano"),
        F.month("Data").cast("int").alias("MesNumero"),
        month_abbrev(F.month("Data")).alias("Mes"),
        F.date_format("Data", "yyyy-MM").alias("AnoMes"))


__all__ = ["calendar_columns", "common_history_start", "month_calendar", "month_calendar_between",
           "target_period", "with_target_period"]
