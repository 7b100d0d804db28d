"""The listing of landed files: periods, effective files and corrections.

A source may land several documents for one month (a correction, a re-issued
report, a `_v2`). For each source and month exactly one document is effective:
the one modified last, ties going to the larger path. Everything downstream
reads only effective documents, so a correction replaces its month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.domain import MONTHS, SOURCE_FILES
from tradelake.functions.periods import file_name_of, month_number, utc_date


def _dated_name_pattern(prefix: str, ext: str) -> str:
    months = "|".join(MONTHS)
    return rf"^{prefix}_([0-9]{{4}})_({months})(?=[._]).*\.{ext}$"


def _period_of(source: Column, name: Column, source_files: dict) -> Column:
    """Period of a landed file name under its source's naming rule, else null."""
    expr = None
    for src, (prefix, ext) in source_files.items():
        pattern = _dated_name_pattern(prefix, ext)
        year = F.regexp_extract(name, pattern, 1)
        mes = F.regexp_extract(name, pattern, 2)
        dated = F.make_date(year.cast("int"), month_number(mes), F.lit(1))
        cond = (source == src) & name.rlike(pattern)
        expr = F.when(cond, dated) if expr is None else expr.when(cond, dated)
    return expr


def dated_files(landed: DataFrame, source_files: dict = SOURCE_FILES) -> DataFrame:
    """Every landed path with its bare file name and period (null if undated)."""
    name = file_name_of(F.col("path"))
    return landed.select(
        "path", "source", "modification_time", "size_bytes",
        name.alias("file_name"),
        _period_of(F.col("source"), name, source_files).alias("period"),
    )


def latest_file_per_period(landed: DataFrame, source_files: dict = SOURCE_FILES) -> DataFrame:
    """Per source and period, the newest landed file (ties to the larger path).

    One row per (source, period): at most sources x months rows, whatever the
    size of the documents.
    """
    dated = dated_files(landed, source_files).where(F.col("period").isNotNull())
    best = F.max_by(F.struct("path", "modification_time", "file_name"),
                    F.struct("modification_time", "path"))
    return (dated.groupBy("source", "period").agg(best.alias("b"))
            .select("source", "period", "b.path", "b.modification_time", "b.file_name"))


def effective_files(landed: DataFrame, source: str,
                    source_files: dict = SOURCE_FILES) -> DataFrame:
    """Effective file names of one source: (file_name, period)."""
    return (latest_file_per_period(landed.where(F.col("source") == source), source_files)
            .select("file_name", "period"))


def landing_listing(landed: DataFrame, source_files: dict = SOURCE_FILES) -> DataFrame:
    """Every landed path with its period, whether a later file supersedes it and its lag.

    `superseded` is false for the effective file of its (source, period), true for
    the other dated files, null for undated names. `lag_days` counts whole days
    from the first day of the period to the modification time.
    """
    dated = dated_files(landed, source_files)
    effective = latest_file_per_period(landed, source_files).select(
        "source", "period", F.col("path").alias("effective_path"))
    # One row per (source, period): bounded by the number of months.
    joined = dated.join(F.broadcast(effective), ["source", "period"], "left")
    return joined.select(
        "path", "source", "period",
        F.when(F.col("period").isNotNull(), F.col("path") != F.col("effective_path"))
        .alias("superseded"),
        F.date_diff(utc_date(F.col("modification_time")), "period").alias("lag_days"),
    )


def restrict_to_effective(df: DataFrame, landed: DataFrame, source: str,
                          source_files: dict = SOURCE_FILES) -> DataFrame:
    """Keep rows of `df` whose `file_name` is its source's effective file; add `period`.

    The effective-file table has one row per month, so it is broadcast and the
    content rows are filtered where they are read, with no shuffle.
    """
    eff = effective_files(landed, source, source_files)
    return df.join(F.broadcast(eff), "file_name", "inner")
