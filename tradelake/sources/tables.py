"""Explicit schemas of the landed tables and a reader that applies them.

Landings are never schema-inferred: a drifted file must fail loudly or be
read as null, not silently change a column's type.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradelake.session import run_folder

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One element of a flow list of a customs trade document. Measures are the
    # JSON literal text; SQL NULL means the key was absent.
    "trade_items": _schema(
        ("file_name", S), ("flow", S), ("item_idx", L), ("is_object", B), ("country", S),
        ("metric_fob", S), ("metric_kg", S), ("concm", S), ("co_ncm", S), ("ncm", S),
        ("pais", S), ("vl_fob", S)),
    # One element of the `value` list of a daily quote document.
    "fx_quotes": _schema(
        ("file_name", S), ("item_idx", I), ("data_hora_cotacao", S), ("cotacao_compra", S),
        ("cotacao_venda", S)),
    # One row of a table extracted from a port report page.
    "port_grid": _schema(
        ("file_name", S), ("page", I), ("page_text", S), ("table_idx", I), ("row_idx", I),
        ("cells", T.ArrayType(S))),
    # One cell of a crop-production workbook sheet.
    "crop_cells": _schema(
        ("file_name", S), ("sheet_idx", I), ("sheet", S), ("row_idx", I), ("col_idx", I),
        ("header", S), ("text", S), ("number", D)),
    # A listing page linking to port reports or crop workbooks.
    "listing_pages": _schema(
        ("page_id", L), ("source", S), ("url", S), ("fetched_at", TS), ("html", S)),
    # The listing of landed bronze files.
    "landed_files": _schema(
        ("path", S), ("source", S), ("modification_time", TS), ("size_bytes", L)),
    # Hand-kept crosswalk from port commodity to crop.
    "commodity_crop_map": _schema(("mercadoria", S), ("cultura_conab", S)),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from `<root>/<name>.parquet` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Landing:
    """The landed tables under one root folder, read lazily with their schemas.

    `overrides` replaces named tables with given DataFrames (for instance the
    landing listing as it stood at an earlier time). When `lake` is set, silver
    tables and the publication status are read from that lake instead of being
    derived from the landed documents, so gold starts from stored silver. `months`
    (one row per month) limits all work to the documents of those months.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None,
                 lake=None, months: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})
        self.lake = lake
        self.months = months
        self._controls: dict[str, DataFrame] = {}
        self._locks: dict[str, RLock] = defaultdict(RLock)
        self._folder = run_folder(spark, "controls")

    def control(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table that several later steps read, computed once and stored.

        Contract results, gates, readiness and monthly rates are each written once as Parquet
        under this run's folder in the shared checkpoint location and read back: one
        computation, and later plans start from the stored table instead of its whole lineage.
        """
        with self._locks[key]:
            if key not in self._controls:
                df = build()
                path = f"{self._folder}/{uuid.uuid4().hex}"
                df.write.mode("errorifexists").parquet(path)
                self._controls[key] = self.spark.read.schema(df.schema).parquet(path)
            return self._controls[key]

    def controls(self, builds: dict[str, Callable[[], DataFrame]]) -> list[DataFrame]:
        """Several tables of :meth:`control`; their jobs run side by side, as most are small."""
        with ThreadPoolExecutor(len(builds)) as pool:
            return list(pool.map(self.control, builds, builds.values()))

    def within(self, months: DataFrame | None, lake=None) -> Landing:
        """The same landing limited to some months, reading silver from `lake` if given."""
        return Landing(self.spark, self.root, self.overrides, lake, months)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.root, name)

    def effective(self, source: str | None = None) -> DataFrame:
        """Effective files (one per source and month), computed once per landing."""
        from pyspark.sql import functions as F

        from tradelake.sources.landing import latest_file_per_period
        def build() -> DataFrame:
            latest = latest_file_per_period(self.landed_files)
            if self.months is None:
                return latest
            return latest.join(F.broadcast(self.months.select("period")), "period", "left_semi")

        eff = self.control("effective_files", build)
        if source is None:
            return eff
        return eff.where(F.col("source") == source).select("file_name", "period")

    def restrict(self, df: DataFrame, source: str) -> DataFrame:
        """Rows of `df` from its source's effective files, with their `period`.

        The effective-file table has one row per month, so it is broadcast and
        the content rows are filtered where they are read, with no shuffle.
        """
        from pyspark.sql import functions as F
        return df.join(F.broadcast(self.effective(source)), "file_name", "inner")

    @property
    def trade_items(self) -> DataFrame:
        return self.table("trade_items")

    @property
    def fx_quotes(self) -> DataFrame:
        return self.table("fx_quotes")

    @property
    def port_grid(self) -> DataFrame:
        return self.table("port_grid")

    @property
    def crop_cells(self) -> DataFrame:
        return self.table("crop_cells")

    @property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def commodity_crop_map(self) -> DataFrame:
        return self.table("commodity_crop_map")
