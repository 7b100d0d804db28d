"""The lake: silver, gold, status and quarantine tables under one root folder.

Month tables are Parquet partitioned by `year` and `month` of their `period`,
written with dynamic partition overwrite: rewriting a month replaces that month
and no other, and months absent from a write keep their earlier data. Reads
always pass an explicit schema. A table may also hold rows in an older flat
layout (`<table>_flat/<name>_<yyyy>_<mes>.parquet`); months present in the
partitioned layout win over the flat copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.periods import period_from_name
from tradelake.sources.tables import SCHEMAS

S, I, D, B, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.LongType()
DT, TS, EXACT = T.DateType(), T.TimestampType(), T.DecimalType(38, 10)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns of every month table, `period` first.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "silver/trade": _schema(("period", DT), ("ano", S), ("mes", S), ("fluxo", S), ("pais", S),
                            ("valor_fob_usd", D), ("peso_kg", D), ("concm", S), ("co_ncm", S),
                            ("ncm", S)),
    "silver/fx": _schema(("period", DT), ("ano", S), ("mes", S), ("data_cotacao", DT),
                         ("cotacao_compra", D), ("cotacao_venda", D)),
    "silver/port": _schema(("period", DT), ("ano", I), ("mes", S), ("mercadoria", S),
                           ("tipo_operacao", S), ("volume_toneladas", D)),
    "silver/crop": _schema(("period", DT), ("ano_referencia", S), ("mes_referencia", S),
                           ("estado", S), ("cultura", S), ("producao_mil_t", D)),
    "gold/fato_balanca_mdic": _schema(
        ("period", DT), ("ano", S), ("mes", S), ("fluxo", S), ("pais", S), ("valor_fob_usd", D),
        ("peso_kg", D), ("ncm", S), ("ptax_media_venda", D), ("valor_fob_brl", D),
        ("fonte_cambio", S)),
    "gold/fato_movimentacao_cambio": _schema(
        ("period", DT), ("ano", S), ("mes", S), ("mercadoria", S), ("sentido", S),
        ("volume_toneladas", D), ("porto", S), ("ptax_media_compra", D), ("ptax_media_venda", D),
        ("fonte_cambio", S)),
    "gold/fato_origem_agricola": _schema(
        ("period", DT), ("ano", S), ("mes", S), ("mercadoria", S), ("sentido", S),
        ("volume_toneladas", D), ("ano_referencia", S), ("mes_referencia", S), ("estado", S),
        ("producao_mil_t", D), ("producao_total_br", D), ("share_estado", D), ("porto", S),
        ("volume_toneladas_estimado", D)),
    "status/publication": _schema(
        ("period", DT), ("source", S), ("file_name", S), ("attempted", L), ("rejected", L),
        ("rate", D), ("passed", B), ("valid", L), ("gap_pct", D), ("coverage_passed", B),
        ("published", B)),
    "status/readiness": _schema(
        ("period", DT), ("port", B), ("fx", B), ("trade", B), ("crop", B), ("ready", B),
        ("crop_status", S)),
    "status/crosswalk_orphans": _schema(("period", DT), ("cultura_conab", S)),
    "status/finished": _schema(("period", DT), ("run", I), ("finished_at", TS)),
    "sums/trade": _schema(
        ("period", DT), ("ano", S), ("mes", S), ("fluxo", S), ("pais", S), ("capitulo_ncm", S), ("row_count", L),
        ("valor_fob_usd", EXACT), ("valor_fob_brl", EXACT), ("peso_kg", EXACT), ("ptax_media_venda", D)),
    "sums/port": _schema(
        ("period", DT), ("ano", S), ("mes", S), ("sentido", S), ("mercadoria", S), ("row_count", L),
        ("volume_toneladas", EXACT), ("ptax_media_venda", D)),
    "sums/crop": _schema(
        ("period", DT), ("ano", S), ("mes", S), ("sentido", S), ("mercadoria", S), ("estado", S), ("row_count", L),
        ("volume_toneladas_estimado", EXACT)),
}

QUARANTINE_SCHEMA = _schema(
    ("execution_id", S), ("timestamp_processamento", TS), ("ano_referencia", S),
    ("mes_referencia", S), ("arquivo_origem", S), ("pagina_pdf", I), ("indice_linha_tabela", I),
    ("conteudo_bruto_linha", S), ("campo_com_erro", S), ("valor_bruto_campo_erro", S),
    ("mensagem_erro_pydantic", S), ("categoria_erro", S), ("tipo_operacao_tentativa", S),
    ("mercadoria_tentativa", S))

PARTITIONS = _schema(("year", I), ("month", I))


class Lake:
    """Month-partitioned tables under `root/<layer>/<table>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write_months(self, df: DataFrame, table: str, months: DataFrame | None = None) -> None:
        """Replace the months present in `df` (and only those) in `table`.

        With `months`, each of these months is replaced even if `df` has no rows for it: its
        partition is then overwritten with no rows.
        """
        schema = TABLE_SCHEMAS[table]
        written = Observation()
        out = df.select(*schema.fieldNames()).observe(written, F.collect_set("period").alias("months"))
        # Few files a month, and large months in several.
        out = out.withColumns({"year": F.year("period"), "month": F.month("period")}).hint("rebalance", "year", "month")
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month").parquet(self.path(table)))
        if months is not None:
            gone = self.stored_months(table).join(months, "period", "left_semi").where(
                ~F.col("period").isin(written.get["months"]))
            for (month,) in gone.collect():  # months that lost all their rows: few, if any
                self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(
                    f"{self.path(table)}/year={month.year}/month={month.month}")

    def stored_months(self, table: str) -> DataFrame:
        """The months `table` has, one row each; reads no column but the partition's."""
        current = self._read(self.path(table), PARTITIONS)
        if current is None:
            return self.spark.createDataFrame([], "period date")
        return current.distinct().select(F.make_date("year", "month", F.lit(1)).alias("period"))

    def read_months(self, table: str, first: dt.date | None = None,
                    last: dt.date | None = None) -> DataFrame:
        """Months of `table` with its explicit schema; empty when absent.

        Only the partitions from `first` to `last` are read, if these are given.
        """
        schema = TABLE_SCHEMAS[table]
        cols = [f.name for f in schema.fields]
        full = T.StructType(schema.fields + PARTITIONS.fields)
        current = self._read(self.path(table), full)
        legacy = self._read_flat(table, schema)
        if current is None and legacy is None:
            return self.spark.createDataFrame([], schema)
        if current is None:
            return legacy.select(*cols)
        number = F.col("year") * 12 + F.col("month")
        if first is not None:
            current = current.where(number >= first.year * 12 + first.month)
        if last is not None:
            current = current.where(number <= last.year * 12 + last.month)
        current = current.select(*cols)
        if legacy is None:
            return current
        # Months in the partitioned layout win; the flat layout adds the rest.
        months = current.select("period").distinct()
        return current.unionByName(legacy.join(months, "period", "left_anti").select(*cols))

    def append_listing(self, rows: DataFrame, batch: int) -> DataFrame:
        """Add received landing-listing rows as batch `batch`; all rows received so far."""
        (rows.select(*SCHEMAS["landed_files"].fieldNames()).withColumn("batch", F.lit(batch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path("listing")))
        return self._read(self.path("listing"), SCHEMAS["landed_files"])

    def _read(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            df = self.spark.read.schema(schema).parquet(path)
            df.schema  # resolves the path now, so absence is reported here
            return df
        except AnalysisException:
            return None

    def _read_flat(self, table: str, schema: T.StructType) -> DataFrame | None:
        flat_schema = T.StructType([f for f in schema.fields if f.name != "period"])
        df = self._read(self.path(table) + "_flat", flat_schema)
        if df is None:
            return None
        return df.withColumn("period", period_from_name(F.col("_metadata.file_name")))

    def append_quarantine(self, df: DataFrame, batch_id: str | Column | None = None) -> None:
        """Append quarantine rows; replaying a batch replaces it and keeps all others.

        `batch_id` names the batch, or each row's batch. Without it each document is its own
        batch, so checking a document again adds nothing and a correction under another name
        removes nothing.
        """
        batch = F.col("arquivo_origem") if batch_id is None else batch_id if isinstance(batch_id, Column) \
            else F.lit(batch_id)
        out = df.withColumn("batch_id", batch).select(*QUARANTINE_SCHEMA.fieldNames(), "batch_id")
        (out.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path("quarantine")))

    def read_quarantine(self) -> DataFrame:
        schema = T.StructType(QUARANTINE_SCHEMA.fields + [T.StructField("batch_id", S, True)])
        df = self._read(self.path("quarantine"), schema)
        return df if df is not None else self.spark.createDataFrame([], schema)


__all__ = ["Lake", "QUARANTINE_SCHEMA", "SCHEMAS", "TABLE_SCHEMAS"]
