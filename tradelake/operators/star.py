"""The trade fact as a star: facts with keys, and calendar, partner and product dimensions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.operators.measures import total


@F.pandas_udf(T.StringType())
def one_spelling(names: pd.Series) -> pd.Series:
    """Composed characters, single spaces, lower case: equal for all spellings of a partner."""
    return names.map(lambda name: None if name is None else
                     " ".join(unicodedata.normalize("NFC", name).split()).lower())


def write_star(fact_trade: DataFrame, root: str) -> None:
    """Write the dimensions and the fact under `root`, replacing an earlier star.

    Names are compared once per spelling, not per row. Keys are computed from what a member is,
    so they stay the same from one refresh to the next. Every row keeps its place in the fact,
    also repeated ones; a missing product code is a product.
    """
    spellings = fact_trade.groupBy("pais").agg(F.count("*").alias("rows")).withColumn("partner", one_spelling("pais"))
    spellings = spellings.withColumn("partner_key", F.xxhash64("partner"))
    # Most rows first, then the smallest name by code points.
    partners = spellings.groupBy("partner_key", "partner").agg(
        F.min(F.struct(-F.col("rows"), "pais"))["pais"].alias("pais"), F.count("*").alias("spellings"))
    product = F.xxhash64(F.col("ncm").isNull(), "ncm")
    month = F.year("period") * 100 + F.month("period")
    keyed = fact_trade.join(spellings.select(F.col("pais").alias("_pais"), "partner_key"),
                            F.col("pais").eqNullSafe(F.col("_pais")))
    tables = {
        "partner": partners,
        "product": fact_trade.select(product.alias("product_key"), "ncm", F.substring("ncm", 1, 2).alias("capitulo_ncm"))
        .distinct(),
        "calendar": fact_trade.select(month.alias("month_key"), F.col("period").alias("data"), "ano", "mes").distinct(),
        "trade": keyed.select(month.alias("month_key"), "partner_key", product.alias("product_key"), "fluxo",
                              "valor_fob_usd", "valor_fob_brl", "peso_kg", "ptax_media_venda")}
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{root}/{name}")


def partner_report(spark: SparkSession, root: str) -> DataFrame:
    """Every partner's trade by flow, read from the star: products, months, rows and exact sums."""
    facts = spark.read.parquet(f"{root}/trade").groupBy("partner_key", "fluxo").agg(
        F.countDistinct("product_key").alias("products"), F.countDistinct("month_key").alias("months"),
        F.count("*").alias("row_count"), *[total(c).cast("double").alias(c) for c in
                                           ("valor_fob_usd", "valor_fob_brl", "peso_kg")])
    return facts.join(spark.read.parquet(f"{root}/partner"), "partner_key").select(
        "pais", "fluxo", "spellings", "products", "months", "row_count", "valor_fob_usd", "valor_fob_brl", "peso_kg")
