"""Recovery of quarantined trade rows that only used the key names of an older layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import domain
from tradelake.operators import contracts, quality, silver
from tradelake.operators.validation import checked
from tradelake.session import stored
from tradelake.sources.lake import Lake
from tradelake.sources.tables import Landing

RAW_ROW = ("country string, metricFOB string, metricKG string, coNcm string, co_ncm string, ncm string, "
           "pais string, vl_fob string")


def revalidated(landing: Landing, lake: Lake) -> DataFrame:
    """The quarantined rows of the effective trade documents, checked again by the same rules.

    `pais` stands in for a missing country and `vl_fob` for an absent value.
    """
    rows = lake.read_quarantine().withColumn("raw", F.from_json("conteudo_bruto_linha", RAW_ROW))
    items = rows.join(F.broadcast(landing.effective("trade").withColumnRenamed("file_name", "arquivo_origem")),
                      "arquivo_origem").select(
        "period", F.col("arquivo_origem").alias("file_name"), F.col("ano_referencia").alias("ano"),
        F.col("mes_referencia").alias("mes"), F.col("tipo_operacao_tentativa").alias("flow"), F.lit(True).alias("is_object"),
        F.coalesce("raw.country", "raw.pais").alias("country"), F.coalesce("raw.metricFOB", "raw.vl_fob").alias("metric_fob"),
        F.col("raw.metricKG").alias("metric_kg"), F.col("raw.coNcm").alias("concm"), "raw.co_ncm", "raw.ncm", "raw.pais")
    return contracts.trade_contract(items)


def recover_older_layout(landing: Landing, lake: Lake) -> DataFrame:
    """Publish the months again whose rejected rows turn out to be valid in the older layout.

    The month's gate is decided anew with the recovered rows as valid, and only the months that
    gained rows and pass are replaced in silver. The quarantine stays as it is, so a second run
    finds the same and changes nothing. Returns one row per month with a trade document.
    """
    recovered = stored(revalidated(landing, lake).where(F.size("errors") == 0), "recovered")
    gained = recovered.groupBy("period").agg(F.count("*").alias("recovered"), F.sum(
        F.col("valor_fob_usd").cast("decimal(38,10)")).cast("double").alias("recovered_usd"))
    gates = quality.publication(landing, ("trade",)).join(F.broadcast(gained), "period", "left").fillna(
        0, ["recovered", "recovered_usd"])
    rate = quality.reject_rate(F.col("attempted"), F.col("rejected") - F.col("recovered"))
    months = stored(gates.select(
        "period", "attempted", "rejected", "recovered", "recovered_usd", F.col("published").alias("published_before"),
        (F.coalesce(rate <= domain.REJECT_RATE_LIMIT, F.lit(True)) & (F.col("valid") + F.col("recovered") > 0))
        .alias("published_after")), "months")
    again = F.broadcast(months.where("published_after and recovered > 0").select("period"))
    valid = silver.trade_columns(checked(landing, "trade").where(F.size("errors") == 0))
    rows = valid.unionByName(recovered.select(*valid.columns)).join(again, "period", "left_semi")
    lake.write_months(rows, "silver/trade")
    counts = lake.read_months("silver/trade").groupBy("period").agg(F.count("*").alias("n"))
    return months.join(F.broadcast(counts), "period", "left").withColumn(
        "silver_rows", F.when(F.col("published_after"), F.coalesce("n", F.lit(0))).otherwise(0).cast("long")).drop("n")
