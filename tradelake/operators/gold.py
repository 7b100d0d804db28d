"""Gold facts: port tonnes with rates, trade in BRL and crop-origin allocation.

Every fact covers all ready months at once. Per-month inputs (mean rates,
readiness) have one row per month and are broadcast onto the fact rows, so the
large trade rows are never shuffled to be enriched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake import domain
from tradelake.functions.numbers import r2, r4
from tradelake.functions.periods import month_number
from tradelake.operators.documents import schema_harmonize
from tradelake.operators.quality import publication
from tradelake.operators.silver import crop_silver, fx_silver, port_silver, trade_silver
from tradelake.sources.tables import SCHEMAS, Landing


def month_calendar_between(periods: DataFrame, col: str = "period") -> DataFrame:
    """Every month from the first to the last period of `periods` (one column `period`)."""
    bounds = periods.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("period"))


# ---------------------------------------------------------------- rates and readiness

def fx_monthly_mean(landing: Landing) -> DataFrame:
    """Unweighted mean buy and sell rate per period over every published quote."""
    return landing.control("fx_monthly_mean", lambda: fx_silver(landing).groupBy("period").agg(
        F.avg("cotacao_compra").alias("mean_compra"),
        F.avg("cotacao_venda").alias("mean_venda"),
        F.count(F.lit(1)).alias("n_quotes")))


def source_readiness(landing: Landing) -> DataFrame:
    """Per calendar month: which sources published, whether gold can run, crop status."""
    return landing.control("source_readiness", lambda: _readiness(landing))


def _readiness(landing: Landing) -> DataFrame:
    pub = publication(landing)
    flags = pub.groupBy("period").agg(
        *[F.coalesce(F.bool_or(F.when(F.col("source") == s, F.col("published"))), F.lit(False))
          .alias(s) for s in ("port", "fx", "trade", "crop")],
        F.bool_or(F.col("source") == "crop").alias("crop_file"))
    landed = landing.effective().select("period")
    cal = month_calendar_between(landed)
    joined = cal.join(F.broadcast(flags), "period", "left")
    flag = {s: F.coalesce(F.col(s), F.lit(False)) for s in ("port", "fx", "trade", "crop")}
    if landing.lake is not None:
        # A month whose correction failed still has the silver of its earlier document.
        for s in flag:
            kept = landing.lake.stored_months(f"silver/{s}").withColumn(f"kept_{s}", F.lit(True))
            joined = joined.join(F.broadcast(kept), "period", "left")
            flag[s] = flag[s] | F.coalesce(F.col(f"kept_{s}"), F.lit(False))
    ready = flag["port"] & flag["fx"] & flag["trade"]
    status = (F.when(~ready, F.lit(None).cast("string"))
              .when(flag["crop"], F.lit("built"))
              .when(~F.coalesce(F.col("crop_file"), F.lit(False)), F.lit("skipped"))
              .otherwise(F.lit("failed")))
    return joined.select("period", *[flag[s].alias(s) for s in ("port", "fx", "trade", "crop")],
                         ready.alias("ready"), status.alias("crop_status"))


def ready_periods(landing: Landing) -> DataFrame:
    return source_readiness(landing).where("ready").select("period")


def _ready_rates(landing: Landing) -> DataFrame:
    """Mean rates of ready months: one row per month, broadcast onto facts."""
    ready = ready_periods(landing)
    return F.broadcast(fx_monthly_mean(landing).join(ready, "period", "left_semi"))


# ---------------------------------------------------------------- facts

def fact_port_fx(landing: Landing) -> DataFrame:
    """Port silver rows with the month's mean rates, the port and the rate source."""
    rates = _ready_rates(landing)  # first, as this checks all sources side by side
    rows = port_silver(landing).join(rates, "period", "inner")
    return rows.select(
        "period", F.col("ano").cast("string").alias("ano"), "mes", "mercadoria",
        F.col("tipo_operacao").alias("sentido"), "volume_toneladas",
        F.lit(domain.PORT_NAME).alias("porto"),
        r4(F.col("mean_compra")).alias("ptax_media_compra"),
        r4(F.col("mean_venda")).alias("ptax_media_venda"),
        F.lit(domain.FX_SOURCE_LABEL).alias("fonte_cambio"))


def fact_trade_fx(landing: Landing) -> DataFrame:
    """Harmonised trade rows converted to BRL with the unrounded mean sell rate."""
    rates = _ready_rates(landing)
    rows = schema_harmonize(trade_silver(landing), keep=("period",)).join(rates, "period", "inner")
    return rows.select(
        "period", "ano", "mes", "fluxo", "pais", "valor_fob_usd", "peso_kg", "ncm",
        r4(F.col("mean_venda")).alias("ptax_media_venda"),
        r2(F.col("valor_fob_usd") * F.col("mean_venda")).alias("valor_fob_brl"),
        F.lit(domain.FX_SOURCE_LABEL).alias("fonte_cambio"))


def crosswalk_load(spark: SparkSession, path: str) -> DataFrame:
    """The commodity-to-crop crosswalk, rows and values unchanged."""
    return spark.read.schema(SCHEMAS["commodity_crop_map"]).parquet(path)


def crosswalk_map(landing: Landing, crosswalk: DataFrame | None = None) -> DataFrame:
    """Port silver rows with the crop of their commodity (exact, case-sensitive)."""
    xw = landing.commodity_crop_map if crosswalk is None else crosswalk
    return port_silver(landing).join(xw, "mercadoria", "left").select(
        "period", "ano", "mes", "mercadoria", "tipo_operacao", "volume_toneladas",
        "cultura_conab")


def _crop_periods(landing: Landing) -> DataFrame:
    return crop_silver(landing).select("period").distinct()


def unmapped_commodities(landing: Landing,
                         excluded: list[str] = domain.NON_FARM_COMMODITIES) -> DataFrame:
    """Per month with crop data: port commodities with no crop mapping (audit list)."""
    mapped = (crosswalk_map(landing).where(~F.col("mercadoria").isin(*excluded))
              .join(F.broadcast(_crop_periods(landing)), "period", "left_semi"))
    return (mapped.groupBy("period", "mercadoria")
            .agg(F.count("cultura_conab").alias("n_mapped"))
            .where(F.col("n_mapped") == 0).select("period", "mercadoria"))


def production_share(landing: Landing) -> DataFrame:
    """National total per month and crop, and each state's share of it."""
    rows = crop_silver(landing)
    per_crop = Window.partitionBy("period", "cultura")
    total = F.sum(F.col("producao_mil_t").cast("decimal(38,10)")).over(per_crop).cast("double")
    return rows.select(
        "period", "ano_referencia", "mes_referencia", "cultura", "estado", "producao_mil_t",
        total.alias("producao_total_br")).withColumn(
        "share_estado", F.when(F.col("producao_total_br") > 0,
                               F.col("producao_mil_t") / F.col("producao_total_br"))
        .otherwise(F.lit(0.0)))


def fact_crop_origin(landing: Landing) -> DataFrame:
    """Mapped port rows fanned out to producing states of the same month.

    Export tonnes are allocated by production share (rounded to 2 decimals,
    remainders not redistributed); import rows keep a null estimate.
    """
    ready = ready_periods(landing)
    mapped = (crosswalk_map(landing).where(F.col("cultura_conab").isNotNull())
              .join(F.broadcast(ready), "period", "left_semi"))
    shares = production_share(landing).withColumnRenamed("cultura", "cultura_conab")
    rows = mapped.join(shares, ["period", "cultura_conab"], "inner")
    estimate = F.when(F.col("tipo_operacao") == domain.EXPORT,
                      r2(F.col("volume_toneladas") * F.col("share_estado")))
    return rows.select(
        "period", F.col("ano").cast("string").alias("ano"), "mes", "mercadoria",
        F.col("tipo_operacao").alias("sentido"), "volume_toneladas", "ano_referencia",
        "mes_referencia", "estado", "producao_mil_t", "producao_total_br", "share_estado",
        F.lit(domain.PORT_NAME).alias("porto"), estimate.alias("volume_toneladas_estimado"))


def calendar_attach(fact: DataFrame) -> DataFrame:
    """Add month number and first-of-month date, so one calendar filters every fact."""
    num = month_number(F.col("mes"))
    return fact.withColumn("mes_numero", num).withColumn(
        "data", F.make_date(F.col("ano").try_cast("int"), num, F.lit(1)))


def crosswalk_orphans(landing: Landing, crosswalk: DataFrame | None = None) -> DataFrame:
    """Crosswalk crops absent from a month's crop silver, for months with crop data."""
    xw = landing.commodity_crop_map if crosswalk is None else crosswalk
    present = crop_silver(landing).groupBy("period").agg(
        F.collect_set("cultura").alias("present"))
    # One row holding the crosswalk's distinct crops (a hand-kept vocabulary).
    named = xw.where(F.col("cultura_conab").isNotNull()).agg(
        F.collect_set("cultura_conab").alias("named"))
    per_period = present.crossJoin(F.broadcast(named))
    return per_period.select(
        "period", F.explode(F.array_except("named", "present")).alias("cultura_conab"))
