"""Reporting views and measures over the gold facts.

Views aggregate first and rank after, so windows see one row per month and
member (country, state, commodity) rather than fact rows: every window
partition is bounded by a vocabulary, never by the data volume. Month-on-month
and year-on-year comparisons shift by calendar month through a join, so a
missing month is a blank, not the previous row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake import domain
from tradelake.functions.numbers import exact_sum
from tradelake.functions.periods import month_abbrev, month_number
from tradelake.operators.gold import month_calendar_between


def _period(df: DataFrame) -> F.Column:
    return F.make_date(F.col("ano").try_cast("int"), month_number(F.col("mes")), F.lit(1))


def chapter(trade: DataFrame) -> F.Column:
    """Product chapter: the first two characters of the code, or the column of rows summed by it."""
    return F.col("capitulo_ncm") if "capitulo_ncm" in trade.columns else F.substring("ncm", 1, 2)


# ---------------------------------------------------------------- trade views

def trade_monthly_summary(fact_trade: DataFrame) -> DataFrame:
    """USD and BRL totals and the applied rate per month and flow."""
    return fact_trade.groupBy("ano", "mes", "fluxo").agg(
        exact_sum(F.col("valor_fob_usd")).alias("valor_fob_usd"),
        exact_sum(F.col("valor_fob_brl")).alias("valor_fob_brl"),
        F.max("ptax_media_venda").alias("ptax_media_venda"))


def trade_by_chapter(fact_trade: DataFrame) -> DataFrame:
    """USD and kg per month, flow and product chapter (first two code characters)."""
    return fact_trade.groupBy("ano", "mes", "fluxo", chapter(fact_trade).alias("capitulo_ncm")).agg(
        exact_sum(F.col("valor_fob_usd")).alias("valor_fob_usd"),
        exact_sum(F.col("peso_kg")).alias("peso_kg"))


def country_rank(fact_trade: DataFrame) -> DataFrame:
    """USD value per country, dense-ranked within month and flow (no cut)."""
    per_country = fact_trade.groupBy("ano", "mes", "fluxo", "pais").agg(
        exact_sum(F.col("valor_fob_usd")).alias("valor_fob_usd"))
    w = Window.partitionBy("ano", "mes", "fluxo").orderBy(F.desc("valor_fob_usd"))
    return per_country.withColumn("rank_pais", F.dense_rank().over(w).cast("int"))


def country_share(ranked: DataFrame) -> DataFrame:
    """Each country's share of its month and flow's total (null when the total is 0)."""
    w = Window.partitionBy("ano", "mes", "fluxo")
    total = F.sum(F.col("valor_fob_usd").cast("decimal(38,10)")).over(w).cast("double")
    return ranked.select("ano", "mes", "fluxo", "pais",
                         F.when(total != 0, F.col("valor_fob_usd") / total).alias("share"))


def top_countries(ranked: DataFrame, n: int = 10) -> DataFrame:
    """Countries ranked within the top `n` of their month and flow; boundary ties kept."""
    w = Window.partitionBy("ano", "mes", "fluxo").orderBy(F.desc("valor_fob_usd"))
    return (ranked.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("ano", "mes", "fluxo", "pais", "valor_fob_usd", "rank"))


def trade_balance(fact_trade: DataFrame) -> DataFrame:
    """Exports, imports and balance in USD and BRL per month present."""
    def side(flow, col):
        return exact_sum(F.when(F.col("fluxo") == flow, F.col(col)))

    per_month = fact_trade.groupBy(_period(fact_trade).alias("period")).agg(
        side("export", "valor_fob_usd").alias("export_usd"),
        side("import", "valor_fob_usd").alias("import_usd"),
        side("export", "valor_fob_brl").alias("export_brl"),
        side("import", "valor_fob_brl").alias("import_brl"))

    def saldo(e, i):
        return F.when(F.col(e).isNull() & F.col(i).isNull(), F.lit(None).cast("double")) \
            .otherwise(F.coalesce(F.col(e), F.lit(0.0)) - F.coalesce(F.col(i), F.lit(0.0)))

    return per_month.select("period", "export_usd", "import_usd",
                            saldo("export_usd", "import_usd").alias("saldo_usd"),
                            "export_brl", "import_brl",
                            saldo("export_brl", "import_brl").alias("saldo_brl"))


def _period_change(balance: DataFrame, months: int, out: str) -> DataFrame:
    """(current - prior) / abs(prior) against `months` calendar months earlier.

    Every calendar month from the first to the last period gets a row; a blank
    current counts as 0; a blank or zero prior gives null.
    """
    cal = month_calendar_between(balance)
    cur = balance.select("period", "saldo_usd")
    prior = balance.select(F.add_months("period", months).alias("period"),
                           F.col("saldo_usd").alias("prior"))
    rows = cal.join(cur, "period", "left").join(prior, "period", "left")
    current = F.coalesce(F.col("saldo_usd"), F.lit(0.0))
    change = F.when(F.col("prior") != 0, (current - F.col("prior")) / F.abs(F.col("prior")))
    return rows.select("period", "saldo_usd", "prior", change.alias(out))


def balance_mom(balance: DataFrame) -> DataFrame:
    return _period_change(balance, 1, "mom")


def balance_yoy(balance: DataFrame) -> DataFrame:
    return _period_change(balance, 12, "yoy")


def fx_period_mean(summary: DataFrame) -> DataFrame:
    """Mean applied rate per year, each month weighted equally."""
    monthly = summary.groupBy("ano", "mes").agg(F.avg("ptax_media_venda").alias("m"))
    return monthly.groupBy("ano").agg(F.avg("m").alias("ptax_medio"),
                                      F.count(F.lit(1)).alias("months"))


def monthly_dashboard_overview(fact_trade: DataFrame) -> DataFrame:
    """One row per calendar month: flows, balance, mean rate and balance changes."""
    balance = trade_balance(fact_trade)
    summary = trade_monthly_summary(fact_trade)
    ptax = summary.groupBy(_period(summary).alias("period")).agg(
        F.avg("ptax_media_venda").alias("ptax"))
    mom = balance_mom(balance).select("period", "mom")
    yoy = balance_yoy(balance).select("period", "yoy")
    # Every input has one row per month.
    return (mom.join(yoy, "period", "left").join(balance, "period", "left")
            .join(ptax, "period", "left")
            .select("period", "export_usd", "import_usd", "saldo_usd", "saldo_brl", "ptax",
                    "mom", "yoy"))


# ---------------------------------------------------------------- port views

def _port_totals(fact_port: DataFrame) -> DataFrame:
    return fact_port.groupBy("period", "mercadoria").agg(
        exact_sum(F.col("volume_toneladas")).alias("volume"))


def port_volume_by_direction(fact_port: DataFrame) -> DataFrame:
    """Total, export and import tonnes per month and commodity."""
    def side(s):
        return exact_sum(F.when(F.col("sentido") == s, F.col("volume_toneladas")))

    return fact_port.groupBy("ano", "mes", "mercadoria").agg(
        exact_sum(F.col("volume_toneladas")).alias("total"),
        side(domain.EXPORT).alias("export"), side(domain.IMPORT).alias("import"))


def commodity_export_totals(fact_port: DataFrame, pattern: str = "%Soja%") -> DataFrame:
    """Export tonnes and highest applied sell rate of matching commodities, all months."""
    rows = fact_port.where((F.col("sentido") == domain.EXPORT)
                           & F.col("mercadoria").like(pattern))
    return rows.groupBy("mercadoria").agg(
        exact_sum(F.col("volume_toneladas")).alias("total_exportado_ton"),
        F.max("ptax_media_venda").alias("ptax_aplicada"))


def volume_mom(fact_port: DataFrame) -> DataFrame:
    """Previous-month tonnes and relative change per commodity, vanished ones included."""
    totals = _port_totals(fact_port)
    prior = totals.select(F.add_months("period", 1).alias("period"), "mercadoria",
                          F.col("volume").alias("volume_anterior"))
    cal = month_calendar_between(totals)
    rows = (totals.join(prior, ["period", "mercadoria"], "full_outer")
            .join(F.broadcast(cal), "period", "left_semi"))
    current = F.coalesce(F.col("volume"), F.lit(0.0))
    change = F.when(F.col("volume_anterior") != 0,
                    (current - F.col("volume_anterior")) / F.col("volume_anterior"))
    return rows.select("period", "mercadoria", "volume", "volume_anterior",
                       change.alias("change"))


def volume_mover_rank(mom: DataFrame) -> DataFrame:
    """Dense rank by absolute change per month; hidden where current volume is blank."""
    w = Window.partitionBy("period").orderBy(
        F.desc(F.abs(F.coalesce(F.col("change"), F.lit(0.0)))))
    rank = F.dense_rank().over(w)
    return mom.select("period", "mercadoria", "change", "volume",
                      F.when(F.col("volume").isNotNull(), rank).cast("int").alias("rank")) \
        .drop("volume")


def top_movers(ranked: DataFrame, n: int = 10) -> DataFrame:
    return ranked.where(F.col("rank").isNotNull() & (F.col("rank") <= n))


# ---------------------------------------------------------------- crop-origin views

def crop_origin_exports(fact_crop: DataFrame) -> DataFrame:
    """Estimated export tonnes per month, state and commodity."""
    return (fact_crop.where(F.col("sentido") == domain.EXPORT)
            .groupBy("ano", "mes", "estado", "mercadoria")
            .agg(exact_sum(F.col("volume_toneladas_estimado")).alias("volume_toneladas_estimado")))


def state_share(exports: DataFrame) -> DataFrame:
    """Each state's share of a month's commodity estimate; a zero total gives 0."""
    w = Window.partitionBy("ano", "mes", "mercadoria")
    total = F.sum(F.col("volume_toneladas_estimado").cast("decimal(38,10)")).over(w) \
        .cast("double")
    share = F.coalesce(F.when(total != 0, F.col("volume_toneladas_estimado") / total),
                       F.lit(0.0))
    return exports.select("ano", "mes", "mercadoria", "estado", share.alias("share"))


def top_states(exports: DataFrame, n: int = 10) -> DataFrame:
    """States within the top `n` estimates of their month and commodity; ties kept."""
    w = Window.partitionBy("ano", "mes", "mercadoria").orderBy(
        F.desc_nulls_last("volume_toneladas_estimado"))
    return (exports.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("ano", "mes", "mercadoria", "estado", "volume_toneladas_estimado", "rank"))


def origin_ranking(fact_crop: DataFrame) -> DataFrame:
    """Commodity, state, production share in percent and estimate, largest first."""
    return fact_crop.select(
        "mercadoria", "estado",
        (F.col("share_estado") * 100).alias("participacao_producao_nacional_pct"),
        F.col("volume_toneladas_estimado").alias("volume_escoado_pelo_porto_ton"),
    ).orderBy(F.desc_nulls_last("volume_escoado_pelo_porto_ton"))


def _caption(period: F.Column) -> F.Column:
    """'Mmm/yy' with the month abbreviation capitalised (e.g. Mai/26)."""
    abbrev = month_abbrev(F.month(period))
    return F.concat(F.upper(F.substring(abbrev, 1, 1)), F.substring(abbrev, 2, 2), F.lit("/"),
                    F.lpad((F.year(period) % 100).cast("string"), 2, "0"))


def report_labels(shares: DataFrame) -> DataFrame:
    """Period caption (previous → current month) and state tile label per share row."""
    period = _period(shares)
    caption = F.concat(_caption(F.add_months(period, -1)), F.lit(" → "), _caption(period))
    pct = F.round(F.col("share") * 100, 0).cast("long").cast("string")
    tile = F.concat(F.col("estado"), F.lit("\n"), pct, F.lit("%"))
    return shares.select("ano", "mes", "mercadoria", "estado", caption.alias("periodo"),
                         tile.alias("rotulo"))
