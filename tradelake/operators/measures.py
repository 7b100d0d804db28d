"""Dashboard measures from stored sums, for every grouping that a user can pick.

The gold facts are read once and reduced to exact sums per month and member (partner country,
product chapter, commodity, state). These are small, can be added up further without an error, and
can be replaced month by month. Every measure and report follows from them: they have the columns
that the report operators read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake import domain
from tradelake.functions.periods import month_abbrev
from tradelake.operators.reports import chapter

EXACT = "decimal(38,10)"


def total(value: Column | str) -> Column:
    """An exact sum that can be added up further."""
    return F.sum((F.col(value) if isinstance(value, str) else value).cast(EXACT)).cast(EXACT)


def trade_sums(fact_trade: DataFrame) -> DataFrame:
    """Rows and exact sums per month, flow, partner and product chapter, with the month's rate."""
    return fact_trade.groupBy("period", "ano", "mes", "fluxo", "pais", chapter(fact_trade).alias("capitulo_ncm")).agg(
        F.count("*").alias("row_count"), total("valor_fob_usd").alias("valor_fob_usd"),
        total("valor_fob_brl").alias("valor_fob_brl"), total("peso_kg").alias("peso_kg"),
        F.max("ptax_media_venda").alias("ptax_media_venda"))


def port_sums(fact_port: DataFrame) -> DataFrame:
    """Rows and exact tonnes per month, direction and commodity, with the month's rate."""
    return fact_port.groupBy("period", "ano", "mes", "sentido", "mercadoria").agg(
        F.count("*").alias("row_count"), total("volume_toneladas").alias("volume_toneladas"),
        F.max("ptax_media_venda").alias("ptax_media_venda"))


def crop_sums(fact_crop: DataFrame) -> DataFrame:
    """Rows and exact estimated tonnes per month, direction, commodity and state."""
    return fact_crop.groupBy("period", "ano", "mes", "sentido", "mercadoria", "estado").agg(
        F.count("*").alias("row_count"), total("volume_toneladas_estimado").alias("volume_toneladas_estimado"))


def _by_grain(sums: DataFrame, members: list[str], monthly: dict[str, Column], back: int, now: dict[str, Column],
              prior: str) -> DataFrame:
    """One row per group of every time level (all, year, month) and every set of members.

    ``monthly`` are figures of one month and member set, ``now`` adds them up over the months of
    a group, and ``prior`` is the one also added up over the same months ``back`` months earlier.
    A month counts there only if the sums go on as far as its later counterpart, so that a year
    that is not over is compared with the same part of the year before. ``sums`` are read twice.
    """
    sets = [[m for i, m in enumerate(members) if not skipped >> i & 1] for skipped in range(1 << len(members))]
    absent = [f"no_{m}" for m in members]
    months = sums.groupingSets([["period", *s] for s in sets], "period", *members).agg(
        *[F.grouping(m).alias(a) for m, a in zip(members, absent)], *[v.alias(n) for n, v in monthly.items()])
    last = sums.agg(F.max("period").alias("last"))  # one row
    months = months.withColumn("later", F.explode(F.array(F.lit(0), F.lit(back)))) \
        .withColumn("period", F.add_months("period", F.col("later"))).crossJoin(F.broadcast(last)) \
        .where("period <= last").withColumns({"year": F.year("period"), "month": F.month("period")})
    own = F.col("later") == 0
    now = {n: v(lambda c: F.when(own, F.col(c))) for n, v in now.items()}
    group = [*members, *absent]
    rows = months.groupingSets([group, [*group, "year"], [*group, "year", "month"]], *group, "year", "month").agg(
        F.grouping("year").alias("no_year"), F.grouping("month").alias("no_month"), F.count_if(own).alias("months"),
        F.sum(F.when(~own, F.col(prior))).cast("double").alias("prior"), *[v.alias(n) for n, v in now.items()])
    level = F.concat_ws(",", F.when(F.col("no_year") == 0, "ano"), F.when(F.col("no_month") == 0, "mes"),
                        *[F.when(F.col(a) == 0, m) for m, a in zip(members, absent)])
    return rows.where("months > 0").withColumns({
        "nivel": F.when(level == "", "total").otherwise(level), "ano": F.col("year").cast("string"),
        "mes": month_abbrev(F.col("month"))})


def trade_measures_by_grain(sums: DataFrame) -> DataFrame:
    """Trade measures for all time, years and months, by partner, by chapter, by both and by neither.

    ``sums`` are those of ``trade_sums``. ``nivel`` names the grouped columns; the others are null.
    A null partner or chapter is a group of its own. ``ptax_medio`` counts every month once.
    ``saldo_prior`` is the balance of the same group one year earlier; the last year is compared
    with the same months of the year before.
    """
    def flow(name: str, value: str) -> Column:
        return total(F.when(F.col("fluxo") == name, F.col(value)))

    def balance(sold: Column, bought: Column) -> Column:
        return F.when(sold.isNotNull() | bought.isNotNull(), F.coalesce(sold, F.lit(0)) - F.coalesce(bought, F.lit(0))) \
            .cast(EXACT)

    usd, brl = ([flow(f, v) for f in ("export", "import")] for v in ("valor_fob_usd", "valor_fob_brl"))
    monthly = {"export_usd": usd[0], "import_usd": usd[1], "saldo_usd": balance(*usd), "saldo_brl": balance(*brl),
               "peso_kg": total("peso_kg"), "ptax": F.max("ptax_media_venda")}
    now = {c: lambda own, c=c: F.sum(own(c)).cast("double") for c in monthly if c != "ptax"}
    now["ptax_medio"] = lambda own: F.avg(own("ptax"))
    rows = _by_grain(sums, ["pais", "capitulo_ncm"], monthly, 12, now, "saldo_usd")
    prior = F.when(F.col("no_year") == 0, F.col("prior"))
    return rows.select("nivel", "ano", "mes", "pais", "capitulo_ncm", "export_usd", "import_usd", "saldo_usd",
                       "saldo_brl", "peso_kg", "ptax_medio", prior.alias("saldo_prior"),
                       F.when(prior != 0, (F.col("saldo_usd") - prior) / F.abs(prior)).alias("yoy"))


def port_measures_by_grain(sums: DataFrame) -> DataFrame:
    """Port tonnes for all time, years and months, for the whole port and by commodity.

    ``sums`` are those of ``port_sums``. Months are compared with the calendar month before.
    """
    def side(name: str) -> Column:
        return total(F.when(F.col("sentido") == name, F.col("volume_toneladas")))

    monthly = {"total": total("volume_toneladas"), "export": side(domain.EXPORT), "import": side(domain.IMPORT)}
    now = {c: lambda own, c=c: F.sum(own(c)).cast("double") for c in monthly}
    rows = _by_grain(sums, ["mercadoria"], monthly, 1, now, "total")
    prior = F.when(F.col("no_month") == 0, F.col("prior"))
    return rows.select("nivel", "ano", "mes", "mercadoria", "total", "export", "import", prior.alias("volume_anterior"),
                       F.when(prior != 0, (F.col("total") - prior) / prior).alias("change"))


def season_and_rate_shares(sums: DataFrame) -> DataFrame:
    """How much of each chapter's monthly trade value season and exchange rate explain.

    Per flow and chapter, over the months in which it was traded: ``fx_share`` is the squared
    correlation of value and rate, ``season_share`` the variance of the calendar months' means over
    that of all months. Both are corrected for the number of months and of fitted figures, so they
    may be negative, and null where there are no months to spare or nothing varies.
    """
    group = ["fluxo", "capitulo_ncm"]
    series = sums.groupBy(*group, "period").agg(
        total("valor_fob_usd").cast("double").alias("value"), F.max("ptax_media_venda").alias("rate"))
    # A window holds one row a month.
    series = series.withColumn("calendar", F.month("period")).withColumn(
        "usual", F.avg("value").over(Window.partitionBy(*group, "calendar")))
    varied = F.min("value") != F.max("value")
    found = series.groupBy(*group).agg(
        F.count("*").alias("n_months"), F.countDistinct("calendar").alias("seasons"),
        F.when(varied & (F.min("rate") != F.max("rate")), F.pow(F.corr("value", "rate"), F.lit(2))).alias("fx"),
        F.when(varied, F.var_pop("usual") / F.var_pop("value")).alias("season"))

    def corrected(share: str, fitted: Column) -> Column:
        n = F.col("n_months")
        return F.when(n > fitted, 1 - (1 - F.col(share)) * (n - 1) / (n - fitted))

    return found.select(*group, "n_months", corrected("fx", F.lit(2)).alias("fx_share"),
                        corrected("season", F.col("seasons")).alias("season_share"))


def port_customs_reconciliation(port: DataFrame, trade: DataFrame) -> DataFrame:
    """Port tonnes next to national customs values per month and flow, from both facts' sums.

    The levels differ, as the port is one of many; ``same_direction`` says whether both moved the
    same way against the calendar month before. It is null where either has no change to show.
    """
    flow = F.when(F.col("sentido") == domain.EXPORT, "export").when(F.col("sentido") == domain.IMPORT, "import")
    tonnes = port.groupBy("period", flow.alias("fluxo")).agg(total("volume_toneladas").alias("port_tonnes"))
    values = trade.groupBy("period", "fluxo").agg(
        (total("peso_kg") / 1000).alias("customs_tonnes"), total("valor_fob_usd").alias("valor_fob_usd"),
        total("valor_fob_brl").alias("valor_fob_brl"))
    # From here on there is one row a month and flow.
    figures = ["port_tonnes", "customs_tonnes", "valor_fob_usd", "valor_fob_brl"]
    rows = tonnes.join(values, ["period", "fluxo"], "full_outer").select(
        "period", "fluxo", *[F.col(c).cast("double").alias(c) for c in figures])
    order = Window.partitionBy("fluxo").orderBy("period")

    def change(value: str) -> Column:
        before = F.when(F.lag("period").over(order) == F.add_months("period", -1), F.lag(value).over(order))
        return F.when(before != 0, (F.col(value) - before) / before)

    return rows.withColumns({"port_change": change("port_tonnes"), "value_change": change("valor_fob_usd")}).withColumn(
        "same_direction", F.signum("port_change") == F.signum("value_change"))
