"""Customs rows whose price per kilogram is far from usual for their product chapter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.reports import chapter
from tradelake.session import stored

ACCURACY = 10_000  # ranks of the estimated quantiles are off by at most 1 / ACCURACY of the rows
GROUP = ["fluxo", "capitulo_ncm"]


def exact_medians(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """(group..., median): the middle value of each group, or the mean of the two middle ones.

    Groups may be of any size. Estimated quantiles close to the median, on both sides by more
    than their error, leave a thin band of rows that surely holds it; the band's values are
    counted and ranked exactly. `rows` are read twice; null is a group of its own.
    """
    margin = 2 / ACCURACY
    bounds = rows.groupBy(*group).agg(F.count("*").alias("n"), F.percentile_approx(
        value, [0.5 - margin, 0.5 + margin], ACCURACY).alias("band"))
    bounds = stored(bounds, "bands")  # one row a group
    same = [rows[c].eqNullSafe(bounds[c]) for c in group]
    found = rows.join(bounds, same).select(
        *[bounds[c] for c in group], "n", F.when(F.col(value) >= F.col("band")[0], F.col(value)).alias("value"))\
        .where((F.col("value") <= F.col("band")[1]) | F.col("value").isNull())
    counts = found.groupBy(*group, "n", "value").agg(F.count("*").alias("times"))
    # All rows below the band are one row here, with a null value.
    last = F.sum("times").over(Window.partitionBy(*group).orderBy(F.asc_nulls_first("value")))
    ranked = counts.withColumns({"to": last, "from": last - F.col("times")})

    def at(rank) -> F.Column:
        return F.max(F.when((F.col("from") <= rank) & (rank < F.col("to")), F.col("value")))

    middle = (at(F.floor((F.col("n") - 1) / 2)) + at(F.floor(F.col("n") / 2))) / 2
    return ranked.groupBy(*group).agg(middle.alias("median"))


def unit_value_outliers(fact_trade: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Rows whose logarithm of USD per kilogram is far from the median of their flow and chapter.

    The distance is measured in medians of all distances, scaled like a standard deviation, so
    misread amounts do not hide each other. Rows without a positive value and weight take no part,
    nor do groups whose prices hardly vary. Repeated rows count and stay.
    """
    columns = ["ano", "mes", "fluxo", "pais", "ncm", "capitulo_ncm", "valor_fob_usd", "peso_kg"]
    price = F.col("valor_fob_usd") / F.col("peso_kg")
    rows = stored(fact_trade.where("valor_fob_usd > 0 and peso_kg > 0").withColumn("capitulo_ncm", chapter(fact_trade))
                  .select(*columns, F.ln(price).alias("x")), "prices")

    def with_median(rows: DataFrame, value: str, name: str) -> DataFrame:
        medians = exact_medians(rows, GROUP, value).withColumnRenamed("median", name)
        known = medians.select(F.struct(*GROUP).alias("_group"), name)
        # One row a flow and chapter; a struct of nulls is equal to itself only null-safely.
        joined = rows.withColumn("_own", F.struct(*GROUP)).join(known, F.col("_own").eqNullSafe(F.col("_group")))
        return joined.drop("_own", "_group")

    rows = with_median(rows, "x", "m").withColumn("away", F.abs(F.col("x") - F.col("m")))
    rows = with_median(rows, "away", "d").where("d >= 1e-9").withColumn(
        "score", 0.6745 * (F.col("x") - F.col("m")) / F.col("d"))
    return rows.where(F.abs("score") > threshold).select(
        *columns, price.alias("usd_per_kg"), F.exp("m").alias("usual_usd_per_kg"), "score")
