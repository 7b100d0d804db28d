"""Running report sums: small sums per month that a stream of landed files keeps up to date.

Each batch of the landing listing replaces the sums of the months it touches and no others, so
a correction costs one month. All dashboard reports can be read from the stored sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators import gold, measures, quality
from tradelake.operators.validation import SOURCES
from tradelake.plans.pipeline import _stored_months, touched_months
from tradelake.sources.lake import TABLE_SCHEMAS, Lake
from tradelake.sources.landing import dated_files
from tradelake.sources.tables import SCHEMAS, Landing
from tradelake.streaming.refresh import listing_stream

SUMS = {"trade": (gold.fact_trade_fx, measures.trade_sums), "port": (gold.fact_port_fx, measures.port_sums),
        "crop": (gold.fact_crop_origin, measures.crop_sums)}


def publishable(landing: Landing) -> Landing:
    """The landing without documents that fail while an earlier one of their month passes.

    What counts for a month is its newest document that can be published, whatever arrived
    together with it. Only months with several documents of a source need a look: their newest
    documents are checked, and those that fail make way for the ones before them.
    """
    files = landing.landed_files
    while True:
        dated = dated_files(files).where("period is not null")
        several = dated.groupBy("source", "period").agg(F.count("*").alias("n")).where("n > 1")
        rivals = Landing(landing.spark, landing.root, {**landing.overrides, "landed_files": files.join(
            dated.join(several, ["source", "period"]).select("path"), "path", "left_semi")}, months=landing.months)
        failing = quality.publication(rivals, SOURCES).where("not published").select("source", "period").join(
            rivals.effective(), ["source", "period"]).select("path")
        paths = [path for path, in failing.collect()]  # at most one a source and month
        if not paths:
            return Landing(landing.spark, landing.root, {**landing.overrides, "landed_files": files},
                           months=landing.months)
        files = files.where(~F.col("path").isin(paths))


def update_sums(landing: Landing, lake: Lake, months: DataFrame) -> None:
    """Replace the stored sums of the months by those of the documents that now count."""
    chosen = publishable(landing.within(months))
    for name, (fact, sums) in SUMS.items():
        lake.write_months(_in_layout(sums(fact(chosen)), name), f"sums/{name}", months)


def _in_layout(sums: DataFrame, name: str) -> DataFrame:
    return sums.select(*TABLE_SCHEMAS[f"sums/{name}"].fieldNames())


def follow_sums(spark, root: str, lake_root: str, checkpoint: str, listing_dir: str | None = None,
                listing_glob: str = "landed_files*.parquet") -> None:
    """Take in every listing file not yet seen, then stop; a restart goes on where it stopped."""
    def run(batch: DataFrame, batch_id: int) -> None:
        lake = Lake(batch.sparkSession, lake_root)
        received = lake.append_listing(batch, batch_id)
        landing = Landing(batch.sparkSession, root, {"landed_files": received.select(*SCHEMAS["landed_files"].fieldNames())})
        update_sums(landing, lake, _stored_months(landing, touched_months(batch)))

    (listing_stream(spark, listing_dir or root, listing_glob).writeStream.foreachBatch(run)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def running_sums(lake: Lake) -> DataFrame:
    """The stored sums of all three facts, one row per fact, month and group."""
    columns = {"fact": "string", "period": "date", "fluxo": "string", "sentido": "string", "pais": "string",
               "capitulo_ncm": "string", "mercadoria": "string", "estado": "string", "row_count": "bigint",
               "valor_fob_usd": "double", "valor_fob_brl": "double", "peso_kg": "double",
               "volume_toneladas": "double", "ptax_media_venda": "double"}
    out = None
    for name in SUMS:
        rows = lake.read_months(f"sums/{name}").withColumn("fact", F.lit(name)) \
            .withColumnRenamed("volume_toneladas_estimado", "volume_toneladas")
        rows = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()])
        out = rows if out is None else out.unionByName(rows)
    return out
