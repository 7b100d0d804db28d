"""Incremental refresh: the landing listing as a stream, months rebuilt per batch.

New rows of the landing listing (newly landed documents or corrections under
new names) arrive as micro-batches. Each batch names the months it touches;
those months, and only those, are revalidated into silver and rebuilt in gold.
The stream checkpoint records which listing files were processed, so a restart
resumes where it stopped and a finished stream does nothing when run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.plans.pipeline import (
    _stored_months, batch_status_report, build_gold, publish_silver, touched_months,
)
from tradelake.sources.lake import Lake
from tradelake.sources.tables import SCHEMAS, Landing


def refresh_batch(root: str, lake_root: str):
    """The per-batch job: rebuild the months a batch of listing rows touches."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lake = Lake(spark, lake_root)
        # What counts is the listing received so far, not what the landing root shows now.
        received = lake.append_listing(batch, batch_id)
        landing = Landing(spark, root, {"landed_files": received})
        months = _stored_months(landing, touched_months(batch))
        publish_silver(landing, lake, months)
        build_gold(landing, lake, months)
    return run


def listing_stream(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """The landing listing as a stream of its files."""
    return spark.readStream.schema(SCHEMAS["landed_files"]).option("pathGlobFilter", glob).parquet(folder)


def incremental_refresh(spark: SparkSession, root: str, lake_root: str, checkpoint: str,
                        listing_dir: str | None = None,
                        listing_glob: str = "landed_files*.parquet") -> DataFrame:
    """Process every listing file not yet seen, then stop; returns the status report.

    The stream watches `listing_dir` (default: the landing root) for Parquet
    listing files matching `listing_glob`; each new file is a micro-batch.
    """
    query = (listing_stream(spark, listing_dir or root, listing_glob).writeStream.foreachBatch(refresh_batch(root, lake_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return batch_status_report(Lake(spark, lake_root))
