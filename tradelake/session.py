"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock (timestamps in the landings are
# UTC), adaptive execution for runtime re-planning and skew handling, and
# dynamic partition overwrite so rewriting a month leaves the others alone.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tradelake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in BASE_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for lake tables, stream checkpoints and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``, or the application with
    ``setCheckpointDir``. Only a local session (as in tests) that names neither gets
    a fresh private folder; on a cluster that would be one machine's disk, so there
    the missing setting is an error.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _ROOTS:
        return _ROOTS[key]
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tradelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    _ROOTS[key] = root.rstrip("/")
    return _ROOTS[key]


_ROOTS: dict[str, str] = {}


def run_folder(spark: SparkSession, name: str) -> str:
    """A new sub-folder of the shared folder for one run of one job.

    It is removed when the application ends: the frames returned by a job read it lazily.
    """
    folder = f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex}"
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(conf).deleteOnExit(path)
    return folder


def stored(df: DataFrame, name: str, options: dict | None = None) -> DataFrame:
    """Write a frame once to a run folder and read it back, which cuts its lineage.

    Later jobs reread the files instead of recomputing the plan, also after an
    executor is lost. `options` are those of the Parquet writer.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.options(**(options or {})).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
