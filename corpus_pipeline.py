"""From raw documents to packed training sequences, in stages that reread what the last wrote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import near_duplicates, packing, quality, repeats, secrets
from tradelake.llm.queries import documents, tokenizer_file
from tradelake.session import run_folder, stored


def packed(docs: DataFrame) -> DataFrame:
    """The text and, in ``rest``, all other columns, which no column of an operator can replace."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"))


def unpacked(frame: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The columns of the documents again: ``text``, the new ones and the others from ``rest``."""
    new["text"] = F.col("text")
    return frame.select(*[new.get(c, F.col(f"rest.`{c}`")).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return unpacked(quality.classify(packed(docs), weights).where("predicted = 1"), docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of each repeated row."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings that earlier documents have, and drop documents of which nothing remains.

    A character that lost some of its bytes goes with them.
    """
    left = repeats.remove_repeats(docs, characters=True).where("n_bytes = 0 or n_removed < n_bytes")
    left = left.withColumn("text", F.expr("make_valid_utf8(cast(kept as string))"))
    return unpacked(left, docs.columns, doc_id=F.col("doc_id"), n_chars=F.length("text").cast("long"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    found = secrets.scan_versions(packed(docs), run_folder(spark, "ledger"))
    clean = found.withColumn("text", secrets.redact(F.coalesce("text", F.lit("")), "spans"))
    return unpacked(clean, docs.columns, n_chars=F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 4096, one row per piece of a document."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("repeated strings", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each writes Parquet for the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
