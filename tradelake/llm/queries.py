"""The operators over the tables of one folder, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import (
    bpe, forest, lattice, licenses, merkle, near_duplicates, packing, quality, repeats,
    secrets, whitening,
)
from tradelake.session import run_folder


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger."""
    found = secrets.scan_versions(documents(spark, root), run_folder(spark, "ledger"))
    count = {f"n_{k}": F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)")
             for k in ("assign", "access", "hex")}
    return found.select("doc_id", *[c.alias(n) for n, c in count.items()],
                        F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, one row per piece."""
    pieces = packing.pack(documents(spark, root), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return forest.nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from three quarters of the labels."""
    docs = documents(spark, root)
    weights = quality.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.classify(docs.select("doc_id", "text"), weights).select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "score", "predicted")


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the strings earlier documents have."""
    return repeats.remove_repeats(documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents on two-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, root), width=2)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all vectors."""
    return lattice.near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of their decoding."""
    return bpe.encode_decode(documents(spark, root), tokenizer_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


# The phrases whose places are counted and listed on their own.
NAMED_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: counts and places of the named phrases, and all labels."""
    found = licenses.find_notices(documents(spark, root))
    named = F.filter("places", lambda p: p["phrase"].isin(*NAMED_PHRASES))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(named, lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof in the manifest, checked against a copy that lost some line breaks.

    The copy is the table itself; every document whose key has an even checksum loses its line breaks.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    copied = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))) \
        .otherwise(F.col("text"))
    leaves = documents(spark, root).select("doc_id", "source", merkle.leaf(*fields, "text").alias("leaf"),
                                           merkle.leaf(*fields, copied).alias("claimed"))
    return merkle.prove(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
        merkle.fold(F.col("claimed"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def whiten_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's whitened components, one row each, with the figures of the fit."""
    numbers = whitening.whole_numbers(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    fitted = whitening.fit(numbers)
    explained = F.lit(fitted.explained).cast("array<double>")
    return whitening.whiten(numbers, fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(fitted.error).alias("identity_error"))
