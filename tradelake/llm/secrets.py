"""Secret scanning with a ledger of the text versions that a set of rules has seen.

Versions are addressed by the SHA-256 of their text. The ledger keeps, for every pair of
blob and rule version, the spans found, so a later run scans only pairs it has not seen and
joins the findings back to every path or document that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.arrays import blocks


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches whose ``group`` has at least ``least`` characters.

    ``words`` are lower-case ASCII texts, one of which occurs in every text with a match.
    """

    kind: str
    pattern: re.Pattern
    group: int
    least: int
    words: tuple[str, ...] = ()


RULES = (
    Rule("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE), 2, 12, ("passw", "secret", "token", "api")),
    Rule("access", re.compile("AKIA[A-Z0-9]+"), 0, 18, ("akia",)),
    Rule("hex", re.compile("[0-9a-f]{16,}"), 0, 16),
)

SPAN_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name that changes with any rule, so that changed rules scan everything anew."""
    text = repr([(r.kind, r.pattern.pattern, r.pattern.flags, r.group, r.least) for r in rules])
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def find_spans(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """Spans in code points, by start and then in the order of the rules."""
    low = text.lower()
    found = [(m.start(), i, m.end()) for i, r in enumerate(rules)
             if not r.words or any(w in low for w in r.words)
             for m in r.pattern.finditer(text) if m.end(r.group) - m.start(r.group) >= r.least]
    return [{"kind": rules[i].kind, "start": a, "end": b} for a, i, b in sorted(found)]


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The spans of every blob: (blob, text) becomes (blob, spans)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for block in blocks(batches, "text"):
            spans = [find_spans(t, rules) for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("blob"), pa.array(spans, kind)],
                                             names=["blob", "spans"])

    return blobs.select("blob", "text").mapInArrow(run, f"blob binary, spans {SPAN_SCHEMA}")


def ledger_entries(spark: SparkSession, ledger: str, version: str) -> DataFrame | None:
    """What the ledger holds for a rule version: one row a blob; None if it holds nothing."""
    folder = f"{ledger}/rules={version}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    entries = spark.read.schema(f"blob binary, spans {SPAN_SCHEMA}").parquet(folder)
    return entries.groupBy("blob").agg(F.first("spans").alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts the ledger does not know yet, and return all versions with their spans.

    ``versions`` has a column ``text`` and any others, which are returned with ``spans``
    added (a column of that name is replaced). Null text is an empty text and has no spans;
    equal texts are scanned once, whatever their number, and repeated rows stay repeated.
    The new findings are appended to the ledger folder; a run that fails appends nothing.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    text = F.coalesce("text", F.lit(""))
    blobs = versions.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    known = ledger_entries(spark, ledger, version)
    if known is not None:
        unseen = blobs.select("blob").distinct().join(known, "blob", "left_anti")
        blobs = blobs.join(unseen, "blob", "left_semi")
    distinct = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    scan(distinct, rules).write.mode("append").parquet(f"{ledger}/rules={version}")

    found = ledger_entries(spark, ledger, version).where(F.size("spans") > 0)
    found = found.withColumnsRenamed({"blob": "_blob", "spans": "_spans"})
    every = versions.drop("spans").withColumn("_key", F.unhex(F.sha2(text, 256)))
    return every.join(found, F.col("_key") == F.col("_blob"), "left").withColumn(
        "spans", F.coalesce("_spans", F.array().cast(SPAN_SCHEMA))).drop("_key", "_blob", "_spans")


@F.udf(T.StringType(), useArrow=True)
def redact(text: str, spans: list) -> str:
    """The text with ``[secret]`` in place of every stretch that spans cover."""
    out, end = [], 0
    for span in spans or []:  # in the order of their starts
        if span["end"] > end:
            if span["start"] >= end:
                out += [text[end: span["start"]], "[secret]"]
            end = span["end"]
    return text if not out else "".join([*out, text[end:]])
