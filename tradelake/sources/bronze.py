"""Bronze documents: whole JSON documents, raw binaries and spreadsheet workbooks.

A landed JSON document is read whole (one row per file) as a map of its members.
A document too large for one row comes in parts and is cut between the elements of
its lists into smaller documents, so that no task holds more than a piece of it.
A corrupt document parses to null and counts as missing. Documents are then
exploded into one row per list element, each a VARIANT, which keeps the difference
between the number 1.5 and the text "1.5"; its size limit so holds for an element
and not for a document. Elements can be repartitioned, since a single document is
read by one task. Raw report and workbook files are archived as
Parquet rows of (path, modification time, length, bytes).
"""

from __future__ import annotations

import io
import json
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.session import stored

# A bare NaN token (allowed by some JSON writers) after ':', '[' or ',' becomes
# null so the rest of the document still parses.
_BARE_NAN = r"(?<=[:\[,])(\s*)NaN(?=\s*[,\]\}])"

# Characters of a piece of a large document, and what a piece says about the list it goes on with.
PIECE_CHARS = 1 << 18
_CONTINUED = "struct<keys: array<string>, item_idx: bigint>"

# Strings, objects without inner lists or objects, brackets, commas, and quotes not closed yet.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_TOKEN = re.compile(rf"""{_STRING}|'[^'\\]*+(?:\\.[^'\\]*+)*+'"""
                    rf"""|\{{[^"'{{}}\[\]]*+(?:{_STRING}[^"'{{}}\[\]]*+)*+\}}|[\[\]{{}},"']""", re.DOTALL)
_ELEMENT_FOLLOWS = re.compile(r"\s*[^\s\],]")


def read_json_documents(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """One row per JSON file under `path`; see :func:`json_documents`."""
    return json_documents(spark.read.option("wholetext", True).option("pathGlobFilter", glob)
                          .option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modification_time"), F.col("value").alias("text")))


def _keys(opened: list[tuple[str, str]]) -> list[str] | None:
    """The member names that lead to the innermost of the opened brackets; null if one is not plain JSON."""
    try:
        keys = [json.loads(name) for name, _ in opened[1:]]
        "".join(keys).encode()
        return keys
    except (TypeError, ValueError):
        return None


def cut_document(parts: Iterable[str], size: int = PIECE_CHARS) -> Iterator[tuple[dict | None, str]]:
    """Cut a JSON document, given in parts, between list elements into documents of about `size` characters.

    Each holds the members of the whole one that fall into it. One that starts inside a list says
    which list that is (`keys`) and the position of its first element there (`item_idx`). Only
    lists outside other lists are cut, and text after the end of the document is left out.
    """
    text, seen, fresh, length = "", 0, [], 0  # the text since the last cut, how far it was looked at, and parts to add
    opened, name = [], ""                     # open brackets with their member names, and the latest name
    depth, keys, index = 0, None, 0           # the list that is open outside all others, and the element reached
    continued, head = None, ""
    for part in parts:
        fresh.append(part)
        length += len(part)
        if length < max(size, len(text)):
            continue
        text, fresh, length, start = "".join([text, *fresh]), [], 0, 0
        for found in _TOKEN.finditer(text, seen):
            token = found[0]
            if token == "\"" or token == "'":
                break
            seen = found.end()
            if token == ",":
                if len(opened) == depth:
                    index += 1
                    # Elements on both sides: a cut beside a misplaced comma would hide it.
                    if (found.start() - start >= size and index > 1 and keys is not None
                            and _ELEMENT_FOLLOWS.match(text, seen)):
                        tail = "".join("]" if bracket == "[" else "}" for _, bracket in reversed(opened))
                        yield continued, head + text[start:found.start()] + tail
                        continued, start = {"keys": keys, "item_idx": index}, seen
                        head = "".join(f"{key}:{bracket}" if key else bracket for key, bracket in opened)
                continue
            if token == "[" or token == "{":
                opened.append((name, token))
                if token == "[" and not depth:
                    depth, keys, index = len(opened), _keys(opened), 0
            elif token == "]" or token == "}":
                if len(opened) == depth:
                    depth = 0
                del opened[-1:]
            elif not depth:
                name = token
            if not opened:
                yield continued, head + text[start:seen]
                return
        text, seen = text[start:], seen - start
    yield continued, head + "".join([text, *fresh])


def _cut_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut documents whose parts follow each other in order; see :func:`cut_document`."""
    def rows():
        for batch in batches:
            for values in zip(*batch.columns):
                yield [value.as_py() for value in values]

    continued = pa.struct([("keys", pa.list_(pa.string())), ("item_idx", pa.int64())])
    for name, parts in groupby(rows(), key=lambda row: row[0]):
        first = next(parts)
        for start, text in cut_document(part or "" for part in chain([first[2]], (row[2] for row in parts))):
            yield pa.RecordBatch.from_arrays([
                pa.array([name], pa.string()), pa.array([first[1]], pa.timestamp("us", "UTC")),
                pa.array([start], continued), pa.array([text], pa.string())],
                ["file_name", "modification_time", "continued", "text"])


def _parsed(text: str) -> Column:
    """The members of a JSON object with their JSON texts; null for text that is no valid object."""
    return F.from_json(F.when(F.col(text).contains("NaN"), F.regexp_replace(text, _BARE_NAN, "$1null")).otherwise(
        F.col(text)), "map<string,string>")


def json_documents(files: DataFrame) -> DataFrame:
    """Parse whole documents (file_name, modification_time, text), read from files or stored as rows.

    Returns file_name, modification_time and ``doc``, which maps the names of the document's
    members to their JSON texts. Texts that are no valid JSON object are dropped (counted as
    missing).

    With a column ``part``, the texts of a file name are one document, joined in that order. Such a
    document may be of any size: a large one is returned in several rows, each a document with the
    next elements of its lists. ``continued`` is null in its first row, and in the others names
    the list that the row goes on with and the position reached there.
    """
    if "part" not in files.columns:
        docs = files.select("file_name", "modification_time", F.lit(None).cast(_CONTINUED).alias("continued"),
                            _parsed("text").alias("doc"))
        return docs.where(F.col("doc").isNotNull())
    ordered = files.repartition("file_name").sortWithinPartitions("file_name", "part")
    pieces = ordered.select("file_name", "modification_time", "text").mapInArrow(
        _cut_batches, f"file_name string, modification_time timestamp, continued {_CONTINUED}, text string")
    pieces = pieces.withColumn("doc", _parsed("text")).withColumn("corrupt", F.col("doc").isNull()).drop("text")
    # One corrupt piece makes the whole document corrupt. Small row groups, as each row is large.
    pieces = stored(pieces, "pieces", {"compression": "zstd", "parquet.block.size": 8 << 20}).alias("piece")
    corrupt = pieces.where("corrupt").select("file_name").distinct().alias("bad")
    return pieces.join(F.broadcast(corrupt), F.expr("piece.file_name <=> bad.file_name"), "left_anti").drop("corrupt")


def _elements(text: Column) -> Column:
    """The elements of a JSON list; null for text that is no list.

    A list that cannot be read is an error, since its document is not corrupt.
    """
    unread = F.raise_error(F.lit("a JSON list holds an element that is too large or malformed"))
    return F.when(text.startswith("["), F.coalesce(F.from_json(text, "array<variant>"), unread))


def _reached(keys: Column, first: Column | bool = True) -> Column:
    """Position in its whole list of the first element of the list at `keys` of a document's row."""
    return F.when(F.lit(first) & (F.col("continued.keys") == keys), F.col("continued.item_idx")).otherwise(0)


def _literal(element: Column, key: str) -> Column:
    """The JSON literal text of `key` in an object element; SQL NULL when absent."""
    return F.to_json(F.try_variant_get(element, f"$.{key}", "variant"))


def trade_document_items(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Elements of every flow list of trade documents, as landed trade rows.

    A flow's records are `data.list` or `data` itself; each element keeps its
    list position and whether it is an object. Measures stay JSON literals.
    """
    flows = docs.select("file_name", "continued", F.posexplode("doc").alias("nth", "flow", "v")).select(
        "file_name", "continued", "nth", "flow", F.from_json("v", "map<string,string>")["data"].alias("data"))
    listed = F.when(F.col("data").startswith("{"), F.from_json("data", "map<string,string>")["list"])
    keys = F.when(listed.isNull(), F.array("flow", F.lit("data"))).otherwise(
        F.array("flow", F.lit("data"), F.lit("list")))
    items = flows.select("file_name", "flow", _reached(keys, F.col("nth") == 0).alias("reached"), F.posexplode(
        _elements(F.coalesce(listed, "data"))).alias("pos", "e")).withColumn("item_idx", F.col("reached") + F.col("pos"))
    if partitions:
        items = items.repartition(partitions, "file_name", "item_idx")
    is_object = F.coalesce(F.schema_of_variant("e").startswith("OBJECT"), F.lit(False))

    def text(key):
        return F.when(is_object, F.try_variant_get("e", f"$.{key}", "string"))

    def literal(key):
        return F.when(is_object, _literal(F.col("e"), key))

    return items.select(
        "file_name", "flow", F.col("item_idx").cast("long").alias("item_idx"),
        is_object.alias("is_object"), text("country").alias("country"),
        literal("metricFOB").alias("metric_fob"), literal("metricKG").alias("metric_kg"),
        text("coNcm").alias("concm"), text("co_ncm").alias("co_ncm"), text("ncm").alias("ncm"),
        text("pais").alias("pais"), literal("vl_fob").alias("vl_fob"))


def quote_document_items(docs: DataFrame) -> DataFrame:
    """Elements of the `value` list of quote documents, as landed quote rows."""
    items = docs.select("file_name", _reached(F.array(F.lit("value"))).alias("reached"), F.posexplode(
        _elements(F.col("doc")["value"])).alias("pos", "e")).withColumn("item_idx", F.col("reached") + F.col("pos"))
    return items.select(
        "file_name", F.col("item_idx").cast("int").alias("item_idx"),
        F.try_variant_get("e", "$.dataHoraCotacao", "string").alias("data_hora_cotacao"),
        _literal(F.col("e"), "cotacaoCompra").alias("cotacao_compra"),
        _literal(F.col("e"), "cotacaoVenda").alias("cotacao_venda"))


def binary_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Raw files under `path`: path, modificationTime, length and content."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).load(path))


def archive_binary(files: DataFrame, dest: str) -> DataFrame:
    """Add raw files (see :func:`binary_files`) unchanged to a Parquet archive at `dest`.

    Files are told apart by path and modification time; those the archive has already are not
    added again. Returns the whole archive.
    """
    spark, key = files.sparkSession, ["path", "modificationTime"]
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
                           T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])
    try:
        files = files.join(spark.read.schema(schema).parquet(dest).select(*key), key, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    files.select(*schema.fieldNames()).write.mode("append").parquet(dest)
    return spark.read.schema(schema).parquet(dest)


# ---------------------------------------------------------------- workbooks

CELL_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("sheet", T.StringType()), T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()), T.StructField("header", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("number", T.DoubleType())])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
BATCH_CELLS = 50_000
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_value(c, shared: list[str]):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        t = c.find("m:is", _NS)
        return ("".join(x.text or "" for x in t.iter(f"{{{_NS['m']}}}t")), None) if t is not None \
            else (None, None)
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None, None
    if kind == "s":
        return shared[int(v.text)], None
    if kind in ("str", "e"):
        return v.text, None
    if kind == "b":
        return None, float(v.text)
    return None, float(v.text)


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    texts = []
    with book.open("xl/sharedStrings.xml") as part:
        for _, node in ET.iterparse(part):
            if node.tag == f"{{{_NS['m']}}}si":
                texts.append("".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t")))
                node.clear()
    return texts


def _rows(book: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, dict[int, tuple]]]:
    """The rows of a sheet as they are read: number and cells by column."""
    with book.open(part) as sheet:
        for _, node in ET.iterparse(sheet):
            if node.tag == f"{{{_NS['m']}}}row":
                cells = {}
                for cell in node.iter(f"{{{_NS['m']}}}c"):
                    letters, number = _REF.match(cell.get("r")).groups()
                    cells[_col_index(letters)] = _cell_value(cell, shared)
                if cells:
                    yield int(number), cells
                node.clear()


def parse_workbook(name: str, content: bytes) -> Iterator[tuple]:
    """Every sheet of one workbook as long cell records (pandas-style headers).

    Row 1 is the header; a blank header cell is named `Unnamed: <col>`. Every data row gets a
    record for every column of its sheet, blanks as nulls. A sheet is read twice, first for its
    columns, and no more than one row of it is held at a time.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        sheets = ET.fromstring(book.read("xl/workbook.xml")).find("m:sheets", _NS).findall("m:sheet", _NS)
        for sheet_idx, sheet in enumerate(sheets):
            part = "xl/" + target[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/").removeprefix("xl/")
            headers: dict[int, str] = {}
            for row, cells in _rows(book, part, shared):
                for col, (text, number) in cells.items():
                    label = text or (None if number is None else repr(number))
                    if row == 1 and label is not None:
                        headers[col] = label
                    headers.setdefault(col, f"Unnamed: {col}")
            for row, cells in _rows(book, part, shared):
                if row > 1:
                    for col in sorted(headers):
                        text, number = cells.get(col, (None, None))
                        yield name, sheet_idx, sheet.get("name"), row - 1, col, headers[col], text or None, number


def workbook_cells(files: DataFrame) -> DataFrame:
    """Cells of every sheet of every workbook in a (path, content) binary DataFrame.

    Workbooks are unzipped and read in Python workers, which pass their cells on in batches of
    bounded size; the resulting long rows go back to Spark for everything else.
    """
    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                cells = parse_workbook(path.rsplit("/", 1)[-1], bytes(content))
                while rows := list(islice(cells, BATCH_CELLS)):
                    yield pd.DataFrame(rows, columns=CELL_SCHEMA.fieldNames())

    return files.select("path", "content").mapInPandas(parse, CELL_SCHEMA)
