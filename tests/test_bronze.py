"""Whole JSON documents: layouts, corrupt files, and documents of any size."""

import json

import pytest
from pyspark.sql import functions as F

from tradelake.session import run_folder
from tradelake.sources import bronze


def documents(spark, texts):
    """Made-up documents, each written as a file of its own and read back."""
    folder = run_folder(spark, "documents")
    for name, text in texts.items():
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/{name}")
    return bronze.read_json_documents(spark, folder, "*.txt")


def test_layouts_and_corrupt_documents(spark):
    docs = documents(spark, {
        "both": '{"export": {"data": {"list": [{"country": "Chile", "metricFOB": "1.5"}, null, 3]}},'
                ' "import": {"data": [{"country": "Peru", "metricFOB": 1.5}]}, "version": 2}',
        "cut": '{"export": {"data": {"list": [{"country": "Chile"},',
        "empty": '{"export": {"data": {"list": []}}}'})
    assert docs.count() == 2
    items = bronze.trade_document_items(docs).orderBy("flow", "item_idx")
    assert [tuple(r) for r in items.select("flow", "item_idx", "is_object", "country", "metric_fob").collect()] == [
        ("export", 0, True, "Chile", '"1.5"'), ("export", 1, False, None, None),
        ("export", 2, False, None, None), ("import", 0, True, "Peru", "1.5")]


def test_a_large_document_is_read_whole(spark):
    """More bytes than one VARIANT can hold; a task needs several times as much memory."""
    if spark._jvm.java.lang.Runtime.getRuntime().maxMemory() < 8 << 30:
        pytest.skip("start the JVM with --driver-memory 10g to read a document of 140 MB")
    folder = run_folder(spark, "large")
    element = F.concat(F.lit('{"country": "'), F.expr("repeat('x', cast(1000000 + id as int))"), F.lit('"}'))
    listed = F.array_join(F.expr("array_repeat(element, cast(140 + id as int))"), ",")
    spark.range(1).withColumn("element", element).select(
        F.concat(F.lit('{"export": {"data": ['), listed, F.lit("]}}"))).write.text(folder)
    items = bronze.trade_document_items(bronze.read_json_documents(spark, folder, "*.txt"))
    assert items.where("length(country) = 1000000").count() == 140


def test_documents_are_cut_between_list_elements():
    """Made-up text with brackets, quotes and commas in strings, given in parts that end anywhere."""
    doc = {"a": {"list": ["],", {"x": [1, 2]}, '"{', [3, 4], 5]}, "b": 6, "c": [7, 8, 9]}
    text = json.dumps(doc)
    pieces = list(bronze.cut_document([text[i:i + 3] for i in range(0, len(text), 3)], size=4))
    assert len(pieces) > 3 and pieces[0][0] is None
    lists = {("a", "list"): [], ("c",): []}
    for continued, piece in pieces:
        piece = json.loads(piece)
        if continued:
            assert continued["item_idx"] == len(lists[tuple(continued["keys"])])
        lists["a", "list"] += piece.get("a", {}).get("list", [])
        lists["c",] += piece.get("c", [])
    assert lists == {("a", "list"): doc["a"]["list"], ("c",): doc["c"]}


@pytest.mark.parametrize("text", ['{"a": [1, 2, 3, ]}', '{"a": [, 1, 2, 3]}', '{"a": [1, 2,, 3]}', '{"a": [1, 2, 3'])
def test_no_cut_hides_a_fault(text):
    with pytest.raises(ValueError):
        for _, piece in bronze.cut_document(text, size=1):
            json.loads(piece)


def test_a_document_in_parts_is_read_piece_by_piece(spark):
    """Made-up documents of 1.5 MB, one with a fault near its end: no row holds a whole one."""
    def text(last):
        listed = ",".join(f'{{"country": "Chile, {i}", "metricFOB": {i}}}' for i in range(15_000))
        return f'{{"export": {{"data": {{"list": [{listed}]}}}}, "import": {{"data": [{listed}{last}]}}}}'

    rows = [(name, i, whole[i:i + 9_999]) for name, whole in (("good", text("")), ("bad", text(",")))
            for i in range(0, len(whole), 9_999)]
    docs = bronze.json_documents(spark.createDataFrame(rows[::-1], "file_name string, part int, text string")
                                 .withColumn("modification_time", F.lit(None).cast("timestamp")))
    assert docs.where("continued IS NULL").count() == 1
    assert docs.select(F.max(F.length(F.to_json("doc")))).first()[0] < 3 * bronze.PIECE_CHARS
    items = bronze.trade_document_items(docs)
    right = items.where("file_name = 'good' AND country = concat('Chile, ', item_idx) AND metric_fob = item_idx")
    assert items.count() == right.select("flow", "item_idx").distinct().count() == 30_000


def test_archive_keeps_bytes_and_adds_files_once(spark):
    """Made-up raw files, read as they are; a second archiving adds only what is new."""
    folder, dest = run_folder(spark, "raw"), run_folder(spark, "archive")
    for name, text in {"a": "first", "b": "é\x00second"}.items():
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/{name}")
        archive = bronze.archive_binary(bronze.binary_files(spark, folder, "*.txt"), dest)
    got = {bytes(r.content).decode().strip(): r for r in archive.collect()}
    assert set(got) == {"first", "é\x00second"} and archive.count() == 2
    assert all(r.length == len(r.content) and r.path.endswith(".txt") and r.modificationTime for r in got.values())
