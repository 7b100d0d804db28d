"""Vector operators against brute force, and tool calls against hand-written messages."""

import numpy as np
from pyspark.sql import functions as F

from tradelake.llm import forest, lattice, repeats
from tradelake.llm.tool_calls import format_tool_calls


def made_vectors(spark):
    """Made-up vectors: a family of near copies, equal ones, and unusable ones."""
    random = np.random.default_rng(2)
    x = random.normal(size=(600, 16))
    x[:80] = x[0] + 0.05 * random.normal(size=(80, 16))
    x[80:90] = x[80]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (None, x[3].tolist())]
    return x, spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")


def test_near_vectors_equal_brute_force(spark):
    x, frame = made_vectors(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r.vec_id: r for r in lattice.near_vectors(frame).collect()}
    assert [got[i].n_links for i in range(600)] == links.tolist()
    assert got[85].component_id == 80 and not got[85].kept
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(600, 604))


def test_nearest_recall(spark):
    x, frame = made_vectors(spark)
    found = forest.nearest(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    hits = 0
    for q in range(0, 600, 20):
        distance = np.linalg.norm(x - x[q], axis=1)
        distance[q] = np.inf
        rows = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert len(rows) == 5 and all(abs(distance[r.vec_id] - r.score) < 1e-12 for r in rows)
        hits += len({r.vec_id for r in rows} & set(np.lexsort((np.arange(600), distance))[:5].tolist()))
    assert hits >= 0.9 * 150
    assert forest.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_nearest_finds_all_there_are(spark):
    """Made-up vectors: few, and many of which half are copies of one."""
    random = np.random.default_rng(4)
    few = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(random.normal(size=(12, 8)))],
                                "vec_id long, embedding array<double>")
    found = forest.nearest(few, F.lit(True), k=11).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [11] * 12
    x = random.normal(size=(2000, 8))
    x[1000:] = x[1000] / 10
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = forest.nearest(frame, F.col("vec_id") < 50, k=5).collect()
    hits = 0
    for q in range(50):
        distance = np.linalg.norm(x - x[q], axis=1)
        distance[q] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.lexsort((np.arange(2000), distance))[:5].tolist()))
    assert hits >= 0.95 * 250


def test_tool_calls(spark):
    """A made-up chat: b needs a, c and d need each other, e breaks its schema."""
    calls = spark.createDataFrame([
        ("k", 3, "b", "find", '{"n": 1, "text": "x"}', "a"), ("k", 5, "a", "find", '{"text":"y"}', None),
        ("k", 6, "c", "find", '{"text":"y"}', "d"), ("k", 7, "d", "find", '{"text":"y"}', "c"),
        ("k", 8, "e", "find", '{"n": "1", "z": 2}', None), (None, 1, "f", "find", "{}", None)],
        "chat string, turn long, call_id string, name string, arguments string, uses string")
    results = spark.createDataFrame([("k", 4, c, "ok") for c in "abcd"], "chat string, turn long, call_id string, content string")
    tools = spark.createDataFrame([("find", "text", "string", True), ("find", "n", "integer", False)],
                                  "name string, parameter string, type string, required boolean")
    got = {r.call_id: r for r in format_tool_calls(calls, results, tools).collect()}
    assert set(got) == set("abcde") and got["a"].position < got["b"].position
    assert got["b"].message == '{"arguments":{"n":1,"text":"x"},"id":"b","name":"find","result":"ok"}'
    assert got["a"].problems == got["b"].problems == []
    assert got["c"].problems == got["d"].problems == ["cyclic use"]
    assert set(got["e"].problems) == {"no result", "missing text", "unexpected z", "wrong type of n"}


def test_tool_calls_that_share_an_identifier(spark):
    """A made-up chat: a is called five times, twice alike and once without a result; z is never called."""
    calls = spark.createDataFrame(
        [("k", t, "a", "find", f'{{"n":{n}}}', u) for t, n, u in
         [(1, 1, None), (1, 1, None), (3, 2, None), (5, 3, "a"), (5, 4, None)]] + [("k", 4, "b", "find", '{"n":5}', "a")],
        "chat string, turn long, call_id string, name string, arguments string, uses string")
    results = spark.createDataFrame(
        [("k", 2, "a", "one"), ("k", 6, "a", "three"), ("k", 7, "a", "four"), ("k", 5, "b", "five"),
         ("k", 5, "b", "more"), ("k", 2, "z", "lost"), ("k", 2, "z", "lost")],
        "chat string, turn long, call_id string, content string")
    tools = spark.createDataFrame([("find", "n", "integer", True)], "name string, parameter string, type string, required boolean")
    got = format_tool_calls(calls, results, tools).collect()
    call = '{{"arguments":{{"n":{}}},"id":"{}","name":"find"{}}}'.format
    position = {r.message: r.position for r in got}
    assert {r.message: r.problems for r in got} == {
        call(1, "a", ',"result":"one"'): [], call(2, "a", ""): ["no result"], call(3, "a", ',"result":"three"'): [],
        call(4, "a", ',"result":"four"'): [], call(5, "b", ',"result":"five"'): [],
        '{"id":"b","result":"more"}': ["no call"], '{"id":"z","result":"lost"}': ["no call"]}
    assert len(got) == 7
    assert position[call(2, "a", "")] < position[call(5, "b", ',"result":"five"')]
    assert position[call(2, "a", "")] < position[call(3, "a", ',"result":"three"')]


def test_suffix_array_and_common_prefixes():
    text = np.frombuffer(b"banana bandana banana bandana band", np.uint8)
    order, new = repeats.suffix_array(text, 8)
    data = text.tobytes()
    assert [data[i:i + 8] for i in order] == sorted(data[i:i + 8] for i in range(len(data)))
    shared = repeats.common_prefixes(text, order, new, 8)
    for a, b in zip(order[:-1], order[1:]):
        want = next((k for k in range(8) if max(a, b) + k >= len(data) or data[a + k] != data[b + k]), 8)
        assert shared[b] == want
