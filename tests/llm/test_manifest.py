"""The Merkle manifest against a plain recursive tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tradelake.llm import merkle


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(*values) -> str:
    return hashed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands before and after it on every level."""
    steps = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            low = at - at % 3
            steps[i].append(("".join(nodes[low:at]), "".join(nodes[at + 1:low + 3])))
            places[i] = at // 3
        nodes = [hashed("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], steps


@pytest.mark.parametrize("height", [2, 7])
def test_proofs_equal_a_plain_tree(spark, height):
    """Made-up rows: a large group, small ones, groups of one, null groups and odd texts."""
    texts = [None, "", "é\n", "one\ntwo", "x" * 5000]
    groups = ["big"] * 31 + [None] * 4 + ["é", "z", "a", "a"]
    rows = [(i, group, texts[i % 5], "kept") for i, group in enumerate(groups)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, path string").repartition(4)
    leaves = docs.select("doc_id", "source", "text", merkle.leaf("doc_id", "source", "text").alias("leaf"),
                         merkle.leaf("doc_id", "source", F.lit("changed")).alias("other"))
    got = {r.doc_id: r for r in merkle.prove(leaves, height=height).select(
        "*", merkle.fold(F.col("leaf"), F.col("path")).alias("same"),
        merkle.fold(F.col("other"), F.col("path")).alias("folded"),
        merkle.siblings(F.col("path")).alias("siblings")).collect()}

    members = {}
    for row in rows:
        members.setdefault(row[1], []).append(row)
    order = sorted(members, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([plain_leaf(*r[:3]) for r in members[g]]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    for group, top in zip(order, tops):
        for row, steps in zip(members[group], trees[group][1]):
            found, folded = got.pop(row[0]), plain_leaf(row[0], group, "changed")
            for before, after in steps + top:
                folded = hashed(before + folded + after)
            assert (found.leaf, found.subroot, found.root) == (plain_leaf(*row[:3]), trees[group][0], root)
            assert found.siblings == "".join(a + b for a, b in steps + top)
            assert found.same == root and found.folded == folded != root and found.text == row[2]
    assert not got


def test_manifest_of_few_repeated_and_no_rows(spark):
    schema = "doc_id long, source string, leaf string"
    assert merkle.prove(spark.createDataFrame([], schema)).count() == 0
    one = merkle.prove(spark.createDataFrame([(1, "a", "d" * 64)], schema)).first()
    assert one.root == one.subroot == one.leaf and one.path == ""
    # Made-up repeated rows and rows without a key are leaves like all others.
    same = merkle.prove(spark.createDataFrame([(None, None, "d" * 64)] * 4, schema))
    assert {r.root for r in same.collect()} == {plain_tree(["d" * 64] * 4)[0]} and same.count() == 4
    assert same.where(merkle.fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0


@pytest.mark.parametrize("levels", range(1, 9))
def test_layout_keeps_lower_subtrees_together(levels):
    """Every node has its own place, and each subtree below the upper half is one stretch."""
    places = merkle.layout(levels)
    every = sorted(int(at) for part in places for at in part)
    assert every == list(range((3 ** levels - 1) // 2)) and places[0][0] == 0
    upper = levels // 2
    for tree in range(3 ** upper if upper else 0):
        own = sorted(int(at) for d in range(upper, levels)
                     for at in places[d][tree * 3 ** (d - upper):(tree + 1) * 3 ** (d - upper)])
        assert own == list(range(own[0], own[0] + len(own)))
