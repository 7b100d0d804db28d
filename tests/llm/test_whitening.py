"""Whitening against numpy, with exact sums against whole-number arithmetic."""

import numpy as np
import pytest

from tradelake.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x string"


@pytest.mark.parametrize("scale", [1, 1 << 20, 1 << 38])
def test_products_are_exact(scale):
    """Also with numbers whose products no 64-bit integer holds, and with a constant column."""
    random = np.random.default_rng(3)
    rows = random.integers(-scale * 9, scale * 9, (700, 5))
    rows[:, 3] = -4
    want = rows.astype(object).T @ rows.astype(object)
    assert (whitening.products(rows) == want).all()


def test_whitened_rows_equal_numpy(spark):
    """Made-up vectors with many copies of one, and rows that cannot take part."""
    random = np.random.default_rng(4)
    x = random.normal(size=(400, 24)) * np.linspace(0.1, 2, 24)
    x[100:230] = x[100]
    bad = [(900, None, "x"), (901, [None] * 24, "x"), (902, [float("nan")] * 24, "x"), (903, [float("inf")] * 24, "x"),
           (904, [], "x"), (905, [1.0] * 3, "x"), (906, [1e300] * 24, "x")]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(None, x[7].tolist(), "x")]
    numbers = whitening.whole_numbers(spark.createDataFrame(rows + bad, SCHEMA).repartition(3), "vec_id", "embedding")
    fitted = whitening.fit(numbers)
    whole = np.floor(x * 64).astype(np.int64) + 1_000_000
    each = np.unique(whole, axis=0)
    sums = each.sum(axis=0)
    centred = each - sums / len(each)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(each))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert fitted.count == len(each) == 271 and fitted.sums == sums.tolist() and fitted.error < 1e-9
    assert np.allclose(fitted.explained, values[:16] / values.sum(), rtol=1e-9)
    got = whitening.whiten(numbers, fitted).collect()
    assert len(got) == 401
    want = (whole - sums / len(each)) @ vectors[:, :16] / np.sqrt(values[:16])
    sign = np.sign(np.sum(fitted.axes * vectors[:, :16], axis=0))
    for row in got:
        at = 7 if row.vec_id is None else row.vec_id
        assert np.allclose(np.array(row.whitened) * sign, want[at], atol=1e-9)
        assert int(row.deviation) == sum((len(each) * int(a) - int(s)) ** 2 for a, s in zip(whole[at], sums))


def test_few_vectors_have_few_components(spark):
    none = whitening.whole_numbers(spark.createDataFrame([(1, None, "x")], SCHEMA), "vec_id", "embedding")
    fitted = whitening.fit(none)
    assert fitted.count == 0 and whitening.whiten(none, fitted).count() == 0
    two = whitening.whole_numbers(spark.createDataFrame(
        [(1, [0.0, 1.0, 5.0], "x"), (2, [1.0, 2.0, 5.0], "x")], SCHEMA), "vec_id", "embedding")
    fitted = whitening.fit(two)
    assert np.allclose(fitted.explained, [1.0]) and fitted.error < 1e-12
    assert sorted(abs(r.whitened[0]) for r in whitening.whiten(two, fitted).collect()) == pytest.approx([1, 1])
    same = whitening.fit(two.where("vec_id = 1"))
    assert same.count == 1 and same.explained == []
