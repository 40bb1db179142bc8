"""Whitening against plain matrix arithmetic on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tagatlas.llm.whitening import fit, identity_error, scatter, whiten, whole_numbers

SCHEMA = "vec_id bigint, embedding array<float>, deviation string"


@pytest.mark.parametrize("spread", [1, 3000, 2**40])
def test_bit_planes_give_exact_product_sums(spread):
    x = np.random.default_rng(1).integers(-spread, spread + 1, (131, 5))
    x[:, 3] = 7  # no bits at all after shifting
    sums, products = scatter(x)
    wide = x.astype(object)
    assert (sums == wide.sum(0)).all() and (products == wide.T @ wide).all()


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(good)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0], [3e38] * 12]
    table = spark.createDataFrame(rows + [(900 + i, v, "extra") for i, v in enumerate(odd)], SCHEMA).repartition(4)
    return good, table


def test_whitened_vectors_follow_the_plain_formula(vectors):
    good, table = vectors
    fitted = fit(table)
    x = whole_numbers(good)
    centred = x - x.mean(0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(x))
    assert fitted.n == 400 and np.allclose(fitted.eigenvalues, values[::-1], rtol=1e-9)
    assert np.isclose(fitted.trace, values.sum())
    got = {r["vec_id"]: r for r in whiten(table, fitted).collect()}
    assert got.keys() == set(range(400))
    want = centred @ basis[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = np.array([got[i]["whitened"] for i in range(400)])
    assert np.allclose(found * np.sign(found[0] * want[0]), want, atol=1e-6)
    off = len(x) * x.astype(object) - x.sum(0)
    assert [int(got[i]["deviation"]) for i in range(400)] == (off * off).sum(1).tolist()
    assert identity_error(whiten(table, fitted), 8) < 1e-8


def test_tables_without_spread(spark):
    assert fit(spark.createDataFrame([], SCHEMA)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], "")], SCHEMA)
    assert len(fit(same).eigenvalues) == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "") for i in range(5)], SCHEMA)
    fitted = fit(line)
    assert len(fitted.eigenvalues) == 1
    assert all(len(r["whitened"]) == 1 for r in whiten(line, fitted).collect())
