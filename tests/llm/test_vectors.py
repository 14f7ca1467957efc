import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskqa.llm import eigen, whitening
from deskqa.llm import hard_negatives as mining

VECTORS = "vec_id bigint, embedding array<float>, label int, anchor_id string, whitened string"
ODD = [[None, 1.0, 2.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0], None, [], [1.0], [1e30, 0.0, 0.0]]


def vectors(spark, rows):
    """(id, vector, label) rows with two extra columns whose names operators might use."""
    return spark.createDataFrame([(*r, "extra", "extra") for r in rows], VECTORS)


def invented(count, width, seed=5):
    rng = np.random.default_rng(seed)
    return [(k, rng.normal(size=width).round(2).tolist(), int(rng.integers(3))) for k in range(count)]


def brute_force(rows, every, positives=5, negatives=5):
    rows = [(i, np.floor(256 * np.float32(v).astype(float)).astype(int), lab) for i, v, lab in rows]
    out = []
    for a, vec, label in (r for r in rows if r[0] % every == 0):
        ranked = sorted((-int(v @ vec), i, lab) for i, v, lab in rows)
        for ps, p, _ in [r for r in ranked if r[2] == label and r[1] != a][:positives]:
            fits = [r for r in ranked if r[2] != label and 80 * -ps <= 100 * -r[0] <= 100 * -ps][:negatives]
            out += [(a, p, k + 1, i, -ps, -s) for k, (s, i, _) in enumerate(fits)]
    return sorted(out)


@given(st.integers(1, 20), st.integers(0, 2 ** 32 - 1), st.sampled_from([3, 200, 70_000]))
@settings(max_examples=40, deadline=None)
def test_table_lookups_give_inner_products(width, seed, reach):
    rng = np.random.default_rng(seed)
    anchors, rows = (rng.integers(-reach, reach, (n, width)) for n in (4, 9))
    found = mining.scores(*mining.bit_planes(rows), mining.subset_sums(anchors), anchors.sum(axis=1))
    assert (found == rows @ anchors.T).all()


def test_negatives_equal_brute_force(spark, monkeypatch):
    rows = invented(300, 11)
    rows += [(1000 + k, rows[7][1], k % 3) for k in range(40)]
    odd = [(2000 + k, v, 1) for k, v in enumerate(ODD)] + [(3000, rows[0][1], None), (None, rows[0][1], 1)]
    table = vectors(spark, rows + odd).repartition(5)
    want = brute_force(rows, 10)
    assert want and sorted(map(tuple, mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == want
    monkeypatch.setattr(mining, "BLOCK_BYTES", 8 * 11 * 9)
    assert sorted(map(tuple, mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == want


def test_negatives_of_tables_without_pairs(spark):
    for rows in ([], [(0, None, 1)], [(0, [1.0, 2.0], 1)], [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 2)]):
        assert mining.hard_negatives(vectors(spark, rows), F.lit(True)).count() == 0


def test_characteristic_polynomial_and_repeated_roots(spark):
    matrix = np.array([[int(i == j) * r for j in range(6)] for i, r in enumerate([5, 5, 5, 2, 2, 0])], object)
    polynomial = eigen.characteristic_polynomial(spark, matrix)
    assert np.allclose(
        np.polyval(polynomial[::-1], [0, 1, 2, 3, 5]), [x * (x - 5) ** 3 * (x - 2) ** 2 for x in (0, 1, 2, 3, 5)])
    found = eigen.leading_components(spark, matrix, 1, 8)
    assert [c.value for c in found] == [5, 5, 5, 2, 2]
    axes = np.array([c.vector for c in found])
    assert np.allclose(axes @ axes.T, np.eye(5), atol=1e-14)
    assert np.allclose(axes @ matrix.astype(float), axes * [[5], [5], [5], [2], [2]], atol=1e-13)


def test_close_eigenvalues_are_told_apart(spark):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))[0]
    near = turn @ np.diag([4e12, 4e12 - 300, 3e12, 1e6, 1]) @ turn.T
    matrix = np.array([[int(v) for v in row] for row in (near + near.T) / 2 + np.eye(5) * 1000], object)
    matrix = (matrix + matrix.T) // 2
    first, second = eigen.leading_components(spark, matrix, 1, 2)
    for c in (first, second):
        exact = matrix @ np.array([int(v * 2 ** 60) for v in c.vector], object)
        assert max(abs(float(e) / 2 ** 60 - c.value * v) for e, v in zip(exact, c.vector)) < 0.01
    assert 200 < first.value - second.value < 400 and abs(first.vector @ second.vector) < 1e-12


@pytest.mark.parametrize("width", [2, 12])
def test_whitened_rows_have_unit_covariance(spark, width):
    rows = invented(200, width)
    odd = [(2000 + k, v, 1) for k, v in enumerate(ODD)]
    table = vectors(spark, rows + odd + rows[:1]).repartition(3)
    basis = whitening.fit(table)
    found = whitening.whitened(table, basis)
    x = np.floor(1024 * np.array([r[1] for r in rows + rows[:1]], np.float32).astype(float)).astype(int)
    assert basis.rows == len(x) == found.count() and len(basis.components) == min(8, width)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose([c.value for c in basis.components], values[::-1][:8], rtol=1e-12)
    assert np.allclose([c.share for c in basis.components], values[::-1][:8] / values.sum(), rtol=1e-12)
    want = np.abs((x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    away = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    got = {r.vec_id: r for r in found.collect()}
    for k, row in enumerate(rows):
        assert np.allclose(np.abs(got[row[0]].whitened), want[k], atol=1e-9) and got[row[0]].deviation == int(away[k])
    assert whitening.identity_error(found, len(basis.components)) < 1e-9


def test_whitening_without_variation(spark):
    for rows in ([], [(0, None, 1)], [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 2)]):
        basis = whitening.fit(vectors(spark, rows))
        found = whitening.whitened(vectors(spark, rows), basis).collect()
        assert basis.components == [] and all(r.whitened == [] and r.deviation == 0 for r in found)
