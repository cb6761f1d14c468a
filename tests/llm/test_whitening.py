"""Whitening against numpy on small integer vectors that the tests build."""

import numpy as np
import pytest

from panelfolio.llm import whitening
from panelfolio.store import TableStore


def whitened(spark, rows: list, **more):
    table = spark.createDataFrame([(i, r, 5) for i, r in enumerate(rows)], "id long, x array<long>, n int").repartition(3)
    return whitening.whiten(TableStore.for_run(spark, "test_whitening"), table, **more)


def test_polynomial_is_exact():
    roots = [0, 3, 3, 10**12, 10**12 + 1]
    assert whitening.characteristic_polynomial(np.diag(np.array(roots, object))) == [int(c) for c in reversed(expand(roots))]


def expand(roots: list[int]) -> list[int]:
    found = [1]
    for r in roots:
        found = [a - r * b for a, b in zip([*found, 0], [0, *found])]
    return found


def test_roots_next_to_each_other_and_repeated_ones_are_found():
    roots = [10**12 + 1, 10**12, 3, 3, 0]
    found = whitening.largest_roots(list(reversed(expand(roots))), 5)
    assert [(round(r / 2**whitening.ROOT_BITS), n) for r, n in found] == [(10**12 + 1, 1), (10**12, 1), (3, 2)]


def test_matches_numpy_far_from_the_origin(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-50, 50, (300, 7)) @ rng.integers(-2, 3, (7, 7)) + 10**9
    got = whitened(spark, x.tolist(), most=4).collect()
    centred = x - x[0] - (x - x[0]).mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(centred.T, bias=True))
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in sorted(got, key=lambda r: r.id)])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8)
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum())
    assert got[0].identity_error < 1e-9 and {r.n for r in got} == {300}
    exact = {i: sum((300 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for i, row in enumerate(x)}
    assert {r.id: int(r.deviation) for r in got} == exact


def test_directions_without_variation_have_no_component(spark):
    rows = [[a, 2 * a, 7, b] for a in range(5) for b in range(5)]
    got = whitened(spark, rows).first()
    assert len(got.whitened) == 2 and got.identity_error < 1e-12


def test_equal_eigenvalues_share_an_orthonormal_basis(spark):
    rows = [[s * 5 * (i == j) for j in range(4)] for i in range(4) for s in (1, -1)]
    got = whitened(spark, rows).first()
    assert len(got.whitened) == 4 and got.identity_error < 1e-12 and got.explained == pytest.approx([0.25] * 4)


def test_odd_rows_are_left_out(spark):
    rows = [None, [], [1, None], [1, 2, 3], [4, 5], [6, 1], [6, 1], [0, 0]]
    got = whitened(spark, rows).collect()
    assert sorted(r.id for r in got) == [4, 5, 6, 7] and got[0].n == 4
    assert got[0].identity_error < 1e-12


@pytest.mark.parametrize("rows", [[], [None], [[3, 4]], [[3, 4], [3, 4]]])
def test_without_variation_nothing_is_whitened(spark, rows):
    got = whitened(spark, rows).collect()
    assert [r.whitened for r in got] == [[] for r in rows if r]
