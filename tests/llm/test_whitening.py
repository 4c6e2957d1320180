"""Whitening against plain numpy over all rows at once."""

import math

import numpy as np
import pytest

from candlework.llm.whitening import whiten

COLUMNS = "vec_id long, embedding array<float>, x string, weight int"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [None if c is None else float(c) for c in v], "clash", 1) for i, v in enumerate(vectors)], COLUMNS)


def _grid(vectors):
    return np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors], object)


@pytest.mark.parametrize("count_copies", [True, False])
def test_vectors_are_whitened_as_by_numpy(spark, count_copies):
    rng = np.random.default_rng(1)
    good = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3
    good = [*good.tolist(), *[good[0].tolist()] * 150]
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e30] * 6]
    found = {r.vec_id: r for r in whiten(_table(spark, good + odd), 4, count_copies).collect()}
    assert sorted(found) == list(range(len(good)))
    x = _grid(good)
    fit = x if count_copies else np.array(sorted(set(map(tuple, x))), object)
    n, sums = len(fit), fit.sum(0)
    from_mean = ((n * fit - sums) / n).astype(float)
    variance = np.linalg.eigvalsh(from_mean.T @ from_mean / n)[::-1]
    whitened = np.array([found[i].whitened for i in range(len(good))])
    assert {r.n for r in found.values()} == {n}
    assert [found[i].deviation for i in range(len(good))] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(found[0].explained, variance[:4] / variance.sum(), rtol=1e-9)
    assert found[0].identity_error < 1e-9
    of_fit = whitened if count_copies else np.unique(whitened, axis=0)
    if count_copies:
        assert np.abs(of_fit.T @ of_fit / n - np.eye(4)).max() < 1e-9
    # Distances along all directions do not depend on the directions' signs.
    assert np.allclose(np.abs(whitened), np.abs(((n * x - sums) / n).astype(float) @ _directions(from_mean)[:, :4] / np.sqrt(variance[:4])), atol=1e-7)


def _directions(from_mean):
    return np.linalg.eigh(from_mean.T @ from_mean)[1][:, ::-1]


def test_vectors_that_do_not_vary(spark):
    found = whiten(_table(spark, [[1, 2, 3]] * 3)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in found] == [(3, 0, [0] * 3, [0] * 3)] * 3
    assert whiten(_table(spark, [[1.0, 5]])).count() == 1
    line = whiten(_table(spark, [[i, 2 * i] for i in range(9)])).collect()
    assert all(r.whitened[1] == 0 and abs(r.explained[0] - 1) < 1e-9 for r in line)


def test_no_usable_vectors_give_no_rows(spark):
    assert whiten(_table(spark, [None, []])).count() == whiten(_table(spark, [])).count() == 0
