import math

import numpy as np
import pytest

from linkqa.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def check(spark, rows, k=4):
    """Against numpy's eigenvalues of the covariance that is written out here."""
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    usable = [
        (r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in df.collect()
        if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)
    ]
    got = sorted(map(tuple, whitening.whiten(df, k).collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    sizes = [len(v) for _, v in usable]
    d = max(sizes, key=lambda s: (sizes.count(s), s), default=0)
    usable = [(i, v) for i, v in usable if len(v) == d]
    fit = np.array(sorted({tuple(v) for _, v in usable}), object)
    if len(fit) < 2:
        assert not got
        return
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit.astype(float) - np.array([s / n for s in sums])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = [i for i in np.argsort(-values)[:k] if values[i] > 1e-9 * values.max()]
    assert len(got) == len(order) * len(usable)
    for at, c in enumerate(order):
        own = [r for r in got if r[1] == at + 1]
        by_id = sorted(usable, key=lambda r: (r[0] is None, r[0] or 0))
        assert [r[0] for r in own] == [i for i, _ in by_id] and {r[2] for r in own} == {n}
        assert sorted(r[3] for r in own) == sorted(sum((n * x - s) ** 2 for x, s in zip(v, sums)) for _, v in by_id)
        assert own[0][5] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        white = np.array([(np.array(v, float) - np.array([s / n for s in sums])) @ vectors[:, c] for _, v in by_id]) / np.sqrt(values[c])
        found = np.array([r[4] for r in own])
        assert min(np.abs(np.sort(found) - np.sort(s * white)).max() for s in (1, -1)) < 1e-7
        assert all(r[6] < 1e-9 for r in own)


def test_random_vectors_with_copies(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=12) * np.linspace(0.2, 1, 12)).tolist()) for i in range(300)]
    check(spark, rows + [(1000 + i, rows[5][1]) for i in range(400)] + rows[:3])


def test_many_dimensions_with_close_eigenvalues(spark):
    rng = np.random.default_rng(4)
    check(spark, [(i, rng.normal(size=90).tolist()) for i in range(500)])


def test_odd_vectors(spark):
    odd = [(0, None), (1, []), (2, [1.0, None, 1.0]), (3, [float("nan"), 1.0, 2.0]), (4, [float("inf"), 1.0, 2.0]), (5, [1.0, 2.0])]
    few = [(6, [1.0, 2.0, 3.0]), (7, [1.0, 2.5, 3.0]), (None, [4.0, 2.0, 3.0]), (7, [1.0, 2.5, 3.0])]
    check(spark, odd + few)
    check(spark, odd + few[:1] * 3)
    check(spark, odd[:5])
    check(spark, [])


def test_pairs_are_precise():
    """A matrix with known eigenvalues, three of them nearly equal."""
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    values = np.sort(np.concatenate([[9, 9 - 1e-3, 9 - 2e-3, 8.9], rng.uniform(0, 8.8, 196)]))[::-1]
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.leading_pairs(lambda x: matrix @ x, 200, 4)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.allclose(np.abs((turn[:, :4] * vectors).sum(axis=0)), 1, atol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-11


def test_corpus(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert whitening.whitened_embeddings(spark, tiny).count() == 4 * len(rows)
    check(spark, [tuple(r) for r in rows])
