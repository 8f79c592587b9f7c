"""Whitened embeddings against a plain eigenvalue decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from labour_analytics.llm import whitening

VECTORS = "vec_id long, embedding array<float>, whitened string, x int"


def made_up(rows: int, length: int) -> list[list[float]]:
    draw = np.random.default_rng(4)
    mixed = draw.standard_normal((rows, length)) * np.linspace(3, 0.2, length) @ np.linalg.qr(draw.standard_normal((length, length)))[0]
    return (mixed + 5).astype(np.float32).tolist()


def test_whitened_rows_equal_a_plain_decomposition(spark):
    listed = made_up(400, 20)
    odd = [None, [], [1.0], [None] * 20, [math.nan] * 20, [math.inf] + [0.0] * 19, [1e30] * 20]
    rows = [(i, v, "clash", 1) for i, v in enumerate([*listed, *odd, *[listed[7]] * 50])]
    frame = spark.createDataFrame(rows, VECTORS).repartition(5)
    model, error = whitening.fit(frame)
    x = np.floor(64 * np.array(listed)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert model.n == len(fit) and error < 1e-9
    assert np.allclose(model.explained, values / np.cov(fit.T.astype(float), bias=True).trace(), rtol=1e-9)
    signs = np.sign((model.components * vectors).sum(axis=0))
    want = (x - fit.mean(axis=0)) @ (vectors * signs) / np.sqrt(values)
    found = {r["vec_id"]: r for r in whitening.whiten(frame, model).collect()}
    assert sorted(found) == [*range(400), *range(407, 457)]
    assert np.allclose([found[i]["whitened"] for i in range(400)], want, atol=1e-6)
    offsets = len(fit) * x - fit.sum(axis=0)
    assert [found[i]["deviation"] for i in range(400)] == (offsets * offsets).sum(axis=1).tolist()


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]] * 3, [[1.0, 2.0], [3.0, 2.0]]])
def test_directions_without_variance_have_no_component(spark, rows):
    frame = spark.createDataFrame([(i, v, "", 0) for i, v in enumerate(rows)], VECTORS)
    model, error = whitening.fit(frame)
    kept = [v for v in rows if v]
    found = whitening.whiten(frame, model).collect()
    assert [len(r["whitened"]) for r in found] == [max(0, len({tuple(v) for v in kept}) - 1)] * len(kept) and error < 1e-9


@pytest.mark.parametrize("values", [
    np.linspace(1, 100, 60), np.repeat([5.0, 4.0, 1.0], 20), np.concatenate([[1e6], np.ones(59) + 1e-7 * np.arange(59)]), 2.0 ** -np.arange(60),
])
def test_contour_finds_every_leading_eigenvalue(values):
    """Also when the cut falls among equal or nearly equal ones."""
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((60, 60)))[0]
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading((matrix + matrix.T) / 2, 16)
    assert np.allclose(found, np.sort(values)[::-1][:16], rtol=1e-9, atol=1e-12 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(16), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10 * values.max())
