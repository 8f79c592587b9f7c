"""Hidden cells against all tables that fit the published numbers, and resampled errors against plain resampling."""

from __future__ import annotations

import numpy as np
import pytest

from labour_analytics import schema as S
from labour_analytics.plans import disclosure, resampling
from labour_analytics.plans.survey_jobs import survey

BOTH = pytest.mark.parametrize("folder", ["sf001", "odd"])


def with_totals(inner: np.ndarray) -> np.ndarray:
    rows = np.concatenate((inner, inner.sum(axis=-2, keepdims=True)), axis=-2)
    return np.concatenate((rows, rows.sum(axis=-1, keepdims=True)), axis=-1)


def keeps_secret(counts: np.ndarray, hidden: np.ndarray, tables: np.ndarray) -> bool:
    fitting = tables[(tables == counts)[:, ~hidden].all(axis=1)][:, hidden]
    return bool((fitting != fitting[:1]).any(axis=0).all())


@pytest.mark.parametrize("shape", [(1, 1), (1, 3), (2, 2), (2, 3)])
def test_no_hidden_cell_can_be_worked_out_and_none_is_hidden_in_vain(shape):
    """Made-up small tables; every table with cells up to 6 is tried as the hidden one."""
    cells = shape[0] * shape[1]
    tables = with_totals(np.stack(np.meshgrid(*[np.arange(7)] * cells, indexing="ij"), axis=-1).reshape(-1, *shape))
    random = np.random.default_rng(5)
    for _ in range(25):
        counts = with_totals(random.integers(0, 6, shape) * random.integers(0, 2, shape))
        hidden = disclosure.hidden_cells(counts, min_n=3)
        small = (counts > 0) & (counts < 3)
        assert hidden[small].all() and keeps_secret(counts, hidden, tables)
        if not small.any():
            assert not hidden.any()
        for cell in zip(*np.nonzero(hidden & ~small)):
            fewer = hidden.copy()
            fewer[cell] = False
            assert not keeps_secret(counts, fewer, tables)


@BOTH
def test_published_tables_are_whole(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    found = disclosure.safe_published_tables(spark, tables_dir).collect()
    rows = [(r["anio"], r["provincia"], r["condicion_actividad"]) for r in survey(spark, tables_dir).collect()]
    expected: dict[tuple, int] = {}
    for year in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == year]
        for p in {*(r[1] for r in own), "Total"}:
            for s in {*(r[2] for r in own), "Total"}:
                expected[year, p, s] = sum(p in (r[1], "Total") and s in (r[2], "Total") for r in own)
    assert len(found) == len(expected) and {tuple(r[:3]) for r in found} == set(expected)
    for *cell, n in found:
        true = expected[tuple(cell)]
        assert n == true if n is not None else True
        assert n is None or not 0 < true < disclosure.MIN_N


@BOTH
def test_errors_are_those_of_resampled_households(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    found = {(r["anio"], r["provincia"]): r for r in resampling.replicate_weight_errors(spark, tables_dir).collect()}
    groups: dict[tuple, dict] = {}
    for i, r in enumerate(survey(spark, tables_dir).collect()):
        if r["ingreso_laboral"] not in (None, S.INCOME_SENTINEL) and r["factor_expansion"] is not None:
            household = i if r["id_persona"] is None else f"{int(r['id_persona']) // 100}"
            groups.setdefault((r["anio"], r["provincia"]), {}).setdefault(household, []).append((r["ingreso_laboral"], r["factor_expansion"]))
    assert set(found) == set(groups) and all(found[g]["n_households"] == len(h) for g, h in groups.items())
    random = np.random.default_rng(1)
    for group in sorted(groups, key=str)[::6]:
        households, row = list(groups[group].values()), found[group]
        m = len(households)
        if m == 1:
            assert row["se_mean_income"] is None and row["se_gini"] is None
            continue
        x, inverse = np.unique([x for h in households for x, _ in h], return_inverse=True)
        owner, w = np.repeat(np.arange(m), [len(h) for h in households]), np.array([w for h in households for _, w in h])
        drawn = random.multinomial(m, np.full(m, 1 / m), 3000)
        weights = np.stack([np.bincount(inverse, w * d[owner], len(x)) for d in drawn], axis=1)
        for name, figure in zip(("se_mean_income", "se_gini"), resampling.replicate_figures(x.astype(float), weights)):
            assert row[name] == pytest.approx(np.nanstd(figure), rel=0.25 if m >= 30 else 0.5, abs=1e-8)


def test_errors_do_not_depend_on_order_or_split(spark, sf0001, monkeypatch):
    once = resampling.replicate_weight_errors(spark, sf0001).collect()
    monkeypatch.setattr(resampling, "survey", lambda *a: survey(*a).repartition(5, "edad").sortWithinPartitions("etnia"))
    assert sorted(map(str, once)) == sorted(map(str, resampling.replicate_weight_errors(spark, sf0001).collect()))


def test_mean_and_gini_of_known_incomes():
    mean, gini = resampling.replicate_figures(np.array([0.0, 10.0]), np.array([[1.0, 3.0, 1.0], [1.0, 1.0, 0.0]]))
    assert mean.tolist() == [5.0, 2.5, 0.0] and gini[:2].tolist() == [0.5, 0.75] and np.isnan(gini[2])


def test_equal_incomes_are_dealt_together_before_drawing(spark, sf0001):
    steps = resampling.replicate_weight_errors(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    draws = next(i for i, step in enumerate(steps) if "MapInPandas" in step)
    assert "rangepartitioning" in next(step for step in steps[draws:] if "Exchange" in step)
