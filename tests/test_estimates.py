"""Household, small-area, seasonal and income-gap estimates against SQL and plain arithmetic."""

from __future__ import annotations

import os
import re
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labour_analytics import schema as S
from labour_analytics.operators import joins
from labour_analytics.plans import estimates, population
from labour_analytics.plans.survey_jobs import survey
from labour_analytics.sources import tables
from tests.oracle import assert_same_rows
from tests.rows import respondent, respondents_df

BOTH = pytest.mark.parametrize("folder", ["sf001", "odd"])


@pytest.mark.parametrize("name", ["build_household_table", "seasonally_adjusted_unemployment"])
@BOTH
def test_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(estimates, name)(spark, tables_dir), tables_dir, getattr(estimates, f"{name.upper()}_SQL"))


def test_only_exact_repeats_leave_the_household_income(spark):
    person = {"id_persona": Decimal(101), "ingreso_laboral": 5}
    different = [{"area": "a", "genero": None}, {"area": None, "genero": "a"}, {"factor_expansion": 0.0}, {"edad": None}, {"ingreso_laboral": 7}]
    rows = [respondent(**person | values) for values in different] * 2 + [respondent(**person, factor_expansion=-0.0)]
    rows += 2 * [respondent(id_persona=Decimal(199), ingreso_laboral=income) for income in (0, None, S.INCOME_SENTINEL)]
    rows += 2 * [respondent(id_persona=Decimal(200), ingreso_laboral=None), respondent(id_persona=None), respondent(anio=None)]
    found = estimates.households(respondents_df(spark, rows)).orderBy("hogar").collect()
    assert [(int(r["hogar"]), r["n_personas"], r["n_ocupados"], r["ingreso_hogar"], r["ingreso_completo"]) for r in found] == [
        (1, 2, 2, 4 * 5 + 7, False), (2, 1, 1, None, False)
    ]


def test_households_shuffle_no_answers(spark, odd, capsys):
    estimates.households(tables.respondents(spark, odd)).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    names = [column.partition("#")[0] for column in shuffled[0].split(", ")]
    assert len(shuffled) == 1 and {"hogar", "anio", "mes"} == {"hogar", *S.SURVEY_COLUMNS} & {*names}


def test_shuffled_parts_are_small_and_the_setting_returns(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    try:
        for size, used in (("64MB", str(estimates.SHUFFLED_PART_BYTES)), ("100k", "100k")):
            spark.conf.set(name, size)
            with estimates._small_shuffled_parts(spark):
                assert spark.conf.get(name) == used
            assert spark.conf.get(name) == size
    finally:
        spark.conf.set(name, before)


@BOTH
def test_small_areas_solve_their_equation(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    found = estimates.small_area_unemployment(spark, tables_dir).toPandas().set_index(["anio", "canton"])
    rows = tables.respondents(spark, tables_dir).distinct().toPandas().dropna(subset=["anio", "canton", "condicion_actividad"])
    rows = rows[rows["factor_expansion"] > 0].assign(u=lambda r: r["condicion_actividad"].isin(S.UNEMPLOYED_LABELS))
    assert len(found) == len(rows.groupby(["anio", "canton"]))
    for year, people in rows.groupby("anio"):
        country = np.average(people["u"], weights=people["factor_expansion"])
        by = people.assign(w=people["factor_expansion"], wu=people["factor_expansion"] * people["u"], ww=people["factor_expansion"] ** 2).groupby("canton")
        sums = by[["w", "wu", "ww"]].sum()
        y, v = sums["wu"] / sums["w"], country * (1 - country) * sums["ww"] / sums["w"] ** 2
        mine = found.loc[year].loc[sums.index]
        assert np.allclose(mine["pct_direct"], 100 * y) and (mine["n"] == by.size()).all()
        # The shift of every canton gives A back; it must be one number, and must solve the equation.
        province = sums.index // 100

        def spread(a: float) -> tuple[float, pd.Series]:
            mean = (y / (a + v)).groupby(province).transform("sum") / (1 / (a + v)).groupby(province).transform("sum")
            return ((y - mean) ** 2 / (a + v)).sum(), mean

        wanted = len(y) - len(set(province))
        if spread(0)[0] <= wanted:
            a = 0.0
        else:
            grid = [0.0, 1.0]
            for _ in range(100):
                middle = sum(grid) / 2
                grid = [middle, grid[1]] if spread(middle)[0] > wanted else [grid[0], middle]
            a = grid[1]
        mean = spread(a)[1]
        assert np.allclose(mine["pct_model"], 100 * (mean + (y - mean) * a / (a + v)), atol=1e-6)


def test_income_gap_equals_least_squares_on_rows(spark, sf001):
    found = {r["anio"]: r for r in estimates.gender_gap_decomposition(spark, sf001).collect()}
    answers = list(estimates.ANSWERS)
    rows = survey(spark, sf001).toPandas().dropna(subset=["anio", "edad", "ingreso_laboral", *answers])
    rows = rows[rows["genero"].isin([S.MALE, S.FEMALE]) & (rows["ingreso_laboral"] > 0) & (rows["ingreso_laboral"] != S.INCOME_SENTINEL)]
    for year, people in rows.groupby("anio"):
        both = np.logical_and.reduce([people.groupby(a)["genero"].transform("nunique") == 2 for a in answers])
        people = people[both]
        male, y = people["genero"] == S.MALE, np.log(people["ingreso_laboral"].astype(float))
        age = (people["edad"] - 40) / 10
        parts = {"edad": np.column_stack([age, age**2]), **{n: pd.get_dummies(people[a], dtype=float).to_numpy() for a, n in estimates.ANSWERS.items()}}
        design = np.column_stack([np.ones(len(people)), *parts.values()])
        fitted = np.linalg.lstsq(design[male], y[male], rcond=None)[0]
        at, gap = 1, y[male].mean() - y[~male].mean()
        row = found.pop(year)
        assert (row["n_hombre"], row["n_mujer"]) == (male.sum(), (~male).sum()) and row["gap"] == pytest.approx(gap, abs=2e-9)
        for name, part in parts.items():
            difference = part[male].mean(axis=0) - part[~male].mean(axis=0)
            assert row[f"explained_{name}"] == pytest.approx(difference @ fitted[at : at + part.shape[1]], abs=5e-8)
            at += part.shape[1]
        assert row["unexplained"] == pytest.approx(row["gap"] - sum(row[f"explained_{n}"] for n in parts), abs=5e-9)
    assert not found


def written(rows: list[tuple], source: str, scratch: str, name: str) -> str:
    """A folder with made-up respondents and links to the other tables of ``source``."""
    folder = os.path.join(scratch, name)
    os.makedirs(folder, exist_ok=True)
    for table in ("cantons", "provinces"):
        if not os.path.exists(f"{folder}/{table}.parquet"):
            os.symlink(f"{source}/{table}.parquet", f"{folder}/{table}.parquet")
    schema = pq.read_schema(f"{source}/respondents.parquet")
    pq.write_table(pa.table(list(map(list, zip(*rows))), schema=schema), f"{folder}/respondents.parquet")
    return folder


def test_equal_households_leave_no_error(spark, sf001, scratch):
    """Two households of two people, one of them unemployed in each."""
    canton = pq.read_table(f"{sf001}/cantons.parquet")["idCanton"][0].as_py()
    people = [(100 * h + p, status) for h in (1, 2) for p, status in ((1, S.ADEQUATE), (2, S.OPEN_UNEMPLOYMENT))]
    rows = [respondent(id_persona=i, canton=canton, condicion_actividad=s, factor_expansion=0.1 + 0.7 * (i % 2)) for i, s in people]
    found = population.unemployment_precision_by_province(spark, written(rows, sf001, scratch, "alike")).first()
    assert (found["n_households"], found["se"]) == (2, 0.0)


def test_size_checks_are_remembered_until_files_change(spark, scratch):
    path = os.path.join(scratch, "dimension.parquet")
    pq.write_table(pa.table({"a": list(range(5))}), path)
    assert joins.fits_broadcast(spark.read.parquet(path), 10)
    known = len(joins._CHECKED)
    assert joins.fits_broadcast(spark.read.parquet(path), 10) and len(joins._CHECKED) == known
    pq.write_table(pa.table({"a": list(range(50))}), path)
    assert not joins.fits_broadcast(spark.read.parquet(path), 10)
