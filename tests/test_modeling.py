"""Raking, clustering, predictors and imputation on small tables the tests build.

All respondents here are made up for the tests.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.plans import weighting as W
from tests.rows import respondent

PREPARED = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in S.RESPONDENTS_SCHEMA.fields if f.name != "canton"
) + ", cantones string"


def _survey(spark, rows):
    prepared = [r[:4] + r[5:] + ("Canton",) for r in rows]
    return spark.createDataFrame(prepared, PREPARED)


def test_raking_meets_all_margins(spark):
    rows = []
    # Independent digits of i, so every (wave, province, gender, band) cell has rows.
    for i in range(480):
        rows.append(respondent(
            id_persona=Decimal(i), anio=2019 + i % 2, mes=3,
            provincia=["Azuay", "Loja", "Napo"][(i // 2) % 3], genero=S.GENDER_LABELS[(i // 6) % 2],
            edad=[20, 40, 60, 80][(i // 12) % 4], factor_expansion=50.0 + (i * 37) % 100,
        ))
    rows.append(respondent(id_persona=Decimal(999), provincia=None, factor_expansion=None))
    survey = _survey(spark, rows)
    margins = spark.createDataFrame(
        [("provincia", "Azuay", 3000.0), ("provincia", "Loja", 5000.0), ("provincia", "Napo", 2000.0),
         ("genero", S.MALE, 4500.0), ("genero", S.FEMALE, 5500.0),
         ("banda", "15-30", 2500.0), ("banda", "31-50", 2500.0), ("banda", "51-70", 3000.0), ("banda", "71+", 2000.0)],
        "variable string, categoria string, poblacion double",
    )
    raked = W.rake_weights(survey, margins)
    assert raked.count() == len(rows)
    assert raked.where(F.col("factor_expansion").isNull()).first()["factor_calibrado"] is None
    targets = {(r["variable"], r["categoria"]): r["poblacion"] for r in margins.collect()}
    for variable in W.RAKING_VARIABLES:
        got = raked.where(F.col("factor_calibrado").isNotNull()).groupBy("anio", variable).agg(
            F.sum("factor_calibrado").alias("w")
        ).collect()
        for r in got:
            assert math.isclose(r["w"], targets[(variable, r[variable])], rel_tol=1e-6)


def test_own_margins_agree_with_missing_values_and_children(spark):
    rows = [
        respondent(
            id_persona=Decimal(i), anio=2019, mes=[3, 6, 9][i % 3], provincia=["Azuay", "Loja", None][(i // 3) % 3],
            genero=[*S.GENDER_LABELS, None][(i // 9) % 3], edad=[12, 20, 40, 60, None][(i // 27) % 5], factor_expansion=20.0 + (i * 37) % 90,
        )
        for i in range(540)
    ]
    survey = _survey(spark, rows)
    cells = W.wave_cells(survey)
    targets = {(r["variable"], r["categoria"]): r["poblacion"] for r in W.population_margins(cells).collect()}
    raked = W.rake_survey_weights(survey)
    assert raked.count() == len(rows) and raked.agg(F.max("desvio")).first()[0] < 1e-6
    for variable in W.RAKING_VARIABLES:
        for r in raked.groupBy("mes", W.category(variable).alias("c")).agg(F.sum("factor_calibrado").alias("w")).collect():
            assert math.isclose(r["w"], targets[(variable, r["c"])], rel_tol=1e-6)


def test_margins_that_contradict_each_other_are_reported(spark):
    survey = _survey(spark, [respondent(id_persona=Decimal(i), anio=2019, mes=3, provincia="Loja", genero=S.GENDER_LABELS[i % 2]) for i in range(10)])
    margins = spark.createDataFrame(
        [("provincia", "Loja", 100.0), ("genero", S.MALE, 90.0)], "variable string, categoria string, poblacion double"
    )
    assert W.rake_weights(survey, margins, rounds=1).agg(F.max("desvio")).first()[0] > 0.01


def test_very_large_weights_are_summed(spark):
    from labour_analytics.plans import indicators

    survey = _survey(spark, [respondent(id_persona=Decimal(i), factor_expansion=1e25) for i in range(3)])
    assert math.isclose(indicators.weighted_population_by_province(survey).first()["weighted_n"], 3e25)
