"""Raking survey weights to population margins.

Raking (iterative proportional fitting) rescales the expansion factors of
each survey wave so that weighted counts match known population totals by
province, gender and age band, one variable at a time, until all agree.

Every row of one (wave, province, gender, band) cell gets the same factor,
so the work splits in three:

1. one pass sums the weights per cell (a partial aggregation; the cell table
   is bounded by the number of categories, not by the rows);
2. each wave's cells are raked together in pandas (``applyInPandas`` grouped
   by wave: at most a few hundred cells per group);
3. the per-cell factors, a small table whose size is checked, are broadcast
   back and multiply each row's weight.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labour_analytics.checkpoints import materialised
from labour_analytics.functions import cohorts as C
from labour_analytics.functions.numbers import weight_sum
from labour_analytics.operators.joins import bounded_broadcast

RAKING_VARIABLES = ["provincia", "genero", "banda"]
WAVE = ["anio", "mes"]
#: The category of rows without a value, and of ages outside all bands.
MISSING = "(sin dato)"


def with_age_band(survey: DataFrame) -> DataFrame:
    return survey.withColumn("banda", C.age_band())


def category(variable: str) -> Column:
    """The category of a row as text; a missing one is a category of its own."""
    return F.coalesce(F.col(variable).cast("string"), F.lit(MISSING))


def wave_cells(survey: DataFrame, variables: Sequence[str] = RAKING_VARIABLES) -> DataFrame:
    """The summed weights of every wave and combination of categories.

    A small table that is computed once: the margins and the factors both come from it.
    """
    known = with_age_band(survey).where(F.col("factor_expansion").isNotNull())
    return materialised(
        known.groupBy(*WAVE, *[category(v).alias(v) for v in variables]).agg(weight_sum(F.col("factor_expansion")).alias("peso"))
    )


def population_margins(cells: DataFrame, variables: Sequence[str] = RAKING_VARIABLES) -> DataFrame:
    """Margins taken from the survey itself: mean weighted count per wave of each category.

    ``(variable, categoria, poblacion)``; every variable's margins add up to the
    same total.  Use real census margins of the same shape when available.
    """
    waves = cells.select(*WAVE).distinct().count()
    each = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("categoria")) for v in variables]))
    return cells.select(each.alias("m"), "peso").groupBy("m.variable", "m.categoria").agg((F.sum("peso") / max(waves, 1)).alias("poblacion"))


def _rake_wave(variables: Sequence[str], rounds: int, tolerance: float):
    def rake(cells: pd.DataFrame) -> pd.DataFrame:
        base = cells["peso"].to_numpy(dtype="float64")
        weight = base.copy()
        codes = {v: cells[v].to_numpy() for v in variables}
        targets = {v: cells[f"t_{v}"].to_numpy(dtype="float64") for v in variables}
        totals = {v: pd.Series(targets[v]).groupby(codes[v]).first().sum() for v in variables}
        full = [v for v in variables if not np.isnan(targets[v]).any()]
        if full:
            # A category that has no rows in this wave can't be met: the others share its population.
            for v in full:
                targets[v] = targets[v] * (totals[full[0]] / totals[v])

        def ratios(v: str) -> np.ndarray:
            current = pd.Series(weight).groupby(codes[v]).transform("sum").to_numpy()
            ok = ~np.isnan(targets[v]) & (current > 0)
            return np.where(ok, targets[v] / np.where(current > 0, current, 1.0), 1.0)

        gap = 0.0
        for _ in range(rounds):
            for v in variables:
                weight = weight * ratios(v)
            gap = max(float(np.abs(ratios(v) - 1.0).max(initial=0.0)) for v in variables)
            if gap < tolerance:
                break
        factor = np.where(base > 0, weight / np.where(base > 0, base, 1.0), 1.0)
        return cells[[*WAVE, *variables]].assign(factor=factor, desvio=gap)

    return rake


def rake_weights(
    survey: DataFrame,
    margins: DataFrame,
    variables: Sequence[str] = RAKING_VARIABLES,
    rounds: int = 1000,
    tolerance: float = 1e-9,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Survey rows with ``factor_calibrado``: the expansion factor raked to ``margins``.

    ``margins`` is ``(variable, categoria, poblacion)``.  Rows with a NULL
    weight keep NULL; a category with no margin is left as is for that variable,
    and a missing value is the category ``MISSING``.  ``desvio`` is the largest
    share by which the row's wave still misses a margin: margins that contradict
    each other can't all be met.
    """
    banded = with_age_band(survey)
    cells = wave_cells(survey, variables) if cells is None else cells
    for variable in variables:
        target = bounded_broadcast(
            margins.where(F.col("variable") == variable).select(
                F.col("categoria").alias(f"_c_{variable}"), F.col("poblacion").alias(f"t_{variable}")
            )
        )
        cells = cells.join(target, cells[variable] == target[f"_c_{variable}"], "left").drop(f"_c_{variable}")
    schema = ", ".join([*[f"{c} int" for c in WAVE], *[f"{v} string" for v in variables], "factor double, desvio double"])
    factors = materialised(cells.groupBy(*WAVE).applyInPandas(_rake_wave(variables, rounds, tolerance), schema))
    factors = bounded_broadcast(factors.select(*[F.col(c).alias(f"_f_{c}") for c in [*WAVE, *variables]], "factor", "desvio"))
    cond = F.lit(True)
    for c in WAVE:
        cond = cond & banded[c].eqNullSafe(factors[f"_f_{c}"])
    for v in variables:
        cond = cond & (category(v) == factors[f"_f_{v}"])
    return banded.join(factors, cond, "left").select(
        *banded.columns,
        (F.col("factor_expansion") * F.coalesce(F.col("factor"), F.lit(1.0))).alias("factor_calibrado"),
        "desvio",
    )


def rake_survey_weights(survey: DataFrame) -> DataFrame:
    """Raked weights per row, against margins taken from the survey's own mean wave."""
    cells = wave_cells(survey)
    raked = rake_weights(survey, materialised(population_margins(cells)), cells=cells)
    return raked.select(
        "id_persona", "anio", "mes", "provincia", "genero", "edad", "banda",
        "factor_expansion", "factor_calibrado", "desvio",
    )
