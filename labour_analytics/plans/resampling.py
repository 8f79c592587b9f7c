"""Standard errors of figures without a simple formula, from resampled households.

In every replicate each household counts a number of times, drawn from a Poisson
distribution with mean 1.  That is drawing households with replacement in a form
that needs no list of them: the draws follow from a hash of the household, so all
replicates come from one pass over the rows, in any order and split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labour_analytics.functions import cohorts as C
from labour_analytics.plans.survey_jobs import survey

REPLICATES = 400
#: Weights are rounded to this share of the largest one, so that their sums don't depend on the order.
WEIGHT_STEP = 2.0**-30

GROUP = ["anio", "provincia"]


def draws(seeds: np.ndarray, households: np.ndarray, replicates: int = REPLICATES) -> np.ndarray:
    """How often the households behind each seed count in each replicate, one row for each seed."""
    return np.stack([np.random.Generator(np.random.PCG64(s)).poisson(n, replicates) for s, n in zip(seeds.view(np.uint64).tolist(), households.tolist())])


def _replicate_weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each income's weight in every replicate, added up within a batch."""
    for rows in batches:
        if rows.empty:
            continue
        key = [*GROUP, "x"]
        place = rows.groupby(key, dropna=False, sort=False).ngroup().to_numpy()
        order = np.argsort(place, kind="stable")
        opens = np.flatnonzero(np.diff(place[order], prepend=-1))
        _, first, same = np.unique(rows["seed"].to_numpy(), return_index=True, return_inverse=True)
        drawn = draws(rows["seed"].to_numpy()[first], rows["households"].to_numpy()[first])
        weights = drawn[same[order]] * rows["w"].to_numpy()[order, None]
        yield rows.iloc[order[opens]][key].assign(weights=list(np.add.reduceat(weights, opens)))


def replicate_figures(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and Gini coefficient of incomes ``x``, ascending, for each column of ``weights``; NaN where undefined."""
    total, upto = weights.sum(axis=0), np.cumsum(weights, axis=0)
    income = x @ weights
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = income / total
        gini = (x[:, None] * weights * (2 * upto - weights - total)).sum(axis=0) / (total * income)
    return np.where(np.isfinite(mean), mean, np.nan), np.where(np.isfinite(gini), gini, np.nan)


def _errors(incomes: pd.DataFrame) -> pd.DataFrame:
    incomes = incomes.sort_values("x")
    figures = replicate_figures(incomes["x"].to_numpy(float), np.stack(incomes["weights"].to_list()))
    found = [float(np.std(f[~np.isnan(f)], ddof=1)) if (~np.isnan(f)).sum() > 1 else None for f in figures]
    return incomes[GROUP].head(1).assign(se_mean_income=found[0], se_gini=found[1])


def replicate_weight_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard errors of the weighted mean income and the Gini coefficient per year and province.

    An id without its last two digits names a household; a row without an id is one
    by itself.  Groups without an answered income and a weight are left out, and a
    single household has no errors.  One row for each distinct income of a group
    meets in a task, however many people have it.
    """
    weight = F.col("factor_expansion")
    used = survey(spark, tables_dir).where(C.reported_income() & weight.isNotNull()).select(
        *GROUP, F.floor(F.col("id_persona") / 100).alias("household"), F.col("ingreso_laboral").alias("x"), weight.alias("w")
    )
    largest = used.where(~F.isnan("w") & (F.abs("w") < float("inf"))).agg(F.max(F.abs("w"))).first()[0]
    if largest:
        step = 2.0 ** np.floor(np.log2(largest)) * WEIGHT_STEP
        used = used.withColumn("w", F.rint(F.col("w") / F.lit(float(step))))
    # Equal rows without an id are as many households; their draws add up to one with that mean.
    alone = used.where("household IS NULL").groupBy(*GROUP, "x", "w").agg(F.count("*").alias("households"))
    alone = alone.withColumn("seed", F.xxhash64(*GROUP, "x", "w", F.lit("alone")))
    known = used.where("household IS NOT NULL")
    rows = known.select(*GROUP, "x", "w", F.lit(1).cast("long").alias("households"), F.xxhash64(*GROUP, "household").alias("seed")).unionByName(alone)

    # With equal incomes side by side, a batch's many draws add up to a few rows before they are shuffled.
    # The seeds split an income that very many people have.
    near = rows.repartitionByRange(*GROUP, "x", "seed").sortWithinPartitions(*GROUP, "x")
    partial = near.mapInPandas(_replicate_weights, "anio int, provincia string, x int, weights array<double>")
    summed = partial.groupBy(*GROUP, "x").agg(Summarizer.sum(array_to_vector("weights")).alias("sums"))
    errors = summed.select(*GROUP, "x", vector_to_array("sums").alias("weights")).groupBy(*GROUP).applyInPandas(
        _errors, "anio int, provincia string, se_mean_income double, se_gini double"
    )
    households = known.groupBy(*GROUP, "household").agg(F.lit(1).cast("long").alias("households")).drop("household")
    counted = households.unionByName(alone.select(*GROUP, "households")).groupBy(*GROUP).agg(F.sum("households").alias("n_households"))
    both = counted.unionByName(errors, allowMissingColumns=True).groupBy(*GROUP).agg(
        F.max("n_households").alias("n_households"), F.max("se_mean_income").alias("se_mean_income"), F.max("se_gini").alias("se_gini")
    )
    several = F.col("n_households") > 1
    return both.select(*GROUP, "n_households", *[F.round(F.when(several, F.col(c)), 9).alias(c) for c in ("se_mean_income", "se_gini")])
