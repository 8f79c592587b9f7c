"""Approximate statistics and sampling for surveys too large to sort.

Quantiles use Spark's streaming quantile summaries (``percentile_approx``),
distinct counts use HyperLogLog++ (``approx_count_distinct``): both are
mergeable sketches built per task and combined, so a huge group never has to
be sorted or held whole.  Exact row counts are kept beside the estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labour_analytics.functions import cohorts as C
from labour_analytics.operators.tabulate import n_rows

# Quantile accuracy: the rank error is at most N / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_median_income_by_province(survey: DataFrame) -> DataFrame:
    """Approximate median of answered incomes per province, with the exact count."""
    used = survey.where(C.reported_income())
    return used.groupBy("provincia").agg(
        n_rows().alias("n"),
        F.percentile_approx("ingreso_laboral", 0.5, QUANTILE_ACCURACY).alias("median_income"),
    ).orderBy(F.col("provincia").asc_nulls_last())


def approx_income_quantiles_by_sector(survey: DataFrame) -> DataFrame:
    """Approximate income quartiles and 90th percentile per (year, sector)."""
    used = survey.where(C.reported_income())
    quantiles = F.percentile_approx(
        "ingreso_laboral", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY
    ).alias("_q")
    return (
        used.groupBy("anio", "sectorizacion")
        .agg(n_rows().alias("n"), quantiles)
        .select(
            "anio",
            "sectorizacion",
            "n",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        )
        .orderBy("anio", F.col("sectorizacion").asc_nulls_last())
    )


def approx_distinct_persons_by_year(respondents: DataFrame) -> DataFrame:
    """Rows per year and the approximate number of distinct persons behind them."""
    return respondents.groupBy("anio").agg(
        n_rows().alias("n_rows"),
        F.approx_count_distinct("id_persona", DISTINCT_RSD).alias("n_persons"),
    ).orderBy("anio")


def sample_respondents_by_province(
    survey: DataFrame, row: str, fraction: float = 0.01, seed: int = 20200
) -> DataFrame:
    """A reproducible sample: each survey row kept on its own with probability ``fraction``.

    The draw is a hash of the seed, the canton name and the column ``row``, which
    tells where a row is stored and isn't returned.  So the same seed and files
    give the same rows, however the files are split into tasks, and repeated rows
    are drawn one by one.  Every province (NULL included) is sampled at the same
    rate, so the sample is stratified by province in expectation.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(row), F.col("cantones")), F.lit(1_000_000))
    return survey.where(draw < int(fraction * 1_000_000)).drop(row)
