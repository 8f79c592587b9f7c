"""Estimates from the survey: households, small areas, seasons and the income gap between men and women.

Spark adds the rows up to a few sums for each canton, wave or combination of
answers.  Models are fitted to these sums, whose number doesn't grow with the survey.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.checkpoints import new_run_folder
from labour_analytics.functions import cohorts as C
from labour_analytics.functions.numbers import percent, weight_sum
from labour_analytics.operators.quality import dedupe_rows
from labour_analytics.plans.indicators import UNEMPLOYED_SQL
from labour_analytics.plans.sql_text import quote, with_survey
from labour_analytics.plans.survey_jobs import survey
from labour_analytics.sources import tables

# Short rows are shuffled in few bytes, but take about 20 times as much in the tables that
# add them up: 300 MB for a part of this size.
SHUFFLED_PART_BYTES = 16 * 1024 * 1024


@contextmanager
def _small_shuffled_parts(spark: SparkSession) -> Iterator[None]:
    """Spark joins shuffled parts up to at most ``SHUFFLED_PART_BYTES`` for one task meanwhile."""
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before) > SHUFFLED_PART_BYTES:
        spark.conf.set(name, str(SHUFFLED_PART_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def households(respondents: DataFrame) -> DataFrame:
    """One row per household and wave: its members, earners, working minors and income.

    A person id without its last two digits names the household.  Rows are cut
    down to what is added up; then all rows of a household meet in one shuffle,
    after which repeats go, and persons and households are added up.
    """
    people = respondents.where("id_persona IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL")
    wave = ["hogar", "anio", "mes"]
    minor, answered = C.minors(), F.nullif("ingreso_laboral", F.lit(S.INCOME_SENTINEL))
    counted = {
        "n_ocupados": C.employed(), "n_desempleados": C.unemployed(), "n_menores": minor,
        "n_menores_ocupados": minor & C.employed(), "n_menores_no_pagados": minor & C.status_in(S.UNPAID),
    }
    kinds = {**counted, "falta": C.employed() & answered.isNull()}
    # Repeats change nothing but the income.  Rows that add to it carry two hashes of their other
    # columns, 128 bits, to tell repeats from other rows.  Hashes skip NULLs, so one marks them.
    others = [c for c in S.SURVEY_COLUMNS if c not in (*S.WAVE_KEY, "ingreso_laboral")]
    hashes = [F.xxhash64(*others), F.xxhash64(*[F.col(c).isNull() for c in others], *others)]
    rows = people.select(
        F.floor(F.col("id_persona") / 100).cast("decimal(24,0)").alias("hogar"), "anio", "mes",
        F.pmod("id_persona", F.lit(100)).cast("int").alias("miembro"), answered.alias("ingreso"),
        *[F.coalesce(fits, F.lit(False)).alias(name) for name, fits in kinds.items()],
        *[F.when(answered != 0, h).alias(f"_hash_{i}") for i, h in enumerate(hashes)],
    ).repartition(*wave).distinct()
    persons = rows.groupBy(*wave, "miembro").agg(*[F.max(name).alias(name) for name in kinds], F.sum("ingreso").alias("ingreso"))
    return persons.groupBy(*wave).agg(
        F.count("*").alias("n_personas"), *[F.count_if(name).alias(name) for name in counted],
        F.sum("ingreso").alias("ingreso_hogar"), (~F.max("falta")).alias("ingreso_completo"),
    )


def build_household_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write one row per household and wave (see ``households``).

    The table goes to ``out``, by default a new folder under the shared checkpoint
    folder.
    """
    out = out or new_run_folder(spark, "households")
    found = households(tables.respondents(spark, tables_dir))
    with _small_shuffled_parts(spark):
        found.write.parquet(out)
    return spark.read.schema(found.schema).parquet(out)


_MINOR_SQL = "edad BETWEEN 15 AND 17"
BUILD_HOUSEHOLD_TABLE_SQL = f"""
WITH rows AS (
  SELECT DISTINCT *, CAST(CAST(id_persona AS HUGEINT) // 100 AS DECIMAL(24, 0)) AS hogar, NULLIF(ingreso_laboral, {S.INCOME_SENTINEL}) AS x,
    condicion_actividad IS NOT NULL AND NOT {UNEMPLOYED_SQL} AS employed
  FROM respondents WHERE id_persona IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL
)
SELECT hogar, anio, mes, COUNT(DISTINCT id_persona) AS n_personas,
  COUNT(DISTINCT id_persona) FILTER (WHERE employed) AS n_ocupados,
  COUNT(DISTINCT id_persona) FILTER (WHERE {UNEMPLOYED_SQL}) AS n_desempleados,
  COUNT(DISTINCT id_persona) FILTER (WHERE {_MINOR_SQL}) AS n_menores,
  COUNT(DISTINCT id_persona) FILTER (WHERE {_MINOR_SQL} AND employed) AS n_menores_ocupados,
  COUNT(DISTINCT id_persona) FILTER (WHERE {_MINOR_SQL} AND condicion_actividad = {quote(S.UNPAID)}) AS n_menores_no_pagados,
  CAST(SUM(x) AS BIGINT) AS ingreso_hogar, COUNT(*) FILTER (WHERE employed AND x IS NULL) = 0 AS ingreso_completo
FROM rows GROUP BY hogar, anio, mes"""


def between_area_variance(y: np.ndarray, v: np.ndarray, region: np.ndarray) -> tuple[float, np.ndarray]:
    """How much true rates vary within regions, and each region's mean rate.

    ``y`` are direct rates with sampling variance ``v``.  The variance makes the
    weighted squares around the regions' means add up to what they should.
    """
    _, place = np.unique(region, return_inverse=True)

    def spread(a: float) -> tuple[float, np.ndarray]:
        weight = 1 / (a + v)
        mean = (np.bincount(place, weight * y) / np.bincount(place, weight))[place]
        return float(((y - mean) ** 2 * weight).sum()), mean

    wanted = len(y) - place.max() - 1
    if spread(0.0)[0] <= wanted:
        return 0.0, spread(0.0)[1]
    low, high = 0.0, float(v.max())
    while spread(high)[0] > wanted:
        low, high = high, 2 * high
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if spread(middle)[0] > wanted else (low, middle)
    return high, spread(high)[1]


def _model_year(cantons: pd.DataFrame) -> pd.DataFrame:
    y, country = cantons["u"] / cantons["w"], cantons["u"].sum() / cantons["w"].sum()
    model = y
    if 0 < country < 1:
        v = country * (1 - country) * cantons["ww"] / cantons["w"] ** 2
        a, mean = between_area_variance(y.to_numpy(), v.to_numpy(), (cantons["canton"] // 100).to_numpy())
        model = mean + (y - mean) * a / (a + v)
    return cantons[["anio", "canton", "n"]].assign(pct_direct=100 * y, pct_model=100 * model)


def small_area_unemployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployment rate of every canton and year, direct and drawn towards its province's mean.

    The fewer people a canton's rate rests on, the more it borrows.
    """
    weight = F.col("factor_expansion")
    used = dedupe_rows(tables.respondents(spark, tables_dir)).where(
        F.col("anio").isNotNull() & F.col("canton").isNotNull() & C.known_status() & (weight > 0) & ~F.isnan(weight)
    )
    cantons = used.groupBy("anio", "canton").agg(
        F.count("*").alias("n"), weight_sum(weight).alias("w"), F.sum(weight * weight).alias("ww"), weight_sum(F.when(C.unemployed(), weight).otherwise(0.0)).alias("u")
    )
    return cantons.groupBy("anio").applyInPandas(_model_year, "anio int, canton int, n long, pct_direct double, pct_model double")


def seasonally_adjusted_unemployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly unemployment rate of each province and the country, with its trend and season.

    The trend is a centred year-long average; a quarter's season is its mean
    distance from the trend.
    """
    weight = F.col("factor_expansion")
    used = survey(spark, tables_dir).where(F.col("anio").isNotNull() & F.col("mes").isin(3, 6, 9, 12) & C.known_status() & weight.isNotNull())
    sums = used.groupBy("provincia", "anio", "mes").agg(weight_sum(weight).alias("w"), weight_sum(F.when(C.unemployed(), weight).otherwise(0.0)).alias("u"))
    country = sums.groupBy("anio", "mes").agg(F.sum("w").alias("w"), F.sum("u").alias("u")).select(F.lit("Total").alias("provincia"), "anio", "mes", "w", "u")
    quarter = (F.col("anio") * 4 + F.col("mes") / 3).cast("int")
    rates = sums.unionByName(country).select("provincia", "anio", "mes", quarter.alias("q"), percent(F.col("u"), F.col("w")).alias("pct"))
    series = Window.partitionBy("provincia")

    def at(quarters: int):
        return F.max("pct").over(series.orderBy("q").rangeBetween(quarters, quarters))

    moved = rates.withColumn("trend", (at(-1) + F.col("pct") + at(1) + (at(-2) + at(2)) / 2) / 4)
    effects = {m: F.avg(F.when(F.col("mes") == m, F.col("pct") - F.col("trend"))).over(series) for m in (3, 6, 9, 12)}
    moved = moved.withColumns({f"effect_{m}": e for m, e in effects.items()})
    own = F.coalesce(*[F.when(F.col("mes") == m, F.col(f"effect_{m}")) for m in effects])
    moved = moved.withColumn("seasonal", own - sum(F.col(f"effect_{m}") for m in effects) / 4)
    figures = {"pct": F.col("pct"), "trend": F.col("trend"), "seasonal": F.col("seasonal"), "pct_adjusted": F.col("pct") - F.col("seasonal")}
    return moved.select("provincia", "anio", "mes", *[F.round(value, 9).alias(name) for name, value in figures.items()])


SEASONALLY_ADJUSTED_UNEMPLOYMENT_SQL = with_survey(
    f""", used AS (
  SELECT * FROM survey WHERE anio IS NOT NULL AND mes IN (3, 6, 9, 12) AND condicion_actividad IS NOT NULL AND factor_expansion IS NOT NULL
), listed AS (SELECT provincia AS s, * FROM used UNION ALL SELECT 'Total', * FROM used
), rates AS (
  SELECT s, anio, mes, anio * 12 + mes AS t,
    100 * SUM(CASE WHEN {UNEMPLOYED_SQL} THEN factor_expansion ELSE 0 END) / NULLIF(SUM(factor_expansion), 0) AS pct
  FROM listed GROUP BY ALL
), trends AS (
  SELECT r.*, (b.pct + r.pct + a.pct + (bb.pct + aa.pct) / 2) / 4 AS trend FROM rates r
  LEFT JOIN rates b ON b.s IS NOT DISTINCT FROM r.s AND b.t = r.t - 3 LEFT JOIN rates a ON a.s IS NOT DISTINCT FROM r.s AND a.t = r.t + 3
  LEFT JOIN rates bb ON bb.s IS NOT DISTINCT FROM r.s AND bb.t = r.t - 6 LEFT JOIN rates aa ON aa.s IS NOT DISTINCT FROM r.s AND aa.t = r.t + 6
), effects AS (SELECT s, mes, AVG(pct - trend) AS effect FROM trends GROUP BY ALL HAVING effect IS NOT NULL
), centres AS (SELECT s, AVG(effect) AS centre FROM effects GROUP BY s HAVING COUNT(*) = 4)
SELECT t.s AS provincia, anio, t.mes, ROUND(pct, 9) AS pct, ROUND(trend, 9) AS trend, ROUND(effect - centre, 9) AS seasonal,
  ROUND(pct - (effect - centre), 9) AS pct_adjusted
FROM trends t LEFT JOIN centres c ON c.s IS NOT DISTINCT FROM t.s LEFT JOIN effects e ON e.s IS NOT DISTINCT FROM t.s AND e.mes = t.mes"""
)

ANSWERS = {"area": "area", "nivel_de_instruccion": "instruccion", "rama_actividad": "rama"}
GAP_COLUMNS = ["explained_edad", *[f"explained_{name}" for name in ANSWERS.values()], "unexplained"]


def _decompose_year(cells: pd.DataFrame) -> pd.DataFrame:
    """Split one year's gap; ``cells`` has a row for each gender and combination of answers.

    Ages are sums of ``((edad - 40) / 10) ** k``, which keeps the equations well behaved.
    """
    male = cells["genero"] == S.MALE
    shared = pd.Series(True, cells.index)
    for answer in ANSWERS:
        shared &= cells[answer].isin(set(cells.loc[male, answer]) & set(cells.loc[~male, answer]))
    out = {"anio": cells["anio"].iloc[0]}
    cells = cells[shared]
    if cells.empty:
        return pd.DataFrame(columns=["anio", "n_hombre", "n_mujer", "gap", *GAP_COLUMNS])
    levels = [(answer, level) for answer in ANSWERS for level in sorted(cells[answer].unique())]
    marks = np.column_stack([cells[answer] == level for answer, level in levels]).astype(float)
    male = (cells["genero"] == S.MALE).to_numpy()
    n, y = cells["n"].to_numpy(float), cells["y"].to_numpy()
    ages = cells[["a1", "a2", "a3", "a4"]].to_numpy()
    out |= {"n_hombre": int(n[male].sum()), "n_mujer": int(n[~male].sum())}
    mean = [np.concatenate([[1.0], ages[side, :2].sum(axis=0) / n[side].sum(), n[side] @ marks[side] / n[side].sum()]) for side in (male, ~male)]
    out["gap"] = y[male].sum() / n[male].sum() - y[~male].sum() / n[~male].sum()

    # Cross products of a constant, two powers of age and the marks, over the men's rows.
    fixed = np.column_stack([np.ones(len(cells)), marks])[male]
    plain = np.concatenate([[0], np.arange(3, 3 + len(levels))])
    products = np.zeros((3 + len(levels),) * 2)
    products[np.ix_(plain, plain)] = fixed.T @ (fixed * n[male, None])
    for power in (1, 2):
        products[power, plain] = products[plain, power] = ages[male, power - 1] @ fixed
        products[power, 1:3] = ages[male, power : power + 2].sum(axis=0)
    target = np.zeros(len(products))
    target[plain] = y[male] @ fixed
    target[1:3] = cells.loc[male, ["ya1", "ya2"]].sum()
    inverse = np.linalg.pinv(products, rcond=1e-12, hermitian=True)
    coefficients = inverse @ target
    difference, parts = mean[0] - mean[1], []
    for name in ("edad", *ANSWERS):
        chosen = np.array([False, name == "edad", name == "edad", *(answer == name for answer, _ in levels)])
        wanted = np.where(chosen, difference, 0.0)
        determined = np.allclose(products @ (inverse @ wanted), wanted, atol=1e-8)
        parts.append(float(coefficients @ wanted) if determined else np.nan)
    parts = parts if np.isfinite(parts).all() else [np.nan] * len(parts)
    return pd.DataFrame([out | dict(zip(GAP_COLUMNS, [*parts, out["gap"] - sum(parts)]))])


def gender_gap_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of each year's income gap age, area, education and industry explain, by men's returns to them.

    Incomes are compared by their logarithms.  Answers that only one gender gave in a
    year are left out; figures that the men's rows leave open are NULL.
    """
    used = survey(spark, tables_dir).where(
        F.col("genero").isin(S.MALE, S.FEMALE) & C.reported_income() & (F.col("ingreso_laboral") > 0) & F.col("anio").isNotNull() & F.col("edad").isNotNull()
    ).dropna(subset=list(ANSWERS))
    age, income = (F.col("edad") - 40) / 10, F.log("ingreso_laboral")
    cells = used.groupBy("anio", "genero", *ANSWERS).agg(
        F.count("*").alias("n"), F.sum(income).alias("y"), F.sum(income * age).alias("ya1"), F.sum(income * age * age).alias("ya2"),
        *[F.sum(F.pow(age, F.lit(k))).alias(f"a{k}") for k in (1, 2, 3, 4)],
    )
    figures = ["gap", *GAP_COLUMNS]
    found = cells.groupBy("anio").applyInPandas(_decompose_year, f"anio int, n_hombre long, n_mujer long, {', '.join(f'{c} double' for c in figures)}")
    return found.select("anio", "n_hombre", "n_mujer", *[F.round(F.when(~F.isnan(c), F.col(c)), 9).alias(c) for c in figures])
