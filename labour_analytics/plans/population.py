"""Jobs that judge the survey as a sample of the population: incomes, precision, panel and revisions.

Each job takes a SparkSession and a folder of survey tables.  The SQL beside it
states the same result for DuckDB; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labour_analytics.checkpoints import materialised
from labour_analytics.functions import cohorts as C
from labour_analytics.functions.numbers import percent, weight_sum
from labour_analytics.operators.joins import bounded_broadcast
from labour_analytics.operators.prepare import decode_provinces, prepare_survey
from labour_analytics.plans.deliveries import UPSERT_SURVEY_DELIVERIES_SQL, upsert_survey_deliveries
from labour_analytics.plans.indicators import REPORTED_INCOME_SQL, UNEMPLOYED_SQL
from labour_analytics.plans.sql_text import with_survey
from labour_analytics.plans.survey_jobs import survey
from labour_analytics.sources import tables

GROUP = ["anio", "provincia"]


def weighted_income_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean labour income of the population, per year and province.

    Only rows with a weight and an answered income are used; a group without any
    keeps its row, with NULL figures.
    """
    weight = F.when(C.reported_income(), F.col("factor_expansion"))
    sums = survey(spark, tables_dir).groupBy(*GROUP).agg(
        weight_sum(weight * F.col("ingreso_laboral")).alias("total_income"), weight_sum(weight).alias("_weight")
    )
    return sums.select(*GROUP, "total_income", F.try_divide("total_income", "_weight").alias("mean_income"))


WEIGHTED_INCOME_BY_PROVINCE_SQL = with_survey(
    f""", used AS (
  SELECT anio, provincia, ingreso_laboral AS x, CASE WHEN {REPORTED_INCOME_SQL} THEN factor_expansion END AS w FROM survey
)
SELECT anio, provincia, SUM(w * x) AS total_income, SUM(w * x) / NULLIF(SUM(w), 0) AS mean_income
FROM used GROUP BY anio, provincia"""
)


def income_inequality_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gini coefficient of labour income per year and province, weighted to the population.

    Weights are summed for each distinct income first, so the running sums go
    over incomes and not over rows.
    """
    used = survey(spark, tables_dir).where(C.reported_income() & F.col("factor_expansion").isNotNull())
    incomes = used.groupBy(*GROUP, F.col("ingreso_laboral").alias("x")).agg(
        F.count("*").alias("n"), weight_sum(F.col("factor_expansion")).alias("w")
    )
    group = Window.partitionBy(*GROUP)
    ranked = incomes.withColumns({"upto": F.sum("w").over(group.orderBy("x")), "all": F.sum("w").over(group)})
    # For each income: the weight below it less the weight above it.
    difference = F.sum(F.col("w") * F.col("x") * (2 * F.col("upto") - F.col("w") - F.col("all")))
    scale = F.max("all") * F.sum(F.col("w") * F.col("x"))
    return ranked.groupBy(*GROUP).agg(F.sum("n").alias("n"), F.round(F.try_divide(difference, scale), 9).alias("gini"))


INCOME_INEQUALITY_BY_PROVINCE_SQL = with_survey(
    f""", used AS (
  SELECT anio, provincia, ingreso_laboral AS x, COUNT(*) AS n, SUM(factor_expansion) AS w
  FROM survey WHERE {REPORTED_INCOME_SQL} AND factor_expansion IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT a.anio, a.provincia, SUM(a.w * b.w * ABS(a.x - b.x)) AS d
  FROM used a JOIN used b ON a.anio IS NOT DISTINCT FROM b.anio AND a.provincia IS NOT DISTINCT FROM b.provincia GROUP BY ALL
), sums AS (SELECT anio, provincia, CAST(SUM(n) AS BIGINT) AS n, SUM(w) AS w, SUM(w * x) AS t FROM used GROUP BY ALL)
SELECT s.anio, s.provincia, s.n, ROUND(d / NULLIF(2 * w * t, 0), 9) AS gini
FROM sums s JOIN pairs p ON s.anio IS NOT DISTINCT FROM p.anio AND s.provincia IS NOT DISTINCT FROM p.provincia"""
)


def unemployment_precision_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted unemployment rate per year and province with its standard error.

    Members of a household are drawn together, so the error is taken from the
    deviations of whole households; an id without its last two digits names one.
    """
    used = survey(spark, tables_dir).where(C.known_status() & F.col("factor_expansion").isNotNull())
    weight = F.col("factor_expansion")
    rows = used.select(
        *GROUP, F.floor(F.col("id_persona") / 100).alias("household"), weight.alias("w"), F.when(C.unemployed(), weight).otherwise(0.0).alias("u")
    )
    grouped = rows.where("household IS NOT NULL").groupBy(*GROUP, "household").agg(F.sum("w").alias("w"), F.sum("u").alias("u"))
    households = grouped.unionByName(rows.where("household IS NULL"))
    rates = households.groupBy(*GROUP).agg(F.sum("w").alias("all_w"), F.try_divide(F.sum("u"), F.sum("w")).alias("rate"))
    rates = bounded_broadcast(materialised(rates.withColumnsRenamed({c: f"_{c}" for c in GROUP})))
    same_group = F.col("anio").eqNullSafe(F.col("_anio")) & F.col("provincia").eqNullSafe(F.col("_provincia"))
    apart = F.col("u") - F.col("rate") * F.col("w")
    sums = households.join(rates, same_group).groupBy(*GROUP, "all_w", "rate").agg(F.count("*").alias("n_households"), F.sum(apart * apart).alias("squares"))
    m = F.col("n_households")
    error = 100 * F.sqrt(F.try_divide(m, m - 1) * F.col("squares")) / F.abs("all_w")
    return sums.select(*GROUP, "n_households", (100 * F.col("rate")).alias("pct"), F.round(F.when(F.col("all_w") != 0, error), 9).alias("se"))


UNEMPLOYMENT_PRECISION_BY_PROVINCE_SQL = with_survey(
    f""", used AS (
  SELECT anio, provincia, factor_expansion AS w, CASE WHEN {UNEMPLOYED_SQL} THEN 1 ELSE 0 END AS u,
    COALESCE(CAST(CAST(id_persona AS HUGEINT) // 100 AS VARCHAR), 'row ' || ROW_NUMBER() OVER ()) AS household
  FROM survey WHERE condicion_actividad IS NOT NULL AND factor_expansion IS NOT NULL
), rated AS (
  SELECT *, SUM(w) OVER g AS all_w, SUM(w * u) OVER g / NULLIF(SUM(w) OVER g, 0) AS p FROM used WINDOW g AS (PARTITION BY anio, provincia)
), households AS (
  SELECT anio, provincia, household, MAX(all_w) AS all_w, MAX(p) AS p, SUM(w * (u - p)) AS e FROM rated GROUP BY ALL
)
SELECT anio, provincia, COUNT(*) AS n_households, 100 * MAX(p) AS pct,
  ROUND(100 * SQRT(COUNT(*) / NULLIF(COUNT(*) - 1, 0) * SUM(e * e)) / ABS(NULLIF(MAX(all_w), 0)), 9) AS se
FROM households GROUP BY anio, provincia"""
)


def panel_attrition_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each wave's respondents seen again three months later, per province.

    ``n_again`` and ``pct`` are NULL where the survey has no next wave at all.
    """
    people = decode_provinces(tables.respondents(spark, tables_dir), tables.provinces(spark, tables_dir))
    wave = F.col("anio") * 12 + F.col("mes")
    seen = people.where(F.col("id_persona").isNotNull() & wave.isNotNull()).select("id_persona", "anio", "mes", "provincia", wave.alias("wave")).distinct()
    later = seen.select(F.col("id_persona").alias("_id"), (F.col("wave") - 3).alias("_before")).distinct()
    waves = bounded_broadcast(seen.select((F.col("wave") - 3).alias("_followed")).distinct())
    counted = seen.join(later, (F.col("id_persona") == F.col("_id")) & (F.col("wave") == F.col("_before")), "left").groupBy(
        "anio", "mes", "provincia", "wave"
    ).agg(F.count("*").alias("n"), F.count("_id").alias("again"))
    joined = counted.join(waves, F.col("wave") == F.col("_followed"), "left").withColumn("n_again", F.when(F.col("_followed").isNotNull(), F.col("again")))
    return joined.select("anio", "mes", "provincia", "n", "n_again", percent(F.col("n_again"), F.col("n")).alias("pct"))


PANEL_ATTRITION_BY_PROVINCE_SQL = """
WITH seen AS (
  SELECT DISTINCT id_persona, anio, mes, COALESCE(nombre_provincia, provincia) AS provincia, anio * 12 + mes AS wave
  FROM respondents LEFT JOIN provinces ON provincia = codigo_provincia
  WHERE id_persona IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL
), counted AS (
  SELECT anio, mes, provincia, COUNT(*) AS n,
    CASE WHEN wave + 3 IN (SELECT wave FROM seen)
      THEN COUNT(*) FILTER (WHERE (id_persona, wave + 3) IN (SELECT (id_persona, wave) FROM seen)) END AS n_again
  FROM seen GROUP BY anio, mes, provincia, wave
)
SELECT *, 100.0::DOUBLE * n_again / n AS pct FROM counted
"""


def revision_report_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, income and unemployment per year and province before and after the deliveries are merged."""
    before = tables.respondents(spark, tables_dir)
    after = upsert_survey_deliveries(before, tables.survey_lines(spark, tables_dir), tables.codebook(spark, tables_dir))
    sides = before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))
    both = prepare_survey(sides, tables.cantons(spark, tables_dir), tables.provinces(spark, tables_dir), keep=["_after"])
    columns = []
    for name, side in (("before", ~F.col("_after")), ("after", F.col("_after"))):
        columns += [
            F.count_if(side).alias(f"n_{name}"),
            F.sum(F.when(side, F.col("ingreso_laboral"))).alias(f"total_income_{name}"),
            percent(F.count_if(side & C.unemployed()), F.count_if(side & C.known_status())).alias(f"pct_unemployed_{name}"),
        ]
    ordered = [f"{figure}_{side}" for figure in ("n", "total_income", "pct_unemployed") for side in ("before", "after")]
    return both.groupBy(*GROUP).agg(*columns).select(*GROUP, *ordered)


_SIDE_SQL = f"""
  SELECT r.anio, COALESCE(p.nombre_provincia, r.provincia) AS provincia, COUNT(*) AS n,
    CAST(SUM(ingreso_laboral) AS BIGINT) AS income,
    100.0::DOUBLE * COUNT(*) FILTER (WHERE {UNEMPLOYED_SQL}) / NULLIF(COUNT(condicion_actividad), 0) AS pct
  FROM {{source}} r LEFT JOIN provinces p ON r.provincia = p.codigo_provincia JOIN cantons c ON r.canton = c.idCanton
  GROUP BY ALL
"""
REVISION_REPORT_BY_PROVINCE_SQL = f"""
WITH a AS ({_SIDE_SQL.format(source="respondents")}),
b AS ({_SIDE_SQL.format(source=f"({UPSERT_SURVEY_DELIVERIES_SQL})")})
SELECT COALESCE(a.anio, b.anio) AS anio, COALESCE(a.provincia, b.provincia) AS provincia,
  COALESCE(a.n, 0) AS n_before, COALESCE(b.n, 0) AS n_after, a.income AS total_income_before, b.income AS total_income_after,
  a.pct AS pct_unemployed_before, b.pct AS pct_unemployed_after
FROM a FULL JOIN b ON a.anio IS NOT DISTINCT FROM b.anio AND a.provincia IS NOT DISTINCT FROM b.provincia
"""
